"""Parse price downloads and replace a ticker's history only if the download covers every stored date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions import alias_columns
from factorloom.functions.parsing import parse_date, parse_integer, parse_number
from factorloom.functions.rules import first_match
from factorloom.functions.text import normalise_text
from factorloom.operators.joins import broadcast_if_small
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse

FIELD_PARSERS = {
    "trade_date": parse_date,
    "open_price": parse_number,
    "high_price": parse_number,
    "low_price": parse_number,
    "close_price": parse_number,
    "vendor_adj_close": parse_number,
    "volume": parse_integer,
    "dividend": parse_number,
    "split_ratio": parse_number,
}


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse raw strings, keeping every row. Malformed fields become null and are counted in `bad_field_count`."""
    parsed = downloads.withColumns(
        {f"_{name}": parse(F.trim(name)) for name, parse in FIELD_PARSERS.items()}
    )
    bad_field_count_sql = " + ".join(
        f"int({name} IS NOT NULL AND _{name} IS NULL)" for name in FIELD_PARSERS
    )
    return parsed.withColumn("ticker", normalise_text("ticker")).selectExpr(
        "ticker",
        *(f"_{name} AS {name}" for name in FIELD_PARSERS),
        f"{bad_field_count_sql} AS bad_field_count",
    )


def check_truncation(stored_prices: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each downloaded ticker as 'empty', 'truncated' (missing a stored date) or 'accepted'.

    Vendors sometimes return a truncated history, which must not overwrite the full one.
    """
    first_missing_bit_sql = (
        "array_min(filter(sequence(0, 63), bit -> getbit(lost, bit) = 1))"
    )
    aggregations = {
        "new_dates": "sum(bit_count(new))",
        "stored_dates": "sum(bit_count(stored))",
        "lost_dates": "sum(bit_count(lost))",
        "first_lost_date": f"min(if(lost = 0, NULL, date_from_unix_date(64 * block + {first_missing_bit_sql})))",
    }
    return (
        _build_date_bitmaps(stored_prices, downloads)
        .withColumn("lost", F.expr("stored & ~new"))
        .groupBy("ticker")
        .agg(*alias_columns(aggregations), F.bool_or("offered").alias("offered"))
        .filter("offered")
        .drop("offered")
        .withColumn(
            "status",
            first_match(
                {"empty": "new_dates = 0", "truncated": "lost_dates > 0"}, "accepted"
            ),
        )
    )


def _build_date_bitmaps(stored_prices: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build bitmaps of the `stored` and `new` dates for each ticker and 64-day `block`.

    Dates are packed before the shuffle, so comparing two histories shuffles only a few integers per ticker and year.
    """
    block = "shiftright(unix_date(trade_date), 6) AS block"
    bit = "shiftleft(1L, unix_date(trade_date) & 63)"
    stored_bits = stored_prices.selectExpr(
        "ticker", block, f"{bit} AS stored", "0L AS new", "false AS offered"
    )
    new_bits = downloads.selectExpr(
        "ticker", block, "0L AS stored", f"coalesce({bit}, 0) AS new", "true AS offered"
    )
    aggregations = {
        "stored": F.bit_or("stored"),
        "new": F.bit_or("new"),
        "offered": F.bool_or("offered"),
    }
    return (
        stored_bits.unionByName(new_bits)
        .groupBy("ticker", "block")
        .agg(*alias_columns(aggregations))
    )


def refresh_prices(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Replace the stored history of accepted tickers, report rejected ones, and return the validation results."""
    parsed = parse_downloads(downloads).drop("bad_field_count")
    tickers = broadcast_if_small(parsed.select("ticker").distinct())
    validation = checkpoint(
        check_truncation(
            warehouse.prices.read().join(tickers, "ticker", "left_semi"), parsed
        )
    )

    def upsert_accepted() -> None:
        accepted_tickers = broadcast_if_small(
            validation.filter("status = 'accepted'").select("ticker")
        )
        accepted_prices = parsed.join(accepted_tickers, "ticker", "left_semi").filter(
            "trade_date IS NOT NULL"
        )
        warehouse.prices.upsert(accepted_prices.withColumn("origin", F.lit("download")))

    def report_rejected() -> None:
        warehouse.report("refused_downloads", ["ticker"]).replace(
            validation.filter("status <> 'accepted'")
        )

    run_concurrently(warehouse.spark, upsert_accepted, report_rejected)
    return validation
