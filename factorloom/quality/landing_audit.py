"""Pre-build audit of landing data completeness for every current and former index member."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.errors import QualityGateError
from factorloom.functions.rules import count_matches
from factorloom.ingestion.sectors import read_current_sectors
from factorloom.ingestion.worklist import get_tickers_to_refresh, with_needs_sector
from factorloom.operators.calendar import broadcast_by_date
from factorloom.operators.salting import salted_join
from factorloom.scoring.facts import get_first_reported_values
from factorloom.scoring.prices import BAR_KEY, market_days, filter_valid_bars
from factorloom.sources.archive import put_in_service, write_manifest
from factorloom.sources.landing import Landing
from factorloom.sources.location import Location
from factorloom.sources.schemas import LANDING_SCHEMAS
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_current_members

AUDITED_TABLES = (
    "company_facts",
    "daily_prices",
    "sector_fetches",
    "membership_history",
    "universe_captures",
)
FLAGS = {
    "missing_cik": "cik IS NULL",
    "missing_prices": "price_days = 0",
    "missing_filings": "fact_count = 0",
    "missing_sector": "needs_sector",
    "stale_prices": "origin = 'current' AND sessions_since > 0",
}


@dataclass(frozen=True)
class LandingAudit:
    folder: Location
    tickers: DataFrame
    exception_count: int


def audit_landing(warehouse: Warehouse) -> LandingAudit:
    """Write a per-ticker audit table, a CSV of flagged tickers and a manifest. Tickers with missing data are kept.

    Raises QualityGateError before writing anything if a landing table has a missing column or a type mismatch.
    """
    _validate_schemas(warehouse.landing)
    members = get_tickers_to_refresh(
        get_current_members(warehouse), warehouse.membership_history.read()
    )
    worklist = checkpoint(with_needs_sector(members, read_current_sectors(warehouse)))
    price_coverage = _summarise_price_coverage(warehouse.prices.read())
    filing_coverage = _summarise_filing_coverage(warehouse.facts.read())
    metric_columns = [
        *price_coverage.drop("ticker", "sessions_since").columns,
        *filing_coverage.drop("cik").columns,
    ]
    audit_df = (
        salted_join(worklist, filing_coverage, ["cik"], salt_by=["ticker"], how="left")
        .join(price_coverage, "ticker", "left")
        .fillna(0)
        .selectExpr(
            "ticker",
            "cik",
            "origin",
            *metric_columns,
            *(f"{rule} AS {flag}" for flag, rule in FLAGS.items()),
        )
    )

    folder = warehouse.landing_audits.new_child()
    is_flagged = " OR ".join(FLAGS)
    tickers = (folder / "tickers").write_parquet(audit_df)
    (folder / "exceptions").write_csv(tickers.filter(is_flagged), ["ticker"])
    summary = tickers.agg(
        *count_matches(
            {
                "tickers": "true",
                "exceptions": is_flagged,
                **{flag: flag for flag in FLAGS},
            }
        ),
        *(
            F.min(name).alias(name)
            for name in ("first_price_date", "first_filing_date")
        ),
        *(F.max(name).alias(name) for name in ("last_price_date", "last_filing_date")),
    ).first()
    write_manifest(folder, **summary.asDict())
    put_in_service(warehouse.landing_audits, folder)
    return LandingAudit(folder, tickers, summary.exceptions)


def _validate_schemas(landing: Landing) -> None:
    for table_name in AUDITED_TABLES:
        expected_fields = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(LANDING_SCHEMAS[table_name])
        }
        if missing_fields := expected_fields - set(
            landing.read_as_delivered(table_name).dtypes
        ):
            raise QualityGateError(
                f"{table_name} lacks these columns or has them in another type: {sorted(missing_fields)}"
            )


def _summarise_price_coverage(raw_prices: DataFrame) -> DataFrame:
    """Return each ticker's price date range and trading day counts: priced, missing in range, and since the last bar."""
    dates_desc = F.sort_array(F.collect_list("trade_date"), asc=False)
    trading_days = market_days(raw_prices).select(
        F.posexplode(dates_desc).alias("age", "trade_date")
    )
    return (
        filter_valid_bars(raw_prices)
        .select(*BAR_KEY)
        .distinct()
        .join(broadcast_by_date(trading_days), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("price_days"),
            F.min("trade_date").alias("first_price_date"),
            F.max("trade_date").alias("last_price_date"),
            F.expr("max(age) - min(age) + 1 - count(*) AS missing_days"),
            F.min("age").alias("sessions_since"),
        )
    )


def _summarise_filing_coverage(raw_facts: DataFrame) -> DataFrame:
    return (
        get_first_reported_values(raw_facts)
        .groupBy("cik")
        .agg(
            F.count("*").alias("fact_count"),
            F.min("filing_date").alias("first_filing_date"),
            F.max("filing_date").alias("last_filing_date"),
        )
    )
