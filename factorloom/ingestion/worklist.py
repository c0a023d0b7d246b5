"""Select the tickers for a daily ingestion run and track their load status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.rules import first_match
from factorloom.functions.text import blank_to_null
from factorloom.operators.joins import deduplicate_by_key


def get_tickers_to_refresh(members: DataFrame, history: DataFrame) -> DataFrame:
    """Return current and former members with their CIKs. Former members are included to avoid survivorship bias.

    Current members keep their own CIK, even if null. Former members use the CIK of their latest membership period.
    """
    current = members.selectExpr("ticker", "cik", "'current' AS origin")
    historical = history.filter("ticker <> ''").selectExpr(
        "ticker", "cik", "'history' AS origin", "valid_from"
    )
    candidates = current.unionByName(historical, allowMissingColumns=True).withColumn(
        "cik", blank_to_null("cik")
    )
    order_by = [
        F.expr("origin = 'current'").desc(),
        F.desc_nulls_last("valid_from"),
        F.asc_nulls_last("cik"),
    ]
    return deduplicate_by_key(candidates, ["ticker"], order_by).drop("valid_from")


def with_needs_sector(tickers: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add a `needs_sector` flag that is true for tickers with no sector."""
    joined = tickers.join(sectors.select("ticker", "sector"), "ticker", "left")
    return joined.selectExpr(*tickers.columns, "sector IS NULL AS needs_sector")


def with_watermarks(
    tickers: DataFrame, watermarks: DataFrame, as_of: date
) -> DataFrame:
    """Add `last_updated` and `is_due`. A ticker is due unless its watermark exactly equals `as_of`."""
    return tickers.join(watermarks, "ticker", "left").withColumn(
        "is_due", ~F.col("last_updated").eqNullSafe(as_of)
    )


def classify_load_status(
    worklist: DataFrame,
    loaded_tickers: DataFrame,
    loaded_issuers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Classify tickers as 'skipped', 'marked' or 'failed'. Watermarks advance only if both prices and facts loaded."""
    return (
        worklist.join(
            loaded_tickers.selectExpr("ticker", "true AS priced"), "ticker", "left"
        )
        .join(loaded_issuers.selectExpr("cik", "true AS filed"), "cik", "left")
        .withColumn(
            "outcome",
            first_match(
                {"skipped": "NOT is_due", "marked": "priced AND filed"}, "failed"
            ),
        )
        .select(
            "ticker",
            "cik",
            "outcome",
            F.expr("if(is_due, priced IS NOT NULL, NULL) AS prices_loaded"),
            F.expr("if(is_due, filed IS NOT NULL, NULL) AS facts_loaded"),
            F.when(F.col("outcome") == "marked", as_of)
            .otherwise(F.col("last_updated"))
            .alias("last_updated"),
        )
    )
