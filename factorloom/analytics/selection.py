"""Helpers for reading and filtering snapshot records."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import finite_or_null
from factorloom.functions.text import sector_label
from factorloom.operators.calendar import Calendar
from factorloom.sources.landing import Landing
from factorloom.vocabulary import MISSING_SECTOR, PANEL_KEY, SCORES

ELIGIBILITY_FILTERS = {
    "all": "true",
    "eligible": "is_research_signal_eligible",
    "ineligible": "is_research_signal_eligible IS NOT TRUE",
}


def read_snapshot_records(
    spark: SparkSession, data_dir: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read, filter and deduplicate the landing snapshot. Duplicates are exact copies, so filtering first is safe."""
    return (
        Landing(spark, data_dir)
        .read("signal_snapshot")
        .filter(predicate)
        .dropDuplicates(PANEL_KEY)
    )


def periods(records: DataFrame) -> Calendar:
    return Calendar.of(records, "rebalance_date")


def with_finite_scores(records: DataFrame) -> DataFrame:
    return records.withColumns({score: finite_or_null(score) for score in SCORES})


def in_sectors(sectors: Collection[str] = ()) -> Column:
    """Build a sector filter that supports predicate pushdown. An empty `sectors` matches all records."""
    if not sectors:
        return F.lit(True)
    return F.col("sector").isin(list(sectors)) | (
        F.isnull("sector") & F.lit(MISSING_SECTOR in sectors)
    )


def filter_sectors(records: DataFrame, sectors: Collection[str] = ()) -> DataFrame:
    """Filter to the given sectors and add `sector_label`. An empty `sectors` matches all records."""
    return records.filter(in_sectors(sectors)).select("*", sector_label())


def filter_trailing_periods(
    records: DataFrame, end_date: date | None, count: int | None
) -> DataFrame:
    """Filter to the last `count` periods up to `end_date`. Months without records are not counted."""
    return records.filter(
        periods(records).trailing(end_date, count).contains("rebalance_date")
    )


def search(records: DataFrame, text: str = "", eligibility: str = "all") -> DataFrame:
    """Apply one of the ELIGIBILITY_FILTERS and keep records whose ticker contains `text` as a literal substring."""
    if eligibility not in ELIGIBILITY_FILTERS:
        raise ValueError(
            f"eligibility must be one of {list(ELIGIBILITY_FILTERS)}, not {eligibility!r}"
        )
    return records.filter(ELIGIBILITY_FILTERS[eligibility]).filter(
        F.col("ticker").contains(text.strip().upper())
    )
