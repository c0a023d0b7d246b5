"""Filing facts as first reported. Using restated values would introduce look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import days_apart_sql
from factorloom.functions.numbers import is_finite, relative_change
from factorloom.functions.text import normalise_text
from factorloom.operators.grouping import deduplicate_in_groups
from factorloom.operators.joins import deduplicate_by_key, broadcast_if_small
from factorloom.vocabulary import REPORT_FORMS, YEAR_DAYS

FACT_KEY = ["cik", "period_end", "period_start", "metric_tag", "unit_name"]
REPORT_ORDER = ["filing_date", "form_type", "metric_value", "fy", "fp"]
# Numeric sort key shared by all reports of a fact. Sorting by it first avoids most string comparisons.
SORT_PREFIX = "shiftleft(bigint(hash(cik, metric_tag)), 32) ^ unix_date(period_end)"


def stage_facts(raw: DataFrame) -> DataFrame:
    """Keep finite values from original filings and normalise CIK, tag and unit. Form types must match exactly."""
    valid_facts = raw.filter(
        F.col("form_type").isin(REPORT_FORMS) & is_finite("metric_value")
    )
    cleaned = {
        "cik": normalise_text("cik"),
        "metric_tag": F.trim("metric_tag"),
        "unit_name": normalise_text("unit_name"),
    }
    return valid_facts.withColumns(cleaned)


def get_first_reported_facts(staged: DataFrame) -> DataFrame:
    """Return the earliest report of each fact, available from the day after its filing date.

    A fact is keyed by issuer, tag, unit and period. `is_annual` is derived from the period length,
    because the fiscal-period label describes the filing rather than the fact.
    """
    earliest = deduplicate_in_groups(
        staged,
        ["cik", "metric_tag"],
        _fact_key_columns(),
        _earliest_report_order(staged),
    )
    return _with_availability(earliest)


def get_first_reported_values(raw: DataFrame) -> DataFrame:
    """Return first-reported facts without reading fiscal labels, which only break ties between equal values.

    Intended for lookups of a few tags or periods, where Spark pushes the filter down below the sort.
    """
    staged = stage_facts(raw).drop("fy", "fp")
    return _with_availability(
        deduplicate_by_key(staged, _fact_key_columns(), _earliest_report_order(staged))
    )


def find_restatements(staged: DataFrame) -> DataFrame:
    """Return facts whose latest reported value differs from the first reported value."""
    value = F.col("metric_value")
    min_values_by_form = (
        F.min(F.when(F.col("form_type") == form, value))
        for form in sorted(REPORT_FORMS)
    )
    daily_values = (
        _find_conflicting_reports(staged)
        .groupBy(*FACT_KEY, "filing_date")
        .agg(F.coalesce(*min_values_by_form).alias("metric_value"))
    )
    facts = daily_values.groupBy(
        "cik", "metric_tag", "unit_name", "period_start", "period_end"
    ).agg(
        F.min("filing_date").alias("first_filing_date"),
        F.max("filing_date").alias("last_filing_date"),
        F.min_by("metric_value", "filing_date").alias("original_value"),
        F.max_by("metric_value", "filing_date").alias("restated_value"),
        F.count("*").alias("filing_days"),
    )
    restated = facts.filter("restated_value <> original_value")
    return restated.withColumn(
        "relative_change", relative_change("restated_value", "original_value")
    )


def _find_conflicting_reports(staged: DataFrame) -> DataFrame:
    """Return all reports of facts with more than one distinct value. Such facts are rare.

    Grouping by a hash of the key avoids shuffling strings. A hash collision can only add false positives.
    """
    hashed = staged.withColumn("figure_hash", F.xxhash64(*FACT_KEY))
    flags = hashed.groupBy("figure_hash").agg(
        (F.min("metric_value") < F.max("metric_value")).alias("disagree")
    )
    return hashed.join(
        broadcast_if_small(flags.filter("disagree").drop("disagree")),
        "figure_hash",
        "left_semi",
    )


def _fact_key_columns() -> list[Column | str]:
    return [F.expr(SORT_PREFIX), *FACT_KEY]


def _earliest_report_order(staged: DataFrame) -> list[Column]:
    return [F.asc_nulls_last(name) for name in REPORT_ORDER if name in staged.columns]


def _with_availability(reports: DataFrame) -> DataFrame:
    is_annual = f"{days_apart_sql('period_start', 'period_end', YEAR_DAYS)} AND unit_name = 'USD'"
    return reports.withColumns(
        {
            "available_date": F.date_add("filing_date", 1),
            "duration_days": F.expr("bigint(datediff(period_end, period_start))"),
            "is_annual": F.expr(f"coalesce({is_annual}, false)"),
        }
    )
