"""Published monthly member lists. Each version is identified by `list_month` and `published_at`."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.rules import first_match
from factorloom.functions.text import blank_to_null, normalise_text
from factorloom.operators.calendar import broadcast_by_date
from factorloom.operators.joins import get_latest_rows
from factorloom.vocabulary import MONTHLY_OBSERVATION

# A list is treated as truncated if it is below both 90 members and 90% of the median size (to allow small indices).
MIN_MEMBERS = 90
MIN_PERCENT_OF_MEDIAN = 90
CARRY_FORWARD_DAYS = 40


def _with_ticker(member_lists: DataFrame) -> DataFrame:
    return member_lists.withColumn("ticker", blank_to_null(normalise_text("symbol")))


def get_latest_members(member_lists: DataFrame) -> DataFrame:
    """Return the distinct tickers in the latest publication, each with a company name."""
    latest = _with_ticker(get_latest_rows(member_lists, "published_at")).filter(
        "ticker IS NOT NULL"
    )
    return latest.groupBy("ticker").agg(F.min("company").alias("company"))


def get_first_versions(member_lists: DataFrame) -> DataFrame:
    """Return one row per month with its earliest version, availability date and validation status.

    Revisions are ignored, even when the first version is invalid, because they were not known at the time.
    """
    first_versions = (
        _with_ticker(member_lists)
        .groupBy("list_month", "published_at")
        .agg(
            F.count("ticker").alias("member_count"),
            F.count_distinct("ticker").alias("symbol_count"),
        )
        .groupBy("list_month")
        .agg(F.expr("min(struct(published_at, member_count, symbol_count)) AS version"))
        .select("list_month", "version.*")
        .withColumn("usual_count", F.expr("median(member_count) OVER ()"))
    )
    too_short = f"member_count < {MIN_MEMBERS} AND 100 * member_count < {MIN_PERCENT_OF_MEDIAN} * usual_count"
    status = first_match(
        {"too_short": too_short, "repeated_symbol": "member_count <> symbol_count"},
        "ok",
    )
    return first_versions.select(
        "list_month",
        "published_at",
        F.expr("date_add(date(published_at), 1) AS available_date"),
        "member_count",
        "symbol_count",
        status.alias("status"),
    )


def build_observation_windows(
    member_lists: DataFrame,
    first_versions: DataFrame,
    members: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Build membership windows from the valid `first_versions`, using the issuer ids of the current `members`.

    A list is valid until the next one is available, for at most CARRY_FORWARD_DAYS and never beyond `cutoff_date`.
    Windows are not merged, so each one retains its source URL.
    """
    next_available_date = F.lead("available_date").over(
        Window.orderBy("available_date", "list_month")
    )
    valid_to = F.least(
        next_available_date,
        F.date_add("available_date", CARRY_FORWARD_DAYS),
        F.lit(cutoff_date + timedelta(days=1)),
    )
    monthly_windows = (
        first_versions.filter(
            (F.col("status") == "ok")
            & (F.greatest("list_month", "available_date") <= cutoff_date)
        )
        .select(
            "list_month",
            "published_at",
            F.col("available_date").alias("valid_from"),
            valid_to.alias("valid_to"),
        )
        .filter("valid_from < valid_to")
    )
    cik_mapping = members.select(
        "ticker", blank_to_null("cik").alias("cik"), F.lit(True).alias("is_mapped")
    )
    return (
        _with_ticker(member_lists)
        .filter("ticker IS NOT NULL")
        .join(broadcast_by_date(monthly_windows), ["list_month", "published_at"])
        .join(cik_mapping, "ticker", "left")
        .selectExpr(
            "ticker",
            "cik",
            "company",
            "valid_from",
            "valid_to",
            f"'{MONTHLY_OBSERVATION}' AS membership_quality",
            "if(is_mapped, 'current_mapping', 'unmapped') AS identifier_quality",
            "source_url",
        )
    )
