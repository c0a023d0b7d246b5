"""The universe grid: one row per rebalance date and ticker that was an index member on that date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.text import blank_to_null
from factorloom.operators.calendar import Calendar
from factorloom.operators.joins import deduplicate_by_key, broadcast_if_small
from factorloom.vocabulary import (
    EFFECTIVE,
    GRID_COLUMNS,
    ISSUER_DATE_KEY,
    LIVE_OBSERVATION,
    MONTHLY_OBSERVATION,
)


def filter_eligible_windows(membership: DataFrame, allow_observed: bool) -> DataFrame:
    """Keep membership windows with effective dates, plus observed windows if `allow_observed` is set."""
    allowed_labels = (
        [EFFECTIVE, MONTHLY_OBSERVATION, LIVE_OBSERVATION]
        if allow_observed
        else [EFFECTIVE]
    )
    return membership.filter(F.col("membership_quality").isin(allowed_labels))


def expand_members_by_date(windows: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each window into the rebalance dates it covers. If a ticker's windows overlap, keep the latest one."""
    exploded = windows.filter("ticker <> ''").withColumns(
        {
            "cik": blank_to_null("cik"),
            "rebalance_date": F.explode(calendar.within("valid_from", "valid_to")),
        }
    )
    key = ["ticker", "rebalance_date"]
    attrs = ["cik", "membership_quality", "identifier_quality"]
    return deduplicate_by_key(
        exploded, key, [F.desc("valid_from"), *map(F.asc_nulls_last, attrs)]
    ).select(*key, *attrs)


def with_sectors(members: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left join sectors to build the grid. Keep rows without an issuer or sector to avoid hidden survivorship bias."""
    return members.join(sectors, "ticker", "left").select(*GRID_COLUMNS)


def with_ticker_counts(grid: DataFrame) -> DataFrame:
    """Add `issuer_ticker_count`: the number of rows with the same issuer and date, or 0 if the issuer is null.

    The grid is scanned twice. Only the few issuers with multiple tickers are joined back.
    """
    multi_ticker_issuers = broadcast_if_small(
        grid.groupBy(*ISSUER_DATE_KEY).count().filter("count > 1")
    )
    return grid.join(multi_ticker_issuers, ISSUER_DATE_KEY, "left").selectExpr(
        *grid.columns, "if(cik IS NULL, 0, coalesce(count, 1)) AS issuer_ticker_count"
    )
