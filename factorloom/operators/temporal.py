"""Point-in-time lookups on bitemporal figures, which have both a reporting period and an availability date.

A figure is a struct with `period_start`, `period_end` and `available_date`, and a history is an array of
one issuer's figures in priority order. Each lookup returns the first matching figure available on the as-of
date, or null. Any number of lookups can therefore share one equi-join, instead of each needing its own range
join and ranking. Lookups are SQL strings so that the as-of date and the anchor can be lambda variables.
"""

from __future__ import annotations

from dataclasses import dataclass

from factorloom.functions.dates import days_apart_sql


@dataclass(frozen=True)
class PriorYearOffset:
    """Rule for matching a prior-year period: each date field in `edges` is `days` (inclusive min, max) earlier."""

    days: tuple[int, int]
    edges: tuple[str, ...]


def latest_period_sql(history: str, as_of: str, max_age_days: int) -> str:
    """The newest period that ended 0 to `max_age` days ago. An old period filed late never displaces it."""
    return _as_of_lookup_sql(
        history, as_of, days_apart_sql("figure.period_end", as_of, (0, max_age_days))
    )


def same_period_sql(history: str, as_of: str, anchor: str) -> str:
    """Return SQL for the figure with exactly the same period as the `anchor` figure, with no fallback."""
    conditions = (
        f"figure.{field} <=> {anchor}.{field}"
        for field in ("period_end", "period_start")
    )
    return _as_of_lookup_sql(history, as_of, " AND ".join(conditions))


def prior_year_period_sql(
    history: str, as_of: str, anchor: str, offset: PriorYearOffset
) -> str:
    """Return SQL for the figure whose period is one year before the `anchor` figure's, with no age limit."""
    conditions = (
        days_apart_sql(f"figure.{field}", f"{anchor}.{field}", offset.days)
        for field in offset.edges
    )
    return _as_of_lookup_sql(history, as_of, " AND ".join(conditions))


def _as_of_lookup_sql(history: str, as_of: str, condition: str) -> str:
    return f"get(filter({history}, figure -> {condition} AND figure.available_date <= {as_of}), 0)"
