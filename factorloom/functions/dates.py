"""Date predicates."""

from __future__ import annotations


def days_apart_sql(start: str, end: str, day_range: tuple[int, int]) -> str:
    """Build a SQL predicate checking that `end - start` is in the inclusive `day_range`; null if either is null."""
    return f"(datediff({end}, {start}) >= {day_range[0]} AND datediff({end}, {start}) <= {day_range[1]})"
