"""Calendars of a table's distinct dates. Their size depends on the date range, not the row count."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def collect_by_date(df: DataFrame, date_col: str) -> list[Row]:
    """Collect a DataFrame with one row per date to the driver, sorted by date with nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row[date_col] is not None, row[date_col])
    )


def broadcast_by_date(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with a small, fixed number of values per date. A century of days is only a few megabytes."""
    return F.broadcast(df)


@dataclass(frozen=True)
class Calendar:
    """Ascending dates embedded in query plans as literals, so rows can be aligned to them without a join."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: str) -> Calendar:
        return cls(
            tuple(
                row[0]
                for row in collect_by_date(
                    df.select(date_col).dropna().distinct(), date_col
                )
            )
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self.dates)

    @property
    def latest(self) -> date | None:
        return self.dates[-1] if self.dates else None

    def trailing(
        self, end_date: date | None = None, count: int | None = None
    ) -> Calendar:
        """Return the last `count` dates on or before `end_date`. Both limits are optional."""
        end = (
            len(self.dates) if end_date is None else bisect_right(self.dates, end_date)
        )
        return Calendar(self.dates[0 if count is None else max(end - count, 0) : end])

    def next_after(self, day: date) -> date | None:
        position = bisect_right(self.dates, day)
        return self.dates[position] if position < len(self.dates) else None

    def array(self) -> Column:
        return F.expr(self._array)

    def contains(self, date_col: str) -> Column:
        return (
            F.expr(f"{date_col} IN ({self._literals})") if self.dates else F.lit(False)
        )

    def spans(self, date_col: str, days_before: int = 0) -> str:
        """Return a SQL predicate testing whether `date_col` is in [first date - `days_before`, last date]."""
        if not self.dates:
            return "false"
        return f"({date_col} >= date_sub(DATE'{self.dates[0]}', {days_before}) AND {date_col} <= DATE'{self.latest}')"

    def within(self, start: str, end: str) -> Column:
        """Return the array of dates in [start, end). A null end is unbounded; a null start gives an empty array."""
        return F.expr(
            f"filter({self._array}, _day -> _day >= {start} AND ({end} IS NULL OR _day < {end}))"
        )

    def previous(self, date_col: str) -> Column:
        """Return the calendar entry preceding `date_col`, whose value must be in this calendar."""
        return F.expr(
            f"get({self._array}, int(array_position({self._array}, {date_col})) - 2)"
        )

    @property
    def _literals(self) -> str:
        return ", ".join(f"DATE'{day.isoformat()}'" for day in self.dates)

    @property
    def _array(self) -> str:
        return f"cast(array({self._literals}) AS array<date>)"
