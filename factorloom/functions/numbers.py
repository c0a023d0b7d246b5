"""Arithmetic helpers that return null for missing or undefined results, rather than returning zero or raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions import Expression, column

LARGEST_FRACTIONAL = 2**52


def is_finite(number: Expression) -> Column:
    """Check that a number is finite: false for infinity and NaN (which Spark orders above it), null for null."""
    return F.abs(column(number)) < math.inf


def finite_or_null(number: Expression) -> Column:
    """Replace NaN and infinity with null."""
    number = column(number)
    return F.when(is_finite(number), number)


def all_finite(column_names: list[str]) -> Column:
    """Return true if all the given columns are non-null and finite, otherwise false."""
    predicate = " AND ".join(f"abs({name}) < double('inf')" for name in column_names)
    return F.expr(f"coalesce({predicate}, false)")


def ratio(numerator: Expression, denominator: Expression) -> Column:
    return F.try_divide(column(numerator), column(denominator))


def relative_change(current: Expression, previous: Expression) -> Column:
    """Divide the change by the absolute previous value, so that a shrinking loss counts as growth."""
    previous = column(previous)
    return F.try_divide(column(current) - previous, F.abs(previous))


def round_half_up(number: str, decimals: int) -> Column:
    """Round half away from zero in floating point, avoiding the built-in function's per-row string conversion."""
    scale = f"1e{decimals}"
    rounded = f"signum({number}) * floor(abs({number}) * {scale} + 0.5D) / {scale}"
    return F.expr(
        f"if(abs({number}) * {scale} < {LARGEST_FRACTIONAL}, {rounded} + 0, {number})"
    )


def percent(part: Expression, total: Expression) -> Column:
    return F.try_divide(column(part) * 100.0, column(total))


def rounded_percent(part: str, total: str) -> Column:
    """Return a count as a percentage of a total, to two decimals. Integer division makes half-up rounding exact."""
    return F.expr(f"((20000 * {part} + {total}) div nullif(2 * {total}, 0)) / 100D")
