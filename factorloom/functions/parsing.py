"""Strict parsers for external input. Strings that do not exactly match the expected format become null.

A plain cast is too permissive: it accepts '2024-01' as a date and '1d' or 'NaN' as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions import Expression, column
from factorloom.functions.numbers import finite_or_null

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_date(text: Expression) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    text = column(text)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_integer(text: Expression) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    text = column(text)
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_number(text: Expression) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    text = column(text)
    return F.when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))
