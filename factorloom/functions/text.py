"""String normalisation for tickers, issuer ids and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions import Expression, column
from factorloom.vocabulary import MISSING_SECTOR


def normalise_text(text: Expression) -> Column:
    """Trim spaces and convert to upper case."""
    return F.upper(F.trim(column(text)))


def blank_to_null(text: Expression) -> Column:
    return F.nullif(column(text), F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {name: blank_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def issuer_id(text: Expression) -> Column:
    """Strip leading zeros from an all-digit id. Return null for any other input."""
    return blank_to_null(F.regexp_extract(column(text), r"\A0*([0-9]+)\z", 1))


def lacks_https(url: Expression) -> Column:
    return ~F.coalesce(column(url).startswith("https://"), F.lit(False))


def sector_label() -> Column:
    """Return the sector as `sector_label`, filling nulls with `MISSING_SECTOR`."""
    return F.coalesce("sector", F.lit(MISSING_SECTOR)).alias("sector_label")
