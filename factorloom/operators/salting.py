"""Salted joins for skewed data, where one key may account for most of the rows.

Every row gets a salt. Each key's salts are aggregated map-side into a bitmask, and the other side of the join
is replicated only for those salts. A hot key is split 63 ways, while a rare key avoids needless replication.
The input is read twice; materialise it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 63


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join the skewed `df` with `lookup_df`. `salt_by` names columns that vary within a key."""
    df = with_salt(df, salt_by)
    return join_by_salt(
        df, df.groupBy(*key).agg(salt_bitmask()).join(lookup_df, list(key)), key, how
    )


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    *aggs: Column,
    salt_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregate, keeping only the keys that satisfy `having`.

    Rows with a null key belong to no group and are dropped.
    """
    df = with_salt(df, salt_by)
    return join_by_salt(
        df, df.groupBy(*key).agg(*aggs, salt_bitmask()).filter(having), key
    )


def with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add `_salt`, derived only from the `salt_by` columns so that it is deterministic across retries."""
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)).cast("int")
    )


def salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def join_by_salt(
    salted_df: DataFrame,
    aggregated_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to their per-key aggregates, which must include `salt_bitmask()`."""
    used_salts_sql = (
        f"filter(sequence(0, {NUM_SALTS - 1}), _bit -> bit_get(_salts, _bit) = 1)"
    )
    salts = F.expr(
        f"explode(if(bit_count(_salts) = 1, array(bit_count(_salts - 1)), {used_salts_sql}))"
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", salts).drop("_salts"), [*key, "_salt"], how
    ).drop("_salt")
