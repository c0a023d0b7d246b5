"""Helpers for joining, filtering and deduplicating by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a join input and mark it for broadcast if its estimated size is at most `max_bytes`.

    Deciding before the join avoids shuffling the large side. Inputs over the limit use a sort-merge join,
    where adaptive query execution (AQE) splits skewed partitions.
    """
    df = checkpoint(df)
    return F.broadcast(df) if _size(df) <= max_bytes else df.hint("merge")


def count_keys(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Count the occurrences in `df` of each row of `keys`, as `count`. Only aggregated counts are shuffled.

    The key filter is applied before aggregation if `keys` is small enough to broadcast, and afterwards otherwise.
    """
    keys, key_cols = checkpoint(keys), keys.columns
    if _size(keys) <= max_bytes:
        return (
            df.join(F.broadcast(keys), key_cols, "left_semi").groupBy(*key_cols).count()
        )
    return df.groupBy(*key_cols).count().join(keys.hint("merge"), key_cols, "left_semi")


def _size(df: DataFrame) -> int:
    row_bytes = f"octet_length(cast(struct(*) AS string)) + {FIELD_OVERHEAD_BYTES * len(df.columns)}"
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by key across all cores, ahead of a step that is expensive relative to its input size.

    AQE coalesces partitions based on size alone, but respects an explicit partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, parallelism), *key_cols)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Spark drops duplicates before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key is in `keys`, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key is not in `keys`, using null-safe equality."""
    return _filter_by_keys(df, keys, on, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    keys = keys.selectExpr(*(f"{name} AS _key_{name}" for name in on))
    return df.join(
        keys, F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in on)), how
    )


def get_latest_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Return all rows with the maximum value of `time_col`."""
    return df.filter(F.col(time_col) == df.select(F.max(time_col)).scalar())
