"""Full-table deduplication with task sizes independent of the table size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import deduplicate_by_key
from factorloom.session import TASK_BYTES
from factorloom.sources.location import Location

CROWDED_ROWS = 100_000
SKEW_SAMPLE_FRACTION = 0.001


def deduplicate_in_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Keep the first row per key. `group_cols` must be part of the key, with a bounded number of keys per group.

    `deduplicate_by_key` sorts every file split, then sorts partitions coalesced by compressed size. Here, a large table
    is instead repartitioned by group into a fixed number of partitions and sorted only after the shuffle. Window
    functions over the group then need no further shuffle. Skewed groups are deduplicated before repartitioning.
    """
    if not _is_large(rows):
        return deduplicate_by_key(rows, key, order_by)
    if skewed_hashes := _find_skewed_group_hashes(rows, group_cols):
        is_skewed = F.xxhash64(*group_cols).isin(skewed_hashes)
        rows = rows.filter(~is_skewed).unionByName(
            deduplicate_by_key(rows.filter(is_skewed), key, order_by)
        )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deduplicate_by_key(
        rows.repartition(num_partitions, *group_cols), key, order_by
    )


def _is_large(rows: DataFrame) -> bool:
    """Return whether the total input file size exceeds what one task should sort (TASK_BYTES)."""
    sizes = (
        Location(rows.sparkSession, unquote(file)).size() for file in rows.inputFiles()
    )
    return any(total > TASK_BYTES for total in accumulate(sizes))


def _find_skewed_group_hashes(rows: DataFrame, group_cols: Sequence[str]) -> list[int]:
    """Return hashes of groups with roughly CROWDED_ROWS rows or more. Sampling error affects the plan, not the result."""
    counts = (
        rows.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*group_cols).alias("hash"))
        .count()
    )
    return [
        row.hash
        for row in counts.filter(
            F.col("count") >= CROWDED_ROWS * SKEW_SAMPLE_FRACTION
        ).collect()
    ]
