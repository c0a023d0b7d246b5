"""Reconciliation checks: verify key uniqueness, compare columns with their source, and find mismatched rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorloom.functions.rules import explode_matches
from factorloom.operators.joins import semi_join, anti_join
from factorloom.sources.scratch import checkpoint, create_small_dataframe

KEYS = "*"
DUPLICATE_KEY_SCHEMA = "table_name string, key array<string>, row_count bigint"
# Bloom filter stored as a table: each hash sets three bits in one of a fixed number of 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20
HASH_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (40, 48, 56)
)


def checksums(
    table: DataFrame, key: Sequence[str], columns: Collection[str]
) -> dict[str, Row]:
    """Compute a checksum of each column combined with the key. Pass KEYS as a column to checksum the key alone.

    Checksums are sums of 64-bit hashes, so they are order-independent and need no row shuffle. Barring a hash
    collision, two columns with the same checksum contain the same key-value pairs with the same counts.
    """

    def build_checksum_sql(column: str) -> str:
        hash_sql = f"xxhash64({', '.join(key if column == KEYS else [*key, column])})"
        # Sum the two signed 32-bit halves of the hash separately to avoid overflow.
        return f"struct(count(*), sum(shiftright({hash_sql}, 32)), sum(shiftright(shiftleft({hash_sql}, 32), 32)))"

    return dict(
        zip(
            columns,
            table.selectExpr(*map(build_checksum_sql, columns)).first(),
            strict=True,
        )
    )


def find_key_mismatches(
    table: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key and `problem` found in the table: 'missing_key', 'extra_key' or 'repeated_key'."""
    tagged_keys = table.selectExpr(*key, "true AS is_copy").unionByName(
        source.selectExpr(*key, "false AS is_copy")
    )
    counts = tagged_keys.groupBy(*key).agg(
        F.count_if("is_copy").alias("copies"), F.every("is_copy").alias("is_extra")
    )
    rules = {
        "missing_key": "copies = 0",
        "extra_key": "is_extra",
        "repeated_key": "copies > 1",
    }
    return counts.select(*key, explode_matches(rules).alias("problem"))


def find_value_mismatches(
    table: DataFrame, source: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Return the keys present in both tables whose `column` value differs from the source (null-safe comparison)."""
    source_values = source.select(*key, column).distinct()
    unmatched_df = anti_join(
        table.select(*key, column).distinct(), source_values, [*key, column]
    )
    return semi_join(unmatched_df, source_values, key).select(*key).distinct()


def find_duplicate_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate keys as `table_name`, `key` (an array of strings) and `row_count`.

    The first pass counts only 64-bit hashes. If any are duplicated, a second pass compares the candidate rows
    exactly. Candidates are selected by a Bloom filter, which is small enough to broadcast for any number of
    duplicates; its false positives have a count of one and are dropped. All tables share one aggregation, so tasks
    stay balanced even when table sizes differ widely. Comparison is null-safe.
    """
    hashed_dfs = (
        df.select(
            F.lit(name).alias("table_name"),
            F.xxhash64(F.lit(name), *df.columns).alias("hash"),
            F.array(*(F.col(column).cast("string") for column in df.columns)).alias(
                "key"
            ),
        )
        for name, df in keys_by_table.items()
    )
    all_keys = reduce(DataFrame.unionByName, hashed_dfs)
    word_index = F.pmod("hash", F.lit(BLOOM_FILTER_WORDS))
    duplicate_hashes = all_keys.groupBy("hash").count().filter("count > 1")
    bloom_filter = checkpoint(
        duplicate_hashes.groupBy(word_index.alias("word")).agg(
            F.expr(f"bit_or({HASH_BITS}) AS bits")
        )
    )
    if bloom_filter.isEmpty():
        return create_small_dataframe(all_keys.sparkSession, [], DUPLICATE_KEY_SCHEMA)
    is_candidate = (word_index == F.col("word")) & F.expr(
        f"(bits | {HASH_BITS}) = bits"
    )
    counts = (
        all_keys.join(F.broadcast(bloom_filter), is_candidate, "left_semi")
        .groupBy("table_name", "key")
        .count()
    )
    return counts.filter("count > 1").withColumnRenamed("count", "row_count")
