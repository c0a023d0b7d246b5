"""Slowly changing dimension (SCD) Type 2 history built from captures, which are full snapshots of a table.

A capture table has one row per key and `captured_at`, so a key never has more rows than there are captures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import alias_columns
from factorloom.functions.rules import first_match


def build_capture_sequence(captures: DataFrame) -> DataFrame:
    """Return one row per capture, with the previous and next capture timestamps."""
    return (
        captures.agg(F.sort_array(F.collect_set("captured_at")).alias("times"))
        .selectExpr("times", "posexplode(times) AS (place, captured_at)")
        .selectExpr(
            "captured_at",
            "get(times, place - 1) AS previous_at",
            "get(times, place + 1) AS next_at",
        )
    )


def build_scd2_history(
    captures: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one version per key and run of consecutive captures with equal attributes (null-safe comparison)."""
    return _find_version_boundaries(
        captures.withColumn("valid_from", F.col("captured_at")), key, attributes
    )


def merge_scd2_history(
    history: DataFrame,
    watermark: Column,
    captures: DataFrame,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Merge captures later than `watermark` into an SCD2 history, leaving closed versions unchanged.

    The open versions represent the last applied capture, so any number of new captures is merged in one pass.
    """
    open_versions = (
        history.filter("valid_to IS NULL")
        .drop("valid_to")
        .withColumn("captured_at", watermark)
    )
    new_captures = captures.filter(F.col("captured_at") > watermark).withColumn(
        "valid_from", F.col("captured_at")
    )
    merged_versions = _find_version_boundaries(
        open_versions.unionByName(new_captures), key, attributes
    )
    return history.filter("valid_to IS NOT NULL").unionByName(merged_versions)


def _find_version_boundaries(
    captures: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse captures into versions, which start or end wherever the adjacent capture has no matching row."""
    key_window = Window.partitionBy(key).orderBy("captured_at")
    record = F.struct("captured_at", *attributes)

    def build_expected_record(timestamp_col: str) -> Column:
        return F.struct(F.col(timestamp_col).alias("captured_at"), *attributes)

    flagged_df = captures.join(
        build_capture_sequence(captures), "captured_at", "left"
    ).withColumns(
        {
            "opens": ~F.lag(record)
            .over(key_window)
            .eqNullSafe(build_expected_record("previous_at")),
            "closes": ~F.lead(record)
            .over(key_window)
            .eqNullSafe(build_expected_record("next_at")),
        }
    )
    return (
        flagged_df.withColumn(
            "valid_from", F.max(F.expr("if(opens, valid_from, NULL)")).over(key_window)
        )
        .filter("closes")
        .selectExpr(key, *attributes, "valid_from", "next_at AS valid_to")
    )


def build_change_log(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one `joined`, `left` or `changed` event per key and timestamp, with the old and new attributes."""
    boundaries = history.selectExpr(
        key,
        *attributes,
        "stack(2, 'new', valid_from, 'old', valid_to) AS (side, changed_at)",
    )
    change_type = first_match(
        {"changed": "count(*) > 1", "joined": "max(side) = 'new'"}, "left"
    )
    attribute_aggs = {
        f"{side}_{name}": F.max(F.when(F.col("side") == side, F.col(name)))
        for side in ("old", "new")
        for name in attributes
    }
    changes = boundaries.filter("changed_at IS NOT NULL").groupBy(key, "changed_at")
    return changes.agg(change_type.alias("change_type"), *alias_columns(attribute_aggs))
