"""Half-open validity windows [valid_from, valid_to) per key. A null `valid_to` means open-ended.

A sweep-line pass avoids pairwise comparisons. Windows are first aggregated to one row per key and start date, so
the number of distinct dates bounds how much one task sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# The open-ended sentinel sorts after every date, including 9999-12-31, which is common in manually maintained files.
WINDOW_END = f"coalesce(valid_to, date_from_unix_date({2**31 - 1}))"


def flag_overlaps(windows: DataFrame, key: str, is_comparable: Column) -> DataFrame:
    """Add `repeats_start`, `overlaps_earlier` and `overlaps_later`, checking only rows that match `is_comparable`.

    Each flag is true when it applies, otherwise false or null. Adjacent windows do not overlap. Only conflicting
    start dates are joined back, and there are usually few enough for Spark to broadcast.
    """
    conflicts = _sweep_window_starts(windows.filter(is_comparable), key).filter(
        "_copies > 1 OR _earlier_end > _start OR _next_start < _end"
    )
    join_condition = is_comparable & F.expr(f"{key} = _key AND valid_from = _start")
    return windows.join(conflicts, join_condition, "left").selectExpr(
        *windows.columns,
        "_copies > 1 AS repeats_start",
        "_earlier_end > valid_from AS overlaps_earlier",
        f"_next_start < {WINDOW_END} AS overlaps_later",
    )


def filter_inside_windows(
    df: DataFrame, windows: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Keep rows whose date falls in a window for their key. Overlapping windows do not duplicate rows."""
    return df.join(
        _merge_windows(windows, key), _is_in_span(key, date_col), "left_semi"
    )


def filter_outside_windows(
    df: DataFrame, windows: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Keep rows whose date falls outside every window for their key."""
    return df.join(
        _merge_windows(windows, key), _is_in_span(key, date_col), "left_anti"
    )


def _in_order() -> WindowSpec:
    return Window.partitionBy("_key").orderBy("_start")


def _sweep_window_starts(windows: DataFrame, key: str) -> DataFrame:
    """Compute the window count, maximum end, maximum end of earlier windows and next start per key and start date."""
    preceding_rows = _in_order().rowsBetween(Window.unboundedPreceding, -1)
    return (
        windows.groupBy(F.col(key).alias("_key"), F.col("valid_from").alias("_start"))
        .agg(F.count("*").alias("_copies"), F.max(F.expr(WINDOW_END)).alias("_end"))
        .withColumns(
            {
                "_earlier_end": F.max("_end").over(preceding_rows),
                "_next_start": F.lead("_start").over(_in_order()),
            }
        )
    )


def _merge_windows(windows: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent windows for each key."""
    start_after_gap = F.expr("if(_start <= _earlier_end, NULL, _start)")
    return (
        _sweep_window_starts(windows.filter(f"valid_from < {WINDOW_END}"), key)
        .withColumn("_span_start", F.max(start_after_gap).over(_in_order()))
        .groupBy("_key", "_span_start")
        .agg(F.max("_end").alias("_span_end"))
    )


def _is_in_span(key: str, date_col: str) -> Column:
    return F.expr(
        f"{key} = _key AND {date_col} >= _span_start AND {date_col} < _span_end"
    )
