"""Exact ranks, row numbers and quantiles within groups that are too large for one task.

A window partitioned by period would sort the entire market in a single task. Instead, each group is split into
range partitions of roughly equal size, however tightly its values cluster. The partitions are ranked in parallel,
then offset by the row count of the preceding partitions. Equal values are aggregated before sorting, so any number
of ties sorts as a single row. Grouping columns must not be null.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions import alias_columns
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.rules import Rules, count_matches
from factorloom.operators.joins import broadcast_if_small
from factorloom.operators.salting import join_by_salt, with_salt, salt_bitmask
from factorloom.sources.scratch import checkpoint

# Log-scale buckets: values in a bucket are within about 3% of each other, regardless of magnitude. No bucket
# holds over 1% of a bell-shaped distribution, and the full range of doubles needs fewer than 100,000 buckets.
BUCKETS_PER_LOG_UNIT = 32
LOG_OF_SMALLEST_DOUBLE = -746
NULL_BUCKET = 1 << 30
VALUE_BUCKET_EXPR = f"""
    CASE WHEN value IS NULL THEN {NULL_BUCKET} WHEN value = 0 THEN 0
    ELSE bigint(signum(value)) * ceil((ln(abs(value)) - {LOG_OF_SMALLEST_DOUBLE}) * {BUCKETS_PER_LOG_UNIT})
    END AS _band
"""


def compute_value_positions(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    count_rules: Rules,
    *extra_aggs: Column,
) -> DataFrame:
    """Return cumulative counts per group and distinct `value`. Non-finite values count as null, which sorts last.

    For each condition in `count_rules`, `<name>` counts the matching rows with that value, `<name>_before` those
    with a smaller value, and `<name>_total` those in the whole group. Any `extra_aggs` are included in the output.
    """
    value_counts = rows.groupBy(*group_cols, finite_or_null(value).alias("value")).agg(
        *count_matches(count_rules), *extra_aggs
    )
    return _with_running_totals(
        value_counts, group_cols, [F.asc_nulls_last("value")], list(count_rules)
    )


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the ascending rank of `value` within each group. Ties share the lowest rank (1, 1, 3).

    Null and non-finite values bypass the join and get a null rank. The join is salted to avoid skew from ties.
    """
    values_df = rows.withColumn("_value", finite_or_null(value))
    salted_df = with_salt(values_df.filter("_value IS NOT NULL"), rows.columns)
    positions = compute_value_positions(
        salted_df, group_cols, F.col("_value"), {"rows": "true"}, salt_bitmask()
    )
    ranks = positions.selectExpr(
        *group_cols, "value AS _value", "_salts", f"rows_before + 1 AS {name}"
    )
    ranked_df = join_by_salt(salted_df, ranks, [*group_cols, "_value"])
    return ranked_df.unionByName(
        values_df.filter("_value IS NULL"), allowMissingColumns=True
    ).select(*rows.columns, name)


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number and `group_size`. `order_by` must be unique; empty `group_cols` means one global group."""
    numbered_df = _with_running_totals(
        rows.withColumn("rows", F.lit(1)), group_cols, order_by, ["rows"]
    )
    return numbered_df.selectExpr(
        *rows.columns, f"rows_before + 1 AS {name}", "rows_total AS group_size"
    )


def assign_ntile(row_number: str, group_size: str, num_tiles: int) -> Column:
    """Return a row's NTILE, with extra rows going to the lower tiles; null if there are fewer rows than tiles."""
    base_size = f"({group_size} div {num_tiles})"
    remainder = f"({group_size} % {num_tiles})"
    return F.expr(f"""
        CASE WHEN {group_size} < {num_tiles} THEN NULL
        WHEN {row_number} <= {remainder} * ({base_size} + 1) THEN ({row_number} - 1) div ({base_size} + 1) + 1
        ELSE ({row_number} - 1 - {remainder}) div {base_size} + 1 END
        """).cast("int")


def describe(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `row_count`, and the `value_count`, `mean`, `min`, `max` and quantiles of its finite values.

    Quantile p of n sorted values is linearly interpolated at the 0-based position p * (n - 1).
    The first pass counts the values per bucket. The second ranks only the buckets that contain a quantile position.
    """
    bucketed_df = rows.select(
        *group_cols, finite_or_null(value_col).alias("value")
    ).selectExpr("*", VALUE_BUCKET_EXPR)
    positions = {
        name: (F.col("value_count") - 1) * probability
        for name, probability in quantiles.items()
    }

    def is_in_bucket(position: Column) -> Column:
        return (F.col("_offset") <= F.ceil(position)) & (
            F.floor(position) < F.expr("_offset + _size")
        )

    def interpolate_quantile(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(F.expr("_offset + rows_before") <= index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (position - F.floor(position)) * (upper - lower)

    bucket_key = [*group_cols, "_band"]
    is_required = reduce(
        operator.or_, map(is_in_bucket, positions.values()), F.col("value_count") == 0
    )
    required_buckets = broadcast_if_small(
        _compute_bucket_statistics(bucketed_df, group_cols).filter(is_required)
    )
    return (
        compute_value_positions(
            bucketed_df.join(required_buckets, bucket_key, "left_semi"),
            bucket_key,
            F.col("value"),
            {"rows": "true"},
        )
        .join(required_buckets, bucket_key)
        .groupBy(*group_cols, "row_count", "value_count", "mean", "min", "max")
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _cumulative_window(
    group_cols: Sequence[str], order_col: str, through: int
) -> WindowSpec:
    """Return a window from a group's first row to `through`, for tables with one row per partition or bucket."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, through)
    )


def _compute_bucket_statistics(
    bucketed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per bucket with its value count, the count in preceding buckets, and group-level statistics."""
    running_window, group_window = (
        _cumulative_window(group_cols, "_band", end)
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    bucket_aggs = {
        "rows": F.count("*"),
        "_size": F.count("value"),
        "sum": F.sum("value"),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    group_stats = {
        "_offset": F.sum("_size").over(running_window) - F.col("_size"),
        "row_count": F.sum("rows").over(group_window),
        "value_count": F.sum("_size").over(group_window),
        "mean": F.try_divide(
            F.sum("sum").over(group_window), F.sum("_size").over(group_window)
        ),
        "min": F.min("min").over(group_window),
        "max": F.max("max").over(group_window),
    }
    return (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(*alias_columns(bucket_aggs))
        .select(*group_cols, "_band", "_size", *alias_columns(group_stats))
    )


def _with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Collection[str],
) -> DataFrame:
    """For each weight column, add `<name>_before` (its sum over the group's preceding rows) and `<name>_total`.

    Range boundaries come from random sampling, so the partitioned data is checkpointed before it is read twice.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    def sum_weights_over(window: WindowSpec, suffix: str) -> list[Column]:
        return [
            F.sum(name).over(window).alias(f"{name}_{suffix}") for name in weight_cols
        ]

    offsets = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .select(
            *group_cols,
            "_slice",
            *sum_weights_over(
                _cumulative_window(group_cols, "_slice", through=-1), "offset"
            ),
            *sum_weights_over(
                _cumulative_window(group_cols, "_slice", Window.unboundedFollowing),
                "total",
            ),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    return (
        partitioned_df.select(
            "*",
            *sum_weights_over(
                partition_window.rowsBetween(Window.unboundedPreceding, -1), "in_slice"
            ),
        )
        .join(offsets, [*group_cols, "_slice"], "left")
        .selectExpr(
            *rows.columns,
            *(
                f"coalesce({name}_offset, 0) + coalesce({name}_in_slice, 0) AS {name}_before"
                for name in weight_cols
            ),
            *(f"{name}_total" for name in weight_cols),
        )
    )
