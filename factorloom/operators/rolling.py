"""Rolling sums over the last N rows of a series, at a cost independent of N."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import Expression, column


def with_rolling_sums(
    df: DataFrame,
    key: str,
    index_col: str,
    window_size: int,
    exprs: Mapping[str, Expression],
) -> DataFrame:
    """Add the rolling sum of each expression over the last `window_size` rows per key; null until the window is full.

    `index_col` must be a 0-based row number within each key. Spark recomputes a sliding frame for every row, so the
    series is instead split into blocks of `window_size` rows, making each frame a suffix sum of one block plus a
    prefix sum of the next. Nothing is subtracted, so an outlier leaves no rounding error once it exits the frame.
    """
    blocks = df.withColumn("_block", F.expr(f"{index_col} div {window_size}"))
    block_window = Window.partitionBy(key, "_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_sums = blocks.withColumns(
        {
            f"_tail_{name}": F.sum(column(expr)).over(
                block_window.orderBy(F.desc(index_col))
            )
            for name, expr in exprs.items()
        }
    )
    partial_sums = suffix_sums.withColumns(
        {
            f"_head_{name}": F.sum(column(expr)).over(block_window.orderBy(index_col))
            for name, expr in exprs.items()
        }
    )
    window_sql = f"PARTITION BY {key} ORDER BY _block, {index_col}"
    is_block_end = f"{index_col} % {window_size} = {window_size - 1}"
    return partial_sums.selectExpr(
        *df.columns,
        *(
            f"lag(_tail_{name}, {window_size - 1}) OVER ({window_sql}) + if({is_block_end}, 0, _head_{name}) AS {name}"
            for name in exprs
        ),
    )
