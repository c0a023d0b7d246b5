"""Exact Spearman rank correlation per group.

Each column is sorted once, regardless of how many pairs include it. Its paired columns are indexed, and a separate
running count for each gives the rank within that pair's pairwise-complete sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions import alias_columns
from factorloom.functions.numbers import finite_or_null
from factorloom.operators.ranking import compute_value_positions
from factorloom.operators.salting import join_by_salt, with_salt, salt_bitmask
from factorloom.sources.scratch import checkpoint

MIN_OBSERVATIONS = 3

Pair = tuple[str, str]
PairedColumns = dict[str, list[str]]


def spearman_correlation(
    df: DataFrame, group_cols: Sequence[str], id_col: str, pairs: Sequence[Pair]
) -> DataFrame:
    """Compute `row_count`, `sample_count` and `correlation` per group and column pair (`left`, `right`).

    A pair's sample is the rows where both values are finite. Each column is ranked within that sample, using the
    average rank for ties. The correlation is null if the sample has fewer than MIN_OBSERVATIONS rows or either
    column is constant. `id_col` must be unique within each group.
    """
    paired_cols = _get_paired_columns(pairs)
    values = checkpoint(
        df.select(
            *group_cols,
            id_col,
            *(finite_or_null(name).alias(name) for name in paired_cols),
        )
    )
    ranked = _with_centred_ranks(
        with_salt(
            _unpivot_values(values, [*group_cols, id_col], paired_cols), [id_col]
        ),
        group_cols,
    )
    pearson = "try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))"
    metrics = {
        "row_count": "max(count)",
        "sample_count": "count(x)",
        "correlation": f"if(count(x) >= {MIN_OBSERVATIONS}, {pearson}, NULL)",
    }
    left, right = (
        F.lit(list(names))[F.col("pair_no")] for names in zip(*pairs, strict=True)
    )
    row_counts = (
        values.groupBy(*group_cols)
        .count()
        .withColumn("pair_no", F.explode(F.lit(list(range(len(pairs))))))
    )
    return (
        _pair_ranks(ranked, [*group_cols, id_col], pairs, paired_cols)
        .unionByName(row_counts, allowMissingColumns=True)
        .groupBy(*group_cols, "pair_no")
        .agg(*alias_columns(metrics))
        .select(*group_cols, left.alias("left"), right.alias("right"), *metrics)
    )


def _get_paired_columns(pairs: Sequence[Pair]) -> PairedColumns:
    """Map each column to the columns it is paired with."""
    paired_cols: PairedColumns = {}
    for name, other in dict.fromkeys(
        [*pairs, *((right, left) for left, right in pairs)]
    ):
        paired_cols.setdefault(name, []).append(other)
    return paired_cols


def _unpivot_values(
    values: DataFrame, row_key: Sequence[str], paired_cols: PairedColumns
) -> DataFrame:
    """Unpivot to (`column_no`, `value`) rows, dropping nulls. `sample_<n>` is true if paired column n is non-null too."""
    max_pairs = max(map(len, paired_cols.values()))

    def build_struct(column_no: int, name: str) -> str:
        flags = [
            f"{name} IS NOT NULL AND {other} IS NOT NULL" for other in paired_cols[name]
        ]
        flags += ["false"] * (max_pairs - len(flags))
        sample_fields = ", ".join(
            f"{flag} AS sample_{i}" for i, flag in enumerate(flags)
        )
        return f"struct({column_no} AS column_no, {name} AS value, {sample_fields})"

    structs = ", ".join(
        build_struct(column_no, name) for column_no, name in enumerate(paired_cols)
    )
    return values.selectExpr(*row_key, f"inline(array({structs}))").filter(
        "value IS NOT NULL"
    )


def _with_centred_ranks(unpivoted: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `sample_<n>_rank`: the value's rank in sample n minus the mean rank, or null if it is not in the sample."""
    rank_key = [*group_cols, "column_no"]
    flag_cols = [name for name in unpivoted.columns if name.startswith("sample_")]
    positions = compute_value_positions(
        unpivoted,
        rank_key,
        F.col("value"),
        {name: name for name in flag_cols},
        salt_bitmask(),
    )
    ranks = positions.selectExpr(
        *rank_key,
        "value",
        "_salts",
        *(
            f"{name}_before + ({name} - {name}_total) / 2 AS {name}_rank"
            for name in flag_cols
        ),
    )
    # Force a sort-merge join: Spark's size estimate ignores the unpivot's extra rows, so it would broadcast the ranks.
    joined = join_by_salt(unpivoted, ranks.hint("merge"), [*rank_key, "value"])
    return joined.withColumns(
        {f"{name}_rank": F.expr(f"if({name}, {name}_rank, NULL)") for name in flag_cols}
    )


def _pair_ranks(
    ranked: DataFrame,
    row_key: Sequence[str],
    pairs: Sequence[Pair],
    paired_cols: PairedColumns,
) -> DataFrame:
    """Return one row per row key and `pair_no`, with the ranks of the pair's columns as `x` and `y`."""

    def rank_sql(name: str, other: str) -> str:
        column_no = list(paired_cols).index(name)
        sample_no = paired_cols[name].index(other)
        return f"max(if(column_no = {column_no}, sample_{sample_no}_rank, NULL))"

    structs = ", ".join(
        f"struct({rank_sql(left, right)} AS x, {rank_sql(right, left)} AS y)"
        for left, right in pairs
    )
    return (
        ranked.repartition(*row_key)
        .groupBy(*row_key)
        .agg(F.expr(f"array({structs})").alias("pairs"))
        .selectExpr(*row_key, "posexplode_outer(pairs) AS (pair_no, pair)")
        .selectExpr(*row_key, "pair_no", "pair.*")
    )
