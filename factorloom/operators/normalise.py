"""Sector-neutral z-scores."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import finite_or_null, is_finite
from factorloom.operators.joins import broadcast_if_small
from factorloom.vocabulary import SCORE_BOUND

MIN_SECTOR_SIZE = 5


def with_sector_zscores(
    panel: DataFrame,
    columns: Mapping[str, str],
    period_col: str = "rebalance_date",
    sector_col: str = "sector",
) -> DataFrame:
    """For each `value_col: score_col` in `columns`, add the z-score `<score_col>` and its `<score_col>_basis`.

    A row's peer group is its period and sector (basis 'sector') if that group has at least MIN_SECTOR_SIZE values
    and is not constant. Otherwise it falls back to the whole period (basis 'period'), including rows without a
    sector. The score uses the sample standard deviation and is then clipped to +/-SCORE_BOUND. It is null if the
    value is null or non-finite, the sector is null, or the whole period is constant.

    Peer statistics are aggregated and joined back, so no task holds an entire sector. The panel is read twice.
    """
    values = panel.select(
        period_col,
        sector_col,
        *(finite_or_null(value_col).alias(value_col) for value_col in columns),
    )
    peer_stats = broadcast_if_small(
        _compute_peer_statistics(values, columns, period_col, sector_col)
    )
    scores = {}
    for value_col, score_col in columns.items():
        zscore = F.expr(
            f"try_divide({value_col} - {value_col}_peers.mean, {value_col}_peers.deviation)"
        )
        is_scored = is_finite(zscore)
        scores[score_col] = F.when(
            is_scored,
            F.greatest(F.least(zscore, F.lit(SCORE_BOUND)), F.lit(-SCORE_BOUND)),
        )
        scores[f"{score_col}_basis"] = F.when(
            is_scored, F.col(f"{value_col}_peers.basis")
        )
    return (
        panel.join(peer_stats, [period_col, sector_col], "left")
        .withColumns(scores)
        .selectExpr(*panel.columns, *scores)
    )


def _compute_peer_statistics(
    values: DataFrame, value_cols: Collection[str], period_col: str, sector_col: str
) -> DataFrame:
    """Return one row per period and sector, with a `<name>_peers` struct of mean, standard deviation and basis."""
    is_period = f"grouping({sector_col}) = 1"

    def build_stats(name: str) -> Column:
        return F.expr(f"""
            CASE WHEN min({name}) < max({name}) AND ({is_period} OR count({name}) >= {MIN_SECTOR_SIZE})
            THEN struct(
                avg({name}) AS mean, stddev_samp({name}) AS deviation, if({is_period}, 'period', 'sector') AS basis
            )
            END AS {name}
            """)

    def with_period_fallback(name: str) -> str:
        return f"coalesce({name}, max(if(is_period, {name}, NULL)) OVER (PARTITION BY {period_col})) AS {name}_peers"

    return (
        values.groupingSets(
            [[period_col, sector_col], [period_col]], period_col, sector_col
        )
        .agg(F.expr(is_period).alias("is_period"), *map(build_stats, value_cols))
        .selectExpr(period_col, sector_col, *map(with_period_fallback, value_cols))
        .filter(f"{sector_col} IS NOT NULL")
    )
