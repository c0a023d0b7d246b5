"""Information coefficients (ICs): rank correlations between scores and forward returns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.backtest.returns import EPSILON, ONE_MONTH
from factorloom.functions import alias_columns
from factorloom.functions.numbers import all_finite
from factorloom.operators.calendar import Calendar, broadcast_by_date
from factorloom.operators.correlation import spearman_correlation
from factorloom.vocabulary import PANEL_KEY, PILLARS

TRAINING_PERIODS = 12


def compute_rank_ics(
    returns: DataFrame,
    scores: Sequence[str],
    horizons: Sequence[int],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each score's rank correlation with forward returns per date, horizon and any `within` columns."""
    group_cols = ["rebalance_date", *within]
    return_cols = {
        f"return_{months}": f"max(if(horizon_months = {months}, forward_return, NULL))"
        for months in horizons
    }
    signals = returns.groupBy(*group_cols, "ticker", *scores).agg(
        *alias_columns(return_cols)
    )
    return spearman_correlation(
        signals, group_cols, "ticker", list(product(scores, return_cols))
    ).selectExpr(
        *group_cols,
        "int(replace(right, 'return_')) AS horizon_months",
        "left AS score_name",
        "sample_count AS observation_count",
        "row_count - sample_count AS excluded_count",
        "correlation AS ic",
    )


def compute_ic_decay(ics: DataFrame) -> DataFrame:
    """Compute IC mean, standard deviation and their ratio per score and horizon, with no overlap correction."""
    return (
        ics.groupBy("score_name", "horizon_months")
        .agg(
            F.count("ic").alias("period_count"),
            F.avg("ic").alias("mean_ic"),
            F.stddev_samp("ic").alias("std_ic"),
        )
        .withColumn(
            "ic_ratio",
            F.when(F.col("std_ic") >= EPSILON, F.try_divide("mean_ic", "std_ic")),
        )
    )


def compute_ic_significance(ics: DataFrame, max_horizon: int) -> DataFrame:
    """Compute the mean IC, its standard error and its t-statistic per score and horizon.

    Returns over h months overlap those of the previous h - 1 periods, so the standard error includes h - 1
    autocovariances with linearly decaying weights (Newey and West, 1987). It requires more than h periods.
    """
    series_window = Window.partitionBy("score_name", "horizon_months")
    deviation = F.col("deviation")
    horizon = F.col("horizon_months")
    weighted_lags = sum(
        F.zeroifnull(
            F.lag(deviation, lag).over(series_window.orderBy("rebalance_date"))
        )
        * F.greatest(1 - lag / horizon, F.lit(0.0))
        for lag in range(1, max_horizon)
    )
    is_estimable = (F.count("ic") > horizon) & (F.sum("square") >= EPSILON)
    return (
        ics.withColumn("deviation", F.col("ic") - F.avg("ic").over(series_window))
        .withColumn("square", deviation * (deviation + 2 * weighted_lags))
        .groupBy("score_name", "horizon_months")
        .agg(
            F.count("ic").alias("period_count"),
            F.avg("ic").alias("mean_ic"),
            F.when(
                is_estimable, F.try_divide(F.sqrt(F.sum("square")), F.count("ic"))
            ).alias("standard_error"),
        )
        .withColumn("t_statistic", F.try_divide("mean_ic", "standard_error"))
    )


def compute_ic_weighted_scores(returns: DataFrame, signal_dates: Calendar) -> DataFrame:
    """Rescore one-month signals, weighting each pillar in proportion to its trailing mean IC.

    Weights are trained only on periods that exit on or before the signal date. Equal weights are used if there
    are fewer than TRAINING_PERIODS such periods or no pillar has a positive mean IC.
    """
    mean_ics = [F.col("strength")[pillar] for pillar in PILLARS]
    total = sum(mean_ics)
    equal_weight = F.lit(1 / len(PILLARS))
    weights = {
        pillar.replace("_score", "_weight"): F.coalesce(
            F.try_divide(mean_ic, total), equal_weight
        )
        for pillar, mean_ic in zip(PILLARS, mean_ics, strict=True)
    }
    score = sum(
        F.col(weight) * F.col(pillar)
        for weight, pillar in zip(weights, PILLARS, strict=True)
    )
    return (
        returns.join(
            broadcast_by_date(_compute_trailing_mean_ic(returns, signal_dates)),
            "rebalance_date",
            "left",
        )
        .withColumns(weights)
        .select(
            *PANEL_KEY,
            *weights,
            F.when(all_finite(PILLARS), score).alias("weighted_score"),
        )
    )


def _compute_trailing_mean_ic(returns: DataFrame, signal_dates: Calendar) -> DataFrame:
    """Compute each pillar's trailing mean IC, floored at 0, for the signal dates from one exit date to the next."""
    ics = compute_rank_ics(
        returns.filter("exit_date IS NOT NULL"),
        PILLARS,
        ONE_MONTH,
        within=["exit_date"],
    )
    ics_by_period = (
        ics.groupBy("rebalance_date", "exit_date")
        .pivot("score_name", PILLARS)
        .max("ic")
    )
    date_window = Window.orderBy("rebalance_date")
    training_window = date_window.rowsBetween(1 - TRAINING_PERIODS, Window.currentRow)
    means = {pillar: F.avg(pillar).over(training_window) for pillar in PILLARS}
    clipped_means = {
        pillar: F.when(mean >= EPSILON, mean).otherwise(0.0)
        for pillar, mean in means.items()
    }
    return (
        ics_by_period.select(
            "exit_date",
            F.lead("exit_date").over(date_window).alias("next_exit_date"),
            F.count("*").over(training_window).alias("periods"),
            F.struct(*alias_columns(clipped_means)).alias("strength"),
        )
        .filter(F.col("periods") == TRAINING_PERIODS)
        .select(
            F.explode(signal_dates.within("exit_date", "next_exit_date")).alias(
                "rebalance_date"
            ),
            "strength",
        )
    )
