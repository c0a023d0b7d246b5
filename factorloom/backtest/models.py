"""Linear models of the four pillars, one per date.

Spark aggregates the records into moments per date, the 4-by-4 systems are solved from those on the driver,
and the small table of coefficients is broadcast-joined back to the records.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.functions.numbers import all_finite
from factorloom.operators.calendar import Calendar, broadcast_by_date
from factorloom.operators.moments import (
    Moments,
    accumulate_moments,
    compute_moments_by_date,
)
from factorloom.sources.scratch import create_small_dataframe
from factorloom.vocabulary import PANEL_KEY, PILLARS

PILLAR_INDICES = range(len(PILLARS))
MIN_RECORDS = 6
MIN_TRAINING_EXAMPLES = 30
EIGEN_TOLERANCE = 1e-6
FIT_SCHEMA = "intercept double, slopes array<double>"
PREDICTION_SQL = " + ".join(
    [
        "intercept",
        *(f"slopes[{index}] * {pillar}" for index, pillar in enumerate(PILLARS)),
    ]
)


def orthogonalise(records: DataFrame) -> DataFrame:
    """Regress each pillar on the other three, returning residual and variance inflation factor per complete record."""
    complete = records.filter(all_finite(PILLARS)).select(*PANEL_KEY, *PILLARS)
    fits = create_small_dataframe(
        records.sparkSession,
        (
            (day, pillar, index, *_fit_on_other_pillars(moments, index))
            for day, moments in compute_moments_by_date(
                complete, "rebalance_date", PILLARS
            ).items()
            for index, pillar in enumerate(PILLARS)
        ),
        f"rebalance_date date, score_name string, position int, {FIT_SCHEMA}, vif double",
    )
    return complete.join(broadcast_by_date(fits), "rebalance_date").selectExpr(
        *PANEL_KEY,
        "score_name",
        f"array({', '.join(PILLARS)})[position] - ({PREDICTION_SQL}) AS residual",
        "vif",
    )


def _fit_on_other_pillars(
    moments: Moments, target_index: int
) -> tuple[float | None, list[float] | None, float | None]:
    if moments.count < MIN_RECORDS or not moments.are_independent(PILLAR_INDICES):
        return None, None, None
    fit = moments.regress(
        target_index, [index for index in PILLAR_INDICES if index != target_index]
    )
    return fit.intercept, fit.slopes, 1 / (1 - fit.r_squared)


def predict_returns(returns: DataFrame, signal_dates: Calendar) -> DataFrame:
    """Predict one-month returns from the pillars, fitting each model on returns realised by its signal date."""
    examples = returns.filter(all_finite(PILLARS))
    columns = [*PILLARS, "forward_return"]
    moments_by_exit = compute_moments_by_date(
        examples.filter("forward_return IS NOT NULL"), "exit_date", columns
    )
    training_moments = accumulate_moments(moments_by_exit, signal_dates, len(columns))
    models = create_small_dataframe(
        returns.sparkSession,
        (
            (day, moments.count, *_fit_return_model(moments))
            for day, moments in training_moments.items()
        ),
        f"rebalance_date date, train_count bigint, {FIT_SCHEMA}",
    )
    return examples.join(broadcast_by_date(models), "rebalance_date").selectExpr(
        *PANEL_KEY, "train_count", f"{PREDICTION_SQL} AS predicted_return"
    )


def _fit_return_model(moments: Moments) -> tuple[float | None, list[float] | None]:
    if moments.count < MIN_TRAINING_EXAMPLES or not moments.are_independent(
        PILLAR_INDICES
    ):
        return None, None
    fit = moments.regress(len(PILLARS), PILLAR_INDICES)
    return fit.intercept, fit.slopes


def compute_first_principal_components(records: DataFrame) -> DataFrame:
    """Compute the first principal component of the pillar correlations over all complete records up to each date."""
    moments_by_date, dates = run_concurrently(
        records.sparkSession,
        lambda: compute_moments_by_date(
            records.filter(all_finite(PILLARS)), "rebalance_date", PILLARS
        ),
        lambda: Calendar.of(records, "rebalance_date"),
    )
    cumulative_moments = accumulate_moments(moments_by_date, dates, len(PILLARS))
    loadings_schema = ", ".join(
        f"{pillar.replace('_score', '_loading')} double" for pillar in PILLARS
    )
    return create_small_dataframe(
        records.sparkSession,
        (
            (day, moments.count, *_fit_first_component(moments))
            for day, moments in cumulative_moments.items()
        ),
        f"rebalance_date date, sample_count bigint, {loadings_schema}, explained_share double",
    )


def _fit_first_component(moments: Moments) -> list[float | None]:
    """Return unit-norm loadings and the explained variance ratio, or nulls if there is no unique first component.

    The sign is chosen so that the first non-negligible loading is positive.
    """
    undefined = [None] * (len(PILLARS) + 1)
    correlation = (
        moments.correlation(PILLAR_INDICES) if moments.count >= MIN_RECORDS else None
    )
    if correlation is None:
        return undefined
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    if eigenvalues[-1] - eigenvalues[-2] <= EIGEN_TOLERANCE:
        return undefined
    loadings = eigenvectors[:, -1]
    sign = np.sign(loadings[np.abs(loadings) > EIGEN_TOLERANCE][0])
    return [*(sign * loadings).tolist(), float(eigenvalues[-1]) / len(PILLARS)]
