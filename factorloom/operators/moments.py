"""Least squares and principal components from moments that Spark aggregates per date.

A single pass reduces the input to a few summary statistics per date. Only these are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.calendar import collect_by_date

MIN_DETERMINANT = 1e-9


@dataclass(frozen=True)
class Moments:
    """The size, means, ranges and centred cross-products (`scatter`) of a sample."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Moments:
        return cls(
            0,
            np.zeros(dim),
            np.full(dim, np.inf),
            np.full(dim, -np.inf),
            np.zeros((dim, dim)),
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two samples (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        return Moments(
            count=count,
            mean=self.mean + delta * weight,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            scatter=self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.count * weight,
        )

    def correlation(self, columns: Sequence[int]) -> np.ndarray | None:
        """Return the correlation matrix of `columns`, or None if any of them is constant."""
        columns = list(columns)
        scatter = self.scatter[np.ix_(columns, columns)]
        norms = np.sqrt(np.diag(scatter))
        varies = (
            (self.low[columns] < self.high[columns]) & (norms > 0) & np.isfinite(norms)
        )
        return scatter / np.outer(norms, norms) if varies.all() else None

    def are_independent(self, columns: Sequence[int]) -> bool:
        """Return whether the columns are non-constant and linearly independent within numerical tolerance."""
        correlation = self.correlation(columns)
        return correlation is not None and np.linalg.det(correlation) >= MIN_DETERMINANT

    def regress(self, target: int, features: Sequence[int]) -> LinearFit:
        """Fit ordinary least squares with an intercept. Columns not in `features` get a slope of 0."""
        features = list(features)
        slopes = np.zeros(len(self.mean))
        slopes[features] = np.linalg.solve(
            self.scatter[np.ix_(features, features)], self.scatter[features, target]
        )
        total_sum_squares = self.scatter[target, target]
        return LinearFit(
            intercept=float(self.mean[target] - slopes @ self.mean),
            slopes=slopes.tolist(),
            r_squared=(
                float(slopes @ self.scatter[target] / total_sum_squares)
                if total_sum_squares > 0
                else 1.0
            ),
        )


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    slopes: list[float]
    r_squared: float


def compute_moments_by_date(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> dict[date, Moments]:
    """Compute the moments of `columns` for each date. All values must be finite."""

    def agg_sql(function: str) -> str:
        return f"array({', '.join(f'{function}({name})' for name in columns)})"

    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    )
    statistics = [
        "count(*)",
        agg_sql("avg"),
        agg_sql("min"),
        agg_sql("max"),
        f"array({covariances})",
    ]
    stats_by_date = collect_by_date(
        df.groupBy(date_col).agg(*map(F.expr, statistics)), date_col
    )
    shape = (len(columns), len(columns))
    return {
        day: Moments(
            count,
            np.array(mean),
            np.array(low),
            np.array(high),
            np.reshape(covariance, shape) * count,
        )
        for day, count, mean, low, high, covariance in stats_by_date
    }


def accumulate_moments(
    moments_by_date: dict[date, Moments], as_of_dates: Iterable[date], dim: int
) -> dict[date, Moments]:
    """Return the cumulative moments of all samples dated on or before each as-of date."""
    as_of_dates = set(as_of_dates)
    cumulative, result = Moments.empty(dim), {}
    for day in sorted(as_of_dates | set(moments_by_date)):
        if day in moments_by_date:
            cumulative += moments_by_date[day]
        if day in as_of_dates:
            result[day] = cumulative
    return result
