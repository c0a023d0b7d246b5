"""Tests for fitted models and approximations that have no reference SQL, checked against NumPy on the full dataset."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pytest

from factorloom import catalog
from factorloom.backtest import models, queries
from factorloom.market import queries as market
from factorloom.market.daily import TAIL_QUANTILES
from factorloom.operators.calendar import Calendar
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from factorloom.vocabulary import PILLARS
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.landing import create_dataframe
from tests.snapshots import record

PILLAR_LIST_SQL = f"[{', '.join(PILLARS)}]"
IS_COMPLETE_SQL = " AND ".join(f"isfinite({pillar})" for pillar in PILLARS)
COMPLETE_RECORDS_SQL = f"""
    SELECT DISTINCT rebalance_date, ticker, {PILLAR_LIST_SQL} AS x FROM signal_snapshot WHERE {IS_COMPLETE_SQL}
"""


@pytest.fixture(params=["sample", "messy"])
def landing(request, data_root, messy_landing):
    return str(data_root / "sf0.01") if request.param == "sample" else messy_landing


def fetch_rows(landing, sql):
    with connect_duckdb(Path(landing)) as connection:
        return connection.sql(sql).fetchall()


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def has_variance(x, min_rows):
    return len(x) >= min_rows and np.ptp(x, axis=0).all()


def can_be_fitted(x, min_rows):
    return has_variance(x, min_rows) and np.linalg.det(np.corrcoef(x.T)) >= 1e-9


def test_orthogonalisation_matches_numpy(spark, landing):
    records = fetch_rows(landing, COMPLETE_RECORDS_SQL)
    expected = []
    for as_of in {row_date for row_date, _, _ in records}:
        tickers, x = zip(
            *((ticker, x) for row_date, ticker, x in records if row_date == as_of)
        )
        x = np.array(x)
        for pillar_index, pillar in enumerate(PILLARS):
            residuals, vif = [None] * len(x), None
            if can_be_fitted(x, 6):
                y = x[:, pillar_index]
                design_matrix = with_intercept(np.delete(x, pillar_index, axis=1))
                residuals = y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
                vif = y.var() / residuals.var()
            expected += [
                (as_of, ticker, pillar, residual, vif)
                for ticker, residual in zip(tickers, residuals)
            ]
    assert_rows_equal(queries.pillar_orthogonalisation(spark, landing), expected)


def test_principal_component_matches_numpy(spark, landing):
    records = fetch_rows(landing, COMPLETE_RECORDS_SQL)
    expected = []
    for (as_of,) in fetch_rows(
        landing, "SELECT DISTINCT rebalance_date FROM signal_snapshot"
    ):
        x, component = (
            np.array([x for row_date, _, x in records if row_date <= as_of]),
            [None] * 5,
        )
        if has_variance(x, 6):
            _, singular_values, vt = np.linalg.svd(
                (x - x.mean(axis=0)) / x.std(axis=0), full_matrices=False
            )
            component = [
                *(vt[0] * np.sign(vt[0, 0])),
                singular_values[0] ** 2 / np.sum(singular_values**2),
            ]
        expected.append((as_of, len(x), *component))
    assert_rows_equal(queries.pillar_principal_component(spark, landing), expected)


def test_return_model_matches_numpy(spark, landing):
    samples = fetch_rows(
        landing,
        f"""
        SELECT rebalance_date, ticker, x, exit_date, forward_return
        FROM ({catalog.build_reference_sql("forward_returns")}) NATURAL JOIN ({COMPLETE_RECORDS_SQL}) WHERE horizon_months = 1
        """,
    )
    expected = []
    for as_of in {sample[0] for sample in samples}:
        training_data = np.array(
            [[*x, y] for _, _, x, end, y in samples if y is not None and end <= as_of]
        ).reshape(-1, 5)
        x, y = training_data[:, :4], training_data[:, 4]
        coefficients = (
            np.linalg.lstsq(with_intercept(x), y)[0] if can_be_fitted(x, 30) else None
        )
        expected += [
            (
                as_of,
                ticker,
                len(training_data),
                None if coefficients is None else coefficients @ [1, *pillars],
            )
            for row_date, ticker, pillars, _, _ in samples
            if row_date == as_of
        ]
    assert any(row[-1] is not None for row in expected)
    assert_rows_equal(queries.walk_forward_return_model(spark, landing), expected)


def test_return_model_recovers_linear_relationship_and_ignores_incomplete_periods(
    spark,
):
    pillars = np.random.default_rng(0).normal(size=(30, 4))
    true_returns = 0.01 + pillars @ [0.02, -0.01, 0.0, 0.03]
    periods = [
        ("2024-01-31", "2024-03-01", 1),
        ("2024-02-29", "2024-04-01", -50),
        ("2024-03-01", "2024-05-01", 7),
    ]
    rows = [
        (start, str(n), end, scale * true_returns[n], *pillars[n])
        for start, end, scale in periods
        for n in range(30)
    ]
    columns = [
        "rebalance_date date",
        "ticker string",
        "exit_date date",
        "forward_return double",
    ]
    returns = create_dataframe(
        spark, ", ".join([*columns, *(f"{pillar} double" for pillar in PILLARS)]), rows
    )
    predictions = models.predict_returns(
        returns, Calendar.of(returns, "rebalance_date")
    ).dropna()
    assert_rows_equal(
        predictions, [("2024-03-01", str(n), 30, true_returns[n]) for n in range(30)]
    )


def test_collinear_or_constant_pillars_produce_null_results(spark):
    constant_rows = [
        record("2024-01-31", str(n), float(n), value_score=0.1) for n in range(8)
    ]
    collinear_rows = [record("2024-02-29", str(n), float(n)) for n in range(8)]
    snapshot_df = create_dataframe(
        spark, SIGNAL_SNAPSHOT_SCHEMA, constant_rows + collinear_rows
    )
    assert_rows_equal(
        models.orthogonalise(snapshot_df).select("residual", "vif"), [(None, None)] * 64
    )
    assert models.compute_first_principal_components(snapshot_df).orderBy(
        "rebalance_date"
    ).first()[1:] == (8, *[None] * 5)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, landing):
    returns_by_month = fetch_rows(
        landing,
        f"""
        SELECT date_trunc('month', trade_date)::DATE, list_sort(list(close_price / earlier - 1))
        FROM (
            SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier
            FROM ({catalog.build_reference_sql("staged_prices")})
        )
        WHERE close_price > 0 AND earlier > 0 GROUP BY 1
        """,
    )
    estimates = {
        row.price_month: row
        for row in market.approx_return_quantiles(spark, landing).collect()
    }
    assert len(estimates) == len(returns_by_month)
    for month, returns in returns_by_month:
        assert estimates[month].return_count == len(returns)
        for name, quantile in TAIL_QUANTILES.items():
            value = estimates[month][name]
            ranks = range(
                bisect_left(returns, value) + 1, bisect_right(returns, value) + 1
            )
            assert any(
                abs(rank - quantile * len(returns)) <= 0.001 * len(returns) + 1
                for rank in ranks
            )


def test_approx_tag_counts_are_within_tolerance(spark, landing):
    exact_counts = fetch_rows(
        landing,
        """
        SELECT trim(metric_tag), year(filing_date), count(*),
            count(DISTINCT trim(cik)), count(DISTINCT (trim(cik), period_start, period_end))
        FROM company_facts GROUP BY 1, 2
        """,
    )
    estimates = market.approx_tag_coverage(spark, landing).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
