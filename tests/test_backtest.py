"""Test returns, costs and equity for five tickers over two months against hand-calculated results."""

from datetime import date
from itertools import pairwise
from math import sqrt

import pytest

from factorloom import catalog
from factorloom.backtest import information, queries
from factorloom.operators.calendar import Calendar
from factorloom.vocabulary import PILLARS
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe, write_landing_tables
from tests.snapshots import record

JANUARY = "2024-01-31"
FEBRUARY = "2024-02-29"
MARCH = "2024-03-28"
SESSIONS = [JANUARY, "2024-02-01", "2024-02-15", "2024-03-01", "2024-04-01"]
# E's price halves in February, then recovers. C stops trading in mid-February.
CLOSES = {
    "A": [10, 10, 10, 9, 9],
    "B": [10, 10, 10, 10, 10],
    "C": [10, 10, 8, None, None],
    "D": [10, 10, 10, 10, 15],
    "E": [1, 10, 5, 12, 12],
}
# Tickers in ascending order of composite score.
RANKINGS_BY_DATE = {JANUARY: "ABCDE", FEBRUARY: "ABCED", MARCH: "ABFED"}


def make_price_bars(ticker, closes):
    return [
        dict(ticker=ticker, trade_date=day, close_price=close, volume=1)
        for day, close in zip(SESSIONS, closes)
    ]


def write_backtest_inputs(landing_dir):
    bars = [
        bar
        for ticker, closes in CLOSES.items()
        for bar in make_price_bars(ticker, closes)
    ]
    records = [
        record(day, ticker, rank / 10)
        for day, tickers in RANKINGS_BY_DATE.items()
        for rank, ticker in enumerate(tickers)
    ]
    end_dates = {"A": "2025-01-01", "C": "2024-03-05"}
    history = [
        {"ticker": ticker, "valid_from": "2020-01-01", "valid_to": end}
        for ticker, end in end_dates.items()
    ]
    return write_landing_tables(
        landing_dir,
        daily_prices=bars,
        signal_snapshot=records,
        membership_history=history,
    )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_backtest_inputs(tmp_path_factory.mktemp("study"))


def test_forward_returns_start_next_session_and_are_null_for_missing_prices(
    spark, landing
):
    returns_df = queries.forward_returns(spark, landing, [1]).filter(
        "ticker IN ('C', 'E')"
    )
    assert_rows_equal(
        returns_df.select("rebalance_date", "ticker", "status", "forward_return"),
        [
            (JANUARY, "E", "complete", 0.2),
            (FEBRUARY, "E", "complete", 0.0),
            (MARCH, "E", "pending", None),
            (JANUARY, "C", "missing_exit", None),
            (FEBRUARY, "C", "missing_entry", None),
        ],
    )


def test_traded_weight_is_one_on_entry_and_two_on_full_turnover(spark, landing):
    top_quintile_df = queries.quintile_turnover_costs(spark, landing).filter(
        "quintile = 5 AND cost_bps = 10"
    )
    assert_rows_equal(
        top_quintile_df.select("rebalance_date", "traded_weight", "net_return"),
        [(JANUARY, 1.0, 0.199), (FEBRUARY, 2.0, 0.498), (MARCH, 0.0, None)],
    )


def test_daily_equity_captures_intramonth_drawdown(spark, landing):
    top_quintile_filter = "quintile = 5 AND cost_bps = 10"
    expected_monthly = [(1.199, 0.0), (1.199 * 1.498, 0.0)]
    assert_rows_equal(
        queries.quintile_equity_curves(spark, landing)
        .filter(top_quintile_filter)
        .select("equity", "drawdown"),
        expected_monthly,
    )
    daily_df = queries.quintile_daily_equity(spark, landing).filter(top_quintile_filter)
    assert_rows_equal(
        daily_df.select("equity", "drawdown"), [(0.499, -0.501), *expected_monthly]
    )


def test_transitions_count_quintile_changes_entries_and_exits(spark, landing):
    transitions_df = queries.quintile_transitions(spark, landing).filter(
        "previous_quintile IS DISTINCT FROM quintile"
    )
    assert_rows_equal(
        transitions_df.filter(transitions_df.rebalance_date > date(2024, 1, 31)).drop(
            "pct_of_previous"
        ),
        [
            (FEBRUARY, 4, 5, 1),
            (FEBRUARY, 5, 4, 1),
            (MARCH, 3, None, 1),
            (MARCH, None, 3, 1),
        ],
    )


def test_delisted_position_is_priced_from_last_close(spark, landing):
    scenarios_df = queries.delisting_scenarios(spark, landing).filter(
        "delisted_count = 1"
    )
    losses = {
        "last_price": -0.2,
        "haircut_30": -0.44,
        "haircut_55": -0.64,
        "total_loss": -1.0,
        "worst_case": -1.0,
    }
    assert_rows_equal(
        scenarios_df.select("scenario", "scenario_return"),
        {**losses, "notified_proceeds": -0.44}.items(),
    )


def test_delisting_proceeds_use_latest_notice(spark, tmp_path):
    write_backtest_inputs(tmp_path)
    notices = [
        {
            "notice_no": n,
            "ticker": " c",
            "delisted_on": "2024-02-16",
            "final_proceeds": 5.5 * n,
        }
        for n in (1, 2)
    ]
    scenarios_df = queries.delisting_scenarios(
        spark, write_landing_tables(tmp_path, delisting_events=notices)
    )
    notified_df = scenarios_df.filter(
        "delisted_count = 1 AND scenario = 'notified_proceeds'"
    )
    assert_rows_equal(notified_df.select("scenario_return"), [(0.1,)])


def test_history_end_ignores_far_future_and_reversed_intervals(spark, tmp_path):
    def count_delisted_and_unexplained(landing_dir, **options):
        scenarios_df = queries.delisting_scenarios(
            spark, landing_dir, as_of=date(2024, 6, 1), **options
        )
        return scenarios_df.filter("scenario = 'last_price'").selectExpr(
            "sum(delisted_count)", "sum(unexplained_count)"
        )

    assert_rows_equal(
        count_delisted_and_unexplained(write_backtest_inputs(tmp_path)), [(0, 1)]
    )
    ignored_intervals = [("2020-01-01", "9999-12-31"), ("2024-05-02", "2024-05-01")]
    landing_dir = write_landing_tables(
        tmp_path,
        membership_history=[
            {"ticker": "Z", "valid_from": start, "valid_to": end}
            for start, end in ignored_intervals
        ],
    )
    assert_rows_equal(count_delisted_and_unexplained(landing_dir), [(0, 1)])
    assert_rows_equal(
        count_delisted_and_unexplained(landing_dir, history_end=date(2024, 4, 1)),
        [(1, 0)],
    )


def test_rank_ic_and_summary_statistics(spark, landing):
    """Expected ICs from centred ranks: 4.5 / sqrt(5 * 4.5) in January, 3 / sqrt(5 * 3) in February (three ties)."""
    january_ic, february_ic = sqrt(0.9), sqrt(0.6)
    expected = [
        (JANUARY, 4, 1, january_ic),
        (FEBRUARY, 4, 1, february_ic),
        (MARCH, 0, 5, None),
    ]
    composite_filter = "score_name = 'composite_score' AND horizon_months = 1"
    ic_df = queries.rank_ic(spark, landing).filter(composite_filter)
    assert_rows_equal(ic_df.drop("score_name", "horizon_months"), expected)
    assert_rows_equal(
        queries.sector_rank_ic(spark, landing).drop("sector_label"), expected
    )

    mean = (january_ic + february_ic) / 2
    stddev = (january_ic - february_ic) / sqrt(2)
    assert_rows_equal(
        information.compute_ic_decay(ic_df),
        [("composite_score", 1, 2, mean, stddev, mean / stddev)],
    )
    standard_error = stddev / 2
    assert_rows_equal(
        information.compute_ic_significance(ic_df, 12),
        [("composite_score", 1, 2, mean, standard_error, mean / standard_error)],
    )


def test_pillar_weights_use_ic_after_twelve_completed_periods(spark):
    """The rank IC is 1 for value, 0.5 for growth and -1 for the other pillars."""
    days = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(14)]
    scores_by_ticker = {
        "A": (1.0, 1.0, 3.0, 3.0),
        "B": (2.0, 3.0, 2.0, 2.0),
        "C": (3.0, 2.0, 1.0, 1.0),
    }
    rows = [
        (day, ticker, 1, end, scores[0] / 10, *scores)
        for day, end in pairwise(days)
        for ticker, scores in scores_by_ticker.items()
    ]
    schema = "rebalance_date date, ticker string, horizon_months int, exit_date date, forward_return double"
    returns_df = create_dataframe(
        spark, ", ".join([schema, *(f"{pillar} double" for pillar in PILLARS)]), rows
    )
    weighted_df = information.compute_ic_weighted_scores(
        returns_df, Calendar(tuple(days[:-1]))
    )
    assert_rows_equal(
        weighted_df.filter("ticker = 'B' AND rebalance_date >= '2023-12-01'").drop(
            "ticker"
        ),
        [
            ("2023-12-01", 0.25, 0.25, 0.25, 0.25, 2.25),
            ("2024-01-01", 2 / 3, 1 / 3, 0.0, 0.0, 7 / 3),
        ],
    )


def test_backtest_summary_for_top_quintile(spark, landing):
    volatility = 0.3 / sqrt(2) * sqrt(12)
    summary_df = catalog.queries()["backtest_summary"](spark, landing).filter(
        "quintile = 5 AND cost_bps = 0"
    )
    assert_rows_equal(
        summary_df,
        [(5, 0, 2, 0, 0.8, 1.8**6 - 1, volatility, 12 * 0.35 / volatility, 0.0, 0.75)],
    )


def test_excess_returns_over_benchmark_and_index_fund(spark, tmp_path):
    """The top quintile returns 0.2 and 0.5, all signals 0.025 and 0.125, and the fund 0.25 (with dividend) and 0."""
    write_backtest_inputs(tmp_path)
    bars = make_price_bars("idxfund", [100, 100, 80, 100, 100])
    bars[2]["dividend"] = 20
    landing_dir = write_landing_tables(tmp_path, fund_prices=bars)
    expected_by_query = {
        queries.benchmark_comparison: (0.275, 0.2, 100.0),
        queries.index_fund_comparison: (0.225, 0.55, 50.0),
    }
    for query, (mean_excess, excess_range, hit_rate_pct) in expected_by_query.items():
        tracking_error = excess_range * sqrt(6)
        top_quintile_df = query(spark, landing_dir).filter(
            "quintile = 5 AND cost_bps = 0"
        )
        assert_rows_equal(
            top_quintile_df,
            [
                (
                    5,
                    0,
                    2,
                    12 * mean_excess,
                    tracking_error,
                    12 * mean_excess / tracking_error,
                    hit_rate_pct,
                )
            ],
        )


def test_coverage_bias_measures_effect_of_excluding_members(spark, tmp_path):
    write_backtest_inputs(tmp_path)
    landing_dir = write_landing_tables(
        tmp_path,
        signal_snapshot=[record(JANUARY, "X", None)],
        daily_prices=make_price_bars("X", [9, 10, 9, 4]),
    )
    january_df = queries.coverage_bias(spark, landing_dir).filter(
        f"rebalance_date = '{JANUARY}'"
    )
    assert_rows_equal(january_df, [(JANUARY, 5, 4, 0.025, 1, 1, -0.6, 0.125)])
