"""Tests for market metrics using small datasets with hand-calculated expected values."""

from datetime import date, timedelta

from factorloom.market import daily, index, queries
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe, write_landing_tables


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def test_daily_return_includes_dividend_and_is_null_for_zero_close(spark):
    bars = [
        ("A", day(n), *bar)
        for n, bar in enumerate(
            [(10.0, 1.0), (8.0, 2.0), (4.0, 8.0), (0.0, None), (5.0, 0.0)]
        )
    ]
    staged_df = create_dataframe(
        spark,
        "ticker string, trade_date date, close_price double, dividend double",
        bars,
    )
    returns = daily.compute_daily_returns(staged_df)
    assert [row.daily_return for row in returns.orderBy("trade_date").collect()] == [
        None,
        0.0,
        -0.5,
        None,
        None,
    ]


def test_beta_requires_60_returns_and_constant_series_has_null_correlation(spark):
    base_returns = [0.01 * (-1) ** n for n in range(60)]
    scales = {"WILD": 3.0, "CONTRARY": -1.5, "STEADY": 0.0}
    rows = [
        (ticker, day(n), 0.003 + scale * ret)
        for ticker, scale in scales.items()
        for n, ret in enumerate(base_returns)
    ]
    betas = daily.compute_rolling_betas(
        create_dataframe(
            spark, "ticker string, trade_date date, daily_return double", rows
        )
    ).dropna(subset="beta")
    assert_rows_equal(
        betas.select("ticker", "beta", "correlation"),
        [("WILD", 6.0, 1.0), ("CONTRARY", -3.0, -1.0), ("STEADY", 0.0, None)],
    )


def test_breadth_counts_distinct_members_and_requires_50_days_for_moving_average(
    spark, tmp_path
):
    slopes = {"RISING": 1.0, "FLAT": 0.0, "": 1.0, "OUTSIDER": 1.0}
    bars = [
        {
            "ticker": ticker,
            "trade_date": day(n),
            "close_price": 0.1 + slope * n,
            "volume": 1,
        }
        for ticker, slope in slopes.items()
        for n in range(50)
    ]
    members = ["RISING", "RISING", "FLAT", ""]
    history = [
        {"ticker": ticker, "valid_from": day(48), "membership_quality": "effective"}
        for ticker in members
    ]
    breadth = queries.market_breadth(
        spark,
        write_landing_tables(tmp_path, daily_prices=bars, membership_history=history),
    )
    assert_rows_equal(
        breadth.select("member_count", "rated_50", "above_50", "rated_200"),
        [(3, 0, 0, 0), (3, 3, 2, 0)],
    )


def test_reporting_days_are_distinct_next_sessions_for_same_month_holdings(spark):
    sessions = create_dataframe(
        spark, "trade_date date", zip((day(1), day(2), day(5), day(6), day(33)))
    )
    filings = create_dataframe(
        spark,
        "cik string, filing_date date",
        [("1", day(n)) for n in (0, 2, 2, 3, 6, 33)],
    )
    holdings = create_dataframe(
        spark,
        "price_month date, ticker string, cik string",
        [(day(0), "A", "1"), (day(0), "B", "2")],
    )
    assert_rows_equal(
        index.get_reporting_days(holdings, filings, sessions), [("A", day(5))]
    )
