"""Tests for staging and adjusting daily price bars."""

from datetime import date
from math import inf, nan

import pytest

from factorloom.scoring import prices
from factorloom.sources.schemas import DAILY_PRICES_SCHEMA
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe


def bar(month_day, close, ticker="AAA", **overrides):
    return {
        "ticker": ticker,
        "trade_date": f"2025-{month_day}",
        "close_price": close,
        "volume": 100,
        **overrides,
    }


@pytest.mark.parametrize("stage", [prices.stage_prices, prices.stage_series])
def test_staging_deduplicates_to_most_complete_valid_bar_per_day(spark, stage):
    bars = [
        bar("01-02", 9.0, volume=50),
        bar("01-02", 7.0, " aaa", dividend=nan),
        bar("01-02", 7.0, dividend=0.1),
        bar("01-02", inf, volume=999),
        bar("01-03", -1.0, volume=0, dividend=inf),
        bar("01-06", 5.0, volume=None),
        bar("01-07", 5.0, volume=-1),
    ]
    staged_df = stage(create_dataframe(spark, DAILY_PRICES_SCHEMA, bars * 2)).select(
        "ticker", "trade_date", "close_price", "dividend"
    )
    assert_rows_equal(
        staged_df, [("AAA", "2025-01-02", 7.0, 0.1), ("AAA", "2025-01-03", -1.0, None)]
    )


def test_dividends_and_splits_adjust_only_earlier_prices(spark):
    bars = [
        bar("01-02", 20.0, dividend=5.0),
        bar("01-31", 10.0, dividend=2.0),
        bar("02-03", 10.0, split_ratio=2.0, dividend=10.0),
        bar("02-04", 8.0, split_ratio=-3.0, dividend=5.0),
    ]
    adjusted_df = prices.adjust_prices(
        prices.stage_series(create_dataframe(spark, DAILY_PRICES_SCHEMA, bars))
    )
    assert_rows_equal(
        adjusted_df.select(
            "trade_date", "adjusted_close_price", "nominal_close_price", "ends_month"
        ),
        [
            ("2025-01-02", 20 * 0.9 * 0.5, 40.0, False),
            ("2025-01-31", 10 * 0.5, 20.0, True),
            ("2025-02-03", 10 * 0.5, 10.0, False),
            ("2025-02-04", 8.0, 8.0, True),
        ],
    )


def test_pruning_bars_preserves_month_end_prices(spark, messy_tables):
    raw_df = create_dataframe(
        spark, DAILY_PRICES_SCHEMA, messy_tables["daily_prices"][:8000]
    )
    baseline_df = prices.adjust_prices(prices.stage_prices(raw_df)).filter("ends_month")
    pruned_df = prices.adjust_prices(prices.stage_adjustment_bars(raw_df)).filter(
        "ends_month"
    )
    assert_rows_equal(pruned_df, baseline_df.select(*pruned_df.columns))


def test_retains_pre_dividend_close_when_duplicate_bar_has_no_dividend(spark):
    duplicate_bars = [bar("02-05", 9.0, dividend=2.0), bar("02-05", 9.0, volume=1)]
    raw_df = create_dataframe(
        spark,
        DAILY_PRICES_SCHEMA,
        [bar("01-31", 40.0), bar("02-03", 5.0), bar("02-04", 8.0), *duplicate_bars],
    )
    adjusted_df = prices.adjust_prices(prices.stage_adjustment_bars(raw_df)).select(
        "trade_date", "adjusted_close_price"
    )
    assert_rows_equal(
        adjusted_df, [("2025-01-31", 30.0), ("2025-02-04", 6.0), ("2025-02-05", 9.0)]
    )


def test_rebalance_dates_are_last_trading_days_of_completed_months(spark):
    bars = [
        bar("01-30", 1.0),
        bar("01-31", 1.0, "BBB"),
        bar("02-27", 1.0),
        bar("02-28", None),
        bar("03-14", 1.0),
    ]
    calendar = prices.build_rebalance_calendar(
        create_dataframe(spark, DAILY_PRICES_SCHEMA, bars), date(2025, 3, 31)
    )
    assert calendar.dates == (date(2025, 1, 31), date(2025, 2, 27))
