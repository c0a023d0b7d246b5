"""Validate and deduplicate daily price bars, and adjust them for dividends and splits.

Raw bars may contain any number of duplicates. After staging, a ticker has at most one row per trading day,
which bounds the size of per-ticker windows and arrays.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions.numbers import finite_or_null, is_finite, round_half_up
from factorloom.functions.text import normalise_text
from factorloom.operators.calendar import Calendar, collect_by_date
from factorloom.operators.grouping import deduplicate_in_groups

BAR_KEY = ["ticker", "trade_date"]
# Duplicate bars are ranked by these columns, descending. A bar captured before the close has lower volume.
# A job that reads only the leading columns can omit the rest, as they cannot affect its result.
CLOSE_COLUMNS = ["volume", "close_price"]
CORE_COLUMNS = [*CLOSE_COLUMNS, "dividend", "split_ratio"]
VENDOR_COLUMNS = [*CORE_COLUMNS, "vendor_adj_close"]
ALL_COLUMNS = [*VENDOR_COLUMNS, "open_price", "high_price", "low_price"]
RETURN_DECIMALS = 10
# Adjustment factor for all prices before a dividend. A dividend at or above the previous close is ignored as invalid.
DIVIDEND_FACTOR = (
    "if(0 < dividend AND dividend < previous_close, 1 - dividend / previous_close, 1)"
)


def filter_valid_bars(raw: DataFrame) -> DataFrame:
    """Keep bars with a finite close and non-negative volume, and normalise tickers. Duplicates may remain."""
    finite_columns = {
        name: finite_or_null(name) for name, dtype in raw.dtypes if dtype == "double"
    }
    return _filter_valid_close_and_volume(raw).withColumns(
        {"ticker": normalise_text("ticker"), **finite_columns}
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Deduplicate valid bars, keeping the highest-ranked bar per ticker and day."""
    return deduplicate_in_groups(
        filter_valid_bars(raw), ["ticker"], BAR_KEY, _dedup_order(ALL_COLUMNS)
    )


def stage_series(raw: DataFrame, columns: list[str] = CORE_COLUMNS) -> DataFrame:
    """Stage bars with only the given columns. Heavily duplicated tickers are deduplicated before grouping by ticker."""
    return deduplicate_in_groups(
        filter_valid_bars(raw.select(*BAR_KEY, *columns)),
        ["ticker"],
        BAR_KEY,
        _dedup_order(columns),
    )


def stage_adjustment_bars(
    raw: DataFrame, extra_dates: Calendar = Calendar(())
) -> DataFrame:
    """Return the staged bars needed to adjust the closes at month ends and on `extra_dates`.

    These are the bars on those dates, every bar with a dividend or a split, and the bar before each dividend:
    about one bar in fifteen overall.
    """
    bars = stage_series(raw)
    next_values = {
        f"next_{name}": F.lag(name).over(_latest_first_window())
        for name in ("trade_date", "dividend")
    }
    is_month_end = "next_trade_date IS NULL OR next_trade_date > last_day(trade_date)"
    is_needed = F.expr(
        f"{is_month_end} OR next_dividend > 0 OR dividend > 0 OR split_ratio > 0"
    )
    return (
        bars.withColumns(next_values)
        .filter(is_needed | extra_dates.contains("trade_date"))
        .select(*bars.columns)
    )


def adjust_prices(staged_bars: DataFrame) -> DataFrame:
    """Add the adjusted and nominal closes, and `ends_month`, which flags a ticker's last bar of each month.

    The adjusted close assumes that all later dividends are reinvested; input closes are already split-adjusted.
    The nominal close reverses later splits, so it is the price to use with a share count.
    """
    latest_first = _latest_first_window()
    later_days_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    adjacent_values = {
        "next_date": F.lag("trade_date").over(latest_first),
        "previous_close": F.lead("close_price").over(latest_first),
    }
    cumulative_factors = {
        "later_dividends": F.product(F.expr(DIVIDEND_FACTOR)).over(later_days_window),
        "later_splits": F.product(F.expr("if(split_ratio > 0, split_ratio, 1)")).over(
            later_days_window
        ),
    }
    return (
        staged_bars.withColumns(adjacent_values)
        .withColumns(cumulative_factors)
        .selectExpr(
            *staged_bars.columns,
            "next_date IS NULL OR next_date > last_day(trade_date) AS ends_month",
            "coalesce(later_dividends, 1) AS dividend_adjustment_factor",
            "close_price * coalesce(later_dividends, 1) AS adjusted_close_price",
            "close_price * coalesce(later_splits, 1) AS nominal_close_price",
        )
    )


def get_adjusted_closes(raw: DataFrame) -> DataFrame:
    """Return the dividend-adjusted close for each ticker and day."""
    return adjust_prices(stage_series(raw)).select(*BAR_KEY, "adjusted_close_price")


def simple_return(start: str, end: str) -> Column:
    """Compute the return between two prices if both are positive, rounded so that equal returns tie exactly."""
    return F.when(
        F.expr(f"{start} > 0 AND {end} > 0"),
        round_half_up(f"{end} / {start} - 1", RETURN_DECIMALS),
    )


def get_monthly_closes(raw: DataFrame) -> DataFrame:
    """Return each ticker's last adjusted close for every month in which it traded."""
    month_ends = adjust_prices(stage_adjustment_bars(raw)).filter("ends_month")
    return month_ends.selectExpr(
        "ticker",
        "trunc(trade_date, 'month') AS price_month",
        "trade_date AS last_trade_date",
        "adjusted_close_price AS month_close",
    )


def build_price_histories(adjusted_bars: DataFrame) -> DataFrame:
    """Aggregate to one row per ticker for scoring, with a map of month-end bars and an array of splits."""
    month_end_entry = "struct(trunc(trade_date, 'month'), struct(trade_date, adjusted_close_price, nominal_close_price))"
    return (
        adjusted_bars.filter("ends_month OR split_ratio > 0")
        .groupBy("ticker")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(if(ends_month, {month_end_entry}, NULL))) AS month_ends"
            ),
            F.expr(
                "sort_array(collect_list(if(split_ratio > 0, struct(trade_date, split_ratio), NULL))) AS splits"
            ),
        )
    )


def with_prices(grid: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the nominal `price` on the exact rebalance date, the monthly closes 1 and 12 months back, and `splits`.

    Lookbacks use calendar months, regardless of whether the ticker was an index member at the time.
    """

    def last_bar_sql(months_back: int) -> str:
        return f"try_element_at(month_ends, add_months(trunc(rebalance_date, 'month'), -{months_back}))"

    return grid.join(histories, "ticker", "left").selectExpr(
        *grid.columns,
        f"if({last_bar_sql(0)}.trade_date = rebalance_date, {last_bar_sql(0)}.nominal_close_price, NULL) AS price",
        f"{last_bar_sql(1)}.adjusted_close_price AS price_t_minus_1",
        f"{last_bar_sql(12)}.adjusted_close_price AS price_t_minus_12",
        "splits",
    )


def market_days(raw: DataFrame) -> DataFrame:
    """Return each distinct `trade_date` on which any ticker has a valid bar."""
    return _filter_valid_close_and_volume(raw).select("trade_date").distinct()


def get_month_end_dates(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the market's last trading day of every month completed before `as_of`."""
    past_month_bars = _filter_valid_close_and_volume(raw).filter(
        F.col("trade_date") < as_of.replace(day=1)
    )
    price_month = F.trunc("trade_date", "month").alias("price_month")
    return past_month_bars.groupBy(price_month).agg(
        F.max("trade_date").alias("rebalance_date")
    )


def build_rebalance_calendar(raw: DataFrame, as_of: date) -> Calendar:
    return Calendar(
        tuple(
            row.rebalance_date
            for row in collect_by_date(get_month_end_dates(raw, as_of), "price_month")
        )
    )


def _filter_valid_close_and_volume(raw: DataFrame) -> DataFrame:
    return raw.filter(is_finite("close_price")).filter("volume >= 0")


def _dedup_order(columns: list[str]) -> list[Column]:
    return [F.desc_nulls_last(name) for name in columns]


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
