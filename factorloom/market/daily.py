"""Daily market metrics: returns, return quantiles, breadth and beta."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions import alias_columns
from factorloom.functions.numbers import percent
from factorloom.operators.calendar import broadcast_by_date
from factorloom.operators.intervals import filter_inside_windows
from factorloom.operators.joins import spread
from factorloom.operators.rolling import with_rolling_sums
from factorloom.scoring.prices import BAR_KEY, DIVIDEND_FACTOR, simple_return
from factorloom.sources.scratch import checkpoint

MOVING_AVERAGE_DAYS = (50, 200)
ABOVE_AVERAGE_TOLERANCE = 1e-9
BETA_DAYS = 60
TAIL_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
QUANTILE_ACCURACY = 5000


def compute_daily_returns(staged_prices: DataFrame) -> DataFrame:
    """Compute each bar's adjusted return since the ticker's previous bar, regardless of the gap between them.

    The return is null unless both closes are positive. Later dividends scale both closes equally, so only the
    current day's dividend is applied.
    """
    return (
        _with_previous_close(staged_prices)
        .withColumn("previous_price", F.col("previous_close") * F.expr(DIVIDEND_FACTOR))
        .select(
            *BAR_KEY,
            simple_return("previous_price", "close_price").alias("daily_return"),
        )
    )


def compute_breadth(adjusted_prices: DataFrame, membership: DataFrame) -> DataFrame:
    """Count index members above their moving averages per day. Averages include prices from before membership."""
    aggregations = {"member_count": F.count("*")}
    for days in MOVING_AVERAGE_DAYS:
        average = F.col(f"average_{days}")
        total = F.count(average)
        above = F.count_if(
            F.col("adjusted_close_price") - average > ABOVE_AVERAGE_TOLERANCE
        )
        aggregations |= {
            f"rated_{days}": total,
            f"above_{days}": above,
            f"pct_above_{days}": percent(above, total),
        }
    member_prices = filter_inside_windows(
        _with_moving_averages(adjusted_prices), membership, "ticker", "trade_date"
    )
    return member_prices.groupBy("trade_date").agg(*alias_columns(aggregations))


def compute_rolling_betas(returns: DataFrame) -> DataFrame:
    """Compute beta and correlation of each ticker's last BETA_DAYS returns (y) against the equal-weight market (x)."""
    returns = checkpoint(
        returns.filter("daily_return IS NOT NULL").withColumnRenamed(
            "daily_return", "y"
        )
    )
    market_returns = returns.groupBy("trade_date").agg(F.avg("y").alias("x"))
    joined = spread(
        returns.join(broadcast_by_date(market_returns), "trade_date"), "ticker"
    )
    series = _with_variation_flags(joined, ["x", "y"], BETA_DAYS)
    terms = {
        "sum_x": "x",
        "sum_y": "y",
        "sum_xx": "x * x",
        "sum_yy": "y * y",
        "sum_xy": "x * y",
    }
    centred_sums = {
        a + b: F.expr(f"sum_{a}{b} - sum_{a} * sum_{b} / {BETA_DAYS}")
        for a, b in ("xx", "yy", "xy")
    }
    return (
        with_rolling_sums(series, "ticker", "position", BETA_DAYS, terms)
        .withColumns(centred_sums)
        .selectExpr(
            *BAR_KEY,
            "y AS daily_return",
            "x AS market_return",
            "CASE WHEN x_varies AND xx > 0 THEN if(y_varies, xy / xx, 0) END AS beta",
            "CASE WHEN x_varies AND y_varies AND xx * yy > 0 THEN xy / sqrt(xx * yy) END AS correlation",
        )
    )


def estimate_return_quantiles(staged_prices: DataFrame) -> DataFrame:
    """Compute the count and approximate median and tail quantiles of unadjusted daily returns per month.

    All returns are aggregated into a mergeable sketch with a rank error of at most 1 / QUANTILE_ACCURACY.
    """
    quantiles = F.percentile_approx(
        "daily_return", list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _with_previous_close(staged_prices)
        .filter("close_price > 0 AND previous_close > 0")
        .selectExpr(
            "trunc(trade_date, 'month') AS price_month",
            "close_price / previous_close - 1 AS daily_return",
        )
        .groupBy("price_month")
        .agg(
            F.count("*").alias("return_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(TAIL_QUANTILES)),
        )
    )


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _row_index() -> Column:
    return F.row_number().over(_ticker_date_window()) - 1


def _with_previous_close(staged_prices: DataFrame) -> DataFrame:
    return staged_prices.withColumn(
        "previous_close", F.lag("close_price").over(_ticker_date_window())
    )


def _with_moving_averages(adjusted_prices: DataFrame) -> DataFrame:
    """Add `average_<days>` for each of MOVING_AVERAGE_DAYS by combining lags of one shorter rolling sum."""
    span = math.gcd(*MOVING_AVERAGE_DAYS)
    indexed = adjusted_prices.withColumn("position", _row_index())
    series = with_rolling_sums(
        indexed, "ticker", "position", span, {"span_sum": "adjusted_close_price"}
    )

    def moving_average(days: int) -> Column:
        return (
            sum(
                F.lag("span_sum", offset).over(_ticker_date_window())
                for offset in range(0, days, span)
            )
            / days
        )

    return series.withColumns(
        {f"average_{days}": moving_average(days) for days in MOVING_AVERAGE_DAYS}
    )


def _with_variation_flags(df: DataFrame, columns: list[str], days: int) -> DataFrame:
    """Add `position` and `<column>_varies`, which is true if the ticker's last `days` values are not all equal.

    Sums of squares cannot distinguish constant from near-constant series, so the last change is tracked instead.
    """
    window = _ticker_date_window()
    position = F.col("position")
    change_flags = {
        f"{name}_moved": F.col(name) != F.lag(name).over(window) for name in columns
    }

    def varies(name: str) -> Column:
        last_change_position = F.max(F.when(F.col(f"{name}_moved"), position)).over(
            window
        )
        return position - last_change_position < days - 1

    flagged = df.withColumns({"position": _row_index(), **change_flags})
    return flagged.withColumns(
        {f"{name}_varies": varies(name) for name in columns}
    ).drop(*change_flags)
