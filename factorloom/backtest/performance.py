"""Return and risk metrics for each quintile portfolio at each transaction cost level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.backtest.portfolios import (
    PORTFOLIO_KEY,
    compute_gross_returns,
    compute_net_returns,
)
from factorloom.backtest.returns import EPSILON
from factorloom.functions import alias_columns
from factorloom.functions.numbers import percent
from factorloom.operators.calendar import broadcast_by_date
from factorloom.scoring.prices import simple_return

STRATEGY_KEY = ["quintile", "cost_bps"]
PERIODS_PER_YEAR = 12


def with_equity(period_returns: DataFrame) -> DataFrame:
    """Add `equity`, compounded from 1, and `drawdown`. Both are null where the net return is null."""
    cumulative_window = Window.partitionBy(*STRATEGY_KEY).orderBy("rebalance_date")
    growth = 1 + F.col("net_return")
    equity = F.when(growth.isNotNull(), F.product(growth).over(cumulative_window))
    return period_returns.withColumn("equity", equity).withColumn(
        "drawdown", _drawdown("rebalance_date")
    )


def compute_daily_equity(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute daily equity and drawdown for finished periods, as month-end values miss intra-month drawdowns.

    Costs are charged on entry, and closes are forward-filled on days a position does not trade. Positions with a
    null return are excluded, as they are from period returns, so each period's last day matches its month-end equity.
    """
    strategy_window = Window.partitionBy(*STRATEGY_KEY).orderBy("rebalance_date")
    periods = (
        with_equity(compute_net_returns(positions))
        .filter("equity IS NOT NULL")
        .withColumn(
            "opening_equity", F.lag("equity", default=1.0).over(strategy_window)
        )
    )
    return (
        _compute_cumulative_returns(positions.filter("status = 'complete'"), closes)
        .join(broadcast_by_date(periods), PORTFOLIO_KEY)
        .withColumn(
            "equity", F.expr("opening_equity * (1 + gain / priced_count - cost_return)")
        )
        .select("rebalance_date", "trade_date", *STRATEGY_KEY, "equity")
        .withColumn("drawdown", _drawdown("rebalance_date", "trade_date"))
    )


def summary(period_returns: DataFrame) -> DataFrame:
    """Summarise performance per quintile and cost level, over periods with a non-null net return.

    The Sharpe ratio assumes a risk-free rate of zero.
    """
    has_net_return = F.isnotnull("net_return")
    period_count = F.count("net_return")
    final_equity = F.max_by("equity", F.when(has_net_return, F.col("rebalance_date")))
    metrics = {
        "period_count": period_count,
        "partial_count": F.count_if(has_net_return & (F.col("status") == "partial")),
        "total_return": final_equity - 1,
        "annual_return": F.when(
            final_equity > 0, final_equity ** (PERIODS_PER_YEAR / period_count) - 1
        ),
        "annual_volatility": _annualised_volatility("net_return"),
        "sharpe": _sharpe_ratio("net_return"),
        "max_drawdown": F.min("drawdown"),
        "mean_turnover": F.avg(F.when(has_net_return, F.col("one_way_turnover"))),
    }
    return (
        with_equity(period_returns).groupBy(*STRATEGY_KEY).agg(*alias_columns(metrics))
    )


def compute_universe_returns(positions: DataFrame) -> DataFrame:
    """Compute the equal-weight return of all signals per date, as the benchmark column `base`.

    Any excess return over this benchmark is attributable to the score alone.
    """
    return (
        compute_gross_returns(positions)
        .filter("portfolio = 'ALL'")
        .selectExpr("rebalance_date", "gross_return AS base")
    )


def compute_fund_returns(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute one fund's return per holding period as `base`, or null if the entry or exit close is missing."""
    date_columns = ["entry_date", "exit_date"]
    return (
        positions.unpivot("rebalance_date", date_columns, "end", "trade_date")
        .distinct()
        .join(broadcast_by_date(closes), "trade_date")
        .groupBy("rebalance_date")
        .pivot("end", date_columns)
        .max("adjusted_close_price")
        .select("rebalance_date", simple_return(*date_columns).alias("base"))
    )


def compare_to_benchmark(positions: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute excess return metrics per quintile and cost level.

    Net returns are compared with the benchmark's cost-free `base` return, over periods where both are non-null.
    """
    metrics = {
        "period_count": F.count("excess"),
        "annual_excess_return": _annualised_mean("excess"),
        "tracking_error": _annualised_volatility("excess"),
        "information_ratio": _sharpe_ratio("excess"),
        "winning_periods_pct": percent(
            F.count_if(F.col("excess") > EPSILON), F.count("excess")
        ),
    }
    return (
        compute_net_returns(positions)
        .join(broadcast_by_date(benchmark), "rebalance_date", "left")
        .withColumn("excess", F.expr("net_return - base"))
        .groupBy(*STRATEGY_KEY)
        .agg(*alias_columns(metrics))
    )


def _compute_cumulative_returns(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Sum position returns since entry per rebalance date, quintile and day on which any position traded.

    A running sum of daily price changes implicitly forward-fills missing closes. Each price row joins only to
    the position held on that day.
    """
    close = F.col("adjusted_close_price")
    price_change = close - F.lag(close).over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    periods = (
        positions.select("rebalance_date", "entry_date", "exit_date")
        .filter("entry_date < exit_date")
        .distinct()
    )
    holding_days = periods.selectExpr(
        "rebalance_date",
        "explode(sequence(date_add(entry_date, 1), exit_date)) AS trade_date",
    )
    return (
        closes.filter(close > 0)
        .withColumn("move", price_change)
        .join(broadcast_by_date(holding_days), "trade_date")
        .join(positions, ["rebalance_date", "ticker"])
        .groupBy(*PORTFOLIO_KEY, "trade_date")
        .agg(F.sum(F.col("move") / F.col("entry_price")).alias("gain"))
        .withColumn(
            "gain",
            F.sum("gain").over(
                Window.partitionBy(*PORTFOLIO_KEY).orderBy("trade_date")
            ),
        )
    )


def _drawdown(*order_by: str) -> Column:
    peak = F.max("equity").over(Window.partitionBy(*STRATEGY_KEY).orderBy(*order_by))
    return F.col("equity") / F.greatest(peak, F.lit(1.0)) - 1


def _annualised_mean(return_column: str) -> Column:
    return F.avg(return_column) * PERIODS_PER_YEAR


def _annualised_volatility(return_column: str) -> Column:
    return F.stddev_samp(return_column) * math.sqrt(PERIODS_PER_YEAR)


def _sharpe_ratio(return_column: str) -> Column:
    volatility = _annualised_volatility(return_column)
    return F.when(
        volatility >= EPSILON, F.try_divide(_annualised_mean(return_column), volatility)
    )
