"""Equal-weight quintile portfolios, rebalanced monthly. Missing returns are excluded from averages, not zero-filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.backtest.returns import QUINTILES
from factorloom.functions import alias_columns
from factorloom.functions.numbers import percent
from factorloom.functions.rules import first_match
from factorloom.operators.calendar import broadcast_by_date

PORTFOLIO_KEY = ["rebalance_date", "quintile"]
COST_BPS = (0, 5, 10, 20)
PORTFOLIO_STATUSES = {
    "pending": "is_pending",
    "complete": "priced_count = position_count",
}


def positions(returns: DataFrame) -> DataFrame:
    """Filter forward returns to the one-month horizon and rows with an assigned quintile."""
    return returns.filter("horizon_months = 1 AND quintile IS NOT NULL")


def compute_gross_returns(positions: DataFrame) -> DataFrame:
    """Compute gross returns per date for each quintile, all quintiles ('ALL') and top minus bottom ('SPREAD')."""

    def quintile_mean(quintile: int) -> Column:
        return F.max(
            F.when(
                F.col("quintile") == quintile,
                F.try_divide("return_sum", "priced_count"),
            )
        )

    portfolio_labels = F.expr(
        f"array('Q' || quintile, 'ALL', if(quintile IN (1, {QUINTILES}), 'SPREAD', NULL))"
    )
    spread = quintile_mean(QUINTILES) - quintile_mean(1)
    mean = F.try_divide(F.sum("return_sum"), F.sum("priced_count"))
    return (
        _aggregate_portfolios(positions)
        .withColumn("portfolio", F.explode(F.array_compact(portfolio_labels)))
        .groupBy("rebalance_date", "portfolio")
        .agg(
            F.sum("position_count").alias("position_count"),
            F.sum("priced_count").alias("priced_count"),
            F.when(F.col("portfolio") == "SPREAD", spread)
            .otherwise(mean)
            .alias("gross_return"),
            F.bool_or("is_pending").alias("is_pending"),
        )
        .withColumn("status", first_match(PORTFOLIO_STATUSES, "partial"))
        .drop("is_pending")
    )


def compute_net_returns(
    positions: DataFrame, costs_bps: Sequence[int] = COST_BPS
) -> DataFrame:
    """Compute equal-weight rebalancing turnover and the return net of costs per date, quintile and cost level."""
    totals = _with_next_date(_aggregate_portfolios(positions))
    return (
        _compute_traded_weights(positions.join(totals, PORTFOLIO_KEY))
        .join(totals, PORTFOLIO_KEY)
        .select(
            *PORTFOLIO_KEY,
            F.explode(F.lit(list(costs_bps))).alias("cost_bps"),
            first_match(PORTFOLIO_STATUSES, "partial").alias("status"),
            "position_count",
            "priced_count",
            F.try_divide("return_sum", "priced_count").alias("gross_return"),
            "traded_weight",
        )
        .selectExpr(
            "*",
            "traded_weight / 2 AS one_way_turnover",
            "traded_weight * cost_bps / 10000 AS cost_return",
        )
        .selectExpr("*", "gross_return - cost_return AS net_return")
    )


def count_quintile_transitions(signals: DataFrame) -> DataFrame:
    """Count tickers by previous and current quintile for each rebalance date.

    `previous_quintile` is null for new entrants, and `quintile` is null for tickers that dropped out.
    """
    holdings = signals.filter("quintile IS NOT NULL")
    next_dates = _with_next_date(holdings.select(*PORTFOLIO_KEY).distinct())
    current = holdings.selectExpr("rebalance_date", "ticker", "quintile AS is_in")
    previous = holdings.join(next_dates, PORTFOLIO_KEY).selectExpr(
        "next_date AS rebalance_date", "ticker", "quintile AS was_in"
    )
    previous_quintile_window = Window.partitionBy("rebalance_date", "previous_quintile")
    return (
        current.unionByName(
            previous.filter("rebalance_date IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("rebalance_date", "ticker")
        .agg(
            F.max("was_in").alias("previous_quintile"), F.max("is_in").alias("quintile")
        )
        .groupBy("rebalance_date", "previous_quintile", "quintile")
        .agg(F.count("*").alias("ticker_count"))
        .withColumn(
            "pct_of_previous",
            percent(
                "ticker_count", F.sum("ticker_count").over(previous_quintile_window)
            ),
        )
    )


def compute_selection_effects(returns: DataFrame) -> DataFrame:
    """Compute mean returns per date for signals and excluded members, and the signals' excess over all members.

    Members are excluded for missing data, which is not random, so this selection bias exists before any score is used.
    """
    is_signal = F.expr("is_signal IS TRUE")
    metrics = {}
    for group, in_group in {"signal": is_signal, "excluded": ~is_signal}.items():
        group_return = F.when(in_group, F.col("forward_return"))
        metrics[f"{group}_count"] = F.count_if(in_group)
        metrics[f"{group}_priced_count"] = F.count(group_return)
        metrics[f"{group}_return"] = F.avg(group_return)
    metrics["selection_effect"] = metrics["signal_return"] - F.avg("forward_return")
    return returns.groupBy("rebalance_date").agg(*alias_columns(metrics))


def _aggregate_portfolios(positions: DataFrame) -> DataFrame:
    """Aggregate positions to one row per date and quintile."""
    return positions.groupBy(*PORTFOLIO_KEY).agg(
        F.count("*").alias("position_count"),
        F.count("forward_return").alias("priced_count"),
        F.sum("forward_return").alias("return_sum"),
        F.bool_or(F.col("status") == "pending").alias("is_pending"),
    )


def _with_next_date(portfolios: DataFrame) -> DataFrame:
    """Add `next_date` to a table with one row per date and quintile, and mark it for a broadcast join."""
    next_date = F.lead("rebalance_date").over(
        Window.partitionBy("quintile").orderBy("rebalance_date")
    )
    return broadcast_by_date(portfolios.withColumn("next_date", next_date))


def _compute_traded_weights(positions_with_totals: DataFrame) -> DataFrame:
    """Compute two-way turnover (buys plus sells as a fraction of the portfolio) per date and quintile.

    Each position emits two rows: its target weight on its rebalance date, and its negated drifted weight on
    the next. Summing them per ticker gives the net trade and avoids a self-join on consecutive dates. Null
    returns are treated as 0 for the drift calculation only.
    """
    drifted_weight_sql = "try_divide(1 + coalesce(forward_return, 0), position_count + coalesce(return_sum, 0))"
    stack_sql = f"stack(2, rebalance_date, 1 / position_count, next_date, -{drifted_weight_sql}) AS (rebalance_date, weight)"
    return (
        positions_with_totals.selectExpr("quintile", "ticker", stack_sql)
        .groupBy(*PORTFOLIO_KEY, "ticker")
        .agg(F.abs(F.sum("weight")).alias("trade"))
        .groupBy(*PORTFOLIO_KEY)
        .agg(F.sum("trade").alias("traded_weight"))
    )
