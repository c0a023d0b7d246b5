"""Value-weighted index holdings, daily return contributions and post-filing return attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions import alias_columns
from factorloom.operators.calendar import broadcast_by_date
from factorloom.sources.scratch import checkpoint


def compute_index_holdings(panel: DataFrame) -> DataFrame:
    """Compute the `weight` of each member with a positive `market_cap`, held fixed for the next `price_month`."""
    market_caps = checkpoint(
        panel.filter("market_cap > 0").select(
            "rebalance_date", "ticker", "cik", "market_cap"
        )
    )
    total_per_date = market_caps.groupBy("rebalance_date").agg(
        F.sum("market_cap").alias("total")
    )
    return market_caps.join(
        broadcast_by_date(total_per_date), "rebalance_date"
    ).selectExpr(
        "add_months(trunc(rebalance_date, 'month'), 1) AS price_month",
        "ticker",
        "cik",
        "market_cap / total AS weight",
    )


def compute_return_contributions(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each holding's contribution to the daily index return.

    The weight of a member that does not trade is not redistributed. Weights are collected into one map per ticker
    to avoid reshuffling the returns.
    """
    entries = F.collect_list(F.struct("price_month", "weight"))
    weights = holdings.groupBy("ticker").agg(
        F.map_from_entries(entries).alias("weight_by_month")
    )
    return (
        returns.join(weights, "ticker")
        .withColumn(
            "weight",
            F.try_element_at("weight_by_month", F.trunc("trade_date", "month")),
        )
        .filter("weight IS NOT NULL")
        .selectExpr(
            "trade_date",
            "ticker",
            "weight",
            "daily_return",
            "weight * daily_return AS contribution",
        )
    )


def get_reporting_days(
    holdings: DataFrame, staged_facts: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Return each holding's first trading day after each issuer filing, deduplicated by ticker and date.

    Filings dated before the earliest trading day are excluded because their next trading day is unknown.
    """
    filings = staged_facts.select("cik", "filing_date").distinct()
    next_trading_days = (
        trading_days.agg(F.sort_array(F.collect_list("trade_date")).alias("days"))
        .selectExpr("days", "posexplode(days) AS (place, trade_date)")
        .selectExpr(
            "explode(sequence(get(days, place - 1), date_sub(trade_date, 1))) AS filing_date",
            "trade_date",
        )
    )
    return (
        filings.join(broadcast_by_date(next_trading_days), "filing_date")
        .withColumn("price_month", F.trunc("trade_date", "month"))
        .join(holdings, ["cik", "price_month"])
        .select("ticker", "trade_date")
        .distinct()
    )


def attribute_index_returns(
    contributions: DataFrame, reporting_days: DataFrame
) -> DataFrame:
    """Compute the daily index return and the count, weight and contribution of holdings that just reported."""
    reports = reporting_days.withColumn("has_reported", F.lit(True))
    metrics = {
        "holding_count": "count(*)",
        "index_return": "coalesce(sum(contribution), 0)",
        "reporting_count": "count(has_reported)",
        "reporting_weight": "coalesce(sum(weight) FILTER (WHERE has_reported), 0)",
        "reporting_contribution": "coalesce(sum(contribution) FILTER (WHERE has_reported), 0)",
    }
    return (
        contributions.join(reports, ["ticker", "trade_date"], "left")
        .groupBy("trade_date")
        .agg(*alias_columns(metrics))
    )
