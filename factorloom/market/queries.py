"""Market metric queries over a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.market import daily, filings, index
from factorloom.policy import Policy
from factorloom.scoring.factors import MARKET_CAP
from factorloom.scoring.facts import get_first_reported_values, stage_facts
from factorloom.scoring.grid import filter_eligible_windows
from factorloom.scoring.panel import derive_panel
from factorloom.scoring.prices import (
    CLOSE_COLUMNS,
    get_adjusted_closes,
    market_days,
    stage_series,
)
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of index members above their 50-day and 200-day moving averages."""
    landing = Landing(spark, data_dir)
    membership = filter_eligible_windows(
        landing.read("membership_history"), allow_observed=False
    )
    return daily.compute_breadth(
        get_adjusted_closes(landing.read("daily_prices")), membership
    )


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's 60-day beta and correlation against the equal-weight market."""
    return daily.compute_rolling_betas(
        daily.compute_daily_returns(
            stage_series(Landing(spark, data_dir).read("daily_prices"))
        )
    )


def index_contribution(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each member's contribution to the daily return of the value-weighted index."""
    warehouse = Warehouse.scratch(spark, data_dir)
    holdings, returns = _load_holdings_and_returns(warehouse, policy)
    return index.compute_return_contributions(holdings, returns)


def earnings_overlay(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the daily index return and the contribution from members that just filed a report."""
    warehouse = Warehouse.scratch(spark, data_dir)
    holdings, returns = _load_holdings_and_returns(warehouse, policy)
    reports = index.get_reporting_days(
        holdings,
        stage_facts(warehouse.facts.read()),
        market_days(warehouse.prices.read()),
    )
    return index.attribute_index_returns(
        index.compute_return_contributions(holdings, returns), reports
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per month, to help detect bad prices."""
    return daily.estimate_return_quantiles(
        stage_series(Landing(spark, data_dir).read("daily_prices"), CLOSE_COLUMNS)
    )


def standardised_earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's YoY EPS change, scaled by the standard deviation of the issuer's eight prior changes."""
    return filings.compute_earnings_surprises(
        get_first_reported_values(Landing(spark, data_dir).read("company_facts"))
    )


def approx_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct issuers and figures per accounting tag and year, to show shifts in tag usage."""
    return filings.summarise_tag_usage(Landing(spark, data_dir).read("company_facts"))


def _load_holdings_and_returns(warehouse: Warehouse, policy: Policy) -> list[DataFrame]:
    return run_concurrently(
        warehouse.spark,
        lambda: index.compute_index_holdings(
            derive_panel(warehouse, policy, extra_inputs=["shares", MARKET_CAP])
        ),
        lambda: daily.compute_daily_returns(stage_series(warehouse.prices.read())),
    )
