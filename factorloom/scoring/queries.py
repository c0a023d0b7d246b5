"""Standalone queries for each layer of the scoring model, computed from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from factorloom.policy import Policy
from factorloom.scoring import factors, prices
from factorloom.scoring.facts import (
    get_first_reported_facts,
    find_restatements,
    stage_facts,
)
from factorloom.scoring.panel import Layers, derive_panel
from factorloom.scoring.scores import (
    SINGLE_FACTOR_PILLARS,
    VALUE_PILLAR,
    Pillar,
    with_pillars,
)
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import PANEL_KEY


def staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid price bar per ticker and day."""
    return prices.stage_prices(Landing(spark, data_dir).read("daily_prices"))


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividend-adjusted closes for return calculations and nominal closes for valuation."""
    return prices.adjust_prices(
        prices.stage_series(Landing(spark, data_dir).read("daily_prices"))
    ).select(
        *prices.BAR_KEY,
        "close_price",
        "split_ratio",
        "volume",
        "dividend_adjustment_factor",
        "adjusted_close_price",
        "nominal_close_price",
    )


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last dividend-adjusted close of every month."""
    return prices.get_monthly_closes(Landing(spark, data_dir).read("daily_prices"))


def rebalance_calendar(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the market's last trading day of every completed month."""
    return prices.get_month_end_dates(
        Landing(spark, data_dir).read("daily_prices"), policy.as_of
    )


def first_reported_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every financial fact as first reported, with the date it became available."""
    return get_first_reported_facts(
        stage_facts(Landing(spark, data_dir).read("company_facts"))
    )


def annual_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-reported USD flow facts that cover a full year."""
    return first_reported_facts(spark, data_dir).filter("is_annual").drop("is_annual")


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts restated by later filings, showing the look-ahead bias in the latest values."""
    return find_restatements(
        stage_facts(Landing(spark, data_dir).read("company_facts"))
    )


def rebalance_grid(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the index members on each month's last trading day, with issuer, sector and labels."""
    return Layers(Warehouse.scratch(spark, data_dir), policy).grid()


def rebalance_grid_observed(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the rebalance grid including membership observed in monthly lists and live captures."""
    return rebalance_grid(
        spark, data_dir, replace(policy, allow_observed_universe=True)
    )


def annual_revenue_asof(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the latest annual revenue available as of each grid row's date, and the prior year's revenue."""
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir),
        policy,
        extra_inputs=["revenue", "previous_revenue"],
    )
    return panel.selectExpr(
        *PANEL_KEY,
        "revenue.value AS revenue",
        "revenue.tag AS metric_tag",
        "revenue.period_start",
        "revenue.period_end",
        "revenue.available_date",
        "previous_revenue.value AS previous_revenue",
        "previous_revenue.period_end AS previous_period_end",
    )


def shares_asof(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the latest share count available as of each grid row's date, adjusted for subsequent splits."""
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir),
        policy,
        extra_inputs=["shares", factors.MARKET_CAP],
    )
    return panel.selectExpr(
        *PANEL_KEY,
        "shares.value AS reported_shares",
        "shares.period_end AS shares_date",
        "shares.tag AS shares_source_tag",
        "split_factor",
        "shares_outstanding",
        "issuer_ticker_count",
    )


def momentum_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return 12-month price momentum excluding the latest month, z-scored within sectors."""
    return _build_factor_table(spark, data_dir, policy, factors.MOMENTUM)


def growth_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return revenue growth plus net margin, z-scored within sectors."""
    return _build_factor_table(spark, data_dir, policy, factors.GROWTH)


def fcf_yield_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return free cash flow divided by market cap, z-scored within sectors."""
    return _build_factor_table(spark, data_dir, policy, factors.FCF_YIELD)


def sbc_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return share-based compensation divided by revenue, z-scored within sectors. Less dilution scores higher."""
    return _build_factor_table(spark, data_dir, policy, factors.SBC)


def earnings_growth_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return year-over-year growth in quarterly net income, z-scored within sectors."""
    return _build_factor_table(spark, data_dir, policy, factors.EARNINGS_GROWTH)


def ev_sales_factor(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return enterprise value divided by annual revenue, z-scored within sectors. Lower multiples score higher."""
    return _build_factor_table(spark, data_dir, policy, factors.EV_SALES)


def value_pillar(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the mean of the FCF yield and share-based compensation scores where both are non-null."""
    return VALUE_PILLAR.table(
        _build_pillar_panel(spark, data_dir, policy, [VALUE_PILLAR])
    )


def single_factor_pillars(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the growth, momentum and quality pillars, each of which is the score of one factor."""
    panel = _build_pillar_panel(spark, data_dir, policy, SINGLE_FACTOR_PILLARS)
    return panel.select(
        *PANEL_KEY, "sector", *(pillar.score for pillar in SINGLE_FACTOR_PILLARS)
    )


def _build_pillar_panel(
    spark: SparkSession, data_dir: str, policy: Policy, pillars: Sequence[Pillar]
) -> DataFrame:
    required_factors = [factor for pillar in pillars for factor in pillar.factors]
    return with_pillars(
        derive_panel(Warehouse.scratch(spark, data_dir), policy, required_factors),
        pillars,
    )


def _build_factor_table(
    spark: SparkSession, data_dir: str, policy: Policy, factor: factors.Factor
) -> DataFrame:
    return factor.table(
        derive_panel(Warehouse.scratch(spark, data_dir), policy, [factor])
    )
