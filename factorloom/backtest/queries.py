"""Backtest queries over the signal snapshot and prices in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.analytics.selection import filter_sectors, read_snapshot_records
from factorloom.backtest import (
    delistings,
    information,
    models,
    performance,
    portfolios,
    returns,
)
from factorloom.backtest.returns import HORIZON_MONTHS, ONE_MONTH
from factorloom.concurrency import run_concurrently
from factorloom.functions.text import normalise_text
from factorloom.operators.calendar import Calendar
from factorloom.policy import DEFAULT_AS_OF
from factorloom.scoring.prices import get_adjusted_closes
from factorloom.sources.landing import Landing
from factorloom.sources.scratch import checkpoint
from factorloom.vocabulary import PANEL_KEY, PILLARS, SCORES


def forward_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute each signal's quintile and forward return per horizon, entering on the next trading day."""
    signals, prices = _read_signals_and_prices(spark, data_dir)
    ranked_signals, scheduled_prices = run_concurrently(
        spark,
        lambda: returns.with_quintile(signals.select(*PANEL_KEY, "composite_score")),
        lambda: returns.ScheduledPrices.for_signals(signals, prices, horizons),
    )
    return returns.forward_returns(ranked_signals, scheduled_prices).select(
        *PANEL_KEY,
        "horizon_months",
        "quintile",
        "entry_date",
        "exit_date",
        "entry_price",
        "exit_price",
        "status",
        "forward_return",
    )


def quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weight returns per period for each quintile, all signals and the top-minus-bottom spread."""
    return portfolios.compute_gross_returns(_load_positions(spark, data_dir))


def quintile_turnover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quintile's turnover from drifted weights and its net return at each cost level."""
    period_returns = portfolios.compute_net_returns(
        checkpoint(_load_positions(spark, data_dir))
    )
    return period_returns.drop(
        "status", "position_count", "priced_count", "gross_return"
    )


def quintile_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity and drawdown at the end of each finished period, per quintile and cost level."""
    return (
        performance.with_equity(
            portfolios.compute_net_returns(checkpoint(_load_positions(spark, data_dir)))
        )
        .filter("equity IS NOT NULL")
        .select(
            "rebalance_date",
            *performance.STRATEGY_KEY,
            "net_return",
            "equity",
            "drawdown",
        )
    )


def quintile_daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity and drawdown on each trading day, per quintile and cost level."""
    closes = get_adjusted_closes(Landing(spark, data_dir).read("daily_prices"))
    return performance.compute_daily_equity(
        checkpoint(_load_positions(spark, data_dir)), closes
    )


def quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals that stayed in their quintile, changed quintile, entered or exited between periods."""
    signals = returns.signals(Landing(spark, data_dir).read("signal_snapshot"))
    return portfolios.count_quintile_transitions(
        checkpoint(returns.with_quintile(signals.select(*PANEL_KEY, "composite_score")))
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quintile's excess return, tracking error and monthly hit rate against all signals."""
    positions = checkpoint(_load_positions(spark, data_dir))
    return performance.compare_to_benchmark(
        positions, performance.compute_universe_returns(positions)
    )


def index_fund_comparison(
    spark: SparkSession, data_dir: str, fund: str = "IDXFUND"
) -> DataFrame:
    """Compute each quintile's excess return, tracking error and monthly hit rate against a fund's total return."""
    positions = checkpoint(_load_positions(spark, data_dir))
    closes = get_adjusted_closes(
        Landing(spark, data_dir)
        .read("fund_prices")
        .filter(normalise_text("ticker") == fund)
    )
    return performance.compare_to_benchmark(
        positions, performance.compute_fund_returns(positions, closes)
    )


def coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-month returns of signals and of members excluded for missing data, per period."""
    members = read_snapshot_records(spark, data_dir).select(
        *PANEL_KEY, returns.is_tradable().alias("is_signal")
    )
    scheduled_prices = returns.ScheduledPrices.for_signals(
        members, Landing(spark, data_dir).read("daily_prices"), ONE_MONTH
    )
    return portfolios.compute_selection_effects(
        returns.forward_returns(members, scheduled_prices)
    )


def delisting_scenarios(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    history_end: date | None = None,
) -> DataFrame:
    """Compute quintile returns under six imputation scenarios for positions with a missing exit price."""
    landing = Landing(spark, data_dir)
    positions = checkpoint(_load_positions(spark, data_dir))
    index_removals = delistings.get_index_removals(
        landing.read("membership_history"), as_of, history_end
    )
    notices = delistings.get_effective_delisting_notices(
        landing.read("delisting_events"), as_of
    )
    missing_exits = delistings.find_positions_missing_exit(
        positions, landing.read("daily_prices"), index_removals, notices
    )
    return delistings.compute_scenario_returns(positions, missing_exits)


def rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's rank information coefficient (IC) per period and horizon."""
    signal_returns, _ = _load_signal_returns(spark, data_dir, HORIZON_MONTHS, SCORES)
    return information.compute_rank_ics(signal_returns, SCORES, HORIZON_MONTHS)


def sector_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite score's one-month rank IC per sector and period."""
    signal_returns, _ = _load_signal_returns(
        spark, data_dir, ONE_MONTH, ["sector", "composite_score"]
    )
    ics = information.compute_rank_ics(
        filter_sectors(signal_returns),
        ["composite_score"],
        ONE_MONTH,
        within=["sector_label"],
    )
    return ics.drop("horizon_months", "score_name")


def ic_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stability of each score's rank IC at each horizon."""
    return information.compute_ic_decay(rank_ic(spark, data_dir))


def ic_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each score's mean rank IC for statistical significance, adjusting for overlapping horizons."""
    return information.compute_ic_significance(
        rank_ic(spark, data_dir), max(HORIZON_MONTHS)
    )


def ic_weighted_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each signal with pillar weights estimated from the twelve periods that finished before it."""
    signal_returns, signal_dates = _load_signal_returns(
        spark, data_dir, ONE_MONTH, PILLARS
    )
    return information.compute_ic_weighted_scores(
        checkpoint(signal_returns), signal_dates
    )


def walk_forward_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's return out of sample with a linear model of the four pillars."""
    signal_returns, signal_dates = _load_signal_returns(
        spark, data_dir, ONE_MONTH, PILLARS
    )
    return models.predict_returns(checkpoint(signal_returns), signal_dates)


def pillar_orthogonalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pillar's residual against the other three, and measure their collinearity."""
    return models.orthogonalise(read_snapshot_records(spark, data_dir))


def pillar_principal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pillar weights of the first principal component per period, over an expanding window."""
    return models.compute_first_principal_components(
        read_snapshot_records(spark, data_dir)
    )


def _read_signals_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing = Landing(spark, data_dir)
    return returns.signals(landing.read("signal_snapshot")), landing.read(
        "daily_prices"
    )


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolios.positions(forward_returns(spark, data_dir, ONE_MONTH))


def _load_signal_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int], columns: Sequence[str]
) -> tuple[DataFrame, Calendar]:
    """Load forward returns with the given signal columns, plus the signal dates. Quintiles are not computed."""
    signals, prices = _read_signals_and_prices(spark, data_dir)
    scheduled_prices = returns.ScheduledPrices.for_signals(signals, prices, horizons)
    signal_returns = returns.forward_returns(signals, scheduled_prices)
    output_columns = [
        *PANEL_KEY,
        *columns,
        "horizon_months",
        "exit_date",
        "forward_return",
    ]
    return (
        signal_returns.select(*output_columns),
        scheduled_prices.schedule.signal_dates,
    )
