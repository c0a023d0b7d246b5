"""Tradable signals and their forward returns.

A signal is known at the close of its rebalance date, so it is entered at the next trading day's close.
Signals are retained even if the ticker leaves the index or has no price; missing prices are flagged in `status`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.numbers import is_finite
from factorloom.functions.rules import first_match
from factorloom.operators.calendar import Calendar, broadcast_by_date
from factorloom.operators.ranking import assign_ntile, with_row_number
from factorloom.scoring.prices import (
    adjust_prices,
    market_days,
    simple_return,
    stage_adjustment_bars,
)
from factorloom.sources.scratch import checkpoint, create_small_dataframe
from factorloom.vocabulary import PANEL_KEY, SCORES

HORIZON_MONTHS = (1, 3, 6, 12)
ONE_MONTH = (1,)
QUINTILES = 5
# Means and spreads below this are floating-point noise.
EPSILON = 1e-12
TRADE_SCHEMA = (
    "rebalance_date date, horizon_months int, entry_date date, exit_date date"
)
MISSING_RETURN_RULES = {
    "pending": "exit_date IS NULL",
    "missing_entry": "entry_price IS NULL",
    "missing_exit": "exit_price IS NULL",
}


@dataclass(frozen=True)
class TradeSchedule:
    """Entry and exit dates for each signal date and horizon.

    `market_days` only needs the first and last trading day of each interval bounded by signal dates or month ends.
    """

    signal_dates: Calendar
    market_days: Calendar
    horizons: Sequence[int]

    @classmethod
    def of(
        cls, signals: DataFrame, trading_days: DataFrame, horizons: Sequence[int]
    ) -> TradeSchedule:
        signal_dates, trading_days = run_concurrently(
            signals.sparkSession,
            lambda: Calendar.of(signals, "rebalance_date"),
            lambda: checkpoint(trading_days),
        )
        signal_period_index = F.size(
            F.filter(signal_dates.array(), lambda day: day < F.col("trade_date"))
        )
        intervals = trading_days.groupBy(
            F.trunc("trade_date", "month"), signal_period_index
        )
        bounds = intervals.agg(
            F.array(F.min("trade_date"), F.max("trade_date")).alias("days")
        ).collect()
        return cls(
            signal_dates,
            Calendar(tuple(sorted({day for row in bounds for day in row.days}))),
            horizons,
        )

    def exit_date(self, signal_date: date, months: int) -> date | None:
        """Return the first trading day after the end of the target month (the signal's month plus `months`)."""
        year, month = divmod(signal_date.year * 12 + signal_date.month + months, 12)
        return self.market_days.next_after(date(year, month + 1, 1) - timedelta(days=1))

    def trades(self) -> list[tuple[date, int, date | None, date | None]]:
        return [
            (
                signal_date,
                months,
                self.market_days.next_after(signal_date),
                self.exit_date(signal_date, months),
            )
            for signal_date in self.signal_dates
            for months in self.horizons
        ]

    def trade_days(self) -> Calendar:
        return Calendar(
            tuple(sorted({day for _, _, *days in self.trades() for day in days if day}))
        )


@dataclass(frozen=True)
class ScheduledPrices:
    """A trade schedule and one row per ticker, whose `close_by_day` maps scheduled dates to adjusted closes."""

    schedule: TradeSchedule
    closes: DataFrame

    @classmethod
    def for_signals(
        cls, signals: DataFrame, raw_prices: DataFrame, horizons: Sequence[int]
    ) -> ScheduledPrices:
        schedule = TradeSchedule.of(signals, market_days(raw_prices), horizons)
        return cls._on(
            schedule,
            adjust_prices(stage_adjustment_bars(raw_prices, schedule.trade_days())),
        )

    @classmethod
    def from_adjusted(
        cls, signals: DataFrame, adjusted_prices: DataFrame, horizons: Sequence[int]
    ) -> ScheduledPrices:
        return cls._on(
            TradeSchedule.of(signals, market_days(adjusted_prices), horizons),
            adjusted_prices,
        )

    @classmethod
    def _on(
        cls, schedule: TradeSchedule, adjusted_prices: DataFrame
    ) -> ScheduledPrices:
        closes = (
            adjusted_prices.filter(
                schedule.trade_days().contains("trade_date")
                & (F.col("adjusted_close_price") > 0)
            )
            .groupBy("ticker")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(trade_date, adjusted_close_price))) AS close_by_day"
                )
            )
        )
        return cls(schedule, checkpoint(closes))


def is_tradable() -> Column:
    """Check that a record is eligible as a signal and has a finite composite score."""
    return F.col("is_research_signal_eligible") & is_finite("composite_score")


def signals(records: DataFrame) -> DataFrame:
    """Return the tradable records, deduplicated on the panel key."""
    return (
        records.filter(is_tradable())
        .select(*PANEL_KEY, "sector", *SCORES)
        .dropDuplicates(PANEL_KEY)
    )


def with_quintile(signals: DataFrame) -> DataFrame:
    """Add `quintile` by composite score per date (1 is lowest), or null for dates with fewer than five signals."""
    ranked = with_row_number(
        signals, ["rebalance_date"], ["composite_score", "ticker"], "place"
    )
    return ranked.select(
        *signals.columns,
        assign_ntile("place", "group_size", QUINTILES).alias("quintile"),
    )


def forward_returns(signals: DataFrame, scheduled_prices: ScheduledPrices) -> DataFrame:
    """Return one row per signal and horizon with its trade dates, adjusted closes, status and forward return."""
    trades = create_small_dataframe(
        signals.sparkSession, scheduled_prices.schedule.trades(), TRADE_SCHEMA
    )
    signals_with_prices = (
        signals.join(scheduled_prices.closes, "ticker", "left")
        .join(broadcast_by_date(trades), "rebalance_date")
        .selectExpr(
            *signals.columns,
            "horizon_months",
            "entry_date",
            "exit_date",
            "try_element_at(close_by_day, entry_date) AS entry_price",
            "try_element_at(close_by_day, exit_date) AS exit_price",
        )
    )
    return signals_with_prices.withColumns(
        {
            "status": first_match(MISSING_RETURN_RULES, "complete"),
            "forward_return": simple_return("entry_price", "exit_price"),
        }
    )
