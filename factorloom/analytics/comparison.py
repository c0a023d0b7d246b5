"""Side-by-side ticker comparison for a single period and its trailing window."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.analytics.selection import filter_sectors, periods, with_finite_scores
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import PANEL_KEY, SCORES

MIN_TICKERS = 2
SUGGESTED_TICKERS = 3
MAX_TICKERS = 4


def export_comparison(
    warehouse: Warehouse,
    records: DataFrame,
    period: date | None = None,
    sectors: Collection[str] = (),
    window: int | None = None,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Write the `comparison` and `comparison_history` reports and return the history rows.

    The history covers the tickers' records in the selected sectors over the last `window` periods up to `period`.
    Gaps are not filled and later records are not read. `tickers` defaults to the period's alphabetically first
    ticker plus the two highest-scoring others; if fewer than two are available, the result is empty.
    """
    if tickers and not MIN_TICKERS <= len(set(tickers)) == len(tickers) <= MAX_TICKERS:
        raise ValueError(
            f"compare {MIN_TICKERS} to {MAX_TICKERS} different tickers, not {list(tickers)}"
        )
    calendar = periods(records).trailing(period, window)
    is_target_period = calendar.trailing(count=1).contains("rebalance_date")
    window_records = filter_sectors(
        records.filter(calendar.contains("rebalance_date")), sectors
    )
    selected = with_finite_scores(window_records.dropDuplicates(PANEL_KEY))
    tickers = list(tickers) or _suggest_tickers(selected.filter(is_target_period))

    order = (
        F.array_position(F.lit(tickers).cast("array<string>"), F.col("ticker"))
        .cast("int")
        .alias("compare_order")
    )
    columns = [
        *PANEL_KEY,
        order,
        "sector_label",
        *SCORES,
        "available_pillar_count",
        "is_research_signal_eligible",
    ]
    history = checkpoint(
        selected.filter(F.col("ticker").isin(tickers)).select(*columns)
    )
    warehouse.report("comparison", ["compare_order"]).replace(
        history.filter(is_target_period)
    )
    warehouse.report("comparison_history", PANEL_KEY).replace(history)
    return history


def _suggest_tickers(current: DataFrame) -> list[str]:
    first = current.select("ticker").orderBy("ticker").take(1)
    top = (
        current.orderBy(F.desc_nulls_last("composite_score"), "ticker")
        .select("ticker")
        .take(SUGGESTED_TICKERS)
    )
    tickers = list(dict.fromkeys(row.ticker for row in first + top))[:SUGGESTED_TICKERS]
    return tickers if len(tickers) >= MIN_TICKERS else []
