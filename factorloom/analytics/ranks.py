"""Rankings, screens and per-ticker score history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.analytics.selection import (
    filter_sectors,
    periods,
    search,
    with_finite_scores,
)
from factorloom.backtest.returns import is_tradable
from factorloom.operators.calendar import Calendar
from factorloom.operators.ranking import with_rank, with_row_number
from factorloom.policy import AgeLimits
from factorloom.research.diagnostics import STATUSES, momentum_status
from factorloom.sources.scratch import checkpoint
from factorloom.vocabulary import PANEL_KEY, SCORES

TOP_SIGNALS = 8
RANK_COLUMNS = ["score_rank", "previous_rank", "rank_change"]
# Screen output columns. Vendor prices are excluded from any output that may be redistributed.
SCREEN_COLUMNS = [
    *PANEL_KEY,
    "sector",
    *SCORES,
    "available_pillar_count",
    "is_research_signal_eligible",
    *STATUSES,
    "momentum_status",
    *AgeLimits().by_age_column(),
    "membership_quality",
    "identifier_quality",
    *RANK_COLUMNS,
]


def rank_moves(
    records: DataFrame,
    calendar: Calendar,
    sectors: Collection[str] = (),
    score: str = "composite_score",
) -> DataFrame:
    """Rank each period's records in `sectors` by descending score, and add the previous rank and rank change.

    `calendar` must cover the whole snapshot, so ranks are not carried across a period in which a ticker, or
    the entire selection, was absent. Records without a finite score are kept with a null rank.
    """
    selected = checkpoint(
        filter_sectors(records, sectors).select(*PANEL_KEY, "sector_label", score)
    )
    last_seen = F.expr(
        "lag(struct(rebalance_date, score_rank)) OVER (PARTITION BY ticker ORDER BY rebalance_date)"
    )
    return (
        with_rank(selected, ["rebalance_date"], -F.col(score), "score_rank")
        .withColumns(
            {
                "previous_period": calendar.previous("rebalance_date"),
                "last_seen": last_seen,
            }
        )
        .selectExpr(
            *PANEL_KEY,
            "sector_label",
            "score_rank",
            "previous_period",
            "if(last_seen.rebalance_date = previous_period, last_seen.score_rank, NULL) AS previous_rank",
        )
        .selectExpr("*", "previous_rank - score_rank AS rank_change")
    )


def screen(
    records: DataFrame,
    period: date | None = None,
    text: str = "",
    eligibility: str = "all",
    sectors: Collection[str] = (),
) -> DataFrame:
    """Return matching records from the latest period up to `period`, with `report_order` by descending score.

    Ranks are computed before the search filter is applied, so searching never changes a ticker's rank.
    """
    calendar = periods(records).trailing(period, 2)
    ranks = rank_moves(
        records.filter(calendar.contains("rebalance_date")), calendar, sectors
    )
    current = records.filter(
        calendar.trailing(count=1).contains("rebalance_date")
    ).select("*", momentum_status())
    matches = (
        with_finite_scores(search(current, text, eligibility))
        .join(ranks, PANEL_KEY)
        .select(*SCREEN_COLUMNS)
    )
    order = [F.desc_nulls_last("composite_score"), "ticker"]
    return with_row_number(matches, [], order, "report_order").drop("group_size")


def get_top_signals(records: DataFrame, count: int = TOP_SIGNALS) -> DataFrame:
    """Return the top `count` eligible composite scores per period. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("rebalance_date").orderBy(
        F.desc("composite_score"), "ticker"
    )
    return (
        records.filter(is_tradable())
        .select(
            *PANEL_KEY,
            "sector",
            "composite_score",
            F.row_number().over(rank_window).alias("place"),
        )
        .filter(F.col("place") <= count)
    )


def full_histories(
    records: DataFrame, tickers: Collection[str] = (), calendar: Calendar | None = None
) -> DataFrame:
    """Return one row per selected ticker and calendar period, defaulting to all tickers and all periods.

    `present_in_universe` distinguishes an absent ticker from a missing score. Missing values are not filled.
    """
    selected = (
        records.filter(F.col("ticker").isin(list(tickers))) if tickers else records
    )
    selected = (
        selected.filter(calendar.contains("rebalance_date")) if calendar else selected
    )
    entry = F.struct("rebalance_date", F.struct(*SCORES, "is_research_signal_eligible"))
    return (
        with_finite_scores(selected)
        .groupBy("ticker")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_date"))
        .withColumn("rebalance_date", F.explode((calendar or periods(records)).array()))
        .selectExpr(*PANEL_KEY, "try_element_at(by_date, rebalance_date) AS record")
        .selectExpr(*PANEL_KEY, "record IS NOT NULL AS present_in_universe", "record.*")
    )
