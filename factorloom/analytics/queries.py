"""Dashboard queries over the snapshot in a landing directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.analytics import distributions, eligibility, ranks
from factorloom.analytics.comparison import export_comparison
from factorloom.analytics.selection import (
    in_sectors,
    read_snapshot_records,
    periods,
    filter_trailing_periods,
)
from factorloom.backtest.returns import is_tradable
from factorloom.operators.normalise import with_sector_zscores
from factorloom.sources.landing import Landing
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import MISSING_SECTOR, PANEL_KEY

DEFAULT_SECTORS = ("SOFTWARE", "MEDICINE", MISSING_SECTOR)
YEAR_END = date(2024, 12, 31)


def sector_zscore(
    spark: SparkSession, data_dir: str, score: str = "composite_score"
) -> DataFrame:
    """Return z-scores per period and sector, falling back to the whole period when a sector has too few peers."""
    panel = checkpoint(
        read_snapshot_records(spark, data_dir).select(*PANEL_KEY, "sector", score)
    )
    return with_sector_zscores(panel, {score: "zscore"}).selectExpr(
        *PANEL_KEY, "sector", "zscore", "zscore_basis AS basis"
    )


def rank_movement(
    spark: SparkSession, data_dir: str, sectors: Collection[str] = DEFAULT_SECTORS
) -> DataFrame:
    """Return composite ranks within the selected sectors and each member's change from the previous period."""
    calendar = periods(Landing(spark, data_dir).read("signal_snapshot"))
    return ranks.rank_moves(
        read_snapshot_records(spark, data_dir, in_sectors(sectors)), calendar
    )


def screener_export(
    spark: SparkSession,
    data_dir: str,
    period: date | None = None,
    text: str = " a ",
    eligibility_filter: str = "eligible",
) -> DataFrame:
    """Search one period's tickers and return matches with universe-wide ranks. Also write the full screen as CSV."""
    screen = checkpoint(
        ranks.screen(
            read_snapshot_records(spark, data_dir), period, text, eligibility_filter
        )
    )
    Warehouse.scratch(spark, data_dir).report("screen", ["report_order"]).replace(
        screen
    )
    return screen.select(
        *PANEL_KEY, "sector", "composite_score", *ranks.RANK_COLUMNS, "report_order"
    )


def top_signals(
    spark: SparkSession, data_dir: str, count: int = ranks.TOP_SIGNALS
) -> DataFrame:
    """Return the top `count` eligible signals per period."""
    return ranks.get_top_signals(
        read_snapshot_records(spark, data_dir, is_tradable()), count
    )


def ticker_history(
    spark: SparkSession, data_dir: str, tickers: Collection[str] = ()
) -> DataFrame:
    """Return each ticker's scores for every period, with an index membership flag."""
    return ranks.full_histories(read_snapshot_records(spark, data_dir), tickers)


def ticker_comparison_export(
    spark: SparkSession,
    data_dir: str,
    period: date | None = YEAR_END,
    sectors: Collection[str] = DEFAULT_SECTORS,
    window: int | None = 24,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Return the compared tickers' score history up to `period` and write the two CSV comparison reports."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return export_comparison(
        warehouse,
        warehouse.landing.read("signal_snapshot"),
        period,
        sectors,
        window,
        tickers,
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank correlations between the five scores per period, with sample sizes."""
    return distributions.correlations(read_snapshot_records(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, mean, min, max and quartiles per period and score."""
    return distributions.distributions(read_snapshot_records(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of composite scores per period, using 20 fixed bins."""
    return distributions.compute_histogram(read_snapshot_records(spark, data_dir))


def sector_pillar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and coverage of each score per sector and period."""
    return distributions.sector_medians(read_snapshot_records(spark, data_dir))


def sector_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period's medians as a sector-by-score matrix."""
    return distributions.latest_sector_matrix(read_snapshot_records(spark, data_dir))


def coverage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of members with each score as a period-by-score matrix."""
    coverage = eligibility.score_coverage(read_snapshot_records(spark, data_dir))
    return distributions.pivot_scores(coverage, "rebalance_date", "coverage_pct")


def pillar_coverage(
    spark: SparkSession,
    data_dir: str,
    end_date: date | None = YEAR_END,
    count: int | None = 24,
) -> DataFrame:
    """Return each score's coverage over the last `count` periods up to `end_date`."""
    return eligibility.score_coverage(
        filter_trailing_periods(read_snapshot_records(spark, data_dir), end_date, count)
    )


def coverage_deltas(
    spark: SparkSession, data_dir: str, sectors: Collection[str] = ()
) -> DataFrame:
    """Return eligible and excluded member counts per period, with period-over-period changes."""
    return eligibility.eligibility_by_period(
        read_snapshot_records(spark, data_dir), sectors
    )


def sector_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each period's sectors by their percentage of eligible members."""
    return eligibility.eligibility_by_sector(read_snapshot_records(spark, data_dir))


def value_shortfall_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per period by missing value pillar component."""
    return eligibility.value_shortfalls(read_snapshot_records(spark, data_dir))


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with a missing score by period, factor and reason."""
    return eligibility.missing_reasons(read_snapshot_records(spark, data_dir))
