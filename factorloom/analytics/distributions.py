"""Score distributions and correlations. Only finite values are used, and all statistics are exact."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.analytics.selection import filter_sectors
from factorloom.functions.numbers import percent
from factorloom.operators.correlation import spearman_correlation
from factorloom.operators.joins import get_latest_rows
from factorloom.operators.ranking import describe
from factorloom.sources.scratch import checkpoint
from factorloom.vocabulary import SCORE_BOUND, SCORES

HISTOGRAM_BINS = 20


def _describe_scores(
    records: DataFrame, group_cols: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    scores = checkpoint(records.select(*group_cols, *SCORES)).unpivot(
        list(group_cols), SCORES, "score_name", "score"
    )
    renames = {"row_count": "universe_count", "value_count": "available_count"}
    return describe(
        scores, [*group_cols, "score_name"], "score", quantiles
    ).withColumnsRenamed(renames)


def distributions(records: DataFrame) -> DataFrame:
    """Return counts, mean, min, max and quartiles per period and score."""
    quartiles = {"q25": 0.25, "median_score": 0.5, "q75": 0.75}
    return _describe_scores(records, ["rebalance_date"], quartiles).selectExpr(
        "rebalance_date",
        "score_name",
        "universe_count",
        "available_count",
        "universe_count - available_count AS missing_count",
        "mean AS mean_score",
        "min AS min_score",
        *quartiles,
        "max AS max_score",
    )


def sector_medians(records: DataFrame) -> DataFrame:
    """Return the median and coverage per period, sector and score, including groups with no values."""
    group_cols = ["rebalance_date", "sector_label"]
    return _describe_scores(
        filter_sectors(records), group_cols, {"median_score": 0.5}
    ).select(
        *group_cols,
        "score_name",
        "median_score",
        "available_count",
        "universe_count",
        percent("available_count", "universe_count").alias("coverage_pct"),
    )


def pivot_scores(long_df: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """Pivot on `score_name` to get one column per score. Missing cells are null, never 0."""
    return long_df.groupBy(index_col).pivot("score_name", SCORES).max(value_col)


def latest_sector_matrix(records: DataFrame) -> DataFrame:
    """Return the latest period's sector medians. Sectors from all periods are included to keep the axes stable."""
    all_sectors = filter_sectors(records).select("sector_label")
    medians = sector_medians(get_latest_rows(records, "rebalance_date"))
    return pivot_scores(
        medians.unionByName(all_sectors, allowMissingColumns=True),
        "sector_label",
        "median_score",
    )


def compute_histogram(records: DataFrame, score: str = "composite_score") -> DataFrame:
    """Count records per period in equal-width score bins, keeping empty bins. The last bin is right-inclusive."""
    width = 2 * SCORE_BOUND / HISTOGRAM_BINS
    edges = [round(width * step - SCORE_BOUND, 1) for step in range(HISTOGRAM_BINS + 1)]

    def aggregate_bin(bin_no: int, low: float, high: float) -> Column:
        in_bin = f"{score} >= {low}D AND {score} {'<=' if bin_no == HISTOGRAM_BINS else '<'} {high}D"
        bin_fields = f"{bin_no} AS bin_no, {low}D AS bin_low, {high}D AS bin_high"
        return F.expr(f"struct({bin_fields}, count_if({in_bin}) AS record_count)")

    bins = F.array(
        *(
            aggregate_bin(bin_no, *bounds)
            for bin_no, bounds in enumerate(pairwise(edges), start=1)
        )
    )
    return (
        records.groupBy("rebalance_date")
        .agg(bins.alias("bins"))
        .select("rebalance_date", F.inline("bins"))
    )


def correlations(records: DataFrame) -> DataFrame:
    """Return the Spearman correlation of each score pair per period, using records where both are finite."""

    def build_pair(left_col: str, right_col: str) -> Column:
        return F.struct(
            F.col(left_col).alias("left_score"), F.col(right_col).alias("right_score")
        )

    pairs = spearman_correlation(
        records,
        ["rebalance_date"],
        "ticker",
        list(combinations_with_replacement(SCORES, 2)),
    )
    symmetric_pairs = F.array_distinct(
        F.array(build_pair("left", "right"), build_pair("right", "left"))
    )
    return pairs.select(
        "rebalance_date", F.inline(symmetric_pairs), "sample_count", "correlation"
    )
