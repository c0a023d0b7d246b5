"""Score coverage of the universe. Unscored members are always included in the denominator."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import rounded_percent
from factorloom.functions.rules import Rules, count_matches
from factorloom.functions.text import sector_label
from factorloom.operators.calendar import broadcast_by_date
from factorloom.operators.ranking import with_row_number
from factorloom.policy import AgeLimits
from factorloom.research.diagnostics import FLAGS
from factorloom.research.sample import is_signal
from factorloom.vocabulary import ALL_SECTORS, PANEL_KEY, SCORES

SECTOR_PERIOD = ["rebalance_date", "sector_label"]
TIGHTER_LIMITS = {"tight": AgeLimits(450, 200, 135), "strict": AgeLimits(365, 120, 100)}


def _count_by_sector(df: DataFrame, rules: Rules) -> DataFrame:
    """Count rule matches per date and sector, then roll the counts up to ALL_SECTORS to avoid a second scan."""
    rules = {"universe_count": "true", **rules}
    return (
        df.groupBy("rebalance_date", sector_label())
        .agg(*count_matches(rules))
        .withColumn(
            "sector_label", F.expr(f"explode(array(sector_label, '{ALL_SECTORS}'))")
        )
        .groupBy(*SECTOR_PERIOD)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in rules))
        .withColumn(
            "composite_coverage_pct",
            rounded_percent("composite_count", "universe_count"),
        )
    )


def select_period_totals(coverage: DataFrame) -> DataFrame:
    return coverage.filter(F.col("sector_label") == ALL_SECTORS).drop("sector_label")


def select_sector_rows(coverage: DataFrame) -> DataFrame:
    return coverage.filter(F.col("sector_label") != ALL_SECTORS)


def compute_build_coverage(panel: DataFrame) -> DataFrame:
    """Count available scores and missing inputs per date, by sector and in total."""
    score_rules = {
        "growth_count": "growth_score IS NOT NULL",
        "momentum_count": "momentum_score IS NOT NULL",
        "value_count": "value_score IS NOT NULL",
        "quality_proxy_count": "quality_score IS NOT NULL",
        "composite_count": "composite_score IS NOT NULL",
    }
    flag_rules = {f"{flag}_count": rule for flag, rule in FLAGS.items()}
    counts = _count_by_sector(panel, score_rules | flag_rules)
    return counts.select(
        *SECTOR_PERIOD,
        "universe_count",
        *score_rules,
        "composite_coverage_pct",
        *flag_rules,
    )


def compute_sample_coverage(
    sample: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Count scores and signals per date, by sector and in total. Join `baseline` counts to the totals, if given."""
    score_rules = {
        score.replace("_score", "_count"): f"{score} IS NOT NULL" for score in SCORES
    }
    coverage = _count_by_sector(
        sample, {**score_rules, "research_signal_count": "is_research_signal_eligible"}
    )
    if baseline is None:
        return coverage
    baseline_totals = (
        baseline.dropDuplicates(PANEL_KEY)
        .groupBy("rebalance_date", F.lit(ALL_SECTORS).alias("sector_label"))
        .agg(
            *(
                F.count(f"{name}_score").alias(f"before_{name}_count")
                for name in ("composite", "value")
            )
        )
    )
    return coverage.join(broadcast_by_date(baseline_totals), SECTOR_PERIOD, "left")


def count_signals_under_limits(
    sample: DataFrame, policies: Mapping[str, AgeLimits]
) -> DataFrame:
    """Count the signals that remain eligible per policy and date, without recomputing scores."""
    rules = {
        name: is_signal(limits, "is_research_signal_eligible")
        for name, limits in policies.items()
    }
    totals = {"universe_count": "true", "built_count": "is_research_signal_eligible"}
    return (
        sample.groupBy("rebalance_date")
        .agg(*count_matches(totals | rules))
        .unpivot(["rebalance_date", *totals], list(policies), "policy", "signal_count")
        .withColumn("lost_count", F.expr("built_count - signal_count"))
        .select(
            "policy", "rebalance_date", "universe_count", "signal_count", "lost_count"
        )
    )


def rank_price_gaps_by_ticker(grid: DataFrame) -> DataFrame:
    """Rank tickers with price gaps by their number of `missing_price` rows, in descending order."""
    gaps = (
        grid.filter("missing_price")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("missing_rebalances"),
            F.min("rebalance_date").alias("first_missing"),
            F.max("rebalance_date").alias("last_missing"),
        )
    )
    return with_row_number(
        gaps, [], [F.desc("missing_rebalances"), "ticker"], "report_order"
    ).drop("group_size")
