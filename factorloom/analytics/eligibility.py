"""Signal eligibility counts, score coverage and reasons for missing scores."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numbers import is_finite, percent
from factorloom.functions.rules import count_matches, first_match
from factorloom.functions.text import sector_label
from factorloom.research.diagnostics import STATUSES, momentum_status
from factorloom.vocabulary import AVAILABLE, SCORES

ELIGIBILITY_COUNTS = {
    "universe_count": "true",
    "eligible_count": "is_research_signal_eligible",
    "excluded_count": "is_research_signal_eligible IS NOT TRUE",
}


def eligibility_by_period(
    records: DataFrame, sectors: Collection[str] = ()
) -> DataFrame:
    """Return eligibility counts for `sectors` (default: all) and their change from the previous snapshot period.

    A period with no matching records has a count of 0 and a null percentage.
    """
    is_selected = sector_label().isin(list(sectors)) if sectors else F.lit(True)
    count_rules = {
        **ELIGIBILITY_COUNTS,
        "composite_count": "nanvl(composite_score, NULL) IS NOT NULL",
    }
    changes = {
        f"{name.removesuffix('_count')}_change": F.col(name)
        - F.lag(name).over(Window.orderBy("rebalance_date"))
        for name in [*ELIGIBILITY_COUNTS, "coverage_pct"]
    }
    return (
        records.groupBy("rebalance_date")
        .agg(
            *count_matches(
                {name: is_selected & F.expr(rule) for name, rule in count_rules.items()}
            )
        )
        .withColumn("coverage_pct", percent("eligible_count", "universe_count"))
        .withColumns(changes)
    )


def eligibility_by_sector(records: DataFrame) -> DataFrame:
    """Return eligibility counts per period and sector, ranking each period's sectors by descending coverage."""
    rank_window = Window.partitionBy("rebalance_date").orderBy(
        F.desc("coverage_pct"), "sector_label"
    )
    return (
        records.groupBy("rebalance_date", sector_label())
        .agg(*count_matches(ELIGIBILITY_COUNTS))
        .withColumn("coverage_pct", percent("eligible_count", "universe_count"))
        .withColumn("report_order", F.row_number().over(rank_window).cast("bigint"))
    )


def score_coverage(records: DataFrame) -> DataFrame:
    """Return the percentage of members with a finite value per period and score."""
    return (
        records.groupBy("rebalance_date")
        .agg(
            *count_matches(
                {
                    "universe_count": "true",
                    **{score: is_finite(score) for score in SCORES},
                }
            )
        )
        .unpivot(
            ["rebalance_date", "universe_count"],
            SCORES,
            "score_name",
            "available_count",
        )
        .select("rebalance_date", "score_name", "available_count", "universe_count")
        .withColumn("coverage_pct", percent("available_count", "universe_count"))
    )


def value_shortfalls(records: DataFrame) -> DataFrame:
    """Count members per period by missing value pillar component: neither, FCF only, SBC only or both."""
    has_fcf = f"fcf_status = '{AVAILABLE}'"
    has_sbc = f"sbc_status = '{AVAILABLE}'"
    group_rules = {
        "has_value": f"{has_fcf} AND {has_sbc}",
        "lacks_fcf": has_sbc,
        "lacks_sbc": has_fcf,
    }
    group = first_match(group_rules, "lacks_both").alias("shortfall_group")
    return records.groupBy("rebalance_date", group).agg(
        F.count("*").alias("record_count")
    )


def missing_reasons(records: DataFrame) -> DataFrame:
    """Count members with a missing factor by period, factor and reason."""
    return (
        records.select("*", momentum_status())
        .unpivot("rebalance_date", [*STATUSES, "momentum_status"], "factor", "status")
        .filter(F.col("status") != AVAILABLE)
        .groupBy("rebalance_date", "factor", "status")
        .agg(F.count("*").alias("record_count"))
        .withColumn("factor", F.expr("replace(factor, '_status')"))
    )
