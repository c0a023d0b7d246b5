"""Validation of score tables, whether built by this pipeline or received from an external source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.functions.rules import Rules, explode_matches, first_match
from factorloom.operators.intervals import filter_outside_windows
from factorloom.policy import AgeLimits
from factorloom.scoring.scores import HAS_ALL_PILLARS, PILLAR_COUNT, PILLAR_MEAN
from factorloom.vocabulary import (
    AVAILABLE,
    EFFECTIVE,
    GRID_COLUMNS,
    PANEL_KEY,
    SCORE_BOUND,
    SCORES,
)

TOLERANCE = 1e-9
PROVENANCE_COLUMNS = [name for name in GRID_COLUMNS if name not in PANEL_KEY]
STATUS_COLUMN_BY_AGE_COLUMN = {
    "fcf_age_days": "fcf_status",
    "shares_age_days": "fcf_status",
    "sbc_age_days": "sbc_status",
    "growth_age_days": "growth_status",
    "quarter_age_days": "quality_status",
}


def out_of_bounds(score: str) -> str:
    """Return a SQL predicate for an out-of-bounds score. It also matches NaN, which Spark orders above every number."""
    return f"abs({score}) > {SCORE_BOUND + TOLERANCE}D"


def find_panel_violations(
    panel: DataFrame, windows: DataFrame, allow_observed: bool = False
) -> DataFrame:
    """Return keys that are duplicated, outside every membership window, or observed-only in strict mode.

    An empty panel is also reported as a violation.
    """
    keys = panel.groupBy(*PANEL_KEY).agg(
        F.count("*").alias("copies"),
        F.expr(f"any(membership_quality <> '{EFFECTIVE}') AS is_observed"),
    )
    rules = {"duplicate_grain": "copies > 1"}
    if not allow_observed:
        rules["observation_in_strict_mode"] = "is_observed"
    keys_outside_windows = filter_outside_windows(
        keys, windows, "ticker", "rebalance_date"
    )
    empty_grid_violation = (
        panel.agg(F.count("*").alias("size"))
        .filter("size = 0")
        .selectExpr("'empty_grid' AS problem")
    )
    return (
        keys.select(*PANEL_KEY, explode_matches(rules).alias("problem"))
        .unionByName(
            keys_outside_windows.selectExpr(
                *PANEL_KEY, "'outside_membership_window' AS problem"
            )
        )
        .unionByName(empty_grid_violation, allowMissingColumns=True)
    )


def find_age_violations(scores: DataFrame, limits: AgeLimits) -> DataFrame:
    """Return inputs whose age is negative (look-ahead), over the limit, or null although the factor is available."""
    stack_args = [
        f"'{age_column}', {age_column}, {limit}, {STATUS_COLUMN_BY_AGE_COLUMN[age_column]}"
        for age_column, limit in limits.by_age_column().items()
    ]
    unpivot_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (age_column, age_days, age_limit, status)"
    problem = first_match(
        {
            "look_ahead": "age_days < 0",
            "stale": "age_days > age_limit",
            "unknown_age": f"age_days IS NULL AND status = '{AVAILABLE}'",
        }
    )
    return (
        scores.selectExpr(*PANEL_KEY, unpivot_sql)
        .select(*PANEL_KEY, "age_column", "age_days", problem.alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )


def find_grid_mismatches(grid: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Reconcile a snapshot against the grid, returning missing keys, extra keys and mismatched provenance columns."""
    rules = {
        "missing_gold_key": "snapshot IS NULL",
        "extra_gold_key": "grid IS NULL",
        **{
            name: f"grid IS NOT NULL AND snapshot IS NOT NULL AND grid.{name} IS DISTINCT FROM snapshot.{name}"
            for name in PROVENANCE_COLUMNS
        },
    }

    def mismatched_value_sql(side: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {side}.{name}" for name in PROVENANCE_COLUMNS
        )
        return f"CASE problem {cases} END AS {side}_value"

    def select_provenance_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(*PANEL_KEY, F.struct(*PROVENANCE_COLUMNS).alias(side))

    return (
        select_provenance_struct(grid, "grid")
        .join(
            select_provenance_struct(
                snapshot.select(*GRID_COLUMNS).distinct(), "snapshot"
            ),
            PANEL_KEY,
            "full",
        )
        .withColumn("problem", explode_matches(rules))
        .selectExpr(
            *PANEL_KEY,
            "problem",
            mismatched_value_sql("grid"),
            mismatched_value_sql("snapshot"),
        )
    )


def score_rules() -> Rules:
    """Return the rules for score bounds and for columns derived from the pillar scores. NaN counts as non-null."""
    return {
        "out_of_bounds": " OR ".join(map(out_of_bounds, SCORES)),
        "pillar_count": f"available_pillar_count IS DISTINCT FROM {PILLAR_COUNT}",
        "eligibility": f"is_score_eligible IS DISTINCT FROM {HAS_ALL_PILLARS}",
        "composite_presence": f"(composite_score IS NOT NULL) <> {HAS_ALL_PILLARS}",
        "composite_formula": all_finite(SCORES)
        & F.expr(f"abs(composite_score - {PILLAR_MEAN}) > {TOLERANCE}"),
    }


def find_score_violations(scores: DataFrame) -> DataFrame:
    """Return one row per key and violated score rule."""
    return scores.select(
        *PANEL_KEY, explode_matches(score_rules()).alias("problem")
    ).distinct()
