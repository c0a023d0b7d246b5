"""Validation of a build's output tables, run on the data read back from storage.

Rules are either row-level checks or reconciliations of keys or a column against a source table. Reconciliation
compares checksums, so a valid build is checked without a shuffle. Tables are joined only if checksums differ.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.dates import days_apart_sql
from factorloom.functions.rules import Rules, explode_matches
from factorloom.operators.reconcile import (
    KEYS,
    checksums,
    find_key_mismatches,
    find_value_mismatches,
)
from factorloom.quality.score_checks import (
    PROVENANCE_COLUMNS,
    TOLERANCE,
    out_of_bounds,
    score_rules,
)
from factorloom.scoring.build import Build
from factorloom.scoring.factors import (
    COMPOSITE_FACTORS,
    EARNINGS_GROWTH,
    FCF_YIELD,
    GROWTH,
    SBC,
    Factor,
)
from factorloom.scoring.scores import ALL_PILLARS, Pillar
from factorloom.vocabulary import (
    PANEL_KEY,
    QUARTER_DAYS,
    QUARTER_YEAR_GAP_DAYS,
    YEAR_DAYS,
)


@dataclass(frozen=True)
class ReconciliationRule:
    """A column (or KEYS) that must match between a table and its source, and the gate that reports mismatches."""

    gate: str
    table: str
    source: str
    column: str


RECONCILIATION_RULES = [
    ReconciliationRule("score_keys", "composite", "grid", KEYS),
    *(
        ReconciliationRule("score_keys", component.table_name, "grid", KEYS)
        for component in [*COMPOSITE_FACTORS, *ALL_PILLARS]
    ),
    *(
        ReconciliationRule("score_provenance", "composite", "grid", column)
        for column in PROVENANCE_COLUMNS
    ),
    *(
        ReconciliationRule("score_provenance", pillar.table_name, "grid", "sector")
        for pillar in ALL_PILLARS
    ),
    *(
        ReconciliationRule(
            "score_formulas", "composite", pillar.table_name, pillar.score
        )
        for pillar in ALL_PILLARS
    ),
    *(
        ReconciliationRule("score_formulas", p.table_name, f.table_name, f.zscore)
        for p in ALL_PILLARS
        for f in p.factors
    ),
]


def find_annual_fact_violations(facts: DataFrame) -> DataFrame:
    """Return facts marked annual that are not full-year USD flows, or are available on or before their filing date."""
    is_full_year = days_apart_sql("period_start", "period_end", YEAR_DAYS)
    is_valid = f"unit_name = 'USD' AND available_date > filing_date AND {is_full_year}"
    return facts.filter(f"is_annual AND NOT coalesce({is_valid}, false)")


def find_factor_input_violations(build: Build) -> DataFrame:
    """Return factor rows with an input that was not yet filed (look-ahead), is stale, or covers the wrong period."""
    limits = build.policy.limits

    def check_factor(
        factor: Factor, duration: tuple[int, int], max_age: int, **extra_rules: str
    ) -> DataFrame:
        factor_df = build[factor.table_name]
        available_date_columns = [
            name for name in factor_df.columns if name.endswith("_available_date")
        ]
        rules = {
            "look_ahead": " OR ".join(
                f"{name} > rebalance_date" for name in available_date_columns
            ),
            "duration": _outside_day_range_sql("period_start", "period_end", duration),
            "age": _outside_day_range_sql("period_end", "rebalance_date", (0, max_age)),
            **extra_rules,
        }
        return factor_df.select(
            *PANEL_KEY,
            F.lit(factor.name).alias("factor"),
            explode_matches(rules).alias("problem"),
        )

    def invalid_year_gap_sql(day_range: tuple[int, int]) -> str:
        return _outside_day_range_sql("previous_period_end", "period_end", day_range)

    violations = [
        check_factor(SBC, YEAR_DAYS, limits.annual),
        check_factor(
            GROWTH, YEAR_DAYS, limits.annual, year_gap=invalid_year_gap_sql(YEAR_DAYS)
        ),
        check_factor(
            EARNINGS_GROWTH,
            QUARTER_DAYS,
            limits.quarter,
            year_gap=invalid_year_gap_sql(QUARTER_YEAR_GAP_DAYS),
        ),
        check_factor(
            FCF_YIELD,
            YEAR_DAYS,
            limits.annual,
            shares_age=_outside_day_range_sql(
                "shares_date", "rebalance_date", (0, limits.shares)
            ),
            assumed_capex="capex IS NULL AND free_cash_flow IS NOT NULL",
            shared_market_cap="issuer_ticker_count <> 1 AND market_cap IS NOT NULL",
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def find_score_table_violations(build: Build) -> DataFrame:
    """Return one row per key and violated rule in the score tables, tagged with its `gate`."""
    violations = [
        _find_rule_violations(build, "composite", score_rules()),
        *(
            _find_rule_violations(build, pillar.table_name, _pillar_rules(pillar))
            for pillar in ALL_PILLARS
        ),
        *(
            _find_mismatched_rows(build, rule)
            for rule in _find_failed_reconciliations(build)
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _outside_day_range_sql(start: str, end: str, day_range: tuple[int, int]) -> str:
    return f"NOT {days_apart_sql(start, end, day_range)}"


def _pillar_rules(pillar: Pillar) -> Rules:
    exceeds_tolerance = f"abs({pillar.score} - {pillar.formula}) > {TOLERANCE}"
    return {
        "out_of_bounds": out_of_bounds(pillar.score),
        "formula": f"coalesce({exceeds_tolerance}, {pillar.score} IS DISTINCT FROM {pillar.formula})",
    }


def _find_rule_violations(build: Build, table_name: str, rules: Rules) -> DataFrame:
    violations = build[table_name].select(
        *PANEL_KEY, explode_matches(rules).alias("problem")
    )
    gate_sql = "if(problem = 'out_of_bounds', 'score_bounds', 'score_formulas')"
    return violations.selectExpr(
        f"{gate_sql} AS gate", *PANEL_KEY, f"'{table_name} ' || problem AS problem"
    )


def _find_failed_reconciliations(build: Build) -> list[ReconciliationRule]:
    columns_by_table = defaultdict(set)
    for rule in RECONCILIATION_RULES:
        columns_by_table[rule.table].add(rule.column)
        columns_by_table[rule.source].add(rule.column)
    checksum_tasks = (
        partial(checksums, build[table_name], PANEL_KEY, sorted(columns))
        for table_name, columns in columns_by_table.items()
    )
    table_checksums = dict(
        zip(
            columns_by_table,
            run_concurrently(build.folder.spark, *checksum_tasks),
            strict=True,
        )
    )
    return [
        rule
        for rule in RECONCILIATION_RULES
        if table_checksums[rule.table][rule.column]
        != table_checksums[rule.source][rule.column]
    ]


def _find_mismatched_rows(build: Build, rule: ReconciliationRule) -> DataFrame:
    target = build[rule.table]
    source = build[rule.source]
    if rule.column == KEYS:
        mismatches = find_key_mismatches(target, source, PANEL_KEY)
    else:
        # A z-score mismatch between a pillar and its factor table is reported as a formula violation.
        problem = "formula" if rule.column.endswith("_zscore") else rule.column
        mismatches = find_value_mismatches(
            target, source, PANEL_KEY, rule.column
        ).withColumn("problem", F.lit(problem))
    return mismatches.selectExpr(
        f"'{rule.gate}' AS gate", *PANEL_KEY, f"'{rule.table} ' || problem AS problem"
    )
