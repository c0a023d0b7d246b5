"""Uniqueness and not-null checks for a build's output tables, run on the data read back from storage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.rules import explode_matches
from factorloom.operators.reconcile import find_duplicate_keys
from factorloom.scoring.build import Build
from factorloom.scoring.factors import COMPOSITE_FACTORS
from factorloom.scoring.facts import FACT_KEY
from factorloom.scoring.prices import BAR_KEY
from factorloom.scoring.scores import ALL_PILLARS
from factorloom.sources.archive import write_manifest
from factorloom.sources.scratch import create_small_dataframe
from factorloom.vocabulary import PANEL_KEY

RULE_KEY = ["table_name", "rule_name", "column_name"]
RULE_RESULT_SCHEMA = """
    table_name string, rule_name string, column_name string, row_count bigint, violation_count bigint, passed boolean
"""


@dataclass(frozen=True)
class TableRules:
    stored_as: str
    key: Sequence[str] = tuple(PANEL_KEY)
    required: Sequence[str] = tuple(PANEL_KEY)


# Each table is reported under the name of the query that computes it.
BUILT_TABLES = {
    "adjusted_prices": TableRules(
        "adjusted_prices", BAR_KEY, [*BAR_KEY, "adjusted_close_price"]
    ),
    "first_reported_facts": TableRules(
        "first_reported_facts",
        FACT_KEY,
        ["cik", "metric_tag", "period_end", "available_date"],
    ),
    "sector_refresh": TableRules("sectors", ["ticker"], ["ticker", "sector"]),
    "rebalance_grid": TableRules("grid"),
    **{
        component.table_name: TableRules(component.table_name)
        for component in [*COMPOSITE_FACTORS, *ALL_PILLARS]
    },
    "score_build": TableRules(
        "composite",
        PANEL_KEY,
        [
            *PANEL_KEY,
            "membership_quality",
            "identifier_quality",
            "available_pillar_count",
            "is_score_eligible",
        ],
    ),
}


def find_table_violations(build: Build) -> DataFrame:
    """Return not-null and uniqueness violations with their rule, the row or key as a JSON `record`, and a `row_count`.

    For a duplicate key, `row_count` excludes the first occurrence.
    """
    duplicates = find_duplicate_keys(
        {
            name: build[rules.stored_as].select(*rules.key)
            for name, rules in BUILT_TABLES.items()
        }
    )
    uniqueness_violations = duplicates.selectExpr(
        "table_name",
        "'unique' AS rule_name",
        "'*' AS column_name",
        "to_json(key) AS record",
        "row_count - 1 AS row_count",
    )
    null_violations = (
        _find_missing_values(name, build[rules.stored_as], rules)
        for name, rules in BUILT_TABLES.items()
    )
    return reduce(DataFrame.unionByName, null_violations, uniqueness_violations)


def evaluate_table_rules(build: Build) -> DataFrame:
    """Return one row per rule, including passing rules. Write the violations and overall result to the build's folder."""
    folder = (build.folder / "table_checks").new_child()
    violations, *row_counts = run_concurrently(
        folder.spark,
        lambda: (folder / "violations").write_parquet(find_table_violations(build)),
        *(build[rules.stored_as].count for rules in BUILT_TABLES.values()),
    )
    violation_counts = {
        tuple(rule): count
        for *rule, count in violations.groupBy(*RULE_KEY).sum("row_count").collect()
    }
    write_manifest(
        folder,
        validation="failed" if violation_counts else "passed",
        broken_rules=sorted(violation_counts),
    )
    results = [
        (*rule, row_count, violation_counts.get(rule, 0), rule not in violation_counts)
        for (name, rules), row_count in zip(
            BUILT_TABLES.items(), row_counts, strict=True
        )
        for rule in [
            (name, "unique", "*"),
            *((name, "not_null", column) for column in rules.required),
        ]
    ]
    return create_small_dataframe(folder.spark, results, RULE_RESULT_SCHEMA)


def _find_missing_values(
    table_name: str, df: DataFrame, rules: TableRules
) -> DataFrame:
    """Return one row per null in a required column.

    The filter is pushed down to Parquet, so null-count statistics let Spark skip the data of a table with no nulls.
    """
    null_conditions = {column: f"{column} IS NULL" for column in rules.required}
    return df.filter(" OR ".join(null_conditions.values())).select(
        F.lit(table_name).alias("table_name"),
        F.lit("not_null").alias("rule_name"),
        explode_matches(null_conditions).alias("column_name"),
        F.to_json(F.struct(*dict.fromkeys([*rules.key, *rules.required]))).alias(
            "record"
        ),
        F.lit(1).alias("row_count"),
    )
