"""Validation of build inputs: columns, keys, prices, membership windows and coverage."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import ratio
from factorloom.functions.rules import count_matches, explode_matches, first_match
from factorloom.ingestion.sectors import get_successful_fetches
from factorloom.operators.intervals import flag_overlaps
from factorloom.operators.reconcile import find_duplicate_keys
from factorloom.scoring.panel import Layers
from factorloom.scoring.prices import BAR_KEY, filter_valid_bars
from factorloom.sources.scratch import checkpoint
from factorloom.vocabulary import HISTORY_LABELS, PANEL_KEY, REPORT_FORMS

REQUIRED_COLUMNS = {
    "daily_prices": ["ticker", "trade_date"],
    "company_facts": ["cik", "filing_date", "period_end"],
    "universe_captures": ["ticker", "cik"],
    "sector_fetches": ["ticker", "sector"],
    "membership_history": ["ticker", "valid_from", "valid_to", "source_url"],
    "signal_snapshot": [
        "ticker",
        "rebalance_date",
        "membership_quality",
        "identifier_quality",
        "available_pillar_count",
        "is_score_eligible",
    ],
}
ACCEPTED_VALUES = {
    "company_facts": {"form_type": REPORT_FORMS},
    "membership_history": {"membership_quality": HISTORY_LABELS},
}
UNIQUE_KEYS = {
    "daily_prices": ["ticker", "trade_date"],
    "company_facts": [
        "cik",
        "metric_tag",
        "unit_name",
        "period_start",
        "period_end",
        "filing_date",
    ],
    "sector_fetches": ["ticker", "run_date"],
    "signal_snapshot": ["ticker", "rebalance_date"],
}
MAX_VENDOR_DIFFERENCE = 0.005
PRICE_RULES = {
    "not_positive": "adjusted_close_price <= 0",
    "vendor_mismatch": f"relative_diff > {MAX_VENDOR_DIFFERENCE}D",
}


def _column_rules(table_name: str) -> dict[str, Column]:
    """Return a table's violation conditions, keyed by '<column> <rule>'."""
    rules = {
        f"{column} not_null": F.isnull(column)
        for column in REQUIRED_COLUMNS[table_name]
    }
    for column, values in ACCEPTED_VALUES.get(table_name, {}).items():
        rules[f"{column} accepted_values"] = ~F.col(column).isin(values)
    return rules


def _rule_columns(table_name: str) -> list[str]:
    return [
        f"'{table_name}' AS table_name",
        "split_part(rule, ' ', 1) AS column_name",
        "split_part(rule, ' ', 2) AS rule_name",
    ]


def count_column_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per column rule, including rules with none. Each table is scanned once."""
    counts = (
        df.agg(
            F.count("*").alias("row_count"), *count_matches(_column_rules(table_name))
        )
        .unpivot("row_count", None, "rule", "violation_count")
        .selectExpr(*_rule_columns(table_name), "row_count", "violation_count")
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def find_column_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each invalid row as JSON, once per column rule it violates."""
    violations = (
        df.filter(reduce(operator.or_, _column_rules(table_name).values()))
        .select(
            explode_matches(_column_rules(table_name)).alias("rule"),
            F.to_json(F.struct("*")).alias("row"),
        )
        .selectExpr(*_rule_columns(table_name), "row")
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, violations)


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate UNIQUE_KEYS values as '|'-delimited text, with nulls as empty strings."""
    keys_by_table = {
        table_name: _filter_for_duplicate_check(table_name, df).select(
            *UNIQUE_KEYS[table_name]
        )
        for table_name, df in tables.items()
    }
    return find_duplicate_keys(keys_by_table).selectExpr(
        "table_name", "array_join(key, '|', '') AS key_text", "row_count"
    )


def _filter_for_duplicate_check(table_name: str, df: DataFrame) -> DataFrame:
    """Drop empty price bars and failed fetches, which do not count as duplicates of valid records."""
    if table_name == "daily_prices":
        return filter_valid_bars(df)
    if table_name == "sector_fetches":
        return get_successful_fetches(df)
    return df


def find_price_violations(
    adjusted_prices: DataFrame, rule_names: Collection[str] = tuple(PRICE_RULES)
) -> DataFrame:
    """Return adjusted closes that violate the selected PRICE_RULES, one row per violation."""
    rules = {rule_name: PRICE_RULES[rule_name] for rule_name in rule_names}
    relative_diff = ratio(
        "abs(adjusted_close_price - vendor_adj_close)", "vendor_adj_close"
    )
    return adjusted_prices.withColumn("relative_diff", relative_diff).select(
        *BAR_KEY,
        explode_matches(rules).alias("problem"),
        "adjusted_close_price",
        "vendor_adj_close",
        "relative_diff",
    )


def find_window_violations(timeline: DataFrame) -> DataFrame:
    """Return each ticker's windows that are empty, have a null or duplicate start, or overlap an earlier window."""
    bounds_violation = first_match(
        {
            "missing_start": "valid_from IS NULL",
            "empty_window": "valid_to <= valid_from",
        }
    )
    overlap_violation = first_match(
        {"repeated_start": "repeats_start", "overlap": "overlaps_earlier"}
    )
    windows = checkpoint(
        timeline.select("ticker", "valid_from", "valid_to", "membership_quality")
    )
    return (
        flag_overlaps(windows, "ticker", bounds_violation.isNull())
        .select(
            *windows.columns,
            F.coalesce(bounds_violation, overlap_violation).alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def flag_missing_prices(layers: Layers) -> DataFrame:
    """Return the grid with a `missing_price` flag, true if the ticker has no valid bar on the exact rebalance date."""
    grid = layers.grid()
    bars = filter_valid_bars(layers.warehouse.prices.read()).filter(
        layers.calendar().contains("trade_date")
    )
    priced_keys = (
        bars.selectExpr("trade_date AS rebalance_date", "ticker")
        .distinct()
        .withColumn("priced", F.lit(True))
    )
    return grid.join(priced_keys, PANEL_KEY, "left").selectExpr(
        *grid.columns, "priced IS NULL AS missing_price"
    )


def find_missing_grid_inputs(grid: DataFrame) -> DataFrame:
    """Return grid rows missing a CIK, price or sector. `grid` must have a `missing_price` column."""
    flags = [
        "cik IS NULL AS missing_cik",
        "missing_price",
        "sector IS NULL AS missing_sector",
    ]
    return grid.selectExpr(*PANEL_KEY, *flags).filter(
        "missing_cik OR missing_price OR missing_sector"
    )


def find_members_without_sector(members: DataFrame, sectors: DataFrame) -> DataFrame:
    return members.join(sectors, "ticker", "left_anti").selectExpr(
        "ticker", "true AS missing_sector"
    )
