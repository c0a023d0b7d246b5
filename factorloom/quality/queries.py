"""Standalone data quality queries over a landing folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from factorloom.ingestion.sectors import read_current_sectors
from factorloom.policy import AgeLimits, Policy
from factorloom.quality import input_checks, score_checks
from factorloom.quality.landing_audit import audit_landing
from factorloom.quality.table_checks import evaluate_table_rules
from factorloom.scoring.build import write_layers
from factorloom.scoring.panel import Layers
from factorloom.scoring.prices import VENDOR_COLUMNS, adjust_prices, stage_series
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_current_members
from factorloom.universe.queries import membership_timeline


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null and accepted-values rule in the input tables."""
    landing = Landing(spark, data_dir)
    return input_checks.count_column_violations(
        {name: landing.read(name) for name in input_checks.REQUIRED_COLUMNS}
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the price bars, company facts, sector fetches and signal snapshot."""
    landing = Landing(spark, data_dir)
    return input_checks.duplicate_keys(
        {name: landing.read(name) for name in input_checks.UNIQUE_KEYS}
    )


def reconcile_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted closes that are non-positive or differ from the vendor's by more than 0.5%."""
    staged_prices = stage_series(
        Landing(spark, data_dir).read("daily_prices"), VENDOR_COLUMNS
    )
    return input_checks.find_price_violations(adjust_prices(staged_prices))


def check_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid or overlapping windows in the membership timeline."""
    return input_checks.find_window_violations(membership_timeline(spark, data_dir))


def check_input_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Report grid rows with missing inputs as warnings, and current members without a sector as errors."""
    warehouse = Warehouse.scratch(spark, data_dir)
    missing_inputs = input_checks.find_missing_grid_inputs(
        input_checks.flag_missing_prices(Layers(warehouse, policy))
    )
    members_without_sector = input_checks.find_members_without_sector(
        get_current_members(warehouse), read_current_sectors(warehouse)
    )
    return missing_inputs.selectExpr("'warn' AS severity", "*").unionByName(
        members_without_sector.selectExpr("'error' AS severity", "*"),
        allowMissingColumns=True,
    )


def check_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys in the received snapshot that are duplicated or fall outside the strict universe."""
    snapshot = Landing(spark, data_dir).read("signal_snapshot")
    return score_checks.find_panel_violations(
        snapshot, membership_timeline(spark, data_dir)
    )


def check_factor_availability(
    spark: SparkSession, data_dir: str, limits: AgeLimits = AgeLimits()
) -> DataFrame:
    """Find scores in the received snapshot that use look-ahead, stale or undated inputs."""
    return score_checks.find_age_violations(
        Landing(spark, data_dir).read("signal_snapshot"), limits
    )


def check_keys_and_provenance(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return key, sector, issuer and label mismatches between the received snapshot and the observed-universe grid."""
    warehouse = Warehouse.scratch(spark, data_dir)
    grid = Layers(warehouse, replace(policy, allow_observed_universe=True)).grid()
    return score_checks.find_grid_mismatches(
        grid, warehouse.landing.read("signal_snapshot")
    )


def check_score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find received records whose composite, pillar count or eligibility is inconsistent with their pillar scores."""
    return score_checks.find_score_violations(
        Landing(spark, data_dir).read("signal_snapshot")
    )


def check_built_tables(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Run a fresh build and count the uniqueness and not-null violations in each table."""
    return evaluate_table_rules(
        write_layers(Warehouse.scratch(spark, data_dir), policy)
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, filing and sector coverage for each current and former member, with flags for missing data."""
    return audit_landing(Warehouse.scratch(spark, data_dir)).tickers
