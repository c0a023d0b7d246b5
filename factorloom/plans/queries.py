"""Entry points that run each multi-stage job once, from a landing folder into a scratch warehouse."""

from __future__ import annotations

import logging
from dataclasses import astuple, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from factorloom.errors import NoSignalError
from factorloom.ingestion.source_backfill import backfill_sources
from factorloom.plans import frozen_study
from factorloom.plans.daily_ingestion import run_daily_ingestion
from factorloom.plans.factor_study import run_factor_study
from factorloom.plans.refresh_and_score import run_refresh_and_score, summarise_snapshot
from factorloom.plans.research_audit import run_research_audit
from factorloom.plans.score_build import (
    export_coverage,
    promote_build,
    run_build_with_input_checks,
    run_score_build,
)
from factorloom.policy import DEFAULT_AS_OF, Policy
from factorloom.quality.gates import TABLE_GATE
from factorloom.research.loading import load_snapshot
from factorloom.scoring.build import write_layers
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from factorloom.sources.scratch import create_small_dataframe
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = """
    run_id string, generated_at timestamp, allow_observed_universe boolean,
    annual_age_limit int, shares_age_limit int, quarter_age_limit int,
    validation string, warning_count bigint, membership_qualities string,
    rebalance_date date, universe_count bigint, composite_count bigint, composite_coverage_pct double
"""
PROVENANCE_SCHEMA = """
    snapshot_id string, schema_version int, allow_observed_universe boolean,
    annual_age_limit int, shares_age_limit int, quarter_age_limit int, validation string, warning_count bigint,
    row_count bigint, ifrs_row_count bigint,
    missing_cik_rows bigint, missing_sector_rows bigint, missing_signal_price_rows bigint,
    latest_date date, universe_count bigint, composite_count bigint, research_signal_count bigint,
    before_composite_count bigint, before_value_count bigint
"""
PERIOD_SCHEMA = """
    rebalance_date date, quintile int, entry_date date, exit_date date, position_count bigint, priced_count bigint,
    gross_return double, traded_weight double, net_return double, status string
"""


def daily_ingestion(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily ingestion and return the outcome for each current and former member."""
    return run_daily_ingestion(Warehouse.scratch(spark, data_dir), as_of)


def score_build(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Write and validate a build, then read back its monthly pillar and composite scores."""
    return run_score_build(Warehouse.scratch(spark, data_dir), policy)["composite"]


def score_build_observed(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Run the score build in research mode, which also includes observed and live membership."""
    return score_build(spark, data_dir, replace(policy, allow_observed_universe=True))


def coverage_report(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return a build's score coverage and missing inputs per period and sector, and export them as CSV."""
    return export_coverage(write_layers(Warehouse.scratch(spark, data_dir), policy))


def quality_gate_run(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the status of each input and build quality gate, except the one reported by check_built_tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _, report = run_build_with_input_checks(
        warehouse, policy, warehouse.landing.read("signal_snapshot")
    )
    return report.table().filter(f"gate <> '{TABLE_GATE}'")


def build_manifest(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Summarise a build's manifest: policy, validation status and latest coverage. An empty build returns no rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build, _ = run_build_with_input_checks(
        warehouse, policy, warehouse.landing.read("signal_snapshot")
    )
    manifest = build.manifest()
    recorded_policy = Policy.from_json(manifest["policy"])
    latest_coverage = manifest["latest_coverage"]
    if latest_coverage is None:
        return create_small_dataframe(spark, [], MANIFEST_SCHEMA)
    summary_row = (
        manifest["run_id"],
        datetime.fromisoformat(manifest["generated_at"]),
        recorded_policy.allow_observed_universe,
        *astuple(recorded_policy.limits),
        manifest["validation"],
        manifest["warning_count"],
        ",".join(manifest["membership_qualities"]),
        date.fromisoformat(latest_coverage["rebalance_date"]),
        latest_coverage["universe_count"],
        latest_coverage["composite_count"],
        latest_coverage["composite_coverage_pct"],
    )
    return create_small_dataframe(spark, [summary_row], MANIFEST_SCHEMA)


def research_audit(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Audit a new build, write the reports, then publish and return its research sample."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return run_research_audit(warehouse, run_score_build(warehouse, policy)).sample


def scheduled_refresh_and_score(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Run the full pipeline in research mode and return the published counts per period; empty without signals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    try:
        run_refresh_and_score(warehouse, replace(policy, allow_observed_universe=True))
    except NoSignalError as exc:
        log.error("nothing was published: %s", exc)
        return summarise_snapshot(
            create_small_dataframe(spark, [], SIGNAL_SNAPSHOT_SCHEMA)
        )
    return summarise_snapshot(load_snapshot(warehouse.snapshots))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a factor study and report return, risk and turnover per score quintile and trading cost."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return run_factor_study(
        warehouse, warehouse.landing.read("signal_snapshot")
    ).tables["summary"]


def build_and_backtest(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    cost_bps: int = frozen_study.DEFAULT_COST_BPS,
) -> DataFrame:
    """Build, freeze and backtest scores, and return the monthly quintile portfolios; empty without signals."""
    try:
        study = frozen_study.run_build_and_backtest(
            Warehouse.scratch(spark, data_dir), policy, cost_bps
        )
    except NoSignalError as exc:
        log.error("nothing was published: %s", exc)
        return create_small_dataframe(spark, [], PERIOD_SCHEMA)
    return study["portfolio_periods"]
