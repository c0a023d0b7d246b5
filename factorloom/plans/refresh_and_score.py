"""Single entry point for the end-to-end pipeline: refresh, verify, build, validate, audit and publish."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.errors import EmptyResultError
from factorloom.functions.rules import count_matches
from factorloom.ingestion.sectors import refresh_sectors
from factorloom.plans.research_audit import run_research_audit
from factorloom.plans.score_build import (
    export_coverage,
    promote_build,
    run_build_with_input_checks,
)
from factorloom.policy import Policy
from factorloom.scoring.build import Build
from factorloom.sources.location import Location
from factorloom.sources.tables import Table
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import capture_universe, refresh_universe
from factorloom.vocabulary import EFFECTIVE

log = logging.getLogger(__name__)


def run_refresh_and_score(
    warehouse: Warehouse, policy: Policy, run_name: str | None = None
) -> str:
    """Run every stage with the same policy and return the ID of the published snapshot.

    Each completed stage writes a success marker under `run_name`, which defaults to a name derived from the policy.
    A rerun skips completed stages; pass a new name to start over. The published snapshot is only
    replaced in the final step.
    """
    run_folder = warehouse.runs / (run_name or _default_run_name(policy))
    run_concurrently(
        warehouse.spark,
        lambda: _run_stage_once(
            run_folder / "universe.json", lambda: _update_universe(warehouse, policy)
        ),
        lambda: _run_stage_once(
            run_folder / "sectors.json", lambda: _update_sectors(warehouse)
        ),
    )
    build_id = _run_stage_once(
        run_folder / "build.json", lambda: _run_build_stage(warehouse, policy)
    )
    return _run_stage_once(
        run_folder / "audit.json", lambda: _run_audit_stage(warehouse, build_id)
    )


def summarise_snapshot(snapshot: DataFrame) -> DataFrame:
    """Count members, observed-only members, composite scores and research signals per rebalance date."""
    count_rules = {
        "universe_count": "true",
        "observed_count": f"membership_quality IS DISTINCT FROM '{EFFECTIVE}'",
        "composite_count": "composite_score IS NOT NULL",
        "research_signal_count": "is_research_signal_eligible",
    }
    return snapshot.groupBy("rebalance_date").agg(*count_matches(count_rules))


def _default_run_name(policy: Policy) -> str:
    mode = "observed" if policy.allow_observed_universe else "effective"
    return f"{policy.as_of}-{mode}-{policy.limits.annual}-{policy.limits.shares}-{policy.limits.quarter}"


def _run_stage_once(marker: Location, stage: Callable[[], Any]) -> Any:
    """Run a stage unless its success marker exists, and return the result stored in the marker."""
    if marker.exists():
        log.info("skipping a finished stage: %s", marker.path)
    else:
        marker.write_json({"result": stage()})
    return marker.read_json()["result"]


def _update_universe(warehouse: Warehouse, policy: Policy) -> None:
    refresh_universe(warehouse, policy.as_of)
    _require_non_empty(warehouse.universe)
    capture_universe(warehouse, policy.as_of)


def _update_sectors(warehouse: Warehouse) -> None:
    refresh_sectors(warehouse)
    _require_non_empty(warehouse.sectors)


def _require_non_empty(table: Table) -> None:
    if not table.exists() or table.read().isEmpty():
        raise EmptyResultError(f"{table.folder.path} is missing or empty")


def _run_build_stage(warehouse: Warehouse, policy: Policy) -> str:
    build, report = run_build_with_input_checks(warehouse, policy)
    export_coverage(build)
    promote_build(warehouse, build, report)
    if failed_gates := report.with_status("error"):
        log.warning(
            "the inputs break %s; see %s", ", ".join(failed_gates), report.folder.path
        )
    return build.run_id


def _run_audit_stage(warehouse: Warehouse, build_id: str) -> str:
    return run_research_audit(warehouse, Build.load(warehouse, build_id)).snapshot_id
