"""Score build job: write every layer, run the quality gates, write the manifest, then promote the build."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.errors import QualityGateError
from factorloom.policy import Policy
from factorloom.quality import gates
from factorloom.quality.gates import BUILD_GATES, Checks, GateReport
from factorloom.research.coverage import (
    SECTOR_PERIOD,
    compute_build_coverage,
    select_period_totals,
    select_sector_rows,
)
from factorloom.research.diagnostics import flag_input_issues
from factorloom.scoring.build import Build, write_layers
from factorloom.sources.archive import put_in_service, write_manifest
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import merge_captures
from factorloom.vocabulary import PANEL_KEY


def run_score_build(warehouse: Warehouse, policy: Policy) -> Build:
    """Create and promote a new build. An empty grid or an invalid table raises QualityGateError before promotion."""
    build = _write_build(warehouse, policy)
    promote_build(
        warehouse,
        build,
        _run_gates_and_write_manifest(build, gates.get_build_checks(build)),
    )
    return build


def run_build_with_input_checks(
    warehouse: Warehouse, policy: Policy, received_snapshot: DataFrame | None = None
) -> tuple[Build, GateReport]:
    """Create a build and validate its inputs and outputs. The caller decides whether to call `promote_build`."""
    build = _write_build(warehouse, policy)
    checks = {
        **gates.get_input_checks(warehouse, build, received_snapshot),
        **gates.get_build_checks(build),
    }
    return build, _run_gates_and_write_manifest(build, checks)


def promote_build(warehouse: Warehouse, build: Build, report: GateReport) -> None:
    """Make this the active build if all BUILD_GATES pass. Input check failures do not block promotion."""
    if failed_gates := [
        gate for gate in BUILD_GATES if gate not in report.with_status("pass")
    ]:
        raise QualityGateError(
            f"build {build.run_id} failed {', '.join(failed_gates)}; see {report.folder.path}"
        )
    put_in_service(warehouse.builds, build.folder)


def export_coverage(build: Build) -> DataFrame:
    """Write period, sector and row-level coverage CSVs to the build's folder and return the coverage DataFrame."""
    coverage = checkpoint(compute_build_coverage(build["panel"]))
    reports_folder = build.folder / "reports"
    run_concurrently(
        build.folder.spark,
        lambda: (reports_folder / "coverage_by_period").write_csv(
            select_period_totals(coverage), ["rebalance_date"]
        ),
        lambda: (reports_folder / "coverage_by_sector").write_csv(
            select_sector_rows(coverage), SECTOR_PERIOD
        ),
        lambda: (reports_folder / "input_flags").write_csv(
            flag_input_issues(build["panel"]), PANEL_KEY
        ),
    )
    return coverage


def _write_build(warehouse: Warehouse, policy: Policy) -> Build:
    if policy.allow_observed_universe:
        merge_captures(warehouse, warehouse.landing.read("universe_captures"))
    return write_layers(warehouse, policy)


def _run_gates_and_write_manifest(build: Build, checks: Checks) -> GateReport:
    """Run the quality gates and write the build manifest, even if validation fails."""
    report, latest_coverage, membership_labels = run_concurrently(
        build.folder.spark,
        lambda: gates.run_gates(build.folder / "violations", checks),
        lambda: _get_latest_coverage(build),
        build["composite"].select("membership_quality").distinct().collect,
    )
    write_manifest(
        build.folder,
        run_id=build.run_id,
        policy=build.policy.to_json(),
        validation="failed" if report.with_status("error") else "passed",
        warning_count=len(report.with_status("warn")),
        gates={
            gate: {"violations": count, "status": report.status(gate)}
            for gate, count in report.counts.items()
        },
        membership_qualities=sorted(label for (label,) in membership_labels),
        latest_coverage=latest_coverage,
        tables={name: build[name].schema.toDDL() for name in sorted(build.tables)},
    )
    return report


def _get_latest_coverage(build: Build) -> dict[str, Any] | None:
    latest_date = build["grid"].agg(F.max("rebalance_date")).first()[0]
    if latest_date is None:
        return None
    return (
        select_period_totals(
            compute_build_coverage(
                build["panel"].filter(F.col("rebalance_date") == latest_date)
            )
        )
        .first()
        .asDict()
    )
