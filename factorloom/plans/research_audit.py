"""Research audit job: derive a research sample from a build, write reports and publish a snapshot."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.errors import SnapshotError
from factorloom.research.assessment import assess_sample
from factorloom.research.coverage import (
    SECTOR_PERIOD,
    select_period_totals,
    select_sector_rows,
    rank_price_gaps_by_ticker,
    compute_sample_coverage,
)
from factorloom.research.publishing import publish_snapshot
from factorloom.research.sample import (
    research_sample,
    unmapped_issuers,
    with_reporting_scope,
)
from factorloom.scoring.build import Build
from factorloom.sources.archive import put_in_service
from factorloom.sources.location import Location
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import PANEL_KEY


@dataclass(frozen=True)
class Audit:
    folder: Location
    sample: DataFrame
    snapshot_id: str


def run_research_audit(
    warehouse: Warehouse,
    build: Build | None = None,
    baseline: DataFrame | None = None,
    **age_limits: int,
) -> Audit:
    """Audit a build (the active one by default) and publish its research sample.

    `annual`, `shares` and `quarter` override the age limits in the build's manifest. A sample with duplicate
    keys or no signals raises before anything is written. The reports are promoted together, then the snapshot
    is published. The snapshot embeds the assessment and the build manifest so that it is self-describing.
    If a `baseline` snapshot is given, coverage is compared against it.
    """
    build = build or Build.load(warehouse)
    limits = replace(build.policy.limits, **age_limits)
    sample = checkpoint(
        with_reporting_scope(
            research_sample(build["panel"], limits), unmapped_issuers(warehouse)
        )
    )
    assessment = assess_sample(sample, limits)
    if assessment.failure:
        raise assessment.failure

    folder = warehouse.audits.new_child()
    period_totals = checkpoint(
        select_period_totals(compute_sample_coverage(sample, baseline))
    )
    _write_reports(folder, sample, period_totals)
    findings = {
        **assessment.to_json(),
        "latest_coverage": period_totals.orderBy(F.desc("rebalance_date"))
        .first()
        .asDict(),
    }
    (folder / "assessment.json").write_json(
        {**findings, "build": build.run_id, "build_policy": build.policy.to_json()}
    )
    put_in_service(warehouse.audits, folder)

    # Drop the timestamp for idempotency: the same build and settings must produce the same snapshot.
    del findings["generated_at"]
    provenance = {"assessment": findings, "build": build.manifest()}
    publication = publish_snapshot(
        warehouse.snapshots,
        sample,
        f"audit of build {build.run_id}",
        limits,
        **provenance,
    )
    if not publication.published:
        raise SnapshotError(
            f"{publication.non_finite_rows} rows of the sample hold NaN or infinity"
        )
    return Audit(folder, sample, publication.snapshot_id)


def _write_reports(
    folder: Location, sample: DataFrame, period_totals: DataFrame
) -> None:
    flagged_sample = sample.withColumn("missing_price", F.isnull("signal_price"))
    run_concurrently(
        folder.spark,
        lambda: (folder / "row_diagnostics").write_csv(sample, PANEL_KEY),
        lambda: (folder / "coverage_by_period").write_csv(
            period_totals, ["rebalance_date"]
        ),
        lambda: (folder / "coverage_by_sector").write_csv(
            select_sector_rows(compute_sample_coverage(sample)), SECTOR_PERIOD
        ),
        lambda: (folder / "price_gaps").write_csv(
            rank_price_gaps_by_ticker(flagged_sample), ["report_order"]
        ),
    )
