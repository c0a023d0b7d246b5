"""Validation of a serving snapshot before downstream use."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.errors import SnapshotError
from factorloom.functions.numbers import all_finite
from factorloom.functions.rules import Rules, count_matches
from factorloom.operators.calendar import collect_by_date
from factorloom.policy import AgeLimits
from factorloom.research.publishing import PERIOD_COUNTS, SCHEMA_VERSION, period_summary
from factorloom.research.sample import is_signal
from factorloom.scoring.scores import HAS_ALL_PILLARS, PILLAR_MEAN
from factorloom.sources.archive import read_manifest, served_id
from factorloom.sources.location import Location
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from factorloom.sources.scratch import create_small_dataframe
from factorloom.vocabulary import PANEL_KEY, SCORES

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = [*SCORES, "signal_price"]
# A snapshot may have been serialised as text, so its composite score gets a looser tolerance than a build's.
ABSOLUTE_TOLERANCE = 1e-10
RELATIVE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SnapshotCheckResult:
    """Violation counts per check, plus snapshot-level errors."""

    violations: dict[str, int]
    faults: list[str]

    @property
    def refusals(self) -> list[str]:
        return [
            *(check for check, count in self.violations.items() if count),
            *self.faults,
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(check, count, count == 0) for check, count in self.violations.items()]
        return create_small_dataframe(
            spark, rows, "check_name string, violation_count bigint, passed boolean"
        )


def check_snapshot(
    records: DataFrame, manifest: dict[str, Any] | None = None
) -> SnapshotCheckResult:
    """Validate the records in one pass, treating NaN as null, then check them against the manifest, if given.

    A missing or mistyped column raises SnapshotError immediately, because all other checks depend on the schema.
    """
    required = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SIGNAL_SNAPSHOT_SCHEMA)
    }
    if missing := required - set(records.dtypes):
        raise SnapshotError(
            f"the snapshot lacks these columns or has them in another type: {sorted(missing)}"
        )

    rules = _row_rules(AgeLimits(**(manifest or {}).get("age_limits", {})))
    metrics = {
        **PERIOD_COUNTS,
        "keyless": "rebalance_date IS NULL OR ticker IS NULL",
        **rules,
    }
    counts_by_date = (
        records.withColumns(
            {name: F.expr(f"nanvl({name}, NULL)") for name in NUMERIC_COLUMNS}
        )
        .groupBy(*PANEL_KEY)
        .agg(*count_matches(metrics))
        .withColumn("unique_keys", F.expr("universe_count - 1"))
        .groupBy("rebalance_date")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ["unique_keys", *metrics]))
    )
    periods = collect_by_date(counts_by_date, "rebalance_date")

    violations = {"has_rows": int(not periods)}
    violations |= {
        name: sum(period[name] for period in periods)
        for name in ["unique_keys", *rules]
    }
    errors = (
        ["a record lacks its date or ticker"]
        if any(period["keyless"] for period in periods)
        else []
    )
    result = SnapshotCheckResult(
        violations,
        errors + ([] if manifest is None else _find_manifest_errors(manifest, periods)),
    )
    if result.refusals:
        log.error("the snapshot is refused: %s", "; ".join(result.refusals))
    return result


def load_snapshot(archive: Location, snapshot_id: str | None = None) -> DataFrame:
    """Load a snapshot, defaulting to the one currently served. Raise SnapshotError if any check fails."""
    snapshot_id = snapshot_id or served_id(archive)
    if snapshot_id is None:
        raise SnapshotError(f"no snapshot is in service in {archive.path}")
    manifest = read_manifest(archive / snapshot_id)
    records = archive.spark.read.parquet(
        (archive / snapshot_id / manifest["records"]).path
    )
    if errors := check_snapshot(records, manifest).refusals:
        raise SnapshotError(
            f"snapshot {snapshot_id} is inconsistent: {'; '.join(errors)}"
        )
    return records.select(*manifest.get("columns", records.columns))


def _row_rules(limits: AgeLimits) -> Rules:
    tolerance = f"{ABSOLUTE_TOLERANCE} + {RELATIVE_TOLERANCE} * abs(composite_score)"
    return {
        "flags_present": "is_score_eligible IS NULL OR is_research_signal_eligible IS NULL",
        "no_infinity": " OR ".join(
            f"abs({name}) = double('inf')" for name in NUMERIC_COLUMNS
        ),
        "composite_presence": f"(composite_score IS NOT NULL) <> {HAS_ALL_PILLARS}",
        "composite_formula": all_finite(SCORES)
        & F.expr(f"abs(composite_score - {PILLAR_MEAN}) > {tolerance}"),
        "score_flag": f"is_score_eligible <> {HAS_ALL_PILLARS}",
        "signal_flag": F.col("is_research_signal_eligible")
        != is_signal(limits, HAS_ALL_PILLARS),
    }


def _find_manifest_errors(manifest: dict[str, Any], periods: list[Row]) -> list[str]:
    row_count = sum(period["universe_count"] for period in periods)
    latest = period_summary(periods[-1]) if periods else None
    checks = {
        f"the manifest is not of version {SCHEMA_VERSION}": manifest.get(
            "schema_version"
        )
        != SCHEMA_VERSION,
        "the manifest lacks an id or a source": not (
            manifest.get("snapshot_id") and manifest.get("source")
        ),
        "the manifest has no time with a zone": not _is_tz_aware_timestamp(
            manifest.get("generated_at")
        ),
        "the row count differs from the manifest": manifest.get("row_count")
        != row_count,
        "the latest period differs from the manifest": manifest.get("latest") != latest,
    }
    return [message for message, failed in checks.items() if failed]


def _is_tz_aware_timestamp(value: Any) -> bool:
    try:
        return datetime.fromisoformat(value).tzinfo is not None
    except (TypeError, ValueError):
        return False
