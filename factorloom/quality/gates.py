"""Quality gates: run checks concurrently, write and count their violations, and report pass, warn or error."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.ingestion.sectors import read_current_sectors
from factorloom.quality import build_checks, input_checks
from factorloom.quality.score_checks import find_panel_violations
from factorloom.quality.table_checks import find_table_violations
from factorloom.scoring.build import Build
from factorloom.scoring.grid import filter_eligible_windows
from factorloom.sources.location import Location
from factorloom.sources.scratch import create_small_dataframe
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_current_members, get_universe_versions
from factorloom.universe.history import build_timeline

# Input failures are only reported. Failures in a build's output tables also block its promotion.
SCORE_GATES = ("score_keys", "score_formulas", "score_provenance", "score_bounds")
TABLE_GATE = "built_tables"
BUILD_GATES = ["annual_facts", "grid", "factor_availability", *SCORE_GATES, TABLE_GATE]
# Maximum violation count at which a gate reports a warning rather than an error.
WARNING_THRESHOLDS = {"input_coverage": math.inf, "vendor_prices": 500}
VIOLATION_SCHEMA = "gate string, record string"

# Maps gate names to checks that return violating rows. A check covering several gates must return a `gate` column.
Checks = Mapping[str | tuple[str, ...], Callable[[], DataFrame]]


@dataclass(frozen=True)
class GateReport:
    folder: Location
    counts: Mapping[str, int]

    def status(self, gate: str) -> str:
        if self.counts[gate] == 0:
            return "pass"
        return (
            "warn" if self.counts[gate] <= WARNING_THRESHOLDS.get(gate, 0) else "error"
        )

    def with_status(self, status: str) -> list[str]:
        return [gate for gate in self.counts if self.status(gate) == status]

    def table(self) -> DataFrame:
        rows = [(gate, count, self.status(gate)) for gate, count in self.counts.items()]
        return create_small_dataframe(
            self.folder.spark,
            rows,
            "gate string, violation_count bigint, status string",
        )

    def violations(self, gate: str) -> DataFrame:
        """Return the rows that violated a gate, each as a JSON `record`."""
        return _read_violations(self.folder).filter(F.col("gate") == gate)


def run_gates(folder: Location, checks: Checks) -> GateReport:
    """Run all checks without failing fast and write their violations. The report covers only the gates in `checks`."""
    checks_by_gates = {
        (gates,) if isinstance(gates, str) else gates: check
        for gates, check in checks.items()
    }

    def write_violations(gates: tuple[str, ...]) -> None:
        violations = checks_by_gates[gates]()
        gate = F.col("gate") if len(gates) > 1 else F.lit(gates[0]).alias("gate")
        record = F.to_json(F.struct(*violations.drop("gate").columns)).alias("record")
        violations.select(gate, record).write.parquet((folder / "-".join(gates)).path)

    run_concurrently(
        folder.spark, *(partial(write_violations, gates) for gates in checks_by_gates)
    )
    violation_counts = dict(_read_violations(folder).groupBy("gate").count().collect())
    return GateReport(
        folder,
        {
            gate: violation_counts.get(gate, 0)
            for gates in checks_by_gates
            for gate in gates
        },
    )


def get_build_checks(build: Build) -> Checks:
    """Return the checks for BUILD_GATES."""
    allow_observed = build.policy.allow_observed_universe
    return {
        "annual_facts": lambda: build_checks.find_annual_fact_violations(
            build["first_reported_facts"]
        ),
        "grid": lambda: find_panel_violations(
            build["grid"],
            filter_eligible_windows(build["membership"], allow_observed),
            allow_observed,
        ),
        "factor_availability": lambda: build_checks.find_factor_input_violations(build),
        SCORE_GATES: lambda: build_checks.find_score_table_violations(build),
        # identifier_quality is copied from the membership history, so a null is an input issue, not a build failure.
        TABLE_GATE: lambda: find_table_violations(build).filter(
            "column_name <> 'identifier_quality'"
        ),
    }


def get_input_checks(
    warehouse: Warehouse, build: Build, received_snapshot: DataFrame | None = None
) -> Checks:
    """Return the checks for a build's inputs. Column rules also apply to `received_snapshot`, if given."""
    prices = warehouse.prices.read()
    history = warehouse.membership_history.read()
    tables = {
        "daily_prices": prices,
        "company_facts": warehouse.facts.read(),
        "membership_history": history,
        "universe_captures": warehouse.landing.read("universe_captures"),
        "sector_fetches": warehouse.landing.read("sector_fetches"),
    }
    if received_snapshot is not None:
        tables["signal_snapshot"] = received_snapshot

    def check_member_sectors() -> DataFrame:
        return input_checks.find_members_without_sector(
            get_current_members(warehouse), read_current_sectors(warehouse)
        )

    def check_input_coverage() -> DataFrame:
        return input_checks.find_missing_grid_inputs(
            build["panel"].withColumn("missing_price", F.isnull("price"))
        )

    return {
        "column_rules": lambda: input_checks.find_column_violations(tables),
        "unique_prices": lambda: input_checks.duplicate_keys({"daily_prices": prices}),
        "positive_prices": lambda: input_checks.find_price_violations(
            build["adjusted_prices"], ["not_positive"]
        ),
        "vendor_prices": lambda: input_checks.find_price_violations(
            build["adjusted_prices"], ["vendor_mismatch"]
        ),
        "membership_windows": lambda: input_checks.find_window_violations(
            build_timeline(history, get_universe_versions(warehouse))
        ),
        "member_sectors": check_member_sectors,
        "input_coverage": check_input_coverage,
    }


def _read_violations(folder: Location) -> DataFrame:
    return folder.spark.read.schema(VIOLATION_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )
