"""Summary report used to sign off a research sample."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.errors import QualityGateError, NoSignalError, RefusedError
from factorloom.functions.rules import explode_matches
from factorloom.operators.joins import get_latest_rows
from factorloom.policy import AgeLimits
from factorloom.research.diagnostics import STATUSES
from factorloom.sources.scratch import create_small_dataframe
from factorloom.vocabulary import PANEL_KEY

ROW_CHECKS = {
    "rows": "true",
    "missing_cik_rows": "cik IS NULL",
    "missing_sector_rows": "sector IS NULL",
    "missing_signal_price_rows": "signal_price IS NULL",
    "research_signal_rows": "is_research_signal_eligible",
}
KNOWN_LIMITATIONS = [
    "Each ticker carries its present sector on all dates.",
    "Members without prices stay in the universe but cannot become signals.",
    "Only us-gaap concepts are mapped, and a related concept never replaces a missing one.",
]


@dataclass(frozen=True)
class Assessment:
    """Row counts by section and item. Both come from fixed sets of values, so the result is small."""

    counts: dict[str, dict[str, int]]
    limits: AgeLimits
    generated_at: datetime

    @property
    def failure(self) -> RefusedError | None:
        if duplicate_count := self.counts["checks"]["duplicate_keys"]:
            return QualityGateError(
                f"{duplicate_count} keys occur more than once in the sample"
            )
        if not self.counts["checks"]["research_signal_rows"]:
            return NoSignalError(
                f"no row of the sample is a usable signal under {self.limits}"
            )
        return None

    def to_json(self) -> dict[str, Any]:
        return {
            "generated_at": self.generated_at.isoformat(),
            "age_limits": asdict(self.limits),
            "passed": self.failure is None,
            "failure": self.failure and str(self.failure),
            "counts": self.counts,
            "known_limits": KNOWN_LIMITATIONS,
        }

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (section, *entry)
            for section, items in self.counts.items()
            for entry in items.items()
        ]
        return create_small_dataframe(
            spark, rows, "section string, item string, row_count bigint"
        )


def assess_sample(sample: DataFrame, limits: AgeLimits) -> Assessment:
    """Count integrity violations and membership labels across all dates, and factor statuses on the latest date."""
    latest_rows = get_latest_rows(sample, "rebalance_date")
    statuses = latest_rows.select(
        *(F.col(name).alias(name.removesuffix("_status")) for name in STATUSES)
    )
    duplicate_keys = sample.groupBy(*PANEL_KEY).count().filter("count > 1")
    section_items = (
        statuses.unpivot([], None, "section", "item")
        .union(sample.select(F.lit("membership"), "membership_quality"))
        .union(sample.select(F.lit("checks"), explode_matches(ROW_CHECKS)))
        .union(duplicate_keys.select(F.lit("checks"), F.lit("duplicate_keys")))
    )
    counts = {"checks": dict.fromkeys([*ROW_CHECKS, "duplicate_keys"], 0)}
    for section, item, count in (
        section_items.groupBy("section", "item").count().collect()
    ):
        counts.setdefault(section, {})[item] = count
    return Assessment(counts, limits, datetime.now(UTC))
