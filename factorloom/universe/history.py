"""Membership history import, identifier resolution and backfill, plus the timeline that adds live versions.

Each job validates first and reports its findings. The stored history is overwritten only if all checks pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.rules import first_match
from factorloom.functions.text import blank_to_null, blanks_to_null
from factorloom.operators.intervals import flag_overlaps
from factorloom.sources import schemas
from factorloom.sources.location import Location
from factorloom.sources.scratch import checkpoint
from factorloom.sources.tables import CsvTable
from factorloom.sources.warehouse import HISTORY_ORDER, Warehouse
from factorloom.universe.captures import get_current_members
from factorloom.universe.identifiers import (
    enrich_history,
    manual_window_rules,
    validate_registry,
)
from factorloom.universe.member_lists import (
    get_first_versions,
    build_observation_windows,
)
from factorloom.vocabulary import EFFECTIVE, HISTORY_LABELS, LIVE_OBSERVATION

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryUpdate:
    """The rows a job validated and any reasons for rejecting the write. The job succeeded if there are none."""

    rows: DataFrame
    refusals: list[str]

    @property
    def succeeded(self) -> bool:
        return not self.refusals


def validate_history(history: DataFrame) -> DataFrame:
    """Convert blank strings to null and add each row's first validation error as `problem`.

    Both rows of an overlap or duplicate start date are flagged.
    """
    row_error = first_match(
        {
            "missing_ticker": "ticker IS NULL",
            **manual_window_rules(),
            "bad_label": F.isnull("membership_quality")
            | ~F.col("membership_quality").isin(HISTORY_LABELS),
        }
    )
    overlap_error = first_match(
        {
            "duplicate_start": "repeats_start",
            "overlap": "overlaps_earlier OR overlaps_later",
        }
    )
    validated = blanks_to_null(history).withColumn("problem", row_error)
    flagged = flag_overlaps(validated, "ticker", F.isnull("problem"))
    return flagged.select(
        *history.columns, F.coalesce("problem", overlap_error).alias("problem")
    )


def import_history(
    warehouse: Warehouse, input_path: str, output_path: str | None = None
) -> HistoryUpdate:
    """Overwrite the history from a CSV file, writing to `output_path` if given and to the warehouse otherwise."""
    imported = Location(warehouse.spark, input_path).read_csv(
        schemas.MEMBERSHIP_HISTORY_SCHEMA
    )
    validated = checkpoint(validate_history(imported))
    failures = {
        "some windows are invalid": _report_problems(warehouse, validated),
        "the file is empty": validated.isEmpty(),
    }
    return _write_if_valid(
        failures, _resolve_target_table(warehouse, output_path), validated
    )


def resolve_history_identifiers(warehouse: Warehouse) -> HistoryUpdate:
    """Fill the stored history's missing issuer ids from the registry, unless the two conflict."""
    history = blanks_to_null(warehouse.membership_history.read())
    enriched = checkpoint(enrich_history(history, _load_registry(warehouse)))
    has_conflicts, has_problems = run_concurrently(
        warehouse.spark,
        lambda: _report_conflicts(warehouse, enriched),
        lambda: _report_problems(warehouse, validate_history(history)),
    )
    failures = {
        "some issuer ids contradict the registry": has_conflicts,
        "some windows are invalid": has_problems,
    }
    return _write_if_valid(failures, warehouse.membership_history, enriched)


def backfill_history(
    warehouse: Warehouse, cutoff_date: date, output_path: str | None = None
) -> HistoryUpdate:
    """Rebuild the history from the monthly lists up to `cutoff_date`. Effective dates are never overwritten."""
    member_lists = warehouse.landing.read("member_lists")
    first_versions = checkpoint(get_first_versions(member_lists))
    windows = build_observation_windows(
        member_lists, first_versions, get_current_members(warehouse), cutoff_date
    )
    enriched = checkpoint(enrich_history(windows, _load_registry(warehouse)))
    has_problems, _, _ = run_concurrently(
        warehouse.spark,
        lambda: _report_problems(warehouse, validate_history(enriched.drop("outcome"))),
        lambda: _report_conflicts(warehouse, enriched),
        lambda: warehouse.report("unusable_lists", ["list_month"]).replace(
            first_versions.filter("status <> 'ok'")
        ),
    )
    target = _resolve_target_table(warehouse, output_path)
    has_effective_dates = (
        target.exists()
        and not target.read().filter(f"membership_quality = '{EFFECTIVE}'").isEmpty()
    )
    failures = {
        "no usable list was published by the cut-off": enriched.isEmpty(),
        "some windows are invalid": has_problems,
        "the stored history has effective dates": has_effective_dates,
    }
    return _write_if_valid(failures, target, enriched.drop("outcome"))


def build_timeline(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Append the live universe versions to the membership history.

    A version is valid from the day after it was captured and never before the history ends, which avoids
    look-ahead bias from backdating current members.
    """
    history_end = history.select(F.max("valid_to")).scalar()
    live_windows = versions.select(
        "ticker",
        "cik",
        "company",
        F.greatest(F.expr("date_add(date(valid_from), 1)"), history_end).alias(
            "valid_from"
        ),
        F.expr("date_add(date(valid_to), 1) AS valid_to"),
        F.lit(LIVE_OBSERVATION).alias("membership_quality"),
        F.lit("current_mapping").alias("identifier_quality"),
    ).filter("valid_to IS NULL OR valid_from < valid_to")
    return (
        history.withColumn("cik", blank_to_null("cik"))
        .drop("source_url")
        .unionByName(live_windows)
    )


def _load_registry(warehouse: Warehouse) -> DataFrame:
    return validate_registry(warehouse.landing.read("identifier_registry"))


def _resolve_target_table(warehouse: Warehouse, path: str | None) -> CsvTable:
    return (
        CsvTable(Location(warehouse.spark, path), HISTORY_ORDER)
        if path
        else warehouse.membership_history
    )


def _report_problems(warehouse: Warehouse, validated: DataFrame) -> bool:
    return _write_report(
        warehouse, "membership_problems", validated.filter("problem IS NOT NULL")
    )


def _report_conflicts(warehouse: Warehouse, enriched: DataFrame) -> bool:
    return _write_report(
        warehouse, "identifier_conflicts", enriched.filter("outcome = 'conflict'")
    )


def _write_report(warehouse: Warehouse, name: str, df: DataFrame) -> bool:
    """Write a report and return whether it contains any rows."""
    report = warehouse.report(name, HISTORY_ORDER)
    report.replace(df)
    return not report.read().isEmpty()


def _write_if_valid(
    failures: dict[str, bool], target: CsvTable, df: DataFrame
) -> HistoryUpdate:
    rejection_reasons = [reason for reason, failed in failures.items() if failed]
    if rejection_reasons:
        log.error(
            "the membership history was not replaced: %s", "; ".join(rejection_reasons)
        )
    else:
        target.replace(df.drop("problem", "outcome"))
    return HistoryUpdate(df, rejection_reasons)
