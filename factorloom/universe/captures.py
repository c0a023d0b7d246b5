"""The current universe and its SCD Type 2 history, built from captures (timestamped membership snapshots)."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.errors import EmptyResultError
from factorloom.functions.text import normalise_text
from factorloom.operators.joins import deduplicate_by_key, get_latest_rows
from factorloom.operators.versions import merge_scd2_history, build_scd2_history
from factorloom.sources.scratch import checkpoint, create_small_dataframe
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.identifiers import resolve_constituents, validate_registry
from factorloom.universe.member_lists import get_latest_members

log = logging.getLogger(__name__)

IDENTITY = ["company", "cik"]


def clean_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate by capture and ticker, normalising case and padding so that they never create a new version."""
    cleaned = captures.select(
        *(normalise_text(name).alias(name) for name in ["ticker", *IDENTITY]),
        "captured_at",
    )
    return deduplicate_by_key(
        cleaned,
        ["ticker", "captured_at"],
        [F.asc_nulls_last("cik"), F.asc_nulls_last("company")],
    )


def refresh_universe(warehouse: Warehouse, as_of: date) -> None:
    """Overwrite the current universe with the latest member list. Raise without writing if the list is empty."""
    landing = warehouse.landing
    members = resolve_constituents(
        get_latest_members(landing.read("member_lists")),
        landing.read("issuer_directory"),
        validate_registry(landing.read("identifier_registry")),
        as_of,
    )
    members = checkpoint(members)
    if members.isEmpty():
        raise EmptyResultError(
            "the newest member list names no ticker; the stored universe is kept"
        )
    warehouse.universe.replace(members)


def merge_captures(warehouse: Warehouse, captures: DataFrame) -> list[datetime]:
    """Merge captures newer than the last applied capture into the universe history.

    The applied timestamps are committed together with the rows, so the merge is idempotent. Out-of-order captures
    would change closed versions, so they are skipped. Their timestamps are written to the `late_captures` report
    and returned.
    """
    table = warehouse.universe_history
    applied_times = _get_applied_capture_times(warehouse)
    pending_times = {
        ts for (ts,) in captures.select("captured_at").dropna().distinct().collect()
    } - set(applied_times)
    late_times = sorted(
        ts for ts in pending_times if applied_times and ts < applied_times[-1]
    )
    if late_times:
        log.warning(
            "%d captures came too late to enter the universe history, the first of %s",
            len(late_times),
            late_times[0],
        )
        late_captures = create_small_dataframe(
            warehouse.spark, zip(late_times), "captured_at timestamp_ntz"
        )
        warehouse.report("late_captures", ["captured_at"]).replace(late_captures)
    if not applied_times:
        table.replace(
            build_scd2_history(clean_captures(captures), "ticker", IDENTITY),
            applied=sorted(pending_times),
        )
    elif new_times := sorted(pending_times.difference(late_times)):
        history = merge_scd2_history(
            table.read(),
            _timestamp_ntz_literal(applied_times[-1]),
            clean_captures(captures),
            "ticker",
            IDENTITY,
        )
        table.replace(history, applied=applied_times + new_times)
    return late_times


def capture_universe(warehouse: Warehouse, as_of: date) -> list[datetime]:
    """Merge the landed captures, followed by the stored universe as a capture dated no earlier than `as_of`.

    Return the timestamps of any late captures.
    """
    landed = warehouse.landing.read("universe_captures")
    prior_times = [
        ts
        for ts in (
            *_get_applied_capture_times(warehouse),
            _get_latest_capture_time(landed),
        )
        if ts
    ]
    captured_at = max(
        [
            datetime.combine(as_of, time.min),
            *(ts + timedelta(seconds=1) for ts in prior_times),
        ]
    )
    current = warehouse.universe.read().select(
        "ticker", *IDENTITY, _timestamp_ntz_literal(captured_at).alias("captured_at")
    )
    return merge_captures(warehouse, landed.unionByName(current))


def get_universe_versions(warehouse: Warehouse) -> DataFrame:
    """Return the stored universe history, or build it from the landed captures if it does not exist yet."""
    if warehouse.universe_history.exists():
        return warehouse.universe_history.read()
    return build_scd2_history(
        clean_captures(warehouse.landing.read("universe_captures")), "ticker", IDENTITY
    )


def get_current_members(warehouse: Warehouse) -> DataFrame:
    """Return the open versions of the universe history, which are the members of the latest capture."""
    if warehouse.universe_history.exists():
        members = warehouse.universe_history.read().filter("valid_to IS NULL")
    else:
        members = clean_captures(
            get_latest_rows(warehouse.landing.read("universe_captures"), "captured_at")
        )
    return members.select("ticker", *IDENTITY)


def _get_applied_capture_times(warehouse: Warehouse) -> list[datetime]:
    return [
        datetime.fromisoformat(ts)
        for ts in warehouse.universe_history.notes().get("applied", [])
    ]


def _get_latest_capture_time(captures: DataFrame) -> datetime | None:
    return captures.agg(F.max("captured_at")).first()[0]


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. A plain datetime literal would be interpreted in the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
