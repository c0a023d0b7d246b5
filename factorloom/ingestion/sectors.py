"""Refresh the sector table. A run is one calendar day of fetches, and a fetch with no sector counts as failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.text import normalise_text
from factorloom.operators.calendar import broadcast_by_date
from factorloom.operators.joins import deduplicate_by_key
from factorloom.sources.warehouse import Warehouse

MIN_SUCCESS_PERCENT = 90


def _clean_fetches(fetches: DataFrame) -> DataFrame:
    normalised_cols = {
        name: normalise_text(name) for name in ("ticker", "sector", "industry")
    }
    return fetches.withColumns(
        {**normalised_cols, "run_date": F.expr("date(fetched_at)")}
    )


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that have a sector, normalised and with `run_date` added."""
    return _clean_fetches(fetches).filter("sector IS NOT NULL")


def _aggregate_fetch_attempts(fetches: DataFrame) -> DataFrame:
    return (
        _clean_fetches(fetches)
        .groupBy("run_date", "ticker")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.isnotnull("sector")).alias("fetched"),
        )
    )


def get_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Return each run's tickers with no successful fetch, along with their attempt counts."""
    return _aggregate_fetch_attempts(fetches).filter("NOT fetched").drop("fetched")


def validate_runs(fetches: DataFrame) -> DataFrame:
    """Return ticker counts per run, with `written` (meets the success threshold) and `complete` (no failures) flags.

    A high failure rate suggests a vendor outage, in which case even the successful responses are unreliable.
    """
    return (
        _aggregate_fetch_attempts(fetches)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("requested_count"),
            F.count_if("fetched").alias("fetched_count"),
        )
        .selectExpr(
            "*",
            "requested_count - fetched_count AS failed_count",
            f"100 * fetched_count >= {MIN_SUCCESS_PERCENT} * requested_count AS written",
            "fetched_count = requested_count AS complete",
        )
    )


def upsert_sectors(stored_sectors: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """Return the sector table with all accepted runs upserted. Tickers without an update keep their existing row.

    The latest record per ticker is kept, so the upsert is idempotent and applies any number of runs in one pass.
    """
    accepted_runs = validate_runs(fetches).filter("written").select("run_date")
    updates = get_successful_fetches(fetches).join(
        broadcast_by_date(accepted_runs), "run_date", "left_semi"
    )
    candidates = (
        updates if stored_sectors is None else updates.unionByName(stored_sectors)
    )
    latest = deduplicate_by_key(
        candidates,
        ["ticker"],
        [F.desc("fetched_at"), "sector", F.asc_nulls_last("industry")],
    )
    return latest.select("ticker", "sector", "industry", "run_date", "fetched_at")


def refresh_sectors(warehouse: Warehouse) -> None:
    """Upsert landed runs into the sector table and write the run summary and failed ticker reports."""
    fetches = warehouse.landing.read("sector_fetches")
    stored_sectors = warehouse.sectors.read() if warehouse.sectors.exists() else None
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.sectors.replace(upsert_sectors(stored_sectors, fetches)),
        lambda: warehouse.report("sector_runs", ["run_date"]).replace(
            validate_runs(fetches)
        ),
        lambda: warehouse.report("sector_failures", ["run_date", "ticker"]).replace(
            get_failed_fetches(fetches)
        ),
    )


def read_current_sectors(warehouse: Warehouse) -> DataFrame:
    """Read the sector table, or derive it from the landed fetches if it does not exist yet."""
    if warehouse.sectors.exists():
        return warehouse.sectors.read()
    return upsert_sectors(None, warehouse.landing.read("sector_fetches"))
