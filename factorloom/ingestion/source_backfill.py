"""Backfill filings for every issuer in the membership history and record the status of each source."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.rules import count_matches, first_match
from factorloom.ingestion import filings
from factorloom.ingestion.sectors import read_current_sectors
from factorloom.operators.joins import broadcast_if_small
from factorloom.sources.archive import put_in_service, write_manifest
from factorloom.sources.location import Location
from factorloom.sources.scratch import checkpoint, write_scratch_table
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUSES = ("refreshed", "unsupported_taxonomy_or_forms", "failed")


@dataclass(frozen=True)
class SourceBackfillResult:
    folder: Location
    issuers: DataFrame
    succeeded: bool


def backfill_sources(warehouse: Warehouse) -> SourceBackfillResult:
    """Replace an issuer's facts only if its document belongs to that issuer and contains supported facts.

    A failed issuer does not block the others, but marks the run as unsuccessful. Each issuer's stored profile
    comes from the latest parseable document that belongs to it.
    """
    history = warehouse.membership_history.read()
    members = broadcast_if_small(filings.member_issuers(history))
    raw_documents = warehouse.landing.read_for_parsing("fact_documents").join(
        members, "cik", "left_semi"
    )
    documents = write_scratch_table(filings.parse_documents(raw_documents))
    profiles = checkpoint(
        filings.profile_sources(filings.member_issuers(history), documents)
    )
    valid_ciks = broadcast_if_small(profiles.filter("failure IS NULL").select("cik"))
    facts = filings.store_facts(
        warehouse,
        filings.flatten_documents(documents.join(valid_ciks, "cik", "left_semi")),
    )

    warehouse.source_profiles.upsert(profiles.filter("failure IS NULL").drop("failure"))
    issuers = checkpoint(_classify_issuers(profiles, facts))
    tickers = history.filter("ticker <> ''").select("ticker").distinct()
    return _record(
        warehouse,
        issuers,
        tickers.join(read_current_sectors(warehouse), "ticker", "left_anti"),
    )


def _classify_issuers(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    status = first_match(
        {"failed": "failure IS NOT NULL", "refreshed": "count > 0"},
        "unsupported_taxonomy_or_forms",
    )
    return profiles.join(facts.groupBy("cik").count(), "cik", "left").select(
        "cik",
        status.alias("status"),
        "failure",
        "entity_name",
        F.array_join("namespaces", ",").alias("namespaces"),
        F.expr("if(failure IS NULL, coalesce(count, 0), NULL) AS fact_count"),
    )


def _record(
    warehouse: Warehouse, issuers: DataFrame, sector_gaps: DataFrame
) -> SourceBackfillResult:
    """Write the manifest. Issuers and sector gaps scale with the universe, so they go in separate JSON Lines files."""
    output_dir = warehouse.source_backfills.new_child()
    counts, _, _ = run_concurrently(
        warehouse.spark,
        issuers.agg(
            *count_matches({status: f"status = '{status}'" for status in STATUSES})
        ).first,
        lambda: issuers.write.json(
            (output_dir / "issuers").path, ignoreNullFields=False
        ),
        lambda: sector_gaps.write.json((output_dir / "sector_gaps").path),
    )
    succeeded = counts["failed"] == 0
    write_manifest(
        output_dir,
        succeeded=succeeded,
        issuer_counts=counts.asDict(),
        lists=["issuers", "sector_gaps"],
    )
    put_in_service(warehouse.source_backfills, output_dir)
    if not succeeded:
        log.warning(
            "the filings of %d issuers could not be loaded; see %s",
            counts["failed"],
            output_dir.path,
        )
    return SourceBackfillResult(output_dir, issuers, succeeded)
