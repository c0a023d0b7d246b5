"""Queries that run each universe and membership job once over a landing folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.policy import DEFAULT_AS_OF
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse
from factorloom.universe import captures, history
from factorloom.universe.identifiers import validate_registry
from factorloom.universe.lineage import find_issuer_families
from factorloom.universe.member_lists import get_first_versions


def reviewed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained ticker-to-issuer registry, with `problem` set on rows excluded from lookups."""
    return validate_registry(Landing(spark, data_dir).read("identifier_registry"))


def membership_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid membership history rows that must be fixed before import."""
    validated = history.validate_history(
        Landing(spark, data_dir).read("membership_history")
    )
    return validated.filter("problem IS NOT NULL")


def first_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each monthly member list with its validation status."""
    return get_first_versions(Landing(spark, data_dir).read("member_lists"))


def universe_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh and return the current universe: the latest list's members, with issuer ids where known."""
    warehouse = Warehouse.scratch(spark, data_dir)
    captures.refresh_universe(warehouse, as_of)
    return warehouse.universe.read()


def universe_scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed captures and return the stored SCD Type 2 universe history."""
    warehouse = Warehouse.scratch(spark, data_dir)
    captures.merge_captures(warehouse, warehouse.landing.read("universe_captures"))
    return warehouse.universe_history.read()


def membership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical membership windows, extended with the live ones."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return history.build_timeline(
        warehouse.membership_history.read(), captures.get_universe_versions(warehouse)
    )


def membership_backfill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild membership windows from the monthly lists as first published, and write them as a new history."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return history.backfill_history(
        warehouse, as_of, (warehouse.root / "observed_history").path
    ).rows


def membership_resolve_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership history with issuer ids filled, confirmed or flagged as conflicts using the registry."""
    return history.resolve_history_identifiers(Warehouse.scratch(spark, data_dir)).rows


def build_issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's family of related tickers and issuers across the history, registry and captures."""
    landing = Landing(spark, data_dir)
    return find_issuer_families(
        *map(
            landing.read,
            ["membership_history", "identifier_registry", "universe_captures"],
        )
    )
