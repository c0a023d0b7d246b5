"""Batch ingestion jobs and data quality checks over a landing directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.ingestion import prices, sectors, worklist
from factorloom.ingestion.source_backfill import backfill_sources
from factorloom.policy import DEFAULT_AS_OF
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_current_members


def typed_price_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw price downloads into typed rows, with a count of malformed fields per row."""
    return prices.parse_downloads(
        Landing(spark, data_dir).read_for_parsing("price_downloads")
    )


def price_truncation_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ticker's download can replace its stored history without losing any dates."""
    warehouse = Warehouse.scratch(spark, data_dir)
    downloads = prices.parse_downloads(warehouse.landing.read("price_downloads"))
    return prices.check_truncation(warehouse.prices.read(), downloads)


def price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ticker histories with the accepted downloads and return the updated price table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    prices.refresh_prices(
        warehouse, warehouse.landing.read_for_parsing("price_downloads")
    )
    return warehouse.prices.read()


def source_quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid filing sources and return the source status of every historical member."""
    return backfill_sources(Warehouse.scratch(spark, data_dir)).issuers


def sector_refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sector run meets the success threshold for writing, and whether all tickers succeeded."""
    return sectors.validate_runs(Landing(spark, data_dir).read("sector_fetches"))


def sector_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that each sector run failed to classify, with their attempt counts."""
    return sectors.get_failed_fetches(Landing(spark, data_dir).read("sector_fetches"))


def sector_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all accepted runs and return the updated sector table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sectors.refresh_sectors(warehouse)
    return warehouse.sectors.read().drop("fetched_at")


def refresh_worklist(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current and former members, flagging those due for a refresh and those missing a sector."""
    warehouse = Warehouse.scratch(spark, data_dir)
    tickers = worklist.get_tickers_to_refresh(
        get_current_members(warehouse), warehouse.membership_history.read()
    )
    tickers = worklist.with_needs_sector(
        tickers, sectors.read_current_sectors(warehouse)
    )
    return worklist.with_watermarks(tickers, warehouse.marks.read(), as_of).drop(
        "last_updated"
    )
