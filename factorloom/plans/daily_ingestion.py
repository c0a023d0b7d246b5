"""Daily ingestion of prices, filings and sectors, with per-ticker watermarks so that a restarted run can resume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.functions.text import normalise_text
from factorloom.ingestion.filings import flatten_documents, store_facts
from factorloom.ingestion.prices import refresh_prices
from factorloom.ingestion.sectors import refresh_sectors
from factorloom.ingestion.worklist import (
    classify_load_status,
    get_tickers_to_refresh,
    with_watermarks,
)
from factorloom.operators.joins import broadcast_if_small
from factorloom.sources.scratch import checkpoint
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_current_members


def run_daily_ingestion(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Load current and former members whose watermark has not reached `as_of`, and return each ticker's outcome.

    The loads are independent and idempotent. Watermarks are written last, so a ticker is
    only skipped once both its prices and its filings are stored.
    """
    tickers = get_tickers_to_refresh(
        get_current_members(warehouse), warehouse.membership_history.read()
    )
    worklist = checkpoint(with_watermarks(tickers, warehouse.marks.read(), as_of))
    pending_tickers = broadcast_if_small(
        worklist.filter("is_due").select("ticker", "cik")
    )

    loaded_tickers, loaded_issuers, _ = run_concurrently(
        warehouse.spark,
        lambda: _load_prices(warehouse, pending_tickers),
        lambda: _load_filings(warehouse, pending_tickers),
        lambda: refresh_sectors(warehouse),
    )
    outcomes = checkpoint(
        classify_load_status(worklist, loaded_tickers, loaded_issuers, as_of)
    )
    warehouse.marks.upsert(
        outcomes.filter("outcome = 'marked'").select("ticker", "last_updated")
    )
    return outcomes


def _load_prices(warehouse: Warehouse, pending_tickers: DataFrame) -> DataFrame:
    downloads = warehouse.landing.read_for_parsing("price_downloads").withColumn(
        "ticker", normalise_text("ticker")
    )
    pending_downloads = downloads.join(
        pending_tickers.select("ticker"), "ticker", "left_semi"
    )
    return refresh_prices(warehouse, pending_downloads).filter("status = 'accepted'")


def _load_filings(warehouse: Warehouse, pending_tickers: DataFrame) -> DataFrame:
    issuers = pending_tickers.select("cik").distinct()
    documents = warehouse.landing.read_for_parsing("fact_documents").join(
        issuers, "cik", "left_semi"
    )
    return broadcast_if_small(
        store_facts(warehouse, flatten_documents(documents)).select("cik").distinct()
    )
