"""Streaming jobs. Each processes the files that have landed since its last run and then stops.

Spark replays an unfinished micro-batch after a restart, so every batch handler here is idempotent. There is
no watermark: a filing may arrive years late and still be the first report of a fact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.ingestion.filings import flatten_documents
from factorloom.operators.joins import (
    deduplicate_by_key,
    broadcast_if_small,
    spread,
    semi_join,
)
from factorloom.operators.versions import (
    build_capture_sequence,
    build_change_log,
    build_scd2_history,
)
from factorloom.scoring.facts import FACT_KEY, get_first_reported_facts, stage_facts
from factorloom.scoring.prices import filter_valid_bars
from factorloom.sources.location import Location
from factorloom.sources.scratch import checkpoint, create_small_dataframe
from factorloom.sources.tables import KeyedTable, Table
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import IDENTITY, clean_captures


class ChangeLog(KeyedTable):
    """A change log upserted per capture. A tombstone row, filtered out on read, can delete a capture's entries."""

    def read(self) -> DataFrame:
        return super().read().filter("change_type IS NOT NULL")


def follow_facts(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> KeyedTable:
    """Incrementally update the first-reported facts, deduplicating incoming and stored rows by key."""
    folder = warehouse.streams / "first_reported_facts"
    table = KeyedTable(folder / "table", FACT_KEY)

    def upsert_batch(batch: DataFrame) -> None:
        table.upsert(
            get_first_reported_facts(
                _union_with_stored_rows(batch, table, "period_end")
            ).sortWithinPartitions("period_end")
        )

    _process_available_batches(
        stage_facts(warehouse.landing.stream("company_facts", files_per_batch)),
        folder,
        upsert_batch,
        table,
    )
    return table


def follow_month_closes(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> KeyedTable:
    """Incrementally update each ticker's last close and trading day count per month.

    `state` holds a month's latest bar and a bitmask of the days seen, so duplicate bars count once. It is stored in
    the table rather than in executor memory, because a correction may arrive at any time and no month can be evicted.
    """
    folder = warehouse.streams / "month_closes"
    table = KeyedTable(folder / "table", ["ticker", "price_month"])

    def upsert_batch(bars: DataFrame) -> None:
        monthly_closes = (
            _union_with_stored_rows(bars, table, "price_month")
            .groupBy(*table.key)
            .agg(
                F.expr(
                    "struct(max(state.bar) AS bar, bit_or(state.days) AS days) AS state"
                )
            )
            .selectExpr(
                *table.key,
                "state.bar.trade_date AS last_trade_date",
                "state.bar.close_price AS month_close",
                "bigint(bit_count(state.days)) AS trading_days",
                "state",
            )
        )
        table.upsert(monthly_closes.sortWithinPartitions("price_month"))

    bar_stream = filter_valid_bars(
        warehouse.landing.stream("daily_prices", files_per_batch)
    ).selectExpr(
        "ticker",
        "trunc(trade_date, 'month') AS price_month",
        "struct(struct(trade_date, volume, close_price) AS bar, shiftleft(1L, day(trade_date)) AS days) AS state",
    )
    _process_available_batches(bar_stream, folder, upsert_batch, table)
    return table


def follow_documents(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> KeyedTable:
    """Incrementally load facts from filing documents, and report issuers whose latest document has no facts.

    Each issuer's facts come from its latest document that contains any, regardless of arrival order.
    """
    folder = warehouse.streams / "document_facts"
    table = KeyedTable(folder / "table", ["cik"])
    load_log = KeyedTable(folder / "receipts", ["cik", "fetched_at"])

    def upsert_batch(documents: DataFrame) -> None:
        documents = spread(documents, *load_log.key).dropDuplicates(load_log.key)
        facts = checkpoint(flatten_documents(documents, keep=["fetched_at"]))
        fact_counts = facts.groupBy(*load_log.key).agg(F.count("*").alias("fact_count"))
        load_log.upsert(
            documents.select(*load_log.key)
            .join(fact_counts, load_log.key, "left")
            .fillna(0)
        )
        latest_keys = (
            load_log.read()
            .filter("fact_count > 0")
            .groupBy("cik")
            .agg(F.max("fetched_at").alias("fetched_at"))
        )
        table.upsert(semi_join(facts, broadcast_if_small(latest_keys), load_log.key))

    _process_available_batches(
        warehouse.landing.stream("fact_documents", files_per_batch),
        folder,
        upsert_batch,
        table,
    )
    latest = deduplicate_by_key(load_log.read(), ["cik"], [F.desc("fetched_at")])
    warehouse.report("documents_without_facts", ["cik"]).replace(
        latest.filter("fact_count = 0").drop("fact_count")
    )
    return table


def follow_universe(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> ChangeLog:
    """Incrementally log member additions, removals and identity changes, handling late and partial captures."""
    folder = warehouse.streams / "universe_changes"
    captures = KeyedTable(folder / "captures", ["captured_at"])
    change_log = ChangeLog(folder / "table", ["changed_at"])

    def upsert_batch(batch: DataFrame) -> None:
        if not change_log.exists():
            change_log.upsert(_compute_changes(captures.upsert(clean_captures(batch))))
            return
        capture_times = broadcast_if_small(batch.select("captured_at").distinct())
        stored_rows = captures.read().join(capture_times, "captured_at", "left_semi")
        captures.upsert(clean_captures(batch.unionByName(stored_rows)))
        change_log.upsert(_recompute_change_entries(captures.read(), capture_times))

    _process_available_batches(
        warehouse.landing.stream("universe_captures", files_per_batch),
        folder,
        upsert_batch,
        change_log,
    )
    return change_log


def _union_with_stored_rows(
    batch: DataFrame, table: KeyedTable, period_column: str
) -> DataFrame:
    """Union a batch with the stored rows that match its keys.

    Data files are sorted by `period_column`, so the scan can skip periods outside the batch's range.
    """
    if not table.exists():
        return batch
    keys = broadcast_if_small(batch.select(*table.key).distinct())
    period_filter = F.col(period_column).between(
        *keys.select(F.min(period_column), F.max(period_column)).first()
    )
    return batch.unionByName(
        semi_join(table.read().filter(period_filter), keys, table.key).select(
            *batch.columns
        )
    )


def _compute_changes(captures: DataFrame) -> DataFrame:
    return build_change_log(
        build_scd2_history(captures, "ticker", IDENTITY), "ticker", sorted(IDENTITY)
    )


def _recompute_change_entries(
    captures: DataFrame, capture_times: DataFrame
) -> DataFrame:
    """Recompute the entries for the captures at `capture_times` and their successors, adding a tombstone for each.

    A capture's entries depend only on that capture and the previous one, so no other entries can have changed.
    """
    neighbours = checkpoint(
        build_capture_sequence(captures).join(capture_times, "captured_at", "left_semi")
    )

    def explode_times(alias: str, *columns: str) -> DataFrame:
        return neighbours.select(
            F.explode(F.array_compact(F.array(*columns))).alias(alias)
        )

    required_times = broadcast_if_small(
        explode_times("captured_at", "previous_at", "captured_at", "next_at")
    )
    affected_times = explode_times("changed_at", "captured_at", "next_at")
    changes = _compute_changes(
        captures.join(required_times, "captured_at", "left_semi")
    )
    recomputed = changes.join(
        broadcast_if_small(affected_times), "changed_at", "left_semi"
    ).select(*changes.columns)
    return recomputed.unionByName(affected_times, allowMissingColumns=True)


def _process_available_batches(
    stream: DataFrame,
    folder: Location,
    process_batch: Callable[[DataFrame], None],
    target: Table,
) -> None:
    """Run `process_batch` on every available micro-batch, storing the stream's checkpoint next to its tables.

    If no data has ever arrived, an empty batch initialises `target` with the correct schema.
    """
    (
        stream.writeStream.option("checkpointLocation", (folder / "progress").path)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not target.exists():
        process_batch(
            create_small_dataframe(stream.sparkSession, [], stream.schema.toDDL())
        )
