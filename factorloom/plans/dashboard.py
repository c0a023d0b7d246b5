"""Dashboard export: precompute every front-end table from the currently published snapshot."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from factorloom.analytics import distributions, eligibility, ranks
from factorloom.analytics.selection import filter_sectors, periods
from factorloom.concurrency import run_concurrently
from factorloom.research.loading import load_snapshot
from factorloom.sources.archive import put_in_service, served_id, write_manifest
from factorloom.sources.location import Location
from factorloom.sources.warehouse import Warehouse


def export_dashboard(
    warehouse: Warehouse, sectors: Collection[str] = (), period: date | None = None
) -> Location:
    """Write the dashboard tables for the given sectors (all by default) to a new folder, then publish it.

    This ensures a front end never mixes tables from two snapshots or shows one that failed validation on load.
    If `period` is given, later periods are excluded from every table.
    """
    snapshot_id = served_id(warehouse.snapshots)
    snapshot = load_snapshot(warehouse.snapshots, snapshot_id)
    calendar = periods(snapshot).trailing(period)
    snapshot = snapshot.filter(calendar.contains("rebalance_date"))
    filtered_df = filter_sectors(snapshot, sectors).drop("sector_label")
    # Rank changes and histories use the calendar of all sectors, not just the selected ones.
    table_builders = {
        "eligibility_by_period": lambda: eligibility.eligibility_by_period(
            snapshot, sectors
        ),
        "rank_moves": lambda: ranks.rank_moves(filtered_df, calendar),
        "ticker_histories": lambda: ranks.full_histories(
            filtered_df, calendar=calendar
        ),
        "eligibility_by_sector": lambda: eligibility.eligibility_by_sector(filtered_df),
        "score_coverage": lambda: eligibility.score_coverage(filtered_df),
        "value_shortfalls": lambda: eligibility.value_shortfalls(filtered_df),
        "missing_reasons": lambda: eligibility.missing_reasons(filtered_df),
        "top_signals": lambda: ranks.get_top_signals(filtered_df),
        "score_distributions": lambda: distributions.distributions(filtered_df),
        "score_histogram": lambda: distributions.compute_histogram(filtered_df),
        "score_correlations": lambda: distributions.correlations(filtered_df),
        "sector_medians": lambda: distributions.sector_medians(filtered_df),
    }
    folder = warehouse.dashboards.new_child()

    def write_table(name: str) -> None:
        table_builders[name]().write.parquet((folder / name).path)

    run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in table_builders)
    )
    filters = {"sectors": sorted(sectors), "period": calendar.latest}
    write_manifest(
        folder, snapshot_id=snapshot_id, tables=sorted(table_builders), **filters
    )
    put_in_service(warehouse.dashboards, folder)
    return folder
