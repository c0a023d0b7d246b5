"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import json
from pathlib import Path

import pytest

from factorloom import catalog
from factorloom.sources.tables import VersionPointer
from factorloom.streaming import jobs
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.faults import stopped_before_commit
from tests.landing import write_landing_tables


@pytest.mark.parametrize(
    ("follow", "source", "statement"),
    [
        (jobs.follow_facts, "company_facts", "first_reported_facts"),
        (jobs.follow_month_closes, "daily_prices", "stream_monthly_close"),
        (jobs.follow_universe, "universe_captures", "stream_universe_changes"),
    ],
)
def test_stream_matches_batch_with_interleaved_rows_duplicates_and_restart(
    warehouse_with, messy_tables, messy_landing, follow, source, statement
):
    first_batch, second_batch, third_batch = (
        messy_tables[source][offset::3] for offset in range(3)
    )
    follow(warehouse_with(**{source: first_batch}))
    with stopped_before_commit("table/_latest"):
        follow(warehouse_with(**{source: second_batch}))
    warehouse_with(**{source: third_batch})
    table = follow(warehouse_with(**{source: first_batch}), files_per_batch=1)
    assert_matches_sql(
        table.read().drop("fetched_at", "state"),
        Path(messy_landing),
        catalog.build_reference_sql(statement),
    )


@pytest.mark.parametrize(
    "name", [name for name in catalog.queries() if name.startswith("stream_")]
)
def test_stream_returns_empty_table_without_input_files(spark, tmp_path, name):
    result_df = catalog.queries()[name](spark, str(tmp_path))
    assert_matches_sql(
        result_df,
        Path(write_landing_tables(tmp_path / "empty_files")),
        catalog.build_reference_sql(name),
    )


def test_universe_stream_handles_out_of_order_captures(
    warehouse_with, messy_tables, messy_landing
):
    rows = messy_tables["universe_captures"]
    capture_times = sorted({row["captured_at"] for row in rows})
    for capture_indices in ([2, 4, 5], [0, 6], [1, 3]):
        warehouse = warehouse_with(
            universe_captures=[
                r
                for r in rows
                if capture_times.index(r["captured_at"]) in capture_indices
            ]
        )
        change_log = jobs.follow_universe(warehouse)
    assert_matches_sql(
        change_log.read(),
        Path(messy_landing),
        catalog.build_reference_sql("stream_universe_changes"),
    )


def test_late_row_retracts_exit_event_without_rewriting_earlier_events(
    spark, warehouse_with
):
    def make_capture_records(day, tickers):
        return [
            {"captured_at": f"2025-03-0{day}", "ticker": ticker} for ticker in tickers
        ]

    joined_events = [(ticker, "2025-03-01 00:00:00", "joined") for ticker in "AB"]
    event_columns = "ticker", "changed_at", "change_type"
    change_log = jobs.follow_universe(
        warehouse_with(
            universe_captures=[
                *make_capture_records(1, "AB"),
                *make_capture_records(2, "A"),
            ]
        )
    )
    assert_rows_equal(
        change_log.read().select(*event_columns),
        [*joined_events, ("B", "2025-03-02 00:00:00", "left")],
    )

    change_log = jobs.follow_universe(
        warehouse_with(universe_captures=make_capture_records(2, "B"))
    )
    assert_rows_equal(change_log.read().select(*event_columns), joined_events)
    latest_part_df = spark.read.parquet(
        (change_log.folder / VersionPointer(change_log.folder).read()["parts"][-1]).path
    )
    assert_rows_equal(latest_part_df.select("changed_at"), [("2025-03-02 00:00:00",)])


def test_stale_or_malformed_document_does_not_overwrite_latest_facts(warehouse_with):
    # The documents are synthetic test data.
    def make_document_body(value):
        fact = {
            "val": value,
            "end": "2024-12-31",
            "form": "10-K",
            "filed": "2025-02-01",
        }
        return json.dumps(
            {"facts": {"us-gaap": {"Assets": {"units": {"USD": [fact]}}}}}
        )

    for day, text in [
        (2, make_document_body(2)),
        (3, "<html></html>"),
        (1, make_document_body(1)),
    ]:
        warehouse = warehouse_with(
            fact_documents=[{"cik": "1", "fetched_at": f"2025-03-0{day}", "body": text}]
        )
        facts = jobs.follow_documents(warehouse)
    assert_rows_equal(facts.read().select("cik", "metric_value"), [("1", 2.0)])
    assert_rows_equal(
        warehouse.report("documents_without_facts").read(),
        [("1", "2025-03-03 00:00:00")],
    )
