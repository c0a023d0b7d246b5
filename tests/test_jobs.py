"""Tests for multi-stage jobs and the CLI, using a warehouse that persists across runs."""

from datetime import date
from math import isfinite
from pathlib import Path

import pytest

from factorloom import AgeLimits, Policy, catalog, cli
from factorloom.errors import EmptyResultError
from factorloom.plans.refresh_and_score import run_refresh_and_score
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.landing import write_landing_tables

POLICY = Policy(
    date(2025, 3, 17), allow_observed_universe=True, limits=AgeLimits(annual=500)
)


def test_empty_universe_fails_scheduled_run(spark, tmp_path, messy_tables):
    landing = write_landing_tables(
        tmp_path, sector_fetches=messy_tables["sector_fetches"]
    )
    with pytest.raises(EmptyResultError, match="member list"):
        catalog.queries()["scheduled_refresh_and_score"](spark, landing)


def test_run_without_sectors_aborts_before_build(warehouse_with, messy_tables):
    warehouse = warehouse_with(member_lists=messy_tables["member_lists"])
    with pytest.raises(EmptyResultError, match="sectors"):
        run_refresh_and_score(warehouse, POLICY)
    assert not warehouse.builds.exists()


def test_manifest_matches_gate_statuses_and_coverage_report(spark, messy_landing):
    with connect_duckdb(Path(messy_landing)) as connection:
        statuses = [
            status
            for _, _, status in connection.sql(
                catalog.build_reference_sql("quality_gate_run")
            ).fetchall()
        ]
        latest_coverage = connection.sql(f"""
            SELECT rebalance_date, universe_count, composite_count, composite_coverage_pct
            FROM ({catalog.build_reference_sql("coverage_report")}) WHERE sector_label = '__ALL__' ORDER BY 1 DESC
            """).fetchall()[0]
    assert "error" in statuses
    manifest = catalog.queries()["build_manifest"](spark, messy_landing)
    expected = (
        False,
        550,
        400,
        200,
        "failed",
        statuses.count("warn"),
        "effective",
        *latest_coverage,
    )
    assert_rows_equal(manifest.drop("run_id", "generated_at"), [expected])


def test_cli_lists_queries_and_writes_query_output(
    spark, messy_landing, tmp_path, capsys
):
    assert cli.main(["list-queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "top_signals",
                "--landing",
                messy_landing,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path),
        catalog.queries()["top_signals"](spark, messy_landing),
    )


def test_cli_query_respects_as_of_date(spark, messy_landing, tmp_path):
    output_path = str(tmp_path / "result")
    argv = [
        "query",
        "rebalance_calendar",
        "--as-of",
        "2022-11-15",
        "--landing",
        messy_landing,
        "--output",
        output_path,
    ]
    assert cli.main(argv) == 0
    assert_rows_equal(
        spark.read.parquet(output_path).select("rebalance_date"),
        [("2022-09-30",), ("2022-10-31",)],
    )
