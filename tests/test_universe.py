"""Test the current universe, its version history and point-in-time membership."""

from datetime import date

import pytest

from factorloom.errors import EmptyResultError
from factorloom.sources import schemas
from factorloom.universe import captures, history
from factorloom.universe.identifiers import enrich_history, validate_registry
from factorloom.universe.lineage import find_issuer_families
from tests.comparison import assert_rows_equal
from tests.faults import stopped_before_commit
from tests.landing import parse_column_types, create_dataframe

TODAY = date(2025, 3, 17)
SOURCE_URL = "https://lists.example/members"


def window(ticker, cik, start, end, **overrides):
    dates = {"valid_from": f"2025-{start}", "valid_to": f"2025-{end}"}
    return {
        "ticker": ticker,
        "cik": cik,
        **dates,
        "source_url": SOURCE_URL,
        **overrides,
    }


def member(ticker, cik, start, end, label="effective"):
    return window(ticker, cik, start, end, membership_quality=label)


def make_membership_records(month, published_at, symbols):
    list_metadata = {
        "list_month": f"{month}-01",
        "published_at": published_at,
        "source_url": SOURCE_URL,
    }
    return [
        {**list_metadata, "symbol": symbol, "company": "Listed"} for symbol in symbols
    ]


def make_capture_records(day, **cik_by_ticker):
    return [
        {"ticker": ticker, "cik": cik, "captured_at": f"2025-03-0{day}"}
        for ticker, cik in cik_by_ticker.items()
    ]


def write_history_file(folder, *lines):
    file = folder / "import.csv"
    file.write_text(
        "\n".join(
            [",".join(parse_column_types(schemas.MEMBERSHIP_HISTORY_SCHEMA)), *lines]
        )
    )
    return str(file)


def test_member_without_issuer_stays_in_universe(warehouse_with):
    warehouse = warehouse_with(
        member_lists=make_membership_records("2025-02", "2025-02-01", ["OLD"])
        + make_membership_records("2025-03", "2025-03-01", "aABC"),
        issuer_directory=[
            {"entry_no": n, "cik_str": n, "ticker": "A", "title": f"Entry {n}"}
            for n in (1, 2)
        ],
        identifier_registry=[
            window("B", "007", "03-17", "03-18"),
            window("C", "8", "01-01", "03-17"),
        ],
    )
    expected = [
        ("A", "Entry 2", "2", "directory"),
        ("B", "Listed", "7", "registry"),
        ("C", "Listed", None, "none"),
    ]
    captures.refresh_universe(warehouse, TODAY)
    assert_rows_equal(warehouse.universe.read(), expected)

    with pytest.raises(EmptyResultError):
        captures.refresh_universe(
            warehouse_with(
                member_lists=make_membership_records("2025-03", "2025-03-02", [" "])
            ),
            TODAY,
        )
    assert_rows_equal(warehouse.universe.read(), expected)


def test_incremental_capture_merge_is_idempotent_across_failures_and_retries(
    warehouse_with,
):
    batches = [
        make_capture_records(1, STAYS="1", RETURNS="2", CHANGES=None),
        make_capture_records(2, stays=" 1", CHANGES=None),
        make_capture_records(3, STAYS="1", RETURNS="2", CHANGES="3")
        + make_capture_records(4, STAYS="1", RETURNS="2"),
    ]
    for rows in batches:
        warehouse = warehouse_with(universe_captures=rows)
        captures_df = warehouse.landing.read("universe_captures")
        with stopped_before_commit("universe_history"):
            captures.merge_captures(warehouse, captures_df)
        captures.merge_captures(warehouse, captures_df)
        captures.merge_captures(warehouse, captures_df)
    assert_rows_equal(
        warehouse.universe_history.read().selectExpr(
            "ticker", "cik", "day(valid_from)", "day(valid_to)"
        ),
        [
            ("STAYS", "1", 1, None),
            ("RETURNS", "2", 1, 2),
            ("RETURNS", "2", 3, None),
            ("CHANGES", None, 1, 3),
            ("CHANGES", "3", 3, 4),
        ],
    )


def test_late_capture_is_reported_and_leaves_history_unchanged(warehouse_with):
    def land_and_merge(rows):
        warehouse = warehouse_with(universe_captures=rows)
        return warehouse, captures.merge_captures(
            warehouse, warehouse.landing.read("universe_captures")
        )

    warehouse, late_timestamps = land_and_merge(
        [*make_capture_records(1, AAA="1"), *make_capture_records(3, AAA="1")]
    )
    original_history_df = warehouse.universe_history.read()
    assert not late_timestamps
    warehouse, late_timestamps = land_and_merge(make_capture_records(2, BBB="2"))
    assert [timestamp.day for timestamp in late_timestamps] == [2]
    assert_rows_equal(warehouse.report("late_captures").read(), zip(late_timestamps))
    assert_rows_equal(warehouse.universe_history.read(), original_history_df)


def test_live_members_are_never_backdated(warehouse_with):
    warehouse = warehouse_with(
        membership_history=[member("PAST", "", "01-01", "03-04")],
        universe_captures=make_capture_records(1, EARLY="1", BRIEF="2")
        + make_capture_records(3, EARLY="1")
        + make_capture_records(6, LATE="3"),
    )
    timeline_df = history.build_timeline(
        warehouse.membership_history.read(), captures.get_universe_versions(warehouse)
    )
    assert_rows_equal(
        timeline_df.select(
            "ticker", "cik", "valid_from", "valid_to", "membership_quality"
        ),
        [
            ("PAST", None, "2025-01-01", "2025-03-04", "effective"),
            ("EARLY", "1", "2025-03-04", "2025-03-07", "live_observation"),
            ("LATE", "3", "2025-03-07", None, "live_observation"),
        ],
    )


def test_import_with_overlapping_windows_leaves_history_unchanged(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with(
        membership_history=[member("KEPT", "9", "01-01", "02-01")]
    )
    first_line = f'AAA,1,"A, Inc",2025-01-01,2025-03-01,effective,reviewed,{SOURCE_URL}'

    overlapping_path = write_history_file(
        tmp_path,
        first_line,
        f"AAA,1,A,2025-02-01,2025-04-01,effective,reviewed,{SOURCE_URL}",
    )
    assert not history.import_history(warehouse, overlapping_path).succeeded
    assert_rows_equal(
        warehouse.report("membership_problems").read().select("problem"),
        [("overlap",)] * 2,
    )
    assert not history.import_history(warehouse, write_history_file(tmp_path)).succeeded
    assert_rows_equal(warehouse.membership_history.read().select("ticker"), [("KEPT",)])

    adjacent_path = write_history_file(
        tmp_path,
        f"AAA,,A,2025-03-01,2025-04-01,effective,reviewed,{SOURCE_URL}",
        first_line,
    )
    assert history.import_history(warehouse, adjacent_path).succeeded
    assert warehouse.membership_history.read().select("cik", "company").collect() == [
        ("1", "A, Inc"),
        (None, "A"),
    ]


def test_registry_fills_cik_only_when_entry_covers_entire_window(spark):
    entries = [
        window("A", "001", "01-01", "03-01"),
        *[window("TWICE", "2", "01-01", "03-01")] * 2,
    ]
    registry_df = validate_registry(
        create_dataframe(spark, schemas.IDENTIFIER_REGISTRY_SCHEMA, entries)
    )
    assert_rows_equal(
        registry_df.select("cik", "problem"),
        [("1", None), ("2", "overlap"), ("2", "overlap")],
    )

    cases = [
        (member("A", None, "01-01", "03-01"), "1", "filled"),
        (member("A", "01", "01-05", "02-01"), "01", "confirmed"),
        (member("A", "2", "01-05", "02-01"), "2", "conflict"),
        (member("A", None, "01-01", "03-02"), None, "unmatched"),
        (member("TWICE", None, "01-05", "02-01"), None, "unmatched"),
    ]
    enriched_df = enrich_history(
        create_dataframe(
            spark, schemas.MEMBERSHIP_HISTORY_SCHEMA, [row for row, _, _ in cases]
        ),
        registry_df,
    )
    expected = [
        (row["ticker"], row["valid_to"], cik, outcome) for row, cik, outcome in cases
    ]
    assert_rows_equal(
        enriched_df.select("ticker", "valid_to", "cik", "outcome"), expected
    )


@pytest.mark.parametrize(("stated", "stored"), [("2", "1"), ("99", "")])
def test_single_cik_conflict_blocks_all_history_updates(warehouse_with, stated, stored):
    warehouse = warehouse_with(
        membership_history=[
            member("A", "", "01-01", "02-01"),
            member("B", stated, "01-01", "02-01"),
        ],
        identifier_registry=[
            window("A", "1", "01-01", "03-01"),
            window("B", "2", "01-01", "03-01"),
        ],
    )
    assert history.resolve_history_identifiers(warehouse).succeeded == bool(stored)
    assert_rows_equal(
        warehouse.membership_history.read().select("ticker", "cik"),
        [("A", stored), ("B", stated)],
    )
    assert warehouse.report("identifier_conflicts").read().isEmpty() == bool(stored)


def test_member_list_expires_at_next_list_or_after_forty_days(warehouse_with):
    warehouse = warehouse_with(
        member_lists=[
            *make_membership_records("2024-11", "2024-11-01T23:00", "AB"),
            *make_membership_records("2024-11", "2024-11-05", "XY"),
            *make_membership_records("2024-12", "2024-12-01", "AB"),
            *make_membership_records("2025-01", "2025-01-01", "AA"),
            *make_membership_records("2025-02", "2025-02-01", "A"),
            *make_membership_records("2025-03", "2025-03-01", "AB"),
            *make_membership_records("2025-04", "2025-03-10", "AB"),
        ]
    )
    assert history.backfill_history(warehouse, TODAY).succeeded
    date_ranges = [
        ("2024-11-02", "2024-12-02"),
        ("2024-12-02", "2025-01-11"),
        ("2025-03-02", "2025-03-18"),
    ]
    expected = [(ticker, *date_range) for ticker in "AB" for date_range in date_ranges]
    assert_rows_equal(
        warehouse.report("unusable_lists").read().select("status"),
        [("repeated_symbol",), ("too_short",)],
    )

    assert not history.backfill_history(warehouse, date(2020, 1, 1)).succeeded
    assert_rows_equal(
        warehouse.membership_history.read().select("ticker", "valid_from", "valid_to"),
        expected,
    )


def test_backfill_does_not_overwrite_effective_dates(warehouse_with):
    warehouse = warehouse_with(
        membership_history=[member("KEPT", "9", "01-01", "02-01")],
        member_lists=make_membership_records("2025-03", "2025-03-01", "AB"),
    )
    assert history.backfill_history(warehouse, TODAY).refusals == [
        "the stored history has effective dates"
    ]
    assert_rows_equal(warehouse.membership_history.read().select("ticker"), [("KEPT",)])


def test_issuer_families_are_transitive_and_distinguish_tickers_from_ciks(spark):
    edges = [
        ("c", "01"),
        ("B", "1"),
        ("B", "2"),
        ("A", " 2"),
        ("2", "3"),
        ("LONE", "n/a"),
        ("", "1"),
        (None, "3"),
    ]
    assert_rows_equal(
        find_issuer_families(
            create_dataframe(spark, "ticker string, cik string", edges)
        ),
        [
            ("A", "A", 3, 2),
            ("B", "A", 3, 2),
            ("C", "A", 3, 2),
            ("2", "2", 1, 1),
            ("LONE", "LONE", 1, 0),
        ],
    )
