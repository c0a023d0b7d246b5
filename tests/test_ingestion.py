"""Tests for price, filing and sector ingestion. All documents, including invalid ones, are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F
from factorloom.ingestion.prices import refresh_prices, check_truncation
from factorloom.ingestion.sectors import refresh_sectors
from factorloom.ingestion.source_backfill import backfill_sources
from factorloom.plans.daily_ingestion import run_daily_ingestion
from tests.comparison import assert_rows_equal
from tests.faults import stopped_before_commit
from tests.landing import create_dataframe

TODAY = date(2025, 3, 17)
FACT = {
    "val": 5,
    "start": "2024-01-01",
    "end": "2024-12-31",
    "form": "20-F",
    "filed": "2025-02-01",
}


def body(cik, facts=(FACT,), concepts=(("us-gaap", "Revenues"),)):
    namespaces = {
        namespace: {tag: {"units": {"usd": list(facts)}}} for namespace, tag in concepts
    }
    return json.dumps({"cik": cik, "entityName": "Made Up Inc", "facts": namespaces})


def document(cik, payload):
    return {"cik": cik, "fetched_at": "2025-03-17", "body": payload}


def bar(ticker, day, close):
    return {"ticker": ticker, "trade_date": f"2025-03-{day:02d}", "close_price": close}


def make_sector_records(day, sectors):
    return [
        {"ticker": t, "sector": sector, "fetched_at": f"2025-03-0{day}"}
        for t, sector in sectors.items()
    ]


def test_truncation_check_detects_missing_dates_before_and_after_unix_epoch(spark):
    days = ["1969-12-31", "1970-01-01", "1970-03-05", "1970-03-06"]
    stored = [
        (ticker, day)
        for ticker in ("WHOLE", "LATE", "HOLE", "BLANK", "IDLE")
        for day in days
    ]
    incoming = {
        "WHOLE": days * 2,
        "LATE": days[2:],
        "HOLE": days[:2] + days[3:],
        "BLANK": [None],
        "NEW": days[:1],
    }
    downloads = [(ticker, day) for ticker, dates in incoming.items() for day in dates]
    assert_rows_equal(
        check_truncation(
            *(
                create_dataframe(spark, "ticker string, trade_date date", rows)
                for rows in (stored, downloads)
            )
        ),
        [
            ("WHOLE", 4, 4, 0, None, "accepted"),
            ("LATE", 2, 4, 2, "1969-12-31", "truncated"),
            ("HOLE", 3, 4, 1, "1970-03-05", "truncated"),
            ("BLANK", 0, 4, 4, "1969-12-31", "empty"),
            ("NEW", 1, 0, 0, None, "accepted"),
        ],
    )


def test_truncated_download_is_reported_without_blocking_other_tickers(warehouse_with):
    warehouse = warehouse_with(
        daily_prices=[bar("aaa ", 3, 1.0), bar("AAA", 4, 1.0), bar("BBB", 3, 1.0)],
        price_downloads=[
            bar("AAA", 4, "2"),
            bar("bbb", 3, "2"),
            bar("BBB", 4, "n/a"),
            bar("BBB", 99, "2"),
        ],
    )
    for _ in range(2):
        refresh_prices(warehouse, warehouse.landing.read("price_downloads"))
        assert_rows_equal(
            warehouse.prices.read().select("ticker", "close_price", "origin"),
            [
                ("AAA", 1.0, "stored"),
                ("AAA", 1.0, "stored"),
                ("BBB", 2.0, "download"),
                ("BBB", None, "download"),
            ],
        )
    assert_rows_equal(
        warehouse.report("refused_downloads").read().select("ticker", "status"),
        [("AAA", "truncated")],
    )


def test_sector_upsert_requires_90_percent_success_rate(warehouse_with):
    tickers = list("ABCDEFGHIJ")
    refresh_sectors(
        warehouse_with(
            sector_fetches=make_sector_records(
                1, {"OLD": "mining", "A": "mining", "J": "mining"}
            )
        )
    )
    refresh_sectors(
        warehouse_with(
            sector_fetches=make_sector_records(
                2, {**dict.fromkeys(tickers, "tools"), "J": None}
            )
        )
    )
    warehouse = warehouse_with(
        sector_fetches=make_sector_records(
            3, {**dict.fromkeys(tickers), "A": "suspect"}
        )
    )
    for _ in range(2):
        refresh_sectors(warehouse)
        expected = [
            ("OLD", "MINING"),
            ("J", "MINING"),
            *((ticker, "TOOLS") for ticker in tickers[:9]),
        ]
        assert_rows_equal(warehouse.sectors.read().select("ticker", "sector"), expected)

    runs = (
        warehouse.report("sector_runs")
        .read()
        .select("failed_count", "written", "complete")
    )
    assert_rows_equal(runs, [(0, True, True), (1, True, False), (9, False, False)])
    assert warehouse.report("sector_failures").read().count() == 10


def test_backfill_replaces_only_issuers_with_matching_cik_and_supported_facts(
    spark, warehouse_with
):
    ifrs_only = body(3, concepts=[("ifrs-full", "Revenue")])
    warehouse = warehouse_with(
        membership_history=[{"ticker": f"T{cik}", "cik": f"00{cik}"} for cik in "1234"],
        company_facts=[{"cik": cik} for cik in "1234"],
        fact_documents=[
            document("1", body("01")),
            document("2", body(9)),
            document("3", ifrs_only),
        ],
        sector_fetches=make_sector_records(
            1, dict.fromkeys(["T1", "T2", "T3"], "tools")
        ),
    )
    backfill = backfill_sources(warehouse)
    assert_rows_equal(
        backfill.issuers.drop("entity_name"),
        [
            ("1", "refreshed", None, "us-gaap", 1),
            ("2", "failed", "id_mismatch", None, None),
            ("3", "unsupported_taxonomy_or_forms", None, "ifrs-full", 0),
            ("4", "failed", "no_document", None, None),
        ],
    )
    assert_rows_equal(
        warehouse.facts.read().select("cik", "origin"),
        zip("1234", ["document", *["stored"] * 3]),
    )
    assert (
        not backfill.succeeded
        and not (backfill.folder / "manifest.json").read_json()["succeeded"]
    )
    assert_rows_equal(
        spark.read.json((backfill.folder / "sector_gaps").path), [("T4",)]
    )


def test_interrupted_ingestion_resumes_and_advances_watermarks_only_for_complete_tickers(
    warehouse_with,
):
    members = {"BOTH": "1", "NO_FACTS": "2", "NO_PRICES": "3", "DONE": "4"}
    watermarks = [
        ("DONE", "2025-03-17"),
        ("NO_FACTS", "2025-03-10"),
        ("GONE", "2020-01-01"),
    ]
    warehouse = warehouse_with(
        universe_captures=[
            {"ticker": t, "cik": cik, "captured_at": "2025-03-14"}
            for t, cik in members.items()
        ],
        daily_prices=[bar(ticker, 3, 1.0) for ticker in members],
        price_downloads=[
            bar(ticker, 3, "2") for ticker in ("BOTH", "NO_FACTS", "DONE")
        ],
        fact_documents=[document(cik, body(cik)) for cik in "134"],
        refresh_marks=[
            {"ticker": ticker, "last_updated": day} for ticker, day in watermarks
        ],
    )
    with stopped_before_commit("facts/_latest"):
        run_daily_ingestion(warehouse, TODAY)
    assert_rows_equal(warehouse.marks.read(), watermarks)

    for outcome in ("marked", "skipped"):
        outcomes = run_daily_ingestion(warehouse_with(), TODAY).select(
            "ticker", "outcome"
        )
        assert_rows_equal(
            outcomes, zip(members, [outcome, "failed", "failed", "skipped"])
        )
        assert_rows_equal(warehouse.marks.read(), [*watermarks, ("BOTH", "2025-03-17")])
        assert_rows_equal(
            warehouse.prices.read().select("ticker", "close_price"),
            zip(members, [2.0, 2.0, 1.0, 1.0]),
        )
        assert_rows_equal(warehouse.facts.read().select("cik"), [("1",), ("3",)])
