"""Test data quality checks and reports on small datasets against hand-calculated results."""

from datetime import date, timedelta
from math import nan, sqrt

import pytest

from factorloom import AgeLimits, catalog
from factorloom.errors import QualityGateError
from factorloom.research import coverage
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from factorloom.vocabulary import Tag
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe, write_landing_tables
from tests.snapshots import record

JANUARY, FEBRUARY = "2025-01-31", "2025-02-28"


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that appends rows to the landing tables and runs a named query."""
    return lambda name, **tables: catalog.queries()[name](
        spark, write_landing_tables(tmp_path, **tables)
    )


def bar(ticker, trade_date, close=10.0, **overrides):
    return {
        "ticker": ticker,
        "trade_date": trade_date,
        "close_price": close,
        "volume": 1,
        **overrides,
    }


def member(ticker, cik, start="2024-01-01", end=None, label="effective"):
    return {
        "ticker": ticker,
        "cik": cik,
        "valid_from": start,
        "valid_to": end,
        "membership_quality": label,
    }


def make_fact(
    value, filed, tag=Tag.ASSETS, cik="1", unit="USD", start=None, end="2024-12-31"
):
    base_fields = {
        "cik": cik,
        "metric_tag": tag,
        "metric_value": float(value),
        "unit_name": unit,
        "form_type": "10-Q",
    }
    return {
        **base_fields,
        "period_start": start,
        "period_end": end,
        "filing_date": filed,
    }


def sector(ticker):
    return {"ticker": ticker, "sector": "TECH", "fetched_at": "2025-01-01"}


def make_capture(ticker, cik):
    return {"ticker": ticker, "cik": cik, "captured_at": "2025-03-10"}


def test_earnings_surprise_is_scaled_by_previous_eight_changes(query):
    earnings = [0, 0, 0, 0, 1, 1, 1, 1, 4, 4, 4, 4, 9]
    period_ends = [
        date(2021, 3, 31) + timedelta(91 * quarter) for quarter in range(len(earnings))
    ]
    facts = [
        make_fact(
            eps,
            end + timedelta(30),
            Tag.EARNINGS_PER_SHARE,
            "1",
            "USD/shares",
            end - timedelta(90),
            end,
        )
        for eps, end in zip(earnings, period_ends)
    ]
    surprises_df = query("standardised_earnings_surprise", company_facts=facts).select(
        "eps_change", "sue"
    )
    assert_rows_equal(
        surprises_df,
        [*[(None, None), (1.0, None), (3.0, None)] * 4, (5.0, 5 / sqrt(8 / 7))],
    )


def test_restatement_report_excludes_reverted_and_same_day_changes(query):
    filing_dates = ["2025-01-10", "2025-02-10", "2025-03-10"]
    values_by_cik = {"1": [-8, 5, -6], "2": [3, 4, 3], "3": [0, 0, 1]}
    facts = [
        make_fact(value, filed, cik=cik)
        for cik, values in values_by_cik.items()
        for value, filed in zip(values, filing_dates)
    ]
    report_df = query(
        "restatement_report",
        company_facts=[
            *facts,
            make_fact(1, filing_dates[0], cik="4"),
            make_fact(2, filing_dates[0], cik="4"),
        ],
    )
    assert_rows_equal(
        report_df.select(
            "cik", "original_value", "restated_value", "filing_days", "relative_change"
        ),
        [("1", -8.0, -6.0, 3, 0.25), ("3", 0.0, 1.0, 3, None)],
    )


def test_index_contribution_is_weighted_by_market_cap(query):
    contributions_df = query(
        "index_contribution",
        membership_history=[member("A", "1"), member("B", "2")],
        company_facts=[
            make_fact(shares, "2025-01-10", Tag.SHARES_OUTSTANDING, cik, "shares")
            for cik, shares in [("1", 3), ("2", 1)]
        ],
        daily_prices=[
            bar("A", JANUARY),
            bar("B", JANUARY),
            bar("A", "2025-02-03", 11.0),
            bar("B", "2025-02-04", 8.0),
        ],
    )
    assert_rows_equal(
        contributions_df,
        [("2025-02-03", "A", 0.75, 0.1, 0.075), ("2025-02-04", "B", 0.25, -0.2, -0.05)],
    )


def test_tighter_age_limits_reduce_signal_count(spark):
    zero_ages = dict.fromkeys(AgeLimits().by_age_column(), 0)
    records = [
        record(JANUARY, str(age), 1.0, **zero_ages | {"quarter_age_days": age})
        for age in (100, 101, 135, 136)
    ]
    counts_df = coverage.count_signals_under_limits(
        create_dataframe(spark, SIGNAL_SNAPSHOT_SCHEMA, records),
        coverage.TIGHTER_LIMITS,
    )
    assert_rows_equal(
        counts_df, [("tight", JANUARY, 4, 3, 1), ("strict", JANUARY, 4, 1, 3)]
    )


def test_reports_missing_prices_issuers_filings_and_sectors(query):
    gaps_df = query(
        "price_gaps",
        membership_history=[member("A", "1"), member("B", "1"), member("C", "")],
        daily_prices=[
            bar("A", JANUARY, 0.0),
            bar("a", FEBRUARY),
            bar("B", JANUARY),
            bar("B", "2025-02-27"),
        ],
        sector_fetches=[sector("A"), sector("B")],
        universe_captures=[make_capture("B", "1"), make_capture("C", None)],
        company_facts=[make_fact(1, "2025-01-10"), make_fact(2, "2025-02-10")],
    )
    assert_rows_equal(
        gaps_df, [("C", 2, JANUARY, FEBRUARY, 1), ("B", 1, FEBRUARY, FEBRUARY, 2)]
    )
    assert_rows_equal(
        query("check_input_coverage"),
        [
            ("warn", FEBRUARY, "B", False, True, False),
            ("warn", JANUARY, "C", True, True, True),
            ("warn", FEBRUARY, "C", True, True, True),
            ("error", None, "C", None, None, True),
        ],
    )
    filing_stats = (1, "2025-01-10", "2025-01-10")
    assert_rows_equal(
        query("landing_audit"),
        [
            (
                "A",
                "1",
                "history",
                2,
                JANUARY,
                FEBRUARY,
                1,
                *filing_stats,
                False,
                False,
                False,
                False,
                False,
            ),
            (
                "B",
                "1",
                "current",
                2,
                JANUARY,
                "2025-02-27",
                0,
                *filing_stats,
                False,
                False,
                False,
                False,
                True,
            ),
            (
                "C",
                None,
                "current",
                0,
                None,
                None,
                0,
                0,
                None,
                None,
                True,
                True,
                True,
                True,
                False,
            ),
        ],
    )


def test_landing_audit_fails_on_column_type_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("id AS cik").write.parquet(
        str(tmp_path / "company_facts.parquet")
    )
    with pytest.raises(QualityGateError, match="company_facts.*cik"):
        catalog.queries()["landing_audit"](spark, str(tmp_path))


def test_shortfall_and_reason_counts_ignore_duplicates(query):
    records = [
        record(JANUARY, "A", 1.0),
        *[record(JANUARY, "B", 1.0, fcf_status="late", momentum_score=nan)] * 2,
        record(JANUARY, "C", 1.0, fcf_status="late", sbc_status=None),
    ]
    groups_df = query("value_shortfall_groups", signal_snapshot=records)
    assert_rows_equal(
        groups_df,
        [(JANUARY, name, 1) for name in ("has_value", "lacks_fcf", "lacks_both")],
    )
    expected_reasons = [
        (JANUARY, "fcf", "late", 2),
        (JANUARY, "momentum", "missing_momentum_input_or_normalization", 1),
    ]
    assert_rows_equal(query("reason_counts"), expected_reasons)


def test_reports_column_violations_and_duplicate_keys(query):
    results_df = query(
        "check_columns",
        membership_history=[
            {**member("", "1", label=label), "source_url": ""}
            for label in ("Effective", None)
        ],
        daily_prices=[
            bar("a ", JANUARY),
            bar("A", JANUARY),
            bar("B", JANUARY),
            bar("B", JANUARY, None),
        ],
        company_facts=[
            make_fact(1, JANUARY),
            make_fact(2, JANUARY),
            make_fact(2, FEBRUARY),
        ],
    )
    assert results_df.count() == 21
    assert_rows_equal(
        results_df.filter("violation_count > 0").drop("table_name"),
        [
            ("valid_to", "not_null", 2, 2),
            ("membership_quality", "accepted_values", 2, 1),
        ],
    )
    expected_duplicates = [
        ("daily_prices", f"A|{JANUARY}", 2),
        ("company_facts", f"1|Assets|USD||2024-12-31|{JANUARY}", 2),
    ]
    assert_rows_equal(query("check_duplicate_keys"), expected_duplicates)


def test_reconciliation_flags_vendor_mismatches_and_non_positive_prices(query):
    closes = {"NEAR": 100.4, "FAR": 101.0, "ZERO": 0.0}
    bars = [
        bar(ticker, JANUARY, close, vendor_adj_close=100.0)
        for ticker, close in closes.items()
    ]
    assert_rows_equal(
        query("reconcile_adjusted_prices", daily_prices=bars).select(
            "ticker", "problem", "relative_diff"
        ),
        [
            ("FAR", "vendor_mismatch", 0.01),
            ("ZERO", "vendor_mismatch", 1.0),
            ("ZERO", "not_positive", 1.0),
        ],
    )


def test_window_check_allows_adjacent_and_flags_overlapping_or_empty_windows(query):
    windows = [
        member("TOUCH", "1", end="2024-06-01"),
        member("TOUCH", "1", "2024-06-01"),
        member("OVER", "2", "2023-01-01"),
        member("OVER", "2"),
        member("EMPTY", "3", end="2024-01-01"),
    ]
    problems_df = query("check_windows", membership_history=windows).select(
        "ticker", "valid_from", "problem"
    )
    assert_rows_equal(
        problems_df,
        [("OVER", "2024-01-01", "overlap"), ("EMPTY", "2024-01-01", "empty_window")],
    )


def test_snapshot_checks_flag_grid_key_availability_and_score_violations(query):
    def make_snapshot_record(ticker, **overrides):
        return record(
            JANUARY,
            ticker,
            1.0,
            membership_quality="effective",
            available_pillar_count=4,
            **overrides,
        )

    records = [
        *[make_snapshot_record("A", cik="9", quarter_age_days=201)] * 2,
        make_snapshot_record("X", composite_score=3.5, fcf_age_days=-1),
    ]
    grid_problems_df = query(
        "check_grid",
        signal_snapshot=records,
        membership_history=[member("A", "1"), member("B", "2")],
        daily_prices=[bar("A", JANUARY)],
        sector_fetches=[sector("A")],
    )
    assert_rows_equal(
        grid_problems_df.drop("rebalance_date"),
        [("A", "duplicate_grain"), ("X", "outside_membership_window")],
    )
    assert_rows_equal(
        query("check_keys_and_provenance").drop("rebalance_date"),
        [
            ("A", "cik", "1", "9"),
            ("B", "missing_gold_key", None, None),
            ("X", "extra_gold_key", None, None),
        ],
    )
    assert_rows_equal(
        query("check_factor_availability").drop("rebalance_date"),
        [
            ("A", "quarter_age_days", 201, "stale"),
            ("X", "fcf_age_days", -1, "look_ahead"),
        ],
    )
    assert_rows_equal(
        query("check_score_rules").drop("rebalance_date"),
        [("X", "out_of_bounds"), ("X", "composite_formula")],
    )
