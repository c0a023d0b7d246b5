"""Test rankings, screens and summaries of a ten-row snapshot against hand-calculated results."""

from datetime import date

import pytest

from factorloom.analytics import distributions, eligibility, ranks
from factorloom.analytics.selection import periods, search, filter_trailing_periods
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from factorloom.vocabulary import MISSING_SECTOR
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe
from tests.snapshots import record

JULY = "2024-07-31"
AUGUST = "2024-08-30"
SEPTEMBER = "2024-09-30"
SCORES = {
    ("A", "TECH"): {JULY: 3.0, AUGUST: 1.0, SEPTEMBER: 2.0},
    ("B.A", "TECH"): {JULY: 2.0, AUGUST: None, SEPTEMBER: 2.0},
    ("C", "TECH"): {SEPTEMBER: 0.0},
    ("Z", "ENERGY"): {JULY: 9.0, SEPTEMBER: 9.0},
    ("UNKNOWN", None): {SEPTEMBER: None},
}
SEPTEMBER_FILTER = f"rebalance_date = '{SEPTEMBER}'"


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        record(day, ticker, x, sector)
        for (ticker, sector), scores in SCORES.items()
        for day, x in scores.items()
    ]
    return create_dataframe(spark, SIGNAL_SNAPSHOT_SCHEMA, rows)


@pytest.mark.parametrize(
    ("sector", "expected"),
    [
        ("TECH", [("A", 1, 1, 0), ("B.A", 1, None, None), ("C", 3, None, None)]),
        ("ENERGY", [("Z", 1, None, None)]),
        (MISSING_SECTOR, [("UNKNOWN", None, None, None)]),
    ],
)
def test_ties_share_rank_and_previous_rank_is_null_after_gap(records, sector, expected):
    rank_changes_df = ranks.rank_moves(records, periods(records), [sector]).filter(
        SEPTEMBER_FILTER
    )
    assert_rows_equal(rank_changes_df.select("ticker", *ranks.RANK_COLUMNS), expected)


@pytest.mark.parametrize(
    ("choices", "expected"),
    [
        ({"text": " a "}, [("A", 2, 1), ("B.A", 2, 2)]),
        ({"text": "."}, [("B.A", 2, 1)]),
        ({"eligibility": "ineligible"}, [("UNKNOWN", None, 1)]),
        ({"period": date(2024, 9, 15)}, [("A", 1, 1), ("B.A", None, 2)]),
    ],
)
def test_search_matches_literal_text_and_preserves_ranks(records, choices, expected):
    screen_df = ranks.screen(records, **choices)
    assert "signal_price" not in screen_df.columns
    assert_rows_equal(
        screen_df.select("ticker", "score_rank", "report_order"), expected
    )


def test_search_rejects_unknown_eligibility_filter(records):
    with pytest.raises(ValueError, match="eligibility"):
        search(records, eligibility="some")


def test_top_signals_respect_limit_on_ties(records):
    assert_rows_equal(
        ranks.get_top_signals(records, 2)
        .filter(SEPTEMBER_FILTER)
        .select("ticker", "place"),
        [("Z", 1), ("A", 2)],
    )


def test_history_distinguishes_absent_ticker_from_null_score(records):
    august_df = ranks.full_histories(records, ["B.A", "C"]).filter(
        f"rebalance_date = '{AUGUST}'"
    )
    expected = [("B.A", True, None), ("C", False, None)]
    assert_rows_equal(
        august_df.select("ticker", "present_in_universe", "composite_score"), expected
    )


def test_coverage_denominator_includes_unscored_members(records):
    composite_filter = f"{SEPTEMBER_FILTER} AND score_name = 'composite_score'"
    assert_rows_equal(
        eligibility.score_coverage(records).filter(composite_filter),
        [(SEPTEMBER, "composite_score", 4, 5, 80.0)],
    )
    assert_rows_equal(
        distributions.sector_medians(records)
        .filter(composite_filter)
        .drop("rebalance_date", "score_name"),
        [
            ("TECH", 2.0, 3, 3, 100.0),
            ("ENERGY", 9.0, 1, 1, 100.0),
            (MISSING_SECTOR, None, 0, 1, 0.0),
        ],
    )


def test_empty_period_has_null_coverage_and_coverage_change(records):
    deltas_df = eligibility.eligibility_by_period(records, ["ENERGY"])
    assert_rows_equal(
        deltas_df.select(
            "rebalance_date", "universe_change", "coverage_pct", "coverage_pct_change"
        ),
        [
            (JULY, None, 100.0, None),
            (AUGUST, -1, None, None),
            (SEPTEMBER, 1, 100.0, None),
        ],
    )


def test_histogram_includes_upper_bound_and_excludes_outliers(records):
    non_empty_bins_df = distributions.compute_histogram(records).filter(
        f"rebalance_date = '{JULY}' AND record_count > 0"
    )
    assert_rows_equal(
        non_empty_bins_df, [(JULY, 17, 1.8, 2.1, 1), (JULY, 20, 2.7, 3.0, 1)]
    )


def test_trailing_periods_exclude_future_dates(records):
    assert periods(filter_trailing_periods(records, date(2024, 9, 29), 1)).dates == (
        date(2024, 8, 30),
    )


@pytest.mark.parametrize(
    "summarise",
    [
        distributions.distributions,
        distributions.correlations,
        distributions.latest_sector_matrix,
        eligibility.eligibility_by_period,
        ranks.full_histories,
        ranks.screen,
    ],
)
def test_empty_input_returns_empty_dataframe(spark, summarise):
    assert summarise(create_dataframe(spark, SIGNAL_SNAPSHOT_SCHEMA, [])).isEmpty()
