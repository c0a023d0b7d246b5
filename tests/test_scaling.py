"""Test column pruning, predicate pushdown, shuffle counts and skew handling in the expensive transformations."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from factorloom import AgeLimits, Landing
from factorloom.analytics.queries import top_signals
from factorloom.analytics.selection import in_sectors, read_snapshot_records
from factorloom.market import daily
from factorloom.operators import ranking
from factorloom.operators.calendar import Calendar
from factorloom.operators.joins import spread
from factorloom.operators.normalise import with_sector_zscores
from factorloom.operators.ranking import describe, compute_value_positions, with_rank
from factorloom.scoring import prices
from factorloom.scoring.facts import get_first_reported_values
from factorloom.scoring.fundamentals import get_fundamentals_as_of
from factorloom.sources.scratch import checkpoint
from factorloom.vocabulary import MISSING_SECTOR
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.landing import create_dataframe


@pytest.fixture(scope="module")
def landing(spark, messy_landing):
    return Landing(spark, messy_landing)


@pytest.fixture
def sliced(monkeypatch):
    """Capture each ranking's sliced DataFrame before checkpointing truncates its query plan."""
    captured_dfs = []
    monkeypatch.setattr(
        ranking,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    return captured_dfs


def get_plan_operators(df):
    """Return the physical plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def line(df, prefix):
    return next(
        plan_line
        for plan_line in get_physical_plan(df).splitlines()
        if plan_line.startswith(prefix)
    )


def test_facts_are_partially_deduplicated_before_single_shuffle(landing):
    operators = get_plan_operators(
        get_first_reported_values(landing.read("company_facts"))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_as_of_lookup_prunes_scan_and_returns_only_requested_keys(spark, landing):
    facts_df = get_first_reported_values(landing.read("company_facts"))
    requested_keys = [("3", "2025-02-28"), ("4", "2025-01-31")]
    requests_df = create_dataframe(
        spark, "cik string, rebalance_date date", requested_keys * 2
    )
    calendar = Calendar((date(2025, 1, 31), date(2025, 2, 28)))
    fundamentals_df = get_fundamentals_as_of(
        facts_df, requests_df, calendar, ["quarter_income"], AgeLimits(quarter=1857)
    )
    assert "GreaterThanOrEqual(period_end,2020-01-01)" in line(
        fundamentals_df, "PushedFilters"
    )
    assert "fy" not in line(fundamentals_df, "ReadSchema")
    assert_rows_equal(fundamentals_df.select(*requests_df.columns), requested_keys)


def test_configured_shuffle_partition_count_is_not_reduced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    assert re.search(
        r"hashpartitioning\(id#\d+L, 20000\)",
        get_physical_plan(spread(session.range(10), "id")),
    )


def test_price_adjustment_and_returns_share_one_shuffle_after_staging(landing):
    staged_df = prices.stage_series(landing.read("daily_prices"))
    returns_df = daily.compute_daily_returns(prices.adjust_prices(staged_df))
    assert (
        get_plan_operators(staged_df).count("Exchange"),
        get_plan_operators(returns_df).count("Exchange"),
    ) == (1, 2)
    assert "open_price" not in line(returns_df, "ReadSchema")
    assert "GreaterThanOrEqual(volume,0)" in line(returns_df, "PushedFilters")


def test_skewed_ticker_variants_are_partially_deduplicated_before_shuffle(spark):
    bars_df = spark.range(60_000).selectExpr(
        "elt(int(id div 10000) + 1, 'HOT', 'hot', ' HOT', 'HOT ', ' hot ', 'Hot') AS ticker",
        "date_from_unix_date(int(id % 100)) AS trade_date",
        "id AS volume",
        "1D AS close_price",
    )
    staged_df = prices.stage_series(bars_df, prices.CLOSE_COLUMNS)
    operators = get_plan_operators(staged_df)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert staged_df.agg(F.count("*"), F.min("volume")).first() == (100, 59_900)


def test_price_staging_is_lazy(landing):
    unreadable_df = landing.read("daily_prices").withColumn(
        "ticker", F.raise_error("read").cast("string")
    )
    assert "adjusted_close_price" in prices.get_adjusted_closes(unreadable_df).columns


def test_snapshot_filters_are_pushed_down_before_deduplication(spark, messy_landing):
    assert "EqualTo(is_research_signal_eligible,true)" in line(
        top_signals(spark, messy_landing), "PushedFilters"
    )
    filtered_df = read_snapshot_records(
        spark, messy_landing, in_sectors(["SOFTWARE", MISSING_SECTOR])
    )
    assert "Or(In(sector, [SOFTWARE,__MISSING_SECTOR__]),IsNull(sector))" in line(
        filtered_df, "PushedFilters"
    )


def test_nulls_bypass_rank_join_and_ties_are_salted(spark):
    df = spark.range(9_000).selectExpr("id", "double(nullif(id % 3, 0)) AS x")
    ranked_df = with_rank(df, [], F.col("x"), "place")
    assert get_plan_operators(ranked_df)[-2] == "Union"
    assert re.search(r"Left keys \[2\]: .*_salt", get_physical_plan(ranked_df))
    assert_rows_equal(
        ranked_df.groupBy("place").count(), [(None, 3_000), (1, 3_000), (3_001, 3_000)]
    )


def test_sector_zscores_do_not_shuffle_or_sort_panel(landing):
    scored_df = with_sector_zscores(
        landing.read("signal_snapshot"), {"composite_score": "zscore"}
    )
    assert not {"Exchange", "Window", "Sort"} & set(get_plan_operators(scored_df))


def test_ties_are_aggregated_before_shuffle_and_sort(spark, sliced):
    df = spark.range(9_000).selectExpr("double(if(id % 3 = 0, 0, id)) AS x")
    positions_df = compute_value_positions(df, [], F.col("x"), {"rows": "true"})
    operators = [*get_plan_operators(*sliced), *get_plan_operators(positions_df)]
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )
    assert positions_df.orderBy("value").take(2) == [
        (0.0, 3_000, 0, 9_000),
        (1.0, 1, 3_000, 9_000),
    ]


def test_tightly_clustered_values_are_ranked_across_multiple_slices(spark, sliced):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9_001).selectExpr("id", "1e9D + id AS x", "'all' AS kind")
    assert (
        with_rank(df, ["kind"], F.col("x"), "place").filter("place = id + 1").count()
        == 9_001
    )
    assert describe(df, ["kind"], "x", {"median": 0.5}).first().median == 1e9 + 4_500
    max_slice_sizes = [
        sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        for sliced_df in sliced
    ]
    assert len(max_slice_sizes) == 2 and max(max_slice_sizes) < 3_000
