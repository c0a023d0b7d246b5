"""Tests for DataFrame operators against brute-force reference implementations."""

from datetime import date, timedelta
from itertools import combinations_with_replacement, pairwise
from math import inf, isfinite, nan
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.operators import joins, salting
from factorloom.operators.calendar import Calendar
from factorloom.operators.components import find_connected_components
from factorloom.operators.correlation import spearman_correlation
from factorloom.operators.intervals import (
    flag_overlaps,
    filter_inside_windows,
    filter_outside_windows,
)
from factorloom.operators.normalise import with_sector_zscores
from factorloom.operators.ranking import (
    describe,
    assign_ntile,
    with_rank,
    with_row_number,
)
from factorloom.operators.reconcile import (
    KEYS,
    checksums,
    find_key_mismatches,
    find_duplicate_keys,
    find_value_mismatches,
)
from factorloom.operators.rolling import with_rolling_sums
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.landing import create_dataframe

EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, 5e-324, -5e-324, 1e300, -1e290]


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def usable(value):
    return value is not None and isfinite(value)


@pytest.fixture(scope="module")
def numbers():
    """Return (group, id, value) rows for four groups: widely spread, mostly tied, all null or NaN, and single-row."""
    rng = Random(0)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(300)] + EDGE_CASE_NUMBERS,
        "tied": [rng.choice([0.25, 0.25, 0.25, -1.0, 7.0, None]) for _ in range(101)],
        "blank": [None, nan],
        "single": [4.0],
    }
    return [
        (name, row_id, value)
        for name, values in groups.items()
        for row_id, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def number_table(spark, numbers):
    return create_dataframe(
        spark, "kind string, id int, x double", numbers
    ).repartition(5)


def test_rank_is_one_plus_count_of_smaller_values(numbers, number_table):
    def compute_rank(kind, value):
        return 1 + sum(
            row_kind == kind and usable(x) and x < value for row_kind, _, x in numbers
        )

    expected = [
        (kind, row_id, compute_rank(kind, x) if usable(x) else None)
        for kind, row_id, x in numbers
    ]
    assert_rows_equal(
        with_rank(number_table, ["kind"], F.col("x"), "place").drop("x"), expected
    )


def test_quantiles_are_exact(numbers, number_table):
    expected = []
    for kind in {kind for kind, _, _ in numbers}:
        group = [x for row_kind, _, x in numbers if row_kind == kind]
        values = list(filter(usable, group))
        statistics = (
            [np.mean(values), *np.quantile(values, [0, 1, 0.25, 0.5, 0.9])]
            if values
            else [None] * 6
        )
        expected.append((kind, len(group), len(values), *statistics))
    assert_rows_equal(
        describe(
            number_table, ["kind"], "x", {"low": 0.25, "middle": 0.5, "high": 0.9}
        ),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "id % 2 AS side", "id", "sha2(string(id), 256) AS padding"
    )
    numbered_df = with_row_number(df, ["side"], [F.desc("id")], "place")
    assert (
        numbered_df.where(
            f"place = ({row_count - 1} - id) div 2 + 1 AND group_size = {row_count // 2}"
        ).count()
        == row_count
    )


def test_ntile_sizes_differ_by_at_most_one_with_larger_buckets_first(spark):
    expected = [
        (size, int(position) + 1, bucket if size >= 5 else None)
        for size in range(1, 18)
        for bucket, positions in enumerate(np.array_split(range(size), 5), start=1)
        for position in positions
    ]
    assert_rows_equal(
        create_dataframe(spark, "size int, place int", expected).select(
            "*", assign_ntile("place", "size", 5)
        ),
        expected,
    )


def test_spearman_correlation_uses_pairwise_complete_observations(spark):
    rng = Random(1)
    values = [None, nan, inf, 0.0, -0.0, 1.0, 1.0, 1.0, 1.001, 2.0, -3.0]
    sizes = {"large": 200, "small": 6, "two": 2}
    rows = [
        (kind, n, *rng.choices(values, k=3), 5.0)
        for kind, size in sizes.items()
        for n in range(size)
    ]
    pairs = list(combinations_with_replacement("abcd", 2))

    expected = []
    for kind, group in (
        pd.DataFrame(rows, columns=["kind", "id", *"abcd"])
        .replace(inf, nan)
        .groupby("kind")
    ):
        for left, right in pairs:
            ranks = group.dropna(subset=[left, right]).rank()
            is_defined = (
                len(ranks) >= 3
                and min(ranks[left].nunique(), ranks[right].nunique()) > 1
            )
            correlation = ranks[left].corr(ranks[right]) if is_defined else None
            expected.append((kind, left, right, len(group), len(ranks), correlation))
    df = create_dataframe(
        spark, "kind string, id int, a double, b double, c double, d double", rows
    )
    assert_rows_equal(spearman_correlation(df, ["kind"], "id", pairs), expected)


def test_sector_zscores_fall_back_to_period_statistics(spark):
    sectors = {
        "BIG": [0.0] * 19 + [100.0],
        "FIVE": [1.0, 2, 3, 4, 5],
        "FOUR": [1.0, 2, 3, 4, nan],
        "FLAT": [0.1] * 6,
    }
    rows = [
        (day(0), sector, float(x))
        for sector, values in {**sectors, None: [50.0]}.items()
        for x in values
    ]
    period_values = [x for _, _, x in rows if usable(x)]

    def compute_zscore(sector, x):
        if sector is None or not usable(x):
            return None, None
        peers, basis = (
            (sectors[sector], "sector")
            if sector in ("BIG", "FIVE")
            else (period_values, "period")
        )
        return min((x - np.mean(peers)) / np.std(peers, ddof=1), 3.0), basis

    unscored_rows = [
        (day(1), "BIG", 1.0),
        (day(2), "BIG", 0.1),
        (day(2), "FIVE", 0.1),
        (day(2), "FIVE", inf),
    ]
    expected = [
        *((*row, *compute_zscore(*row[1:])) for row in rows),
        *((*row, None, None) for row in unscored_rows),
    ]
    panel = create_dataframe(
        spark, "rebalance_date date, sector string, x double", rows + unscored_rows
    )
    assert_rows_equal(with_sector_zscores(panel, {"x": "z"}), expected)


@pytest.fixture(scope="module")
def windows():
    rng = Random(2)
    starts = [(f"K{rng.randrange(25)}", rng.randrange(12)) for _ in range(70)]
    return [
        (key, day(start), rng.choice([day(start + 1), day(start + 3), None]))
        for key, start in starts
    ]


def test_overlap_flags_match_pairwise_comparison(spark, windows):
    def compute_overlap_flags(key, start, end):
        intervals = [
            (valid_from, valid_to or date.max)
            for row_key, valid_from, valid_to in windows
            if row_key == key
        ]
        return (
            sum(valid_from == start for valid_from, _ in intervals) > 1,
            any(valid_from < start < valid_to for valid_from, valid_to in intervals),
            any(start < valid_from < (end or date.max) for valid_from, _ in intervals),
        )

    flagged_df = flag_overlaps(
        create_dataframe(spark, "key string, valid_from date, valid_to date", windows),
        "key",
        F.lit(True),
    )
    assert_rows_equal(
        flagged_df.fillna(False),
        [(*window, *compute_overlap_flags(*window)) for window in windows],
    )


def test_open_ended_window_overlaps_window_starting_at_max_date(spark):
    windows_df = create_dataframe(
        spark,
        "key string, valid_from date, valid_to date",
        [("K", day(0), None), ("K", date.max, None)],
    )
    flagged_df = flag_overlaps(windows_df, "key", F.lit(True)).fillna(False)
    assert_rows_equal(
        flagged_df.select("overlaps_earlier", "overlaps_later"),
        [(False, True), (True, False)],
    )


def test_overlapping_windows_do_not_duplicate_rows(spark, windows):
    key_dates = {
        (f"K{key}", day(offset)) for key in range(26) for offset in range(-1, 16)
    }
    expected_inside = {
        (key, dt)
        for key, dt in key_dates
        for k, a, b in windows
        if k == key and a <= dt < (b or date.max)
    }
    invalid_windows = [
        ("K25", None, day(9)),
        ("K25", day(5), day(5)),
        ("K25", day(9), day(1)),
    ]
    windows_df = create_dataframe(
        spark, "key string, valid_from date, valid_to date", windows + invalid_windows
    )
    df = create_dataframe(spark, "key string, day date", key_dates)
    assert_rows_equal(
        filter_inside_windows(df, windows_df, "key", "day"), expected_inside
    )
    assert_rows_equal(
        filter_outside_windows(df, windows_df, "key", "day"),
        key_dates - expected_inside,
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(200), 200)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    roots = find_connected_components(
        create_dataframe(spark, "a int, b int", [*edges, (900, 900), (501, 500)])
    )
    assert_rows_equal(roots, [*expected, (501, 500), (502, 500)])


def test_connected_components_does_not_stall_planner_over_many_iterations(spark):
    roots = find_connected_components(spark.range(20_000).selectExpr("id", "id + 1"))
    assert_rows_equal(roots.groupBy("root").count(), [(0, 20_000)])


@pytest.mark.parametrize("size", [1, 4, 7])
def test_rolling_sums_retain_precision_after_outlier_leaves_window(spark, size):
    series = {
        "long": [0.1, 1e18, *np.arange(0.5, 20).tolist()],
        "short": [1.0, 2.0, 3.0],
    }
    rows = [
        (key, position, x)
        for key, values in series.items()
        for position, x in enumerate(values)
    ]
    expected = [
        (key, n, x, sum(series[key][n + 1 - size : n + 1]) if n + 1 >= size else None)
        for key, n, x in rows
    ]
    df = create_dataframe(spark, "key string, position int, x double", rows)
    assert_rows_equal(
        with_rolling_sums(df, "key", "position", size, {"total": "x"}), expected
    )


def test_calendar_lookups(spark):
    calendar = Calendar.of(
        create_dataframe(
            spark, "day date", [(day(9),), (day(1),), (None,), (day(5),), (day(5),)]
        ),
        "day",
    )
    assert calendar.dates == (day(1), day(5), day(9))
    assert calendar.trailing(day(8), 1).dates == (day(5),)
    assert calendar.trailing(day(0)).dates == ()
    assert (calendar.next_after(day(5)), calendar.next_after(day(9))) == (day(9), None)

    intervals_df = create_dataframe(
        spark,
        "start date, end date",
        [(day(1), day(9)), (day(5), None), (None, day(9))],
    )
    actual = intervals_df.select(
        calendar.within("start", "end"), calendar.previous("start")
    ).collect()
    assert actual == [([day(1), day(5)], None), ([day(5), day(9)], day(1)), ([], None)]


def test_large_calendar_is_not_truncated(spark):
    dates_df = spark.range(100_001).selectExpr("date_from_unix_date(int(id)) AS day")
    assert len(Calendar.of(dates_df, "day").dates) == 100_001


def test_broadcasts_only_within_size_threshold(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 100) AS text")
    for max_bytes, strategy in {
        1_000_000: "BroadcastHashJoin",
        10_000: "SortMergeJoin",
    }.items():
        joined_df = df.join(joins.broadcast_if_small(lookup_df, max_bytes), "id")
        assert strategy in get_physical_plan(joined_df)
        assert joined_df.count() == 100


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_key_counts_match_with_and_without_broadcast(spark, max_bytes):
    df = spark.range(100).selectExpr("id % 7 AS id")
    keys_df = spark.range(5, 9)
    assert_rows_equal(joins.count_keys(df, keys_df, max_bytes), [(5, 14), (6, 14)])


def test_salted_joins_match_unsalted_joins(spark):
    df = spark.range(3000).selectExpr(
        "id", "array(0, nullif(id % 50, 7), id)[id % 3] AS key"
    )
    lookup_df = spark.range(40).selectExpr("id div 2 AS key", "id AS value")
    for how in ("inner", "left"):
        assert_rows_equal(
            salting.salted_join(df, lookup_df, ["key"], salt_by=["id"], how=how),
            df.join(lookup_df, "key", how),
        )
    counted_df = salting.with_group_aggregates(
        df, ["key"], F.count("*").alias("count"), salt_by=["id"], having="count > 1"
    )
    assert_rows_equal(
        counted_df, df.join(df.groupBy("key").count().where("count > 1"), "key")
    )
    assert (
        salting.with_salt(df, ["id"])
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )


def test_checksums_ignore_row_order_but_detect_swapped_values_and_duplicates(spark):
    def compute_checksums(rows):
        return checksums(
            create_dataframe(spark, "key int, x double", rows).repartition(3),
            ["key"],
            [KEYS, "x"],
        )

    rows = [(1, 10.0), (2, None), (3, nan)]
    original = compute_checksums(rows)
    swapped = compute_checksums([(1, None), (2, 10.0), (3, nan)])
    assert compute_checksums(rows[::-1]) == original
    assert swapped[KEYS] == original[KEYS] and swapped["x"] != original["x"]
    assert compute_checksums(rows + rows[:1] * 2)[KEYS] != original[KEYS]


def test_reconciliation_does_not_fan_out_on_duplicate_keys(spark):
    source_df = create_dataframe(
        spark, "key int, x int", [(1, 10), (2, 20), (2, 21), (4, None), (5, None)]
    )
    target_df = create_dataframe(
        spark, "key int, x int", [(2, 5), (2, 5), (3, None), (4, None), (5, 0)]
    )
    assert_rows_equal(
        find_key_mismatches(target_df, source_df, ["key"]),
        [(1, "missing_key"), (2, "repeated_key"), (3, "extra_key")],
    )
    assert_rows_equal(
        find_value_mismatches(target_df, source_df, ["key"], "x"), [(2,), (5,)]
    )


def test_tables_are_rescanned_only_when_duplicate_keys_exist(spark):
    no_duplicates_df = find_duplicate_keys(
        {"first": spark.range(5), "second": spark.range(5)}
    )
    duplicates_df = find_duplicate_keys(
        {"first": spark.range(5), "second": spark.range(5).selectExpr("id % 4 AS id")}
    )
    assert no_duplicates_df.isEmpty() and "Range" not in get_physical_plan(
        no_duplicates_df
    )
    assert no_duplicates_df.dtypes == duplicates_df.dtypes
    assert_rows_equal(duplicates_df, [("second", ["0"], 2)])
