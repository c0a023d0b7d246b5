"""Test that task and shuffle sizes stay bounded as a table or a single issuer's data grows."""

import json
import os
import re
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorloom import AgeLimits, Policy, Warehouse
from factorloom.market.queries import market_breadth
from factorloom.operators import grouping
from factorloom.operators.calendar import Calendar
from factorloom.operators.reconcile import find_duplicate_keys
from factorloom.scoring.build import MaterialisedLayers, write_layers
from factorloom.scoring.fundamentals import get_fundamentals_as_of
from factorloom.scoring.queries import first_reported_facts
from factorloom.streaming.jobs import follow_facts
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.landing import write_landing_tables


def test_issuer_history_is_not_replicated_per_request(spark):
    facts_df = spark.range(70 * 400).selectExpr(
        "'1' AS cik",
        "'Revenues' AS metric_tag",
        "'USD' AS unit_name",
        "double(id) AS metric_value",
        "date_sub(DATE'2025-02-27', int(id div 70)) AS period_end",
        "date_sub(period_end, 330 + int(id % 70)) AS period_start",
        "date_add(period_end, 1) AS available_date",
    )
    calendar = Calendar((date(2025, 1, 31), date(2025, 2, 28)))
    rebalance_date_col = F.explode(calendar.array()).alias("rebalance_date")
    requests_df = spark.range(3_000).select(
        "id", F.lit("1").alias("cik"), rebalance_date_col
    )
    fundamentals_df = get_fundamentals_as_of(
        facts_df, requests_df, calendar, ["revenue", "previous_revenue"], AgeLimits()
    )
    generate_nodes = [
        node
        for node in get_physical_plan(fundamentals_df).split("\n\n")
        if ") Generate" in node
    ]
    assert generate_nodes and not any("_history" in node for node in generate_nodes)
    assert_rows_equal(
        fundamentals_df.groupBy(
            "rebalance_date",
            F.col("revenue.value").alias("latest"),
            "previous_revenue.value",
        ).count(),
        [
            ("2025-01-31", 70.0 * 28, 70.0 * 358, 3_000),
            ("2025-02-28", 0.0, 70.0 * 330, 3_000),
        ],
    )


@pytest.fixture
def narrow_session(spark):
    """Return a low-parallelism session configured to process a whole table in one or two tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def large_landing(tmp_path_factory):
    """Write synthetic bars and facts, padding each file to 22 MiB with a column of random bytes that is never read."""
    folder = tmp_path_factory.mktemp("large")
    days = [date(2024, 1, 1) + timedelta(n) for n in range(88)]
    fact = {
        "cik": "1",
        "metric_tag": "Assets",
        "unit_name": "USD",
        "form_type": "10-K",
        "metric_value": 1.0,
    }
    write_landing_tables(
        folder,
        daily_prices=[
            {"ticker": "A", "trade_date": day, "close_price": 1.0, "volume": 1}
            for day in days
        ],
        company_facts=[{**fact, "period_end": day, "filing_date": day} for day in days],
        membership_history=[
            {"ticker": "A", "valid_from": days[0], "membership_quality": "effective"}
        ],
    )
    padding = pa.array([os.urandom(1 << 18) for _ in days])
    for table in ("daily_prices", "company_facts"):
        (file,) = (folder / f"{table}.parquet").iterdir()
        pq.write_table(
            pq.read_table(file).append_column("noise", padding), file, row_group_size=8
        )
    return str(folder)


def test_market_breadth_partition_count_scales_with_input_size(
    narrow_session, messy_landing, large_landing
):
    def get_partition_counts(df):
        return set(
            re.findall(r"hashpartitioning\(ticker#\d+, (\d+)\)", get_physical_plan(df))
        )

    assert get_partition_counts(market_breadth(narrow_session, messy_landing)) == {"2"}
    breadth_df = market_breadth(narrow_session, large_landing)
    assert get_partition_counts(breadth_df) == {"6"}
    assert breadth_df.agg(F.sum("member_count"), F.sum("rated_50")).first() == (88, 39)


def test_finer_partition_settings_are_preserved(narrow_session, large_landing):
    settings = {
        "spark.sql.shuffle.partitions": "500",
        "spark.sql.files.maxPartitionBytes": "2MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "900k",
    }
    for name, value in settings.items():
        narrow_session.conf.set(name, value)
    market_breadth(narrow_session, large_landing)
    assert {name: narrow_session.conf.get(name) for name in settings} == settings


def test_duplicate_key_check_uses_broadcast_join_with_millions_of_duplicates(spark):
    df = spark.range(4_200_000).selectExpr("id % 2200000 AS id")
    duplicates_df = find_duplicate_keys({"rows": df})
    assert "SortMergeJoin" not in get_physical_plan(
        duplicates_df
    ) and "BroadcastHashJoin" in get_physical_plan(duplicates_df)
    totals_df = duplicates_df.selectExpr(
        "count(*)", "max(bigint(key[0]))", "sum(row_count)"
    )
    assert totals_df.first() == (2_000_000, 1_999_999, 4_000_000)


def test_fact_scan_and_shuffle_partitions_scale_with_input_size(
    narrow_session, large_landing
):
    first_reported_df = first_reported_facts(narrow_session, large_landing)
    assert (
        narrow_session.read.parquet(
            f"{large_landing}/company_facts.parquet"
        ).rdd.getNumPartitions()
        == 2
    )
    assert (first_reported_df.rdd.getNumPartitions(), first_reported_df.count()) == (
        6,
        88,
    )


def test_fact_merge_parallelism_scales_with_backlog_size(
    narrow_session, large_landing, tmp_path
):
    first_reported_df = follow_facts(
        Warehouse(narrow_session, large_landing, str(tmp_path))
    ).read()
    assert (len(first_reported_df.inputFiles()), first_reported_df.count()) == (6, 88)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def assert_sorted_only_after_shuffle(df):
    operators = get_plan_operators(df)
    assert operators.index("Exchange") < operators.index("Sort")
    assert "REPARTITION_BY_NUM" in get_physical_plan(df)


def test_large_price_input_is_shuffled_once_without_coalescing(
    narrow_session, large_landing
):
    breadth_df = market_breadth(narrow_session, large_landing)
    narrow_session.conf.set("spark.sql.shuffle.partitions", "2")
    assert_sorted_only_after_shuffle(breadth_df)
    assert re.search(
        r"hashpartitioning\(ticker#\d+, 6\), REPARTITION_BY_NUM",
        get_physical_plan(breadth_df),
    )
    assert not re.search(
        r"hashpartitioning\(ticker#\d+, trade_date", get_physical_plan(breadth_df)
    )


def test_skewed_group_is_partially_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouping, "TASK_BYTES", 0)
    folder = str(tmp_path / "two words")
    name_expr = (
        "CASE WHEN id < 200000 THEN 'crowded' WHEN id >= 400000 THEN 'rare' END AS name"
    )
    spark.range(400_004).selectExpr(name_expr, "id % 2 AS day", "id").write.parquet(
        folder
    )
    deduplicated_df = grouping.deduplicate_in_groups(
        spark.read.parquet(folder), ["name"], ["name", "day"], ["id"]
    )
    operators = get_plan_operators(deduplicated_df)
    assert (
        operators.index("WindowGroupLimit")
        < operators.index("Exchange")
        < operators.index("Union")
    )
    first_ids = {"crowded": 0, None: 200_000, "rare": 400_000}
    assert_rows_equal(
        deduplicated_df,
        [
            (name, day, first_id + day)
            for name, first_id in first_ids.items()
            for day in (0, 1)
        ],
    )


def test_large_fact_input_is_sorted_after_shuffle_without_coalescing(
    narrow_session, large_landing
):
    narrow_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    first_reported_df = first_reported_facts(narrow_session, large_landing)
    assert_sorted_only_after_shuffle(first_reported_df)
    assert (first_reported_df.rdd.getNumPartitions(), first_reported_df.count()) == (
        6,
        88,
    )


def test_large_build_shuffles_bars_and_facts_once_before_sorting(
    narrow_session, large_landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(MaterialisedLayers, "write", lambda self, name, df: df)
    layers = MaterialisedLayers(
        Warehouse(narrow_session, large_landing, str(tmp_path)), Policy()
    )
    for layer_df in (layers.bars(), layers.facts()):
        assert_sorted_only_after_shuffle(layer_df)
        assert get_plan_operators(layer_df).count("Exchange") == 1


@pytest.mark.parametrize("layer", ["bars", "facts"])
def test_skew_handling_does_not_change_layer_output(
    spark, messy_landing, tmp_path, monkeypatch, layer
):
    monkeypatch.setattr(MaterialisedLayers, "write", lambda self, name, df: df)
    build_layer = getattr(
        MaterialisedLayers(Warehouse(spark, messy_landing, str(tmp_path)), Policy()),
        layer,
    )
    expected = sorted(map(repr, build_layer().collect()))
    for name, value in {"TASK_BYTES": 0, "CROWDED_ROWS": 1}.items():
        monkeypatch.setattr(grouping, name, value)
    skew_handled_df = build_layer()
    assert "Union" in get_plan_operators(skew_handled_df)
    assert sorted(map(repr, skew_handled_df.collect())) == expected


def test_build_broadcasts_peer_statistics_once(
    spark, messy_landing, tmp_path, monkeypatch
):
    original_write = MaterialisedLayers.write
    layer_dfs = {}

    def capture_and_write(layers, name, df, by=None):
        layer_dfs[name] = df
        return original_write(layers, name, df, by)

    monkeypatch.setattr(MaterialisedLayers, "write", capture_and_write)
    build = write_layers(
        Warehouse(spark, messy_landing, str(tmp_path)),
        Policy(allow_observed_universe=True),
    )
    assert [
        name for name, df in layer_dfs.items() if "_peers#" in get_physical_plan(df)
    ] == ["panel"]
    assert_rows_equal(
        build["composite"], layer_dfs["panel"].select(*build["composite"].columns)
    )
