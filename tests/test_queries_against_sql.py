"""Tests that every query with a reference SQL implementation matches its result exactly."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from factorloom import catalog
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name in catalog.queries() if name in catalog.statements()]
# Parsing filing JSON is the only step allowed to run in Python.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|Python(?! \[read_filing)|Coalesce 1\b|CollectLimit"
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(plan), plan


@pytest.fixture(scope="module")
def guarded_plans(spark):
    """Check the physical plan at every checkpoint and write, since both truncate the final result's lineage."""

    def with_plan_check(action, get_df):
        def wrapper(self, *args, **kwargs):
            assert_scalable(get_df(self))
            return action(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        for name in ("parquet", "csv", "json"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


@pytest.fixture(scope="module", params=["sample", "messy"])
def comparisons(request, spark, messy_landing, guarded_plans):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    landing_dir = (
        Path(messy_landing)
        if request.param == "messy"
        else request.getfixturevalue("data_root") / "sf0.01"
    )

    def check_query(name):
        result_df = catalog.queries()[name](spark, str(landing_dir))
        assert_scalable(result_df)
        assert_matches_sql(result_df, landing_dir, catalog.build_reference_sql(name))
        assert (
            not spark.sparkContext._jsc.getPersistentRDDs()
        ), "a result must not rest on what executors hold"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_plan_check_detects_cross_join_before_checkpoint(spark, guarded_plans):
    with pytest.raises(AssertionError, match="NestedLoopJoin|CartesianProduct"):
        spark.range(3).crossJoin(spark.range(3)).checkpoint()
