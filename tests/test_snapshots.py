"""Test validation of serving snapshots for publishing and loading."""

import json
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from factorloom import AgeLimits
from factorloom.errors import EmptyResultError, QualityGateError, SnapshotError
from factorloom.research.assessment import assess_sample
from factorloom.research.loading import check_snapshot
from factorloom.sources.location import Location
from factorloom.sources.schemas import SIGNAL_SNAPSHOT_SCHEMA
from tests.landing import create_dataframe
from tests.snapshots import record

RECORDS = [
    record("2025-01-31", "ZERO", 0.0),
    record("2025-02-28", "ZERO", 0.0),
    record("2025-02-28", "NONE", None),
]


@pytest.fixture
def archive(spark, tmp_path):
    return Location(spark, str(tmp_path / "snapshots"))


@pytest.mark.parametrize(
    ("changes", "refusal"),
    [
        ({"ticker": "ZERO"}, "unique_keys"),
        ({"ticker": None}, "a record lacks its date or ticker"),
        ({"is_score_eligible": None}, "flags_present"),
        ({"signal_price": inf}, "no_infinity"),
        ({"composite_score": nan}, "composite_presence"),
        ({"composite_score": 1.0001}, "composite_formula"),
        ({"is_score_eligible": False}, "score_flag"),
        ({"shares_age_days": 401}, "signal_flag"),
    ],
)
def test_rejects_inconsistent_record(spark, changes, refusal):
    snapshot_df = create_dataframe(
        spark,
        SIGNAL_SNAPSHOT_SCHEMA,
        [*RECORDS, {**record("2025-01-31", "ODD", 1.0), **changes}],
    )
    assert check_snapshot(snapshot_df).refusals == [refusal]


def test_rejects_missing_column_or_type_mismatch(spark):
    snapshot_df = create_dataframe(spark, SIGNAL_SNAPSHOT_SCHEMA, RECORDS)
    for invalid_df in (
        snapshot_df.drop("sector"),
        snapshot_df.withColumn("is_score_eligible", F.lit("true")),
    ):
        with pytest.raises(SnapshotError):
            check_snapshot(invalid_df)


@pytest.mark.parametrize(
    ("records", "failure"),
    [(RECORDS * 2, QualityGateError), (RECORDS[2:], EmptyResultError)],
)
def test_sample_assessment_fails_on_duplicate_keys_or_no_signals(
    spark, records, failure
):
    assessment = assess_sample(
        create_dataframe(spark, SIGNAL_SNAPSHOT_SCHEMA, records), AgeLimits()
    )
    assert isinstance(assessment.failure, failure)
    assert not assessment.to_json()["passed"]
