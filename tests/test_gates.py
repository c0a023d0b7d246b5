"""Tests that build quality gates pass on a valid build and detect injected faults."""

import json
import re
from dataclasses import replace
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom import Policy, Warehouse
from factorloom.errors import QualityGateError, RefusedError
from factorloom.plans.score_build import promote_build, run_score_build
from factorloom.quality import build_checks
from factorloom.quality.gates import (
    BUILD_GATES,
    GateReport,
    get_build_checks,
    run_gates,
)
from factorloom.quality.table_checks import evaluate_table_rules
from factorloom.scoring.build import Build
from tests.comparison import assert_rows_equal, get_physical_plan

# Each entry is (table, column overrides for one row, expected gate, expected problem).
SCORE_FAULTS = [
    ("composite", {"ticker": "'RENAMED'"}, "score_keys", "composite extra_key"),
    ("value_pillar", {"ticker": "'RENAMED'"}, "score_keys", "value_pillar missing_key"),
    ("growth_pillar", {"sector": "NULL"}, "score_provenance", "growth_pillar sector"),
    (
        "composite",
        {"membership_quality": "'guessed'"},
        "score_provenance",
        "composite membership_quality",
    ),
    (
        "growth_pillar",
        {"growth_score": "growth_score + 1e-8"},
        "score_formulas",
        "growth_pillar formula",
    ),
    ("sbc_factor", {"sbc_zscore": "NULL"}, "score_formulas", "value_pillar formula"),
    (
        "composite",
        {"is_score_eligible": "false"},
        "score_formulas",
        "composite eligibility",
    ),
    (
        "composite",
        {"available_pillar_count": "3"},
        "score_formulas",
        "composite pillar_count",
    ),
    (
        "composite",
        {"composite_score": "composite_score + 1e-8"},
        "score_formulas",
        "composite composite_formula",
    ),
    (
        "composite",
        {"composite_score": "NULL"},
        "score_formulas",
        "composite composite_presence",
    ),
    (
        "composite",
        {"quality_score": "quality_score + 1e-12"},
        "score_formulas",
        "composite quality_score",
    ),
    (
        "momentum_pillar",
        {"momentum_score": "4"},
        "score_bounds",
        "momentum_pillar out_of_bounds",
    ),
    (
        "composite",
        {"composite_score": "double('nan')"},
        "score_bounds",
        "composite out_of_bounds",
    ),
]
INPUT_FAULTS = [
    ("sbc_factor", {"sbc_available_date": "rebalance_date + 1"}, "sbc", "look_ahead"),
    ("sbc_factor", {"period_start": "period_end - 329"}, "sbc", "duration"),
    ("growth_factor", {"period_end": "rebalance_date - 551"}, "growth", "age"),
    (
        "growth_factor",
        {"previous_period_end": "period_end - 401"},
        "growth",
        "year_gap",
    ),
    (
        "earnings_growth_factor",
        {"period_end": "rebalance_date + 1"},
        "earnings_growth",
        "age",
    ),
    (
        "fcf_yield_factor",
        {"shares_date": "rebalance_date - 401"},
        "fcf_yield",
        "shares_age",
    ),
    ("fcf_yield_factor", {"capex": "NULL"}, "fcf_yield", "assumed_capex"),
    (
        "fcf_yield_factor",
        {"issuer_ticker_count": "2"},
        "fcf_yield",
        "shared_market_cap",
    ),
]


@pytest.fixture(scope="module")
def warehouse(spark, messy_landing):
    return Warehouse.scratch(spark, messy_landing)


@pytest.fixture(scope="module")
def build(warehouse):
    return run_score_build(warehouse, Policy())


@pytest.fixture(scope="module")
def scored_keys(build):
    keys = (
        build["composite"]
        .filter("is_score_eligible")
        .select("rebalance_date", "ticker")
        .collect()
    )
    assert len(keys) >= len(SCORE_FAULTS)
    return sorted(keys)


def inject_faults(build, keys, faults):
    """Return a copy of the build with each fault injected into a separate row."""
    tables = dict(build.tables)
    for (rebalance_date, ticker), (table, overrides, *_) in zip(keys, faults):
        predicate = f"rebalance_date = '{rebalance_date}' AND ticker = '{ticker}'"
        updated_columns = {
            name: F.expr(f"if({predicate}, {value}, {name})")
            for name, value in overrides.items()
        }
        tables[table] = tables[table].withColumns(updated_columns)
    return replace(build, tables=tables)


def test_valid_build_passes_gates_and_can_be_loaded(warehouse, build):
    manifest = build.manifest()
    assert manifest["gates"] == {
        gate: {"violations": 0, "status": "pass"} for gate in BUILD_GATES
    }
    loaded = Build.load(warehouse)
    assert (loaded.run_id, loaded.policy, set(loaded.tables)) == (
        build.run_id,
        Policy(),
        set(build.tables),
    )
    assert_rows_equal(loaded["composite"], build["composite"])


def test_detects_score_table_violations(build, scored_keys):
    violations = build_checks.find_score_table_violations(
        inject_faults(build, scored_keys, SCORE_FAULTS)
    ).collect()
    for (rebalance_date, ticker), (_, _, gate, problem) in zip(
        scored_keys, SCORE_FAULTS
    ):
        assert (
            gate,
            rebalance_date,
            "RENAMED" if "extra" in problem else ticker,
            problem,
        ) in violations


def test_detects_factor_input_violations(build, scored_keys):
    violations = build_checks.find_factor_input_violations(
        inject_faults(build, scored_keys, INPUT_FAULTS)
    ).collect()
    for key, (_, _, factor, problem) in zip(scored_keys, INPUT_FAULTS):
        assert (*key, factor, problem) in violations


def test_all_gates_run_and_failed_build_is_not_promoted(warehouse, build, scored_keys):
    faults = [
        (
            "grid",
            {"ticker": "'STRANGER'", "membership_quality": "'monthly_observation'"},
        )
    ]
    faulty_build = inject_faults(build, scored_keys, faults)
    faulty_build.tables["quality_pillar"] = reduce(
        DataFrame.union, [build["quality_pillar"]] * 2
    )
    faulty_build.tables["first_reported_facts"] = build[
        "first_reported_facts"
    ].withColumn("is_annual", F.lit(True))
    faulty_build = replace(faulty_build, folder=warehouse.builds.new_child())

    report = run_gates(faulty_build.folder, get_build_checks(faulty_build))
    assert report.with_status("error") == [
        "annual_facts",
        "grid",
        "score_keys",
        "built_tables",
    ]
    assert (
        report.counts["annual_facts"]
        == build["first_reported_facts"].filter("NOT is_annual").count()
    )
    assert report.counts["score_keys"] > build["grid"].count()
    problems = {
        json.loads(row.record)["problem"] for row in report.violations("grid").collect()
    }
    assert problems == {"outside_membership_window", "observation_in_strict_mode"}

    with pytest.raises(QualityGateError):
        promote_build(warehouse, faulty_build, report)
    assert Build.load(warehouse).run_id == build.run_id


def test_duplicate_fact_or_null_close_fails_build(warehouse, build):
    facts = build["first_reported_facts"]
    prices = build["adjusted_prices"]
    balance_fact = facts.filter("period_start IS NULL").first()
    bar = prices.first()
    is_other_bar = (F.col("ticker") != bar.ticker) | (
        F.col("trade_date") != bar.trade_date
    )
    faulty_tables = {
        "first_reported_facts": facts.union(
            warehouse.spark.createDataFrame([balance_fact] * 2, facts.schema)
        ),
        "adjusted_prices": prices.withColumn(
            "adjusted_close_price", F.when(is_other_bar, prices.adjusted_close_price)
        ),
    }
    faulty_build = replace(
        build,
        folder=warehouse.builds.new_child(),
        tables={**build.tables, **faulty_tables},
    )

    null_quality_count = build["grid"].filter("identifier_quality IS NULL").count()
    assert_rows_equal(
        evaluate_table_rules(faulty_build)
        .filter("NOT passed")
        .drop("row_count", "passed"),
        [
            ("first_reported_facts", "unique", "*", 2),
            ("adjusted_prices", "not_null", "adjusted_close_price", 1),
            ("score_build", "not_null", "identifier_quality", null_quality_count),
        ],
    )
    with pytest.raises(QualityGateError, match="failed built_tables;"):
        promote_build(
            warehouse,
            faulty_build,
            run_gates(
                faulty_build.folder / "violations", get_build_checks(faulty_build)
            ),
        )


def test_skipped_gate_has_no_status_and_blocks_promotion(warehouse, build):
    report = run_gates(
        warehouse.builds.new_child(), {"grid": get_build_checks(build)["grid"]}
    )
    assert report.counts == {"grid": 0}
    with pytest.raises(QualityGateError, match="annual_facts"):
        promote_build(warehouse, build, report)


def test_panel_date_filter_uses_partition_pruning(warehouse, build):
    period_df = Build.load(warehouse)["panel"].filter("rebalance_date = '2024-12-31'")
    assert re.search(
        r"PartitionFilters: .*rebalance_date#\d+ = 2024-12-31",
        get_physical_plan(period_df),
    )


def test_empty_grid_fails_build_and_manifest_records_failure(warehouse_with):
    warehouse = warehouse_with()
    with pytest.raises(QualityGateError, match="grid"):
        run_score_build(warehouse, Policy())
    (run_id,) = warehouse.builds.child_names()
    assert Build.load(warehouse, run_id).manifest()["validation"] == "failed"
    with pytest.raises(RefusedError):
        Build.load(warehouse)


@pytest.mark.parametrize(
    ("gate", "count", "status"),
    [
        ("vendor_prices", 0, "pass"),
        ("vendor_prices", 500, "warn"),
        ("vendor_prices", 501, "error"),
        ("input_coverage", 10**9, "warn"),
        ("positive_prices", 1, "error"),
    ],
)
def test_gate_status_thresholds(gate, count, status):
    assert GateReport(None, {gate: count}).status(gate) == status
