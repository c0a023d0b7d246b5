"""Diagnostic, coverage and snapshot queries, each run against a landing directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.policy import Policy
from factorloom.quality.input_checks import flag_missing_prices
from factorloom.research import coverage
from factorloom.research.assessment import assess_sample
from factorloom.research.diagnostics import flag_input_issues, momentum_status, status
from factorloom.research.loading import check_snapshot
from factorloom.scoring import factors
from factorloom.scoring.panel import Layers, derive_panel
from factorloom.scoring.scores import with_scores
from factorloom.sources.landing import Landing
from factorloom.sources.scratch import checkpoint, create_small_dataframe
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import PANEL_KEY

PUBLICATION_SCHEMA = """
    candidate string, row_count bigint, non_finite_rows bigint, published boolean, is_latest boolean, snapshot_id string
"""


def input_flags(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Flag the missing inputs and scores for each grid row."""
    return flag_input_issues(
        _build_scored_panel(Warehouse.scratch(spark, data_dir), policy)
    )


def fcf_status(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each grid row's free-cash-flow score status: available, or the first reason it is missing."""
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir),
        policy,
        [factors.FCF_YIELD],
        factors.FCF_YIELD.clues,
    )
    return panel.select(*PANEL_KEY, status("fcf_status"))


def sbc_status(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each grid row's share-based compensation score status: available, or the first reason it is missing."""
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir), policy, [factors.SBC], factors.SBC.clues
    )
    return panel.select(*PANEL_KEY, status("sbc_status"))


def growth_momentum_status(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each grid row's growth score status (first matching reason) and whether it has a momentum score."""
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir), policy, [factors.GROWTH, factors.MOMENTUM]
    )
    return panel.select(
        *PANEL_KEY, status("growth_status"), momentum_status(factors.MOMENTUM.zscore)
    )


def quality_status(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each grid row's quality score status: available, or the first reason it is missing."""
    factor = factors.EARNINGS_GROWTH
    panel = derive_panel(
        Warehouse.scratch(spark, data_dir), policy, [factor], factor.clues
    )
    return panel.select(*PANEL_KEY, status("quality_status"))


def price_gaps(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return members with missing prices on rebalance dates, most gaps first, and write them to a CSV report."""
    warehouse = Warehouse.scratch(spark, data_dir)
    gaps = checkpoint(
        coverage.rank_price_gaps_by_ticker(
            flag_missing_prices(Layers(warehouse, policy))
        )
    )
    warehouse.report("price_gaps", ["report_order"]).replace(gaps)
    return gaps


def snapshot_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the incoming snapshot that fail each load check."""
    return check_snapshot(
        Landing(spark, data_dir).read_as_delivered("signal_snapshot")
    ).table(spark)


def _build_scored_panel(
    warehouse: Warehouse, policy: Policy, extra_inputs: Collection[str] = ()
) -> DataFrame:
    return with_scores(
        derive_panel(warehouse, policy, factors.COMPOSITE_FACTORS, extra_inputs)
    )
