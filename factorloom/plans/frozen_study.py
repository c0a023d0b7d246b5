"""Build scores from raw inputs, freeze them as an immutable dataset, and publish a reproducible backtest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.backtest import portfolios, returns
from factorloom.backtest.portfolios import PORTFOLIO_KEY
from factorloom.concurrency import run_concurrently
from factorloom.errors import QualityGateError
from factorloom.plans.score_build import run_score_build
from factorloom.policy import Policy
from factorloom.research.assessment import assess_sample
from factorloom.research.sample import research_sample
from factorloom.scoring.build import Build
from factorloom.sources import archive
from factorloom.sources.location import Location
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import PANEL_KEY, SCORES

DEFAULT_COST_BPS = 10
# Round scores to this precision so that floating-point summation order does not affect dataset IDs or positions.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class VersionedArtifact:
    """A committed dataset or study. Its manifest identifies the attempt that wrote its tables."""

    folder: Location

    @property
    def exists(self) -> bool:
        return (self.folder / archive.MANIFEST).exists()

    def __getitem__(self, table_name: str) -> DataFrame:
        attempt_id = archive.read_manifest(self.folder)["attempt"]
        return self.folder.spark.read.parquet(
            (self.folder / attempt_id / table_name).path
        )


def run_build_and_backtest(
    warehouse: Warehouse, policy: Policy, cost_bps: int = DEFAULT_COST_BPS
) -> VersionedArtifact:
    """Build, validate, freeze and backtest. Raise QualityGateError on a failed gate, or NoSignalError without signals."""
    return run_dataset_study(
        warehouse,
        freeze_dataset(warehouse, run_score_build(warehouse, policy)),
        cost_bps,
    )


def freeze_dataset(warehouse: Warehouse, build: Build) -> str:
    """Save a build's audited scores and adjusted prices as a content-addressed dataset, if new, and return its ID."""
    tables = {
        "scores": research_sample(build["panel"], build.policy.limits),
        "prices": build["adjusted_prices"],
    }
    if failure := assess_sample(tables["scores"], build.policy.limits).failure:
        raise failure
    fingerprints = _compute_fingerprints(tables)
    dataset = VersionedArtifact(
        warehouse.datasets / archive.content_id(fingerprints, build.policy.to_json())
    )
    if not dataset.exists:
        attempt_folder = dataset.folder.new_child()
        if (
            _compute_fingerprints(
                {
                    name: (attempt_folder / name).write_parquet(df)
                    for name, df in tables.items()
                }
            )
            != fingerprints
        ):
            raise QualityGateError(
                f"the frozen tables differ from build {build.run_id}"
            )
        metadata = {
            "build": build.run_id,
            "policy": build.policy.to_json(),
            "fingerprints": fingerprints,
        }
        archive.write_manifest(
            dataset.folder,
            dataset_id=dataset.folder.name,
            attempt=attempt_folder.name,
            **metadata,
        )
    return dataset.folder.name


def run_dataset_study(
    warehouse: Warehouse, dataset_id: str, cost_bps: int = DEFAULT_COST_BPS
) -> VersionedArtifact:
    """Publish a one-month quintile study computed only from the frozen dataset, reusing any existing result."""
    study = VersionedArtifact(
        warehouse.backtests / archive.content_id(dataset_id, cost_bps)
    )
    if not study.exists:
        _write_study(
            VersionedArtifact(warehouse.datasets / dataset_id), study.folder, cost_bps
        )
    archive.put_in_service(warehouse.backtests, study.folder)
    return study


def _with_rounded_scores(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.round(name, SCORE_DECIMALS) for name in SCORES if name in df.columns}
    )


def _compute_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    tasks = (
        partial(archive.typed_fingerprint, _with_rounded_scores(df))
        for df in tables.values()
    )
    return dict(
        zip(
            tables, run_concurrently(tables["scores"].sparkSession, *tasks), strict=True
        )
    )


def _write_study(dataset: VersionedArtifact, folder: Location, cost_bps: int) -> None:
    attempt_folder = folder.new_child()
    scores = dataset["scores"]
    signals = _with_rounded_scores(
        returns.signals(scores).select(*PANEL_KEY, "composite_score")
    )
    holdings, scheduled_prices = run_concurrently(
        folder.spark,
        lambda: (attempt_folder / "holdings").write_parquet(
            returns.with_quintile(signals)
        ),
        lambda: returns.ScheduledPrices.from_adjusted(
            signals, dataset["prices"], returns.ONE_MONTH
        ),
    )
    security_returns = (attempt_folder / "security_returns").write_parquet(
        returns.forward_returns(holdings, scheduled_prices)
    )
    periods = _build_portfolio_periods(
        scores, portfolios.positions(security_returns), cost_bps
    )
    periods = (attempt_folder / "portfolio_periods").write_parquet(periods)

    status_counts = dict(security_returns.groupBy("status").count().collect())
    holding_counts = holdings.selectExpr(
        "count(*) AS signals", "count(quintile) AS positions"
    ).first()
    period_totals = periods.selectExpr(
        "sum(position_count) AS positions", "max(exit_date) AS last_exit"
    ).first()
    if (sum(status_counts.values()), period_totals.positions) != (
        holding_counts.signals,
        holding_counts.positions,
    ):
        raise QualityGateError("the study has lost or repeated a holding")
    archive.write_manifest(
        folder,
        dataset_id=dataset.folder.name,
        attempt=attempt_folder.name,
        settings={
            **archive.read_manifest(dataset.folder)["policy"],
            "horizon_months": 1,
            "cost_bps": cost_bps,
        },
        last_signal_date=scheduled_prices.schedule.signal_dates.latest,
        last_exit_date=period_totals.last_exit,
        warnings=[
            f"{status_counts[reason]} signals have no return: {reason}"
            for reason in returns.MISSING_RETURN_RULES
            if reason in status_counts
        ],
    )


def _build_portfolio_periods(
    scores: DataFrame, positions: DataFrame, cost_bps: int
) -> DataFrame:
    """Return one row per audited rebalance date and quintile, including dates with too few signals to form quintiles."""
    quintiles = F.explode(F.sequence(F.lit(1), F.lit(returns.QUINTILES)))
    return (
        scores.select("rebalance_date")
        .distinct()
        .withColumn("quintile", quintiles)
        .join(
            positions.select("rebalance_date", "entry_date", "exit_date").distinct(),
            "rebalance_date",
            "left",
        )
        .join(
            portfolios.compute_net_returns(positions, [cost_bps]), PORTFOLIO_KEY, "left"
        )
        .fillna({"position_count": 0, "priced_count": 0, "status": "too_few_signals"})
        .select(
            *PORTFOLIO_KEY,
            "entry_date",
            "exit_date",
            "position_count",
            "priced_count",
            "gross_return",
            "traded_weight",
            "net_return",
            "status",
        )
    )
