"""Monthly factor study: backtest signals and publish a validated, versioned set of result tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.backtest import performance, portfolios
from factorloom.backtest.information import compute_rank_ics
from factorloom.backtest.returns import (
    MISSING_RETURN_RULES,
    HORIZON_MONTHS,
    ScheduledPrices,
    forward_returns,
    signals,
    with_quintile,
)
from factorloom.concurrency import run_concurrently
from factorloom.errors import QualityGateError
from factorloom.sources.archive import put_in_service, write_manifest
from factorloom.sources.location import Location
from factorloom.sources.warehouse import Warehouse
from factorloom.vocabulary import SCORES

# Metrics computed on each output table, used to validate the study and generate warnings.
VALIDATION_METRICS = {
    "holdings": ["count(*) AS holdings"],
    "security_returns": [
        "count(*) AS returns",
        "count_if((status = 'complete') <> (forward_return IS NOT NULL)) AS mislabelled",
        *(
            f"count_if(horizon_months = 1 AND status = '{reason}') AS {reason}"
            for reason in MISSING_RETURN_RULES
        ),
    ],
    "portfolio_periods": [
        "count(net_return) AS finished_periods",
        "count_if(traded_weight > 2 + 1e-6) AS overtraded",
    ],
    "rank_correlations": ["count_if(abs(ic) > 1 + 1e-9) AS impossible_correlations"],
    "summary": ["coalesce(sum(period_count), 0) AS summarised_periods"],
}


@dataclass(frozen=True)
class Study:
    folder: Location
    tables: Mapping[str, DataFrame]


def run_factor_study(warehouse: Warehouse, snapshot: DataFrame) -> Study:
    """Backtest a snapshot's signals on stored prices. The previous study stays published until this one is validated."""
    folder = warehouse.studies.new_child()
    prices = warehouse.prices.read()
    tables: dict[str, DataFrame] = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = (folder / name).write_parquet(df)
        return tables[name]

    def write_portfolios(returns: DataFrame) -> None:
        periods = write_table(
            "portfolio_periods",
            portfolios.compute_net_returns(portfolios.positions(returns)),
        )
        write_table("summary", performance.summary(periods))

    holdings, scheduled_prices = run_concurrently(
        warehouse.spark,
        lambda: write_table("holdings", with_quintile(signals(snapshot))),
        lambda: ScheduledPrices.for_signals(signals(snapshot), prices, HORIZON_MONTHS),
    )
    returns = write_table(
        "security_returns", forward_returns(holdings, scheduled_prices)
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_portfolios(returns),
        lambda: write_table(
            "rank_correlations", compute_rank_ics(returns, SCORES, HORIZON_MONTHS)
        ),
    )

    metric_rows = run_concurrently(
        warehouse.spark,
        *(
            tables[name].selectExpr(*exprs).first
            for name, exprs in VALIDATION_METRICS.items()
        ),
    )
    metrics = {
        name: count for row in metric_rows for name, count in row.asDict().items()
    }
    _validate(metrics)
    write_manifest(
        folder,
        signal_cut_off=scheduled_prices.schedule.signal_dates.latest,
        price_cut_off=scheduled_prices.schedule.market_days.latest,
        horizon_months=HORIZON_MONTHS,
        cost_bps=portfolios.COST_BPS,
        warnings=[
            f"{metrics[reason]} one-month positions have no return: {reason}"
            for reason in MISSING_RETURN_RULES
            if metrics[reason]
        ],
        tables=sorted(tables),
    )
    put_in_service(warehouse.studies, folder)
    return Study(folder, tables)


def _validate(metrics: Mapping[str, int]) -> None:
    failure_conditions = {
        "a holding was lost or repeated": metrics["returns"]
        != metrics["holdings"] * len(HORIZON_MONTHS),
        "a return disagrees with its status": metrics["mislabelled"],
        "a portfolio trades more than twice its value": metrics["overtraded"],
        "a correlation lies outside -1 to 1": metrics["impossible_correlations"],
        "the summary leaves out a period": metrics["summarised_periods"]
        != metrics["finished_periods"],
    }
    if errors := [message for message, failed in failure_conditions.items() if failed]:
        raise QualityGateError(f"the study is inconsistent: {'; '.join(errors)}")
