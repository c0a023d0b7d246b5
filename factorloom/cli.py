"""The command line: one command per job. The exit status is 1 if a job declined or did only part of its work."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from factorloom import catalog
from factorloom.analytics.comparison import export_comparison
from factorloom.analytics.ranks import screen
from factorloom.analytics.selection import ELIGIBILITY_FILTERS
from factorloom.errors import RefusedError
from factorloom.ingestion.sectors import refresh_sectors
from factorloom.ingestion.source_backfill import backfill_sources
from factorloom.plans.daily_ingestion import run_daily_ingestion
from factorloom.plans.dashboard import export_dashboard
from factorloom.plans.factor_study import run_factor_study
from factorloom.plans.frozen_study import (
    DEFAULT_COST_BPS,
    run_build_and_backtest,
    run_dataset_study,
)
from factorloom.plans.refresh_and_score import run_refresh_and_score
from factorloom.plans.research_audit import run_research_audit
from factorloom.plans.score_build import (
    export_coverage,
    run_build_with_input_checks,
    run_score_build,
)
from factorloom.policy import DEFAULT_AS_OF, AgeLimits, Policy
from factorloom.quality.landing_audit import audit_landing
from factorloom.research.loading import load_snapshot
from factorloom.session import build_session
from factorloom.sources.warehouse import Warehouse
from factorloom.streaming import jobs as streams
from factorloom.universe import captures, history

log = logging.getLogger(__name__)

STREAMS = {
    "facts": streams.follow_facts,
    "closes": streams.follow_month_closes,
    "documents": streams.follow_documents,
    "universe": streams.follow_universe,
}


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return 0 if args.command(args) else 1
    except RefusedError as reason:
        log.error("%s", reason)
        return 1


def ingest(args: argparse.Namespace) -> bool:
    """Load the day's prices, filings and sectors, or resume doing so."""
    outcomes = dict(
        run_daily_ingestion(_build_warehouse(args), args.as_of)
        .groupBy("outcome")
        .count()
        .collect()
    )
    print(
        ", ".join(f"{count} {outcome}" for outcome, count in sorted(outcomes.items()))
    )
    return "failed" not in outcomes


def update_universe(args: argparse.Namespace) -> bool:
    """Replace the current universe with the newest member list, and add it to the universe history."""
    warehouse = _build_warehouse(args)
    captures.refresh_universe(warehouse, args.as_of)
    return not captures.capture_universe(warehouse, args.as_of)


def update_sectors(args: argparse.Namespace) -> bool:
    """Apply the sector runs in which enough requests succeeded."""
    warehouse = _build_warehouse(args)
    refresh_sectors(warehouse)
    latest_run = (
        warehouse.report("sector_runs")
        .read()
        .orderBy("run_date", ascending=False)
        .first()
    )
    return latest_run is not None and latest_run.written


def import_history(args: argparse.Namespace) -> bool:
    """Replace the membership history with a CSV file, if all its windows are valid."""
    return history.import_history(
        _build_warehouse(args), args.input, args.output
    ).succeeded


def backfill_history(args: argparse.Namespace) -> bool:
    """Rebuild the membership history from the monthly lists published up to a day."""
    return history.backfill_history(
        _build_warehouse(args), args.as_of, args.output
    ).succeeded


def resolve_identifiers(args: argparse.Namespace) -> bool:
    """Fill the membership history's missing issuer ids from the registry."""
    return history.resolve_history_identifiers(_build_warehouse(args)).succeeded


def backfill_filings(args: argparse.Namespace) -> bool:
    """Reload the filings of every issuer that was ever a member."""
    backfill = backfill_sources(_build_warehouse(args))
    print(backfill.folder.path)
    return backfill.succeeded


def check_landing(args: argparse.Namespace) -> bool:
    """Report the current and former members whose prices, filings or sector have not landed."""
    audited = audit_landing(_build_warehouse(args))
    print(audited.folder.path)
    return not audited.exception_count


def build(args: argparse.Namespace) -> bool:
    """Build and gate the scores, put them into service and export their coverage."""
    built = run_score_build(_build_warehouse(args), _build_policy(args))
    export_coverage(built)
    print(built.folder.path)
    return True


def gates(args: argparse.Namespace) -> bool:
    """Grade the inputs and a trial build from them. The build in service stays."""
    _, report = run_build_with_input_checks(_build_warehouse(args), _build_policy(args))
    report.table().show(truncate=False)
    print(report.folder.path)
    return not report.with_status("error")


def audit(args: argparse.Namespace) -> bool:
    """Audit the build in service and publish its research sample."""
    warehouse = _build_warehouse(args)
    baseline = (
        load_snapshot(warehouse.snapshots, args.baseline) if args.baseline else None
    )
    print(
        run_research_audit(
            warehouse, baseline=baseline, **_get_age_limit_overrides(args)
        ).snapshot_id
    )
    return True


def run(args: argparse.Namespace) -> bool:
    """Refresh universe and sectors, then build, gate, audit and publish. A repeated call resumes."""
    print(
        run_refresh_and_score(
            _build_warehouse(args), _build_policy(args), args.run_name
        )
    )
    return True


def study(args: argparse.Namespace) -> bool:
    """Study how the published signals went on to perform."""
    warehouse = _build_warehouse(args)
    run_factor_study(warehouse, load_snapshot(warehouse.snapshots)).tables[
        "summary"
    ].show()
    return True


def backtest(args: argparse.Namespace) -> bool:
    """Build the scores, freeze them with their prices, and publish a study of that dataset."""
    print(
        run_build_and_backtest(
            _build_warehouse(args), _build_policy(args), args.cost_bps
        ).folder.path
    )
    return True


def replay(args: argparse.Namespace) -> bool:
    """Publish a study of a dataset that was frozen earlier."""
    print(
        run_dataset_study(
            _build_warehouse(args), args.dataset, args.cost_bps
        ).folder.path
    )
    return True


def compare(args: argparse.Namespace) -> bool:
    """Write a few tickers' published scores side by side, and their history, as CSV reports."""
    warehouse = _build_warehouse(args)
    records = load_snapshot(warehouse.snapshots)
    history = export_comparison(
        warehouse, records, args.period, args.sector, args.window, args.ticker
    )
    print(warehouse.report("comparison").folder.path)
    return not history.isEmpty()


def export_screen(args: argparse.Namespace) -> bool:
    """Search one period of the published snapshot and write the ranked matches as a CSV report."""
    warehouse = _build_warehouse(args)
    report = warehouse.report("screen", ["report_order"])
    report.replace(
        screen(
            load_snapshot(warehouse.snapshots),
            args.period,
            args.search,
            args.show,
            args.sector,
        )
    )
    print(report.folder.path)
    return True


def dashboard(args: argparse.Namespace) -> bool:
    """Write the coverage, ranking and distribution tables of the published snapshot, for a front end to show."""
    print(export_dashboard(_build_warehouse(args), args.sector, args.period).path)
    return True


def follow(args: argparse.Namespace) -> bool:
    """Take in the files that have landed since a stream last ran."""
    print(
        STREAMS[args.stream](_build_warehouse(args), args.files_per_batch).folder.path
    )
    return True


def query(args: argparse.Namespace) -> bool:
    """Run a ready-made query over a landing folder, and show its first rows or write it as Parquet."""
    function = catalog.queries()[args.name]
    policy = _build_policy(args)
    offered = {"policy": policy, "as_of": policy.as_of, "limits": policy.limits}
    settings = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(function).parameters
    }
    result = function(build_session(), args.landing, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return True


def list_queries(_: argparse.Namespace) -> bool:
    """List the ready-made queries."""
    for name, function in catalog.queries().items():
        print(f"{name}: {inspect.getdoc(function)}")
    return True


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.landing, args.warehouse)


def _get_age_limit_overrides(args: argparse.Namespace) -> dict[str, int]:
    return {
        name: days
        for name in asdict(AgeLimits())
        if (days := getattr(args, f"{name}_age")) is not None
    }


def _build_policy(args: argparse.Namespace) -> Policy:
    return Policy(
        args.as_of, args.allow_observed, AgeLimits(**_get_age_limit_overrides(args))
    )


def _at_least_one(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    landing, warehouse, day, mode, limits, sectors, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    period, cost = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    landing.add_argument(
        "--landing", required=True, help="the folder in which raw tables arrive"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder that the jobs maintain"
    )
    day.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the day of the run, as yyyy-MM-dd",
    )
    mode.add_argument(
        "--allow-observed",
        action="store_true",
        help="also count membership that was only observed",
    )
    sectors.add_argument(
        "--sector",
        action="append",
        default=[],
        help="keep to this sector; may be repeated",
    )
    period.add_argument(
        "--period",
        type=date.fromisoformat,
        help="show the latest period up to this day",
    )
    cost.add_argument(
        "--cost-bps",
        type=int,
        default=DEFAULT_COST_BPS,
        help="the cost of trading, in basis points",
    )
    output.add_argument("--output", help="the folder to write to")
    for name in asdict(AgeLimits()):
        limits.add_argument(
            f"--{name}-age",
            type=_at_least_one,
            metavar="DAYS",
            help=f"the {name} age limit",
        )

    parser = argparse.ArgumentParser(
        prog="factorloom", description="Point-in-time equity factor research on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., bool], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=options, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    folders = (landing, warehouse)
    add(ingest, *folders, day)
    add(update_universe, *folders, day)
    add(update_sectors, *folders)
    add(import_history, *folders, output).add_argument(
        "--input", required=True, help="the CSV file to import"
    )
    add(backfill_history, *folders, day, output)
    add(resolve_identifiers, *folders)
    add(backfill_filings, *folders)
    add(check_landing, *folders)
    add(build, *folders, day, mode, limits)
    add(gates, *folders, day, mode, limits)
    add(audit, *folders, limits).add_argument(
        "--baseline", metavar="ID", help="a snapshot to compare coverage with"
    )
    add(run, *folders, day, mode, limits).add_argument(
        "--run-name", help="a new name starts the run over"
    )
    add(study, *folders)
    add(backtest, *folders, day, mode, limits, cost)
    add(replay, *folders, cost).add_argument(
        "--dataset", required=True, metavar="ID", help="the frozen dataset"
    )
    comparing = add(compare, *folders, sectors, period)
    comparing.add_argument(
        "--ticker", action="append", default=[], help="one of two to four tickers"
    )
    comparing.add_argument(
        "--window", type=_at_least_one, help="the number of periods; all by default"
    )
    screening = add(export_screen, *folders, sectors, period)
    screening.add_argument(
        "--search", default="", help="text that the ticker must contain"
    )
    screening.add_argument("--show", default="all", choices=ELIGIBILITY_FILTERS)
    add(dashboard, *folders, sectors, period)
    following = add(follow, *folders)
    following.add_argument("stream", choices=STREAMS)
    following.add_argument("--files-per-batch", type=_at_least_one)
    querying = add(query, landing, mode, limits, output)
    querying.add_argument("name", choices=catalog.queries(), metavar="NAME")
    querying.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="the day, where it matters",
    )
    add(list_queries)
    return parser
