"""Build the factor panel: the rebalance grid with the inputs, ratios and z-scores of the selected factors.

All requested factors share one scan of the facts, one scan of the prices and one normalisation step.
Factor tables, pillars and diagnostics are projections of the panel and need no joins.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently, shared
from factorloom.ingestion.sectors import read_current_sectors
from factorloom.operators.normalise import with_sector_zscores
from factorloom.operators.salting import with_salt
from factorloom.policy import Policy
from factorloom.scoring import prices, ratios
from factorloom.scoring.factors import MARKET_CAP, PRICE_INPUTS, Factor
from factorloom.scoring.facts import get_first_reported_values
from factorloom.scoring.fundamentals import BALANCE_SHEET_ITEMS, get_fundamentals_as_of
from factorloom.scoring.grid import (
    filter_eligible_windows,
    expand_members_by_date,
    with_sectors,
    with_ticker_counts,
)
from factorloom.sources.scratch import checkpoint, write_scratch_table
from factorloom.sources.warehouse import Warehouse
from factorloom.universe.captures import get_universe_versions
from factorloom.universe.history import build_timeline
from factorloom.vocabulary import ISSUER_DATE_KEY


class Layers:
    """Input layers of a panel, exposed as views of the stored tables so that a panel reads only what it needs."""

    def __init__(self, warehouse: Warehouse, policy: Policy) -> None:
        self.warehouse = warehouse
        self.policy = policy
        self.calendar = shared(
            lambda: prices.build_rebalance_calendar(
                warehouse.prices.read(), policy.as_of
            )
        )

    def membership(self) -> DataFrame:
        """Return the membership history, extended with live versions if the policy allows observed membership."""
        history = self.warehouse.membership_history.read()
        return (
            build_timeline(history, get_universe_versions(self.warehouse))
            if self.policy.allow_observed_universe
            else history
        )

    def grid(self) -> DataFrame:
        """Return the members on each rebalance date with their sectors. Both are checkpointed, so reuse is cheap."""

        def build_members() -> DataFrame:
            windows = filter_eligible_windows(
                self.membership(), self.policy.allow_observed_universe
            )
            return checkpoint(expand_members_by_date(windows, self.calendar()))

        return with_sectors(
            *run_concurrently(self.warehouse.spark, build_members, self.sectors)
        )

    def sectors(self) -> DataFrame:
        return checkpoint(
            read_current_sectors(self.warehouse).select("ticker", "sector")
        )

    def facts(self) -> DataFrame:
        """Return the first-reported facts."""
        return get_first_reported_values(self.warehouse.facts.read())

    def balances(self) -> DataFrame:
        """Return the first-reported cash and debt balances."""
        return get_first_reported_values(self.warehouse.landing.read("balance_facts"))

    def bars(self) -> DataFrame:
        """Return adjusted prices covering at least month ends and split dates."""
        return prices.adjust_prices(
            prices.stage_adjustment_bars(self.warehouse.prices.read())
        )


def derive_panel(
    warehouse: Warehouse,
    policy: Policy,
    factors: Sequence[Factor] = (),
    extra_inputs: Collection[str] = (),
) -> DataFrame:
    """Build a panel directly from the warehouse tables."""
    return assemble_panel(Layers(warehouse, policy), factors, extra_inputs)


def assemble_panel(
    layers: Layers, factors: Sequence[Factor] = (), extra_inputs: Collection[str] = ()
) -> DataFrame:
    """Return one row per grid row, with the factors' inputs, ratios and z-scores and any `extra_inputs`."""
    panel = _with_inputs(
        layers, {*extra_inputs, *(name for factor in factors for name in factor.inputs)}
    )
    if not factors:
        return panel
    for factor in factors:
        panel = factor.ratio(panel)
    scored = with_sector_zscores(
        write_scratch_table(panel), {factor.raw: factor.zscore for factor in factors}
    )
    return scored.selectExpr(
        *panel.columns, *(factor.signed_zscore for factor in factors)
    )


def _with_inputs(layers: Layers, inputs: set[str]) -> DataFrame:
    """Load the members, prices and facts required for scoring concurrently, then join them.

    Fundamentals are requested and joined with a ticker-based salt to avoid skew from issuers with many tickers
    and from rows with a null issuer.
    """

    def load_grid() -> DataFrame:
        return (
            with_ticker_counts(layers.grid()) if MARKET_CAP in inputs else layers.grid()
        )

    def load_bars() -> DataFrame | None:
        return layers.bars() if inputs & PRICE_INPUTS else None

    def load_facts() -> DataFrame | None:
        if inputs & set(BALANCE_SHEET_ITEMS):
            return layers.facts().unionByName(
                layers.balances(), allowMissingColumns=True
            )
        return layers.facts() if inputs - PRICE_INPUTS else None

    members, bars, facts = run_concurrently(
        layers.warehouse.spark, load_grid, load_bars, load_facts
    )
    panel = (
        members
        if bars is None
        else prices.with_prices(members, prices.build_price_histories(bars))
    )
    if facts is not None:
        lookup_keys = with_salt(members, ["ticker"]).select(*ISSUER_DATE_KEY, "_salt")
        fundamentals = get_fundamentals_as_of(
            facts,
            lookup_keys,
            layers.calendar(),
            inputs - PRICE_INPUTS,
            layers.policy.limits,
        )
        panel = (
            with_salt(panel, ["ticker"])
            .join(fundamentals, lookup_keys.columns, "left")
            .drop("_salt")
        )
    return ratios.with_market_cap(panel) if MARKET_CAP in inputs else panel
