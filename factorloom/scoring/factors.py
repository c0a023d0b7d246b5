"""Factor definitions: required inputs, scoring logic and output columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.scoring import ratios
from factorloom.vocabulary import PANEL_KEY

# Inputs derived from prices. All other inputs come from filings.
PAST_CLOSES = "past_closes"
MARKET_CAP = "market_cap"
PRICE_INPUTS = {PAST_CLOSES, MARKET_CAP}


@dataclass(frozen=True)
class Factor:
    """A factor definition. `ratio` computes column `raw` from `inputs`; `<name>_zscore` is its z-score within a sector.

    `shown` lists additional output columns. `provenance` lists the audit columns that a build also stores
    so its quality gates can rule out look-ahead bias. `clues` lists the diagnostic inputs used to explain
    a missing score.
    """

    name: str
    inputs: tuple[str, ...]
    ratio: Callable[[DataFrame], DataFrame]
    raw: str
    shown: tuple[str, ...]
    provenance: tuple[str, ...] = ()
    clues: tuple[str, ...] = ()
    lower_is_better: bool = False

    @property
    def zscore(self) -> str:
        return f"{self.name}_zscore"

    @property
    def signed_zscore(self) -> str:
        """SQL for the z-score, signed so that higher is better. Subtracting from 0 avoids negative zero."""
        return (
            f"0 - {self.zscore} AS {self.zscore}"
            if self.lower_is_better
            else self.zscore
        )

    @property
    def table_name(self) -> str:
        return f"{self.name}_factor"

    def table(self, panel: DataFrame, with_provenance: bool = False) -> DataFrame:
        provenance = self.provenance if with_provenance else ()
        return panel.selectExpr(
            *PANEL_KEY, "sector", *self.shown, self.raw, self.zscore, *provenance
        )


MOMENTUM = Factor(
    name="momentum",
    inputs=(PAST_CLOSES,),
    ratio=ratios.with_momentum,
    raw="momentum_raw",
    shown=("price_t_minus_1", "price_t_minus_12"),
)

GROWTH = Factor(
    name="growth",
    inputs=("revenue", "previous_revenue", "net_income"),
    ratio=ratios.with_rule_of_40,
    raw="rule_of_40_raw",
    shown=(
        "revenue.value AS revenue",
        "previous_revenue.value AS previous_revenue",
        "net_income.value AS net_income",
        "revenue_growth",
        "net_margin",
    ),
    provenance=(
        "revenue.period_start",
        "revenue.period_end",
        "previous_revenue.period_end AS previous_period_end",
        "revenue.available_date AS revenue_available_date",
        "previous_revenue.available_date AS previous_available_date",
        "net_income.available_date AS income_available_date",
    ),
)

FCF_YIELD = Factor(
    name="fcf_yield",
    inputs=("ocf", "capex", "shares", MARKET_CAP),
    ratio=ratios.with_fcf_yield,
    raw="fcf_yield_raw",
    shown=(
        "ocf.value AS ocf",
        "capex.value AS capex",
        "ocf.period_start",
        "ocf.period_end",
        "free_cash_flow",
        "price",
        "market_cap",
    ),
    provenance=(
        "ocf.available_date AS ocf_available_date",
        "capex.available_date AS capex_available_date",
        "shares.available_date AS shares_available_date",
        "shares.period_end AS shares_date",
        "shares.tag AS shares_source_tag",
        "shares.value AS reported_shares",
        "split_factor",
        "shares_outstanding",
        "issuer_ticker_count",
    ),
    clues=("has_continuing_ocf", "has_productive_assets", "stale_shares"),
)

SBC = Factor(
    name="sbc",
    inputs=("revenue", "sbc"),
    ratio=ratios.with_sbc_ratio,
    raw="sbc_ratio_raw",
    shown=(
        "revenue.period_start",
        "revenue.period_end",
        "revenue.value AS revenue",
        "sbc.value AS sbc",
    ),
    provenance=(
        "revenue.available_date AS revenue_available_date",
        "sbc.available_date AS sbc_available_date",
    ),
    clues=("has_gross_revenue", "has_allocated_sbc"),
    lower_is_better=True,
)

EARNINGS_GROWTH = Factor(
    name="earnings_growth",
    inputs=("quarter_income", "previous_quarter_income"),
    ratio=ratios.with_earnings_growth,
    raw="earnings_growth_raw",
    shown=(
        "quarter_income.value AS net_income",
        "quarter_income.period_end",
        "previous_quarter_income.value AS previous_net_income",
        "previous_quarter_income.period_end AS previous_period_end",
    ),
    provenance=(
        "quarter_income.period_start",
        "quarter_income.available_date AS income_available_date",
        "previous_quarter_income.available_date AS previous_available_date",
    ),
    clues=("stale_quarter_income",),
)

EV_SALES = Factor(
    name="ev_sales",
    inputs=("revenue", "cash", "long_term_debt", "current_debt", "shares", MARKET_CAP),
    ratio=ratios.with_ev_sales,
    raw="ev_sales_raw",
    shown=(
        "market_cap",
        "debt",
        "cash.value AS cash",
        "cash.period_end AS balance_date",
        "enterprise_value",
        "revenue.value AS revenue",
        "revenue.period_end",
    ),
    lower_is_better=True,
)

COMPOSITE_FACTORS = (FCF_YIELD, SBC, GROWTH, MOMENTUM, EARNINGS_GROWTH)
COMPOSITE_DIAGNOSTIC_INPUTS = tuple(
    name for factor in COMPOSITE_FACTORS for name in factor.clues
)
