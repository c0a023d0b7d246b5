"""Missing-score diagnostics: overlapping flags for counting, and the first matching reason per factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.rules import first_match
from factorloom.functions.text import sector_label
from factorloom.vocabulary import AVAILABLE, PANEL_KEY

# Input flags used in the coverage reports.
FLAGS = {
    "missing_cik": "cik IS NULL",
    "missing_price": "price IS NULL",
    "missing_sector": "sector IS NULL",
    "missing_ocf": "ocf IS NULL",
    "missing_capex": "capex IS NULL",
    "missing_shares": "shares IS NULL",
    "unavailable_market_cap": "coalesce(market_cap, 0) <= 0",
    "multi_class_issuer": "issuer_ticker_count > 1",
    "unavailable_sbc_revenue": "coalesce(revenue.value, 0) = 0",
    "missing_sbc": "sbc IS NULL",
    "missing_fcf_score": "fcf_yield_zscore IS NULL",
    "missing_sbc_score": "sbc_zscore IS NULL",
    "missing_growth_score": "growth_score IS NULL",
    "missing_momentum_score": "momentum_score IS NULL",
    "missing_quality_proxy_score": "quality_score IS NULL",
}

# Status rules for each factor, in evaluation order.
STATUSES = {
    "fcf_status": {
        AVAILABLE: "fcf_yield_zscore IS NOT NULL",
        "multi_class_market_cap_unsupported": "issuer_ticker_count > 1",
        "missing_signal_price": "price IS NULL",
        "continuing_operations_ocf_only": "ocf IS NULL AND has_continuing_ocf",
        "missing_annual_ocf": "ocf IS NULL",
        "broader_productive_assets_only": "capex IS NULL AND has_productive_assets",
        "missing_same_period_ppe_capex": "capex IS NULL",
        "stale_instant_shares": "stale_shares",
        "missing_instant_shares": "shares IS NULL",
        "missing_sector": "sector IS NULL",
    },
    "sbc_status": {
        AVAILABLE: "sbc_zscore IS NOT NULL",
        "gross_revenue_including_tax_only": "revenue IS NULL AND has_gross_revenue",
        "missing_annual_revenue": "revenue IS NULL",
        "allocated_sbc_not_equivalent": "sbc IS NULL AND has_allocated_sbc",
        "missing_same_period_reported_sbc": "sbc IS NULL",
        "missing_sector": "sector IS NULL",
    },
    "growth_status": {
        AVAILABLE: "growth_zscore IS NOT NULL",
        "missing_sector": "sector IS NULL",
        "missing_supported_annual_revenue": "revenue IS NULL",
        "missing_comparable_revenue_pair": "revenue_growth IS NULL",
        "missing_same_period_income": "net_margin IS NULL",
    },
    "quality_status": {
        AVAILABLE: "earnings_growth_zscore IS NOT NULL",
        "stale_or_missing_current_quarter_income": "stale_quarter_income",
        "missing_supported_current_quarter_income": "quarter_income IS NULL",
        "missing_prior_year_quarter_income": "previous_quarter_income IS NULL",
        "zero_prior_year_income_denominator": "previous_quarter_income.value = 0",
        "missing_sector": "sector IS NULL",
    },
}


def status(name: str) -> Column:
    """Build the named status column from STATUSES. The panel must include the factor and its diagnostic inputs."""
    return first_match(STATUSES[name], "invalid_ratio_or_normalization").alias(name)


def momentum_status(score_col: str = "momentum_score") -> Column:
    has_score = {AVAILABLE: f"{score_col} IS NOT NULL AND NOT isnan({score_col})"}
    return first_match(has_score, "missing_momentum_input_or_normalization").alias(
        "momentum_status"
    )


def flag_input_issues(panel: DataFrame) -> DataFrame:
    """Evaluate all FLAGS for each row of a scored panel. Flags are never null."""
    return panel.select(
        *PANEL_KEY,
        sector_label(),
        *(F.expr(rule).alias(name) for name, rule in FLAGS.items()),
    )
