"""Raw factor ratios. Each transformation adds columns to the panel without adding or removing rows.

Fundamentals are passed in as struct columns. A missing input or a zero divisor yields null, never zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.functions.numbers import ratio, relative_change


def with_market_cap(panel: DataFrame) -> DataFrame:
    """Add `market_cap` and the share count adjusted for splits since its measurement date.

    A filing reports one share count for all share classes, so market cap is null for issuers with several tickers.
    """
    split_factor = """
        aggregate(
            filter(splits, split -> split.trade_date > shares.period_end AND split.trade_date <= rebalance_date),
            1D,
            (factor, split) -> factor * split.split_ratio
        )
    """
    return (
        panel.selectExpr(
            "* EXCEPT (splits)", f"coalesce({split_factor}, 1D) AS split_factor"
        )
        .selectExpr("*", "shares.value * split_factor AS shares_outstanding")
        .selectExpr(
            "*",
            "if(price > 0 AND issuer_ticker_count = 1, price * shares_outstanding, NULL) AS market_cap",
        )
    )


def with_momentum(panel: DataFrame) -> DataFrame:
    """Add 12-1 momentum: the 12-month return, skipping the latest month to exclude short-term reversal."""
    return panel.withColumn(
        "momentum_raw", ratio("price_t_minus_1", "price_t_minus_12") - 1
    )


def with_rule_of_40(panel: DataFrame) -> DataFrame:
    """Add the Rule of 40 metric: annual revenue growth plus net margin."""
    components = {
        "revenue_growth": relative_change("revenue.value", "previous_revenue.value"),
        "net_margin": ratio("net_income.value", "revenue.value"),
    }
    return panel.withColumns(components).selectExpr(
        "*", "revenue_growth + net_margin AS rule_of_40_raw"
    )


def with_fcf_yield(panel: DataFrame) -> DataFrame:
    """Add free cash flow divided by market cap. Uses absolute capex, as issuers report it with either sign."""
    panel_with_fcf = panel.selectExpr(
        "*", "ocf.value - abs(capex.value) AS free_cash_flow"
    )
    return panel_with_fcf.withColumn(
        "fcf_yield_raw", ratio("free_cash_flow", "market_cap")
    )


def with_sbc_ratio(panel: DataFrame) -> DataFrame:
    """Add the ratio of share-based compensation to revenue."""
    return panel.withColumn("sbc_ratio_raw", ratio("sbc.value", "revenue.value"))


def with_earnings_growth(panel: DataFrame) -> DataFrame:
    """Add year-over-year growth in quarterly net income. Quarterly values are never derived from annual ones."""
    growth = relative_change("quarter_income.value", "previous_quarter_income.value")
    return panel.withColumn("earnings_growth_raw", growth)


def with_ev_sales(panel: DataFrame) -> DataFrame:
    """Add EV/sales, (market cap + debt - cash) / revenue, where revenue is positive.

    Cash and at least one type of debt must be reported for the same date, and none may be negative. If cash
    exceeds market cap plus debt, the ratio is negative and ranks as cheapest.
    """
    debt_columns = "long_term_debt.value", "current_debt.value"
    total_debt = " + ".join(f"coalesce({column}, 0)" for column in debt_columns)
    return (
        panel.selectExpr(
            "*",
            f"if(least({', '.join(debt_columns)}) >= 0, {total_debt}, NULL) AS debt",
        )
        .selectExpr(
            "*",
            "if(cash.value >= 0, market_cap + debt - cash.value, NULL) AS enterprise_value",
        )
        .selectExpr(
            "*",
            "if(revenue.value > 0, enterprise_value / revenue.value, NULL) AS ev_sales_raw",
        )
    )
