"""Sensitivity of quintile returns to positions with a missing exit price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.backtest.portfolios import PORTFOLIO_KEY
from factorloom.functions.rules import first_match
from factorloom.functions.text import normalise_text
from factorloom.operators.joins import deduplicate_by_key, broadcast_if_small
from factorloom.scoring.prices import get_adjusted_closes

# Haircut as a fraction of a position's last price: (if delisted, if its prices end without explanation).
# 30% and 55% are the mean losses after delisting for cause in Shumway (1997) and Shumway and Warther (1999).
SCENARIOS = {
    "last_price": (0.0, 0.0),
    "haircut_30": (0.30, 0.0),
    "haircut_55": (0.55, 0.0),
    "total_loss": (1.0, 0.0),
    "worst_case": (1.0, 1.0),
    "notified_proceeds": (0.30, 0.0),
}
# The scenario that uses the proceeds stated in the exchange's delisting notice, when available.
NOTIFIED_PROCEEDS_SCENARIO = "notified_proceeds"
# Delisting and index removal happen within about this many days of the last trade.
REMOVAL_DAYS = 45


def get_index_removals(
    history: DataFrame, as_of: date, history_end: date | None = None
) -> DataFrame:
    """Return each former member's index removal date (`left_on`), using only valid membership intervals.

    An interval that reaches `history_end` is right-censored, and one that ends after `as_of` is still open.
    `history_end` defaults to the latest end date of any closed interval.
    """
    valid = history.filter("valid_from < coalesce(valid_to, date_add(valid_from, 1))")
    intervals = valid.select(
        "ticker",
        F.when(F.col("valid_to") <= as_of, F.col("valid_to")).alias("valid_to"),
    )
    return (
        intervals.groupBy("ticker")
        .agg(F.expr("if(any(valid_to IS NULL), NULL, max(valid_to)) AS left_on"))
        .filter(
            F.col("left_on")
            < (history_end or intervals.select(F.max("valid_to")).scalar())
        )
    )


def get_effective_delisting_notices(events: DataFrame, as_of: date) -> DataFrame:
    """Return each ticker's latest delisting notice, if effective. Negative or non-finite `proceeds` become null."""
    latest = deduplicate_by_key(
        events.withColumn("ticker", normalise_text("ticker")),
        ["ticker"],
        [F.desc("notice_no")],
    )
    proceeds = "if(final_proceeds >= 0 AND final_proceeds < double('inf'), final_proceeds, NULL) AS proceeds"
    return latest.filter(F.col("delisted_on") <= as_of).selectExpr(
        "ticker", "delisted_on", proceeds
    )


def find_positions_missing_exit(
    positions: DataFrame, raw_prices: DataFrame, removals: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return entered positions that have no exit price, with the `last_price` before exit and a `fate` label.

    `fate` is 'halted' if the ticker traded again, 'delisted' if it did not and a delisting notice or index
    removal falls near its last trade, and otherwise 'unexplained': missing prices alone do not prove a delisting.
    A matching notice also supplies `proceeds`. This uses look-ahead data: use it to bound survivorship bias,
    never to select positions.
    """
    unpriced = positions.filter("status = 'missing_exit'").select(
        *PORTFOLIO_KEY, "ticker", "exit_date", "entry_price"
    )
    tickers = broadcast_if_small(unpriced.select("ticker").distinct())
    closes = get_adjusted_closes(
        raw_prices.withColumn("ticker", normalise_text("ticker")).join(
            tickers, "ticker", "left_semi"
        )
    )
    # As-of join via union and window, which avoids joining each position to every close for its ticker.
    ticker_window = Window.partitionBy("ticker")
    as_of_window = ticker_window.orderBy(F.coalesce("trade_date", "exit_date"))
    last_trade_cols = {
        "last_trade_date": F.max("trade_date").over(as_of_window),
        "last_price": F.last("adjusted_close_price", ignorenulls=True).over(
            as_of_window
        ),
        "final_trade_date": F.max("trade_date").over(ticker_window),
    }
    is_halted = "final_trade_date > exit_date"
    has_notice = f"datediff(delisted_on, last_trade_date) BETWEEN 1 AND {REMOVAL_DAYS}"
    rules = {
        "halted": is_halted,
        "delisted": f"{has_notice} OR datediff(left_on, last_trade_date) <= {REMOVAL_DAYS}",
    }
    return (
        unpriced.unionByName(
            closes.filter("adjusted_close_price > 0"), allowMissingColumns=True
        )
        .withColumns(last_trade_cols)
        .filter("exit_date IS NOT NULL")
        .join(removals, "ticker", "left")
        .join(notices, "ticker", "left")
        .withColumn(
            "proceeds", F.expr(f"if({has_notice} AND NOT {is_halted}, proceeds, NULL)")
        )
        .withColumn("fate", first_match(rules, "unexplained"))
        .select(*unpriced.columns, "last_trade_date", "last_price", "proceeds", "fate")
    )


def compute_scenario_returns(positions: DataFrame, unpriced: DataFrame) -> DataFrame:
    """Compute returns per completed period, quintile and scenario, imputing missing exit prices.

    `reported_return` excludes positions with no exit price, and `survivorship_bias` is the resulting overstatement.
    Positions with no entry price were never opened and are excluded from both returns.
    """
    completed = positions.filter("status <> 'pending'").select(
        *PORTFOLIO_KEY, "status", "forward_return"
    )
    recoveries = unpriced.selectExpr(
        *PORTFOLIO_KEY,
        "fate",
        "last_price / entry_price AS recovery",
        "proceeds / entry_price - 1 AS notified_return",
    )
    measures = {
        "position_count": "count(status)",
        "priced_count": "count(forward_return)",
        **{
            f"{outcome}_count": f"count_if(fate = '{outcome}')"
            for outcome in ("halted", "delisted", "unexplained")
        },
        "reported_return": "avg(forward_return)",
    }
    return (
        completed.unionByName(recoveries, allowMissingColumns=True)
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            *(F.expr(sql).alias(name) for name, sql in measures.items()),
            *map(_mean_return, SCENARIOS),
        )
        .unpivot(
            [*PORTFOLIO_KEY, *measures], list(SCENARIOS), "scenario", "scenario_return"
        )
        .select(*PORTFOLIO_KEY, "scenario", *measures, "scenario_return")
        .withColumn("survivorship_bias", F.expr("reported_return - scenario_return"))
    )


def _mean_return(scenario: str) -> Column:
    delisted_loss, unexplained_loss = SCENARIOS[scenario]
    loss = f"CASE fate WHEN 'delisted' THEN {delisted_loss}D WHEN 'unexplained' THEN {unexplained_loss}D ELSE 0D END"
    known_returns = (
        "forward_return, notified_return"
        if scenario == NOTIFIED_PROCEEDS_SCENARIO
        else "forward_return"
    )
    return F.expr(f"avg(coalesce({known_returns}, recovery * (1 - {loss}) - 1))").alias(
        scenario
    )
