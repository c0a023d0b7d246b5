"""Line items used by the factors, and their point-in-time values on each rebalance date.

Values are requested by name: `<item>` for the item itself, `previous_<item>` for its prior-year period, or
`stale_<item>` for whether the issuer has reported it but the value exceeds the age limit.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import days_apart_sql
from factorloom.operators.calendar import Calendar
from factorloom.operators.joins import spread
from factorloom.operators.temporal import (
    PriorYearOffset,
    latest_period_sql,
    same_period_sql,
    prior_year_period_sql,
)
from factorloom.policy import AgeLimits
from factorloom.vocabulary import (
    QUARTER_DAYS,
    QUARTER_YEAR_GAP_DAYS,
    YEAR_DAYS,
    BalanceTag,
    Tag,
)


@dataclass(frozen=True)
class LineItem:
    """A line item, defined by its tags in priority order, its unit and an optional period length in `days`.

    The fact with the greatest `ranking` fields is used as long as it is within the named `age_limit`. An item
    with an `anchor` must match the anchor item's period exactly, so that a ratio never mixes two years.
    """

    tags: tuple[str, ...]
    unit: str = "USD"
    days: tuple[int, int] | None = YEAR_DAYS
    age_limit: str = "annual"
    ranking: tuple[str, ...] = ("period_end", "available_date", "period_start")
    anchor: str | None = None
    year_gap: PriorYearOffset | None = None
    must_be_positive: bool = False

    def max_age(self, limits: AgeLimits) -> int:
        return getattr(limits, self.age_limit)

    @property
    def is_stated(self) -> str:
        """SQL predicate matching this item's facts. Checking the period first avoids most string comparisons."""
        period = (
            days_apart_sql("period_start", "period_end", self.days)
            if self.days
            else "period_start IS NULL"
        )
        return f"{period} AND metric_tag IN ({self._tag_list}) AND unit_name = '{self.unit}'"

    @property
    def is_usable(self) -> str:
        return (
            f"{self.is_stated} AND metric_value > 0"
            if self.must_be_positive
            else self.is_stated
        )

    @property
    def figure(self) -> str:
        """SQL for a fact as a struct with the ranking fields first, so that the preferred fact sorts highest."""
        preference = (
            f"-array_position(array({self._tag_list}), metric_tag) AS preference"
        )
        fields = [
            preference if field == "preference" else field for field in self.ranking
        ]
        fields += [
            "metric_value AS value",
            *(["metric_tag AS tag"] if len(self.tags) > 1 else []),
        ]
        return f"struct({', '.join(fields)})"

    @property
    def _tag_list(self) -> str:
        return ", ".join(f"'{tag}'" for tag in self.tags)


# Items related to the factor inputs. They explain why a score is missing and are never used as fallbacks,
# so a lookup only returns whether they exist.
DIAGNOSTIC_ITEMS = {
    "has_gross_revenue": LineItem((Tag.CUSTOMER_REVENUE_WITH_TAX,)),
    "has_allocated_sbc": LineItem(
        (Tag.ALLOCATED_SHARE_COMPENSATION,), anchor="revenue"
    ),
    "has_continuing_ocf": LineItem((Tag.CONTINUING_OPERATING_CASH_FLOW,)),
    "has_productive_assets": LineItem((Tag.PRODUCTIVE_ASSET_SPENDING,), anchor="ocf"),
}

# Items from the balances table. Debt must have the same balance date as cash.
BALANCE_SHEET_ITEMS = {
    "cash": LineItem((BalanceTag.CASH,), days=None),
    "long_term_debt": LineItem((BalanceTag.LONG_TERM_DEBT,), days=None, anchor="cash"),
    "current_debt": LineItem((BalanceTag.CURRENT_DEBT,), days=None, anchor="cash"),
}

LINE_ITEMS = {
    "revenue": LineItem(
        (Tag.REVENUES, Tag.CUSTOMER_REVENUE, Tag.NET_SALES),
        ranking=("period_end", "preference", "available_date", "period_start"),
        year_gap=PriorYearOffset(YEAR_DAYS, ("period_end", "period_start")),
    ),
    "net_income": LineItem((Tag.NET_INCOME,), anchor="revenue"),
    "sbc": LineItem((Tag.SHARE_COMPENSATION,), anchor="revenue"),
    "ocf": LineItem((Tag.OPERATING_CASH_FLOW,)),
    "capex": LineItem((Tag.CAPITAL_SPENDING,), anchor="ocf"),
    "quarter_income": LineItem(
        (Tag.NET_INCOME,),
        days=QUARTER_DAYS,
        age_limit="quarter",
        year_gap=PriorYearOffset(QUARTER_YEAR_GAP_DAYS, ("period_end",)),
    ),
    "shares": LineItem(
        (Tag.SHARES_OUTSTANDING, Tag.COVER_PAGE_SHARES),
        unit="SHARES",
        days=None,
        age_limit="shares",
        ranking=("period_end", "available_date", "preference"),
        must_be_positive=True,
    ),
    **BALANCE_SHEET_ITEMS,
    **DIAGNOSTIC_ITEMS,
}


def get_fundamentals_as_of(
    facts: DataFrame,
    requests: DataFrame,
    calendar: Calendar,
    names: Collection[str],
    limits: AgeLimits,
) -> DataFrame:
    """Return the distinct `requests` rows with a point-in-time column for each of `names`.

    `requests` needs `cik` and `rebalance_date`; other columns are passed through. The facts must be first-reported
    and the dates must be in the calendar. Issuers without facts are omitted. Stale values are dropped here,
    before normalisation, so they cannot affect peer scores.

    Each date is looked up once within the issuer's row, and only the results are exploded to the requests. Memory
    per issuer therefore scales with the sum of its history size and request count rather than their product.
    """
    grouped = requests.groupBy("cik").agg(
        F.collect_set(F.struct(*requests.drop("cik").columns)).alias("requests")
    )
    return (
        _build_item_histories(facts, calendar, names, limits)
        .join(grouped.hint("merge"), "cik")
        .withColumn("days", F.array_distinct("requests.rebalance_date"))
        .selectExpr(
            "cik",
            "requests",
            "days",
            f"{_build_lookup_sql('days', names, limits)} AS answers",
        )
        .selectExpr("* EXCEPT (requests)", "inline(requests)")
        .withColumn(
            "answer",
            F.expr("get(answers, int(array_position(days, rebalance_date)) - 1)"),
        )
        .select(*requests.columns, "answer.*")
    )


def _build_lookup_sql(dates_col: str, names: Collection[str], limits: AgeLimits) -> str:
    """Build SQL that maps each date in `dates_col` to a struct of the named values from the row's history columns."""
    latest, dependent = {}, {}
    for name, item in _select_line_items(names).items():
        history = f"{name}_history"
        if item.anchor:
            dependent[name] = same_period_sql(
                history, "known.day", f"known.{item.anchor}"
            )
        else:
            latest[name] = latest_period_sql(history, "_day", item.max_age(limits))
        if f"previous_{name}" in names:
            dependent[f"previous_{name}"] = prior_year_period_sql(
                history, "known.day", f"known.{name}", item.year_gap
            )
        if f"stale_{name}" in names:
            dependent[f"stale_{name}"] = (
                f"known.{name} IS NULL AND {name}_since <= known.day"
            )
    base_fields = [
        "_day AS day",
        *(f"{expr} AS {name}" for name, expr in latest.items()),
    ]
    results = (
        (
            f"{expr} IS NOT NULL AS {name}"
            if name in DIAGNOSTIC_ITEMS
            else f"{expr} AS {name}"
        )
        for name, expr in (
            {name: f"known.{name}" for name in latest} | dependent
        ).items()
    )
    return f"transform(transform({dates_col}, _day -> struct({', '.join(base_fields)})), known -> struct({', '.join(results)}))"


def _build_item_histories(
    facts: DataFrame, calendar: Calendar, names: Collection[str], limits: AgeLimits
) -> DataFrame:
    """Return one row per issuer with each named item's history over the calendar range plus its lookback window.

    An issuer has one first-reported fact per tag and period regardless of how often it files, so the calendar
    bounds the history size, typically a few dozen entries in total. When a staleness flag is requested,
    `<item>_since` is the first date on which the issuer had a usable value.

    The filter references only fact key columns, so Spark pushes it down below the first-report deduplication.
    """
    predicates, aggregates = [], []
    for name, item in _select_line_items(names).items():
        lookback_days = item.max_age(limits) + (
            item.year_gap.days[1] if f"previous_{name}" in names else 0
        )
        in_window = calendar.spans("period_end", days_before=lookback_days)
        history_expr = (
            f"collect_list(if({in_window} AND {item.is_usable}, {item.figure}, NULL))"
        )
        aggregates.append(f"sort_array({history_expr}, false) AS {name}_history")
        if f"stale_{name}" in names:
            aggregates.append(
                f"min(if({item.is_usable}, greatest(available_date, period_end), NULL)) AS {name}_since"
            )
            predicates.append(f"({item.is_stated})")
        else:
            predicates.append(f"({in_window} AND {item.is_stated})")
    return (
        spread(facts.filter(" OR ".join(predicates)), "cik")
        .groupBy("cik")
        .agg(*map(F.expr, aggregates))
    )


def _select_line_items(names: Collection[str]) -> dict[str, LineItem]:
    return {name: item for name, item in LINE_ITEMS.items() if name in names}
