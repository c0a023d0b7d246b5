"""Test point-in-time factor inputs and missing-score statuses on one rebalance date against hand-calculated results.

Each case uses its own ticker and, by default, its own issuer, so all cases can share a single panel.
"""

from dataclasses import dataclass, field
from datetime import date, timedelta
from math import sqrt

import pytest

from factorloom import AgeLimits, Policy, Warehouse
from factorloom.research.diagnostics import STATUSES, status
from factorloom.scoring import queries
from factorloom.scoring.factors import (
    COMPOSITE_DIAGNOSTIC_INPUTS,
    COMPOSITE_FACTORS,
    EV_SALES,
)
from factorloom.scoring.panel import derive_panel
from factorloom.scoring.scores import COMPOSITE_COLUMNS, with_scores
from factorloom.vocabulary import BalanceTag, Tag
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe, write_landing_tables

REBALANCE_DATE = date(2025, 1, 31)


def ago(days):
    return REBALANCE_DATE - timedelta(days)


def make_fact(tag, value, age=31, length=365, filed=16, unit="USD", **overrides):
    """Build a fact record with its period end `age` days and its filing date `filed` days before REBALANCE_DATE."""
    period = {
        "period_start": None if length is None else ago(age + length),
        "period_end": ago(age),
    }
    metric = {"metric_tag": tag, "metric_value": float(value), "unit_name": unit}
    return {
        **metric,
        **period,
        "form_type": "10-K",
        "filing_date": ago(filed),
        **overrides,
    }


def revenue(value, **overrides):
    return make_fact(Tag.REVENUES, value, **overrides)


def quarter(value, length=90, **overrides):
    return make_fact(Tag.NET_INCOME, value, length=length, **overrides)


def shares(value, tag=Tag.SHARES_OUTSTANDING, **overrides):
    return make_fact(tag, value, length=None, unit="shares", **overrides)


def bar(days_ago, close, **overrides):
    return {
        "trade_date": ago(days_ago),
        "close_price": float(close),
        "volume": 1,
        **overrides,
    }


@dataclass
class FactorCase:
    facts: list
    expected: dict
    bars: list = field(default_factory=lambda: [bar(0, 10)])
    sector: str | None = "TECH"
    issuer: str | None = None


OCF = make_fact(Tag.OPERATING_CASH_FLOW, 100)
CAPEX = make_fact(Tag.CAPITAL_SPENDING, 30)
COMPLETE_FACTS = [
    revenue(120),
    revenue(100, age=397),
    make_fact(Tag.NET_INCOME, 18),
    make_fact(Tag.OPERATING_CASH_FLOW, 24),
    make_fact(Tag.CAPITAL_SPENDING, -6),
    make_fact(Tag.SHARE_COMPENSATION, 3),
    make_fact(BalanceTag.LONG_TERM_DEBT, 70, length=None),
    make_fact(BalanceTag.CURRENT_DEBT, 15, length=None),
    make_fact(BalanceTag.CASH, 25, length=None),
    shares(10),
    quarter(1),
    quarter(-2, age=397),
]

CASES = {
    "a complete issuer": FactorCase(
        COMPLETE_FACTS,
        {
            "rule_of_40_raw": 0.35,
            "fcf_yield_raw": 0.06,
            "sbc_ratio_raw": 0.025,
            "earnings_growth_raw": 1.5,
            "ev_sales_raw": 3.0,
            "fcf_status": "available",
        },
        bars=[bar(0, 30)],
    ),
    "no sector": FactorCase(
        COMPLETE_FACTS, dict.fromkeys(STATUSES, "missing_sector"), sector=None
    ),
    "shrinking at a loss": FactorCase(
        [revenue(50), revenue(100, age=397), make_fact(Tag.NET_INCOME, -5)],
        {"rule_of_40_raw": -0.6, "growth_zscore": -2 / sqrt(3)},
    ),
    "no issuer": FactorCase(
        [],
        {
            "issuer_ticker_count": 0,
            "fcf_status": "missing_annual_ocf",
            "sbc_status": "missing_annual_revenue",
            "growth_status": "missing_supported_annual_revenue",
            "quality_status": "missing_supported_current_quarter_income",
        },
        issuer="",
    ),
    "only dollar years are annual": FactorCase(
        [
            revenue(400, length=371, fp="Q1"),
            revenue(9, age=20, length=90, fp="FY"),
            revenue(8, age=20, unit="AFN"),
        ],
        {"revenue.value": 400.0},
    ),
    "shortest year": FactorCase(
        [revenue(1, length=330), revenue(2, age=20, length=329)], {"revenue.value": 1.0}
    ),
    "longest year": FactorCase(
        [revenue(1, length=400), revenue(2, age=20, length=401)], {"revenue.value": 1.0}
    ),
    "filed the day before": FactorCase([revenue(1, filed=1)], {"revenue.value": 1.0}),
    "filed on the day": FactorCase([revenue(1, filed=0)], {"revenue": None}),
    "period not yet ended": FactorCase(
        [revenue(1, age=0), revenue(2, age=-1)], {"revenue.value": 1.0}
    ),
    "restated": FactorCase(
        [revenue(5, filed=20), revenue(4, filed=10)], {"revenue.value": 5.0}
    ),
    "old period filed late": FactorCase(
        [revenue(5, filed=20), revenue(4, age=397, filed=2)], {"revenue.value": 5.0}
    ),
    "tag before filing date": FactorCase(
        [
            make_fact(Tag.CUSTOMER_REVENUE, 1, filed=20),
            make_fact(Tag.NET_SALES, 2, filed=10),
            revenue(3, age=32),
        ],
        {"revenue.tag": Tag.CUSTOMER_REVENUE},
    ),
    "oldest usable year": FactorCase(
        [revenue(2, age=550), revenue(1, age=950)],
        {"revenue.value": 2.0, "previous_revenue.value": 1.0},
    ),
    "stale year": FactorCase([revenue(2, age=551)], {"revenue": None}),
    "nearest year before": FactorCase(
        [revenue(3), revenue(2, age=360), make_fact(Tag.NET_SALES, 1, age=361)],
        {"previous_revenue.value": 1.0, "growth_status": "missing_same_period_income"},
    ),
    "year before starts too early": FactorCase(
        [revenue(3), revenue(2, age=431, length=366)], {"previous_revenue": None}
    ),
    "year before not yet filed": FactorCase(
        [
            revenue(400),
            revenue(300, age=397, filed=-1),
            make_fact(Tag.NET_INCOME, 100),
            make_fact(Tag.NET_INCOME, 9, age=397),
        ],
        {
            "net_margin": 0.25,
            "revenue_growth": None,
            "growth_status": "missing_comparable_revenue_pair",
        },
    ),
    "zero revenue": FactorCase(
        [revenue(0), make_fact(Tag.SHARE_COMPENSATION, 3)],
        {"sbc_ratio_raw": None, "sbc_status": "invalid_ratio_or_normalization"},
    ),
    "zero compensation": FactorCase(
        [revenue(5), make_fact(Tag.SHARE_COMPENSATION, 0)],
        {"sbc_ratio_raw": 0.0, "sbc_zscore > 0": True},
    ),
    "allocated compensation": FactorCase(
        [revenue(5), make_fact(Tag.ALLOCATED_SHARE_COMPENSATION, 1)],
        {"sbc": None, "sbc_status": "allocated_sbc_not_equivalent"},
    ),
    "compensation of another period": FactorCase(
        [revenue(5), make_fact(Tag.SHARE_COMPENSATION, 1, length=364)],
        {"sbc_status": "missing_same_period_reported_sbc"},
    ),
    "related concepts only": FactorCase(
        [
            make_fact(Tag.CUSTOMER_REVENUE_WITH_TAX, 5),
            make_fact(Tag.CONTINUING_OPERATING_CASH_FLOW, 5),
        ],
        {
            "sbc_status": "gross_revenue_including_tax_only",
            "fcf_status": "continuing_operations_ocf_only",
        },
    ),
    "capital spending of last year": FactorCase(
        [OCF, make_fact(Tag.CAPITAL_SPENDING, 30, age=397), shares(10)],
        {
            "free_cash_flow": None,
            "market_cap": 100.0,
            "fcf_status": "missing_same_period_ppe_capex",
        },
    ),
    "broader spending": FactorCase(
        [OCF, make_fact(Tag.PRODUCTIVE_ASSET_SPENDING, 30)],
        {"capex": None, "fcf_status": "broader_productive_assets_only"},
    ),
    "split since the count": FactorCase(
        [OCF, make_fact(Tag.CAPITAL_SPENDING, 0), shares(10)],
        {"shares_outstanding": 20.0, "market_cap": 200.0, "fcf_yield_raw": 0.5},
        bars=[bar(11, 10, split_ratio=2.0), bar(0, 10)],
    ),
    "splits on the edges": FactorCase(
        [shares(10)],
        {"split_factor": 3.0, "price": 50.0},
        bars=[
            bar(31, 10, split_ratio=2.0),
            bar(0, 10, split_ratio=3.0),
            bar(-3, 10, split_ratio=5.0),
        ],
    ),
    "cover page count": FactorCase(
        [
            OCF,
            CAPEX,
            shares(7),
            shares(100, Tag.COVER_PAGE_SHARES, filed=15),
            shares(1000, age=1, filed=-1),
        ],
        {"shares.value": 100.0, "fcf_yield_raw": 0.07},
    ),
    "counts filed together": FactorCase(
        [shares(7), shares(8, Tag.COVER_PAGE_SHARES), shares(0, age=20)],
        {"shares.value": 7.0},
    ),
    "oldest usable count": FactorCase(
        [OCF, CAPEX, shares(10, age=400)], {"fcf_yield_raw": 0.7}
    ),
    "stale count": FactorCase(
        [OCF, CAPEX, shares(10, age=401)], {"fcf_status": "stale_instant_shares"}
    ),
    "count first reported as zero": FactorCase(
        [OCF, CAPEX, shares(0, filed=20), shares(10, filed=10)],
        {"fcf_status": "missing_instant_shares"},
    ),
    "no price on the day": FactorCase(
        [OCF, CAPEX, shares(10)],
        {"fcf_status": "missing_signal_price"},
        bars=[bar(1, 10)],
    ),
    "class a": FactorCase(
        [OCF, CAPEX, shares(10)],
        {"issuer_ticker_count": 2, "market_cap": None},
        issuer="999",
    ),
    "class b": FactorCase(
        [],
        {"ocf.value": 100.0, "fcf_status": "multi_class_market_cap_unsupported"},
        issuer="999",
    ),
    "shortest quarter": FactorCase(
        [quarter(1, 65), quarter(2, 64, age=20)], {"quarter_income.value": 1.0}
    ),
    "longest quarter": FactorCase(
        [quarter(1, 115), quarter(2, 116, age=20)], {"quarter_income.value": 1.0}
    ),
    "oldest usable quarter": FactorCase(
        [quarter(3, age=200), quarter(1, age=595)], {"earnings_growth_raw": 2.0}
    ),
    "stale quarter": FactorCase(
        [quarter(3, age=201)],
        {"quality_status": "stale_or_missing_current_quarter_income"},
    ),
    "quarters just outside the gap": FactorCase(
        [quarter(3), quarter(2, age=365), quarter(1, age=427)],
        {"quality_status": "missing_prior_year_quarter_income"},
    ),
    "break even a year before": FactorCase(
        [quarter(3), quarter(0, age=366), quarter(1, age=400)],
        {"quality_status": "zero_prior_year_income_denominator"},
    ),
    "momentum from before joining": FactorCase(
        [], {"momentum_raw": 1.0}, bars=[bar(366, 5), bar(40, 3), bar(35, 10)]
    ),
    "a month without prices": FactorCase(
        [], {"momentum_raw": None}, bars=[bar(397, 5), bar(365, 5), bar(31, 10)]
    ),
}


def write_case_inputs(landing_dir, cases):
    tables = {
        "company_facts": [],
        "daily_prices": [],
        "membership_history": [],
        "sector_fetches": [],
    }
    for index, (name, case) in enumerate(cases.items()):
        ticker, cik = name.upper(), str(index) if case.issuer is None else case.issuer
        tables["company_facts"] += [{"cik": cik, **row} for row in case.facts]
        tables["daily_prices"] += [{"ticker": ticker, **row} for row in case.bars]
        tables["sector_fetches"].append(
            {"ticker": ticker, "sector": case.sector, "fetched_at": "2025-01-01"}
        )
        interval = {
            "valid_from": REBALANCE_DATE,
            "valid_to": ago(-1),
            "membership_quality": "effective",
        }
        tables["membership_history"].append({"ticker": ticker, "cik": cik, **interval})
    facts = tables.pop("company_facts")
    balances = [row for row in facts if row["metric_tag"] in vars(BalanceTag).values()]
    return write_landing_tables(
        landing_dir,
        **tables,
        balance_facts=balances,
        company_facts=[row for row in facts if row not in balances],
    )


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    warehouse = Warehouse.scratch(
        spark, write_case_inputs(tmp_path_factory.mktemp("cases"), CASES)
    )
    panel_df = derive_panel(
        warehouse, Policy(), [*COMPOSITE_FACTORS, EV_SALES], COMPOSITE_DIAGNOSTIC_INPUTS
    )
    expressions = sorted(
        {expression for case in CASES.values() for expression in case.expected}
    )
    result_rows = (
        panel_df.select("*", *map(status, STATUSES))
        .selectExpr("lower(ticker)", *expressions)
        .collect()
    )
    assert len(result_rows) == len(CASES)
    return {name: dict(zip(expressions, values)) for name, *values in result_rows}


@pytest.mark.parametrize("name", CASES)
def test_panel_matches_expected_values(panel, name):
    expected = CASES[name].expected
    assert {
        expression: panel[name][expression] for expression in expected
    } == pytest.approx(expected)


@pytest.mark.parametrize("column", STATUSES)
def test_cases_cover_every_status(panel, column):
    assert {row[column] for row in panel.values()} >= set(STATUSES[column])


def test_stale_input_does_not_affect_peer_zscores(spark, tmp_path):
    share_facts = {
        "small": shares(100),
        "large": shares(200),
        "stale": shares(1, age=41),
    }
    landing_dir = write_case_inputs(
        tmp_path,
        {
            name: FactorCase([OCF, CAPEX, fact], {})
            for name, fact in share_facts.items()
        },
    )
    scores_df = queries.fcf_yield_factor(
        spark, landing_dir, Policy(limits=AgeLimits(shares=40))
    )
    assert_rows_equal(
        scores_df.select("ticker", "fcf_yield_zscore"),
        [("SMALL", 1 / sqrt(2)), ("LARGE", -1 / sqrt(2)), ("STALE", None)],
    )


def test_scores_are_independent_of_future_filings_row_order_and_duplicates(
    spark, tmp_path, messy_tables, messy_landing
):
    cutoff_date = date(2024, 4, 30)
    facts_before_cutoff = [
        row for row in messy_tables["company_facts"] if row["filing_date"] < cutoff_date
    ]
    tables = {
        name: rows[::-1] + rows[::7]
        for name, rows in {**messy_tables, "company_facts": facts_before_cutoff}.items()
    }

    def collect_scores(landing_dir):
        panel_df = derive_panel(
            Warehouse.scratch(spark, landing_dir), Policy(), COMPOSITE_FACTORS
        )
        return (
            with_scores(panel_df)
            .filter(panel_df.rebalance_date <= cutoff_date)
            .select(*COMPOSITE_COLUMNS)
            .collect()
        )

    full_history_scores = collect_scores(messy_landing)
    assert any(row.is_score_eligible for row in full_history_scores)
    assert_rows_equal(
        collect_scores(write_landing_tables(tmp_path, **tables)), full_history_scores
    )


def test_grid_uses_half_open_intervals_and_observations_are_opt_in(spark, tmp_path):
    intervals = [
        ("JOINS", "1", REBALANCE_DATE, None, "effective"),
        ("JOINS", "2", ago(9), None, "effective"),
        ("JOINS_LATER", "3", ago(-1), None, "effective"),
        ("LEAVES", "4", ago(9), REBALANCE_DATE, "effective"),
        ("UNDATED", "5", None, None, "effective"),
        ("SEEN", "", ago(9), ago(-1), "monthly_observation"),
    ]
    columns = ("ticker", "cik", "valid_from", "valid_to", "membership_quality")
    history = [dict(zip(columns, interval)) for interval in intervals]
    landing_dir = write_landing_tables(
        tmp_path,
        membership_history=history,
        daily_prices=[{"ticker": "OTHER", **bar(0, 1)}],
    )
    assert_rows_equal(
        queries.rebalance_grid(spark, landing_dir).select("ticker", "cik"),
        [("JOINS", "1")],
    )
    observed_df = queries.rebalance_grid_observed(spark, landing_dir)
    assert_rows_equal(
        observed_df.select("ticker", "cik"), [("JOINS", "1"), ("SEEN", None)]
    )


def test_weights_are_not_redistributed_and_zero_is_a_valid_score(spark):
    schema = ", ".join(f"{factor.zscore} double" for factor in COMPOSITE_FACTORS)
    zscores = [
        (0.8, 0.4, 1.0, 0.6, 0.2),
        (None, 1.0, 1.0, 1.0, 1.0),
        (0.0,) * 5,
        (None,) * 5,
    ]
    scores_df = with_scores(create_dataframe(spark, schema, zscores))
    assert_rows_equal(
        scores_df.select(
            "value_score",
            "available_pillar_count",
            "composite_score",
            "is_score_eligible",
        ),
        [
            (0.6, 4, 0.6, True),
            (None, 3, None, False),
            (0.0, 4, 0.0, True),
            (None, 0, None, False),
        ],
    )


def test_age_limit_must_be_at_least_one_day():
    with pytest.raises(ValueError, match="at least one day"):
        AgeLimits(quarter=0)
