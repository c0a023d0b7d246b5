"""Synthetic market data for tests, with a high rate of dirty rows and edge cases.

Values are sampled from short lists, so ties, duplicates, conflicting values and dates on both sides of every
day threshold are common. All tickers, names, URLs and malformed documents are fictitious.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random
from typing import Any

from factorloom.policy import AgeLimits
from factorloom.sources.schemas import LANDING_SCHEMAS
from factorloom.vocabulary import PILLARS, BalanceTag, Tag
from tests.landing import Record

TICKERS = [
    f"{first}{second}"
    for first in "ABCDEFG"
    for second in ("A", "B", "C.A", "D", "É", "1")
]
ISSUERS = [str(number) for number in range(1, 40)]
ISSUER_BY_TICKER = dict(zip(TICKERS, [*ISSUERS, "1", "1", "2"], strict=True))
SECTORS = [
    "SOFTWARE",
    "SOFTWARE",
    "SOFTWARE",
    "MEDICINE",
    "MEDICINE",
    "ÉNERGIE",
    "LENDING",
    "",
]
DAYS = [
    day
    for offset in range(900)
    if (day := date(2022, 9, 27) + timedelta(offset)).weekday() < 5
]
MONTH_ENDS = [
    day for day, next_day in zip(DAYS, DAYS[1:]) if day.month != next_day.month
]
SOURCE_URL = "https://lists.example/members"
NON_FINITE_VALUES = (nan, inf, -inf)

COMMON_FLOW_TAGS = [
    Tag.NET_INCOME,
    Tag.SHARE_COMPENSATION,
    Tag.OPERATING_CASH_FLOW,
    Tag.CAPITAL_SPENDING,
]
REVENUES = [Tag.REVENUES, Tag.CUSTOMER_REVENUE, Tag.NET_SALES]
RELATED_FLOW_TAGS = [
    Tag.CUSTOMER_REVENUE_WITH_TAX,
    Tag.ALLOCATED_SHARE_COMPENSATION,
    Tag.CONTINUING_OPERATING_CASH_FLOW,
    Tag.PRODUCTIVE_ASSET_SPENDING,
]
UNIQUE_TABLES = {
    "fact_documents",
    "issuer_directory",
    "refresh_marks",
    "delisting_events",
}


class MessyMarketGenerator:
    """Generate seeded test data, with one method named after each landing table."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.bars = list(self._bars())

    def tables(self) -> dict[str, list[Record]]:
        tables = {name: list(getattr(self, name)()) for name in LANDING_SCHEMAS}
        for name, rows in tables.items():
            if name not in UNIQUE_TABLES:
                rows += self.random.sample(
                    rows,
                    len(rows) // 200 if name == "member_lists" else len(rows) // 20,
                )
            self.random.shuffle(rows)
        return tables

    def pick(self, *values: Any) -> Any:
        return self.random.choice(values)

    def happens(self, share: float) -> bool:
        return self.random.random() < share

    def mostly(self, default: Any, *alternatives: Any, share: float = 0.06) -> Any:
        return self.pick(*alternatives) if self.happens(share) else default

    def smudged(self, text: str) -> str:
        return self.mostly(text, text.lower(), f" {text} ")

    def daily_prices(self) -> list[Record]:
        return self.bars

    def price_downloads(self) -> Iterator[Record]:
        invalid_date_rates = {
            ticker: self.pick(0, 0, 0, 0.01, 1) for ticker in TICKERS[::3]
        }
        for bar in [*self.bars, {**self.bars[0], "ticker": "NEW"}]:
            ticker = bar["ticker"].strip().upper()
            if ticker in invalid_date_rates or ticker == "NEW":
                dirty_values = (
                    "",
                    "n/a",
                    "1,000",
                    " 7 ",
                    "+1e2",
                    ".5",
                    "-3.",
                    "1d",
                    "1e999",
                    "9" * 20,
                    None,
                )
                row = {
                    name: self.mostly(str(value), *dirty_values)
                    for name, value in bar.items()
                }
                day = self.mostly(
                    str(bar["trade_date"]),
                    "2024-02-30",
                    "2024-1",
                    None,
                    share=invalid_date_rates.get(ticker, 0),
                )
                yield {**row, "ticker": bar["ticker"], "trade_date": day}

    def company_facts(self) -> Iterator[Record]:
        for cik in ISSUERS:
            tags = [
                tag
                for tag in [self.pick(*REVENUES), *COMMON_FLOW_TAGS]
                if not self.happens(0.1)
            ]
            tags += [
                tag for tag in [*REVENUES, *RELATED_FLOW_TAGS] if self.happens(0.3)
            ]
            num_quarters = self.mostly(20, 8, 13, share=0.15)
            num_share_quarters = self.mostly(20, 0, 3, 9, share=0.2)
            for quarter in range(num_quarters):
                end = date(2020, 3, 31) + timedelta(
                    round(91.3 * quarter) + self.mostly(0, -36, -35, -30, 30, 31, 35)
                )
                yield from self._reports(
                    cik, Tag.NET_INCOME, "USD", end, self.mostly(90, 64, 65, 115, 116)
                )
                yield from self._reports(
                    cik,
                    Tag.EARNINGS_PER_SHARE,
                    "USD/shares",
                    end,
                    self.mostly(90, 65, 116),
                )
                yield from self._reports(cik, Tag.LIABILITIES, "USD", end, None)
                for tag in (
                    (Tag.SHARES_OUTSTANDING, Tag.COVER_PAGE_SHARES)
                    if quarter < num_share_quarters
                    else ()
                ):
                    yield from self._reports(
                        cik, tag, "shares", end, self.mostly(None, 90)
                    )
                for tag in tags if quarter % 4 == 3 or self.happens(0.05) else ():
                    for duration in {
                        364,
                        self.mostly(364, 329, 330, 400, 401, -364, share=0.25),
                    }:
                        yield from self._reports(cik, tag, "USD", end, duration)

    def fact_documents(self) -> Iterator[Record]:
        for cik in [*ISSUERS[:-3], "77"]:
            namespaces = self.mostly(
                ("us-gaap", "dei"),
                ("ifrs-full",),
                ("ifrs-full", "us-gaap"),
                (),
                share=0.3,
            )
            document = {
                "cik": self.mostly(int(cik), cik.zfill(10), "999", None, share=0.25),
                "entityName": self.mostly(f"Issuer {cik}", None),
                "facts": {namespace: self._concepts() for namespace in namespaces},
            }
            body = json.dumps(document)
            body = self.mostly(
                body, body[:-9], "<html>busy</html>", "[1]", "null", "", None, share=0.2
            )
            yield {"cik": cik, "fetched_at": datetime(2025, 3, 17, 6), "body": body}

    def sector_fetches(self) -> Iterator[Record]:
        for day, failure_rate in enumerate((0.02, 0.5, 0.03, 0.12), start=1):
            for ticker in self.random.sample(TICKERS[:-2], 30):
                for hour in self.random.choices((0, 23), k=self.pick(1, 1, 2)):
                    yield {
                        "ticker": self.smudged(ticker),
                        "sector": self.mostly(
                            self.smudged(self.pick(*SECTORS)), None, share=failure_rate
                        ),
                        "industry": self.pick("tools", "Parts ", None),
                        "fetched_at": datetime(2025, 3, day, hour),
                    }

    def membership_history(self) -> Iterator[Record]:
        for ticker in TICKERS:
            boundaries = [
                date(2022, 1, 1),
                *sorted(self.random.sample(MONTH_ENDS[:-3], 2)),
                date(2025, 1, 1),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                quality = self.mostly(
                    "effective",
                    *["monthly_observation"] * 4,
                    "Effective",
                    "",
                    None,
                    share=0.2,
                )
                yield {
                    **self._window(ticker, start, end),
                    "membership_quality": quality,
                }

    def identifier_registry(self) -> Iterator[Record]:
        for ticker in self.random.sample(TICKERS, 30):
            boundary = self.pick(date(2021, 1, 1), date(2025, 3, 17), *MONTH_ENDS[:2])
            yield self._window(ticker, date(2015, 1, 1), boundary)
            yield self._window(ticker, boundary, date(2030, 1, 1))

    def member_lists(self) -> Iterator[Record]:
        for month in [
            day.replace(day=1) for day in MONTH_ENDS[-10:] if self.happens(0.85)
        ] + [date(2025, 4, 1)]:
            for delay in {self.pick(-30, 0, 0, 1, 31, 45), self.pick(45, 50)}:
                for ticker in self.random.sample(
                    TICKERS, self.mostly(38, 12, share=0.15)
                ):
                    yield {
                        "list_month": month,
                        "published_at": datetime(month.year, month.month, 1, 23, 59)
                        + timedelta(delay),
                        "symbol": self.mostly(
                            self.smudged(ticker), " ", None, share=0.02
                        ),
                        "company": self.mostly(f"{ticker} Inc", None),
                        "source_url": SOURCE_URL,
                    }

    def issuer_directory(self) -> Iterator[Record]:
        for entry_no, ticker in enumerate(self.random.choices(TICKERS, k=40)):
            yield {
                "entry_no": entry_no,
                "cik_str": entry_no % 9,
                "ticker": self.smudged(ticker),
                "title": f"Co {entry_no}",
            }

    def universe_captures(self) -> Iterator[Record]:
        for hours in (0, 400, 401, 410, 1100, 1780, 2100):
            for ticker in self.random.sample(TICKERS, 37) + self.random.sample(
                TICKERS, 2
            ):
                yield {
                    "ticker": self.smudged(ticker),
                    "company": self.mostly(
                        self.smudged(f"{ticker} Inc"), "Renamed", None
                    ),
                    "cik": self.mostly(ISSUER_BY_TICKER[ticker], "3", "", None),
                    "captured_at": datetime(2024, 12, 16) + timedelta(hours=hours),
                }

    def refresh_marks(self) -> Iterator[Record]:
        for ticker in self.random.sample(TICKERS, 30):
            yield {
                "ticker": ticker,
                "last_updated": self.pick(
                    "2025-03-16", "2025-03-17", "2025-03-18", None
                ),
            }

    def signal_snapshot(self) -> Iterator[Record]:
        for day in [*MONTH_ENDS[:5], *MONTH_ENDS[6:], DAYS[-1]]:
            for ticker in self.random.sample(
                TICKERS, self.mostly(39, 2, 6, share=0.12)
            ):
                yield {
                    "rebalance_date": day,
                    "ticker": self.mostly(ticker, ticker.lower()),
                    **self._scores(ticker),
                }

    def balance_facts(self) -> Iterator[Record]:
        for cik in ISSUERS[2:]:
            for end in MONTH_ENDS[: self.mostly(None, 4, share=0.2) : 3]:
                for tag in (
                    BalanceTag.CASH,
                    BalanceTag.LONG_TERM_DEBT,
                    BalanceTag.CURRENT_DEBT,
                ):
                    if self.happens(0.8):
                        yield from self._reports(
                            cik, tag, "USD", end, self.mostly(None, 90)
                        )

    def delisting_events(self) -> Iterator[Record]:
        last_trade_dates = {
            bar["ticker"].strip().upper(): bar["trade_date"] for bar in self.bars
        }
        for notice_no, ticker in enumerate(sorted(last_trade_dates) * 2):
            yield {
                "notice_no": notice_no,
                "ticker": self.smudged(ticker),
                "delisted_on": self.mostly(
                    last_trade_dates[ticker]
                    + timedelta(self.pick(1, 1, 1, 45, 46, -400)),
                    None,
                ),
                "final_proceeds": self.mostly(
                    self.pick(0.0, 7.5), None, nan, -1.0, share=0.3
                ),
            }

    def fund_prices(self) -> Iterator[Record]:
        for bar in self.bars:
            if fund := {TICKERS[1]: "IDXFUND", TICKERS[3]: "NARROW"}.get(
                bar["ticker"].strip().upper()
            ):
                yield {**bar, "ticker": self.smudged(fund)}

    def _bars(self) -> Iterator[Record]:
        for ticker in TICKERS[1:]:
            price, is_flat = self.pick(5.0, 40.0), self.happens(0.05)
            for day in DAYS[
                self.mostly(0, 300) : self.mostly(None, 200, 410, share=0.15)
            ]:
                price = (
                    price
                    if is_flat
                    else max(round(price * self.random.uniform(0.97, 1.03), 2), 0.5)
                )
                for _ in range(self.mostly(1, 0, 0, 2, 3)):
                    close = self.mostly(
                        price,
                        price + 1,
                        0.0,
                        -price,
                        None,
                        *NON_FINITE_VALUES,
                        share=0 if is_flat else 0.03,
                    )
                    yield {
                        "ticker": self.smudged(ticker),
                        "trade_date": day,
                        "close_price": close,
                        **{
                            f"{name}_price": self.mostly(price, None, nan)
                            for name in ("open", "high", "low")
                        },
                        "vendor_adj_close": self.mostly(price, 0.0, -1.0, None, inf),
                        "volume": self.mostly(100, 0, 200, -1, None),
                        "dividend": self.mostly(
                            0.0, 0.05, 0.1, 0.1, -0.1, 999.0, None, nan, share=0.02
                        ),
                        "split_ratio": self.mostly(
                            0.0, 2.0, 0.5, -2.0, None, inf, share=0.008
                        ),
                    }

    def _reports(
        self, cik: str, tag: str, unit: str, end: date, duration: int | None
    ) -> Iterator[Record]:
        for _ in range(self.pick(1, 2, 2, 3)):
            filing_date = end + timedelta(
                self.mostly(31, 29, 30, 45, 400, -60, share=0.4)
            )
            yield {
                "cik": self.mostly(cik, f" {cik}"),
                "metric_tag": self.smudged(tag),
                "metric_value": self.mostly(
                    float(self.random.randint(1, 40)),
                    0.0,
                    -8.0,
                    -3.0,
                    *NON_FINITE_VALUES,
                ),
                "unit_name": self.mostly(self.smudged(unit), "EUR", share=0.02),
                "form_type": self.mostly(
                    self.pick("10-K", "10-Q", "20-F", "40-F"), "10-K/A", "10-k", " 10-Q"
                ),
                "fy": self.pick(end.year, end.year + 1, None),
                "fp": self.pick("FY", "Q1", None),
                "period_start": None if duration is None else end - timedelta(duration),
                "period_end": end,
                "filing_date": filing_date,
            }

    def _concepts(self) -> dict[str, Any]:
        def make_fact() -> dict[str, Any]:
            fields = {
                "start": self.mostly("2024-01-01", "2024-13-01", "", None),
                "end": self.mostly("2024-12-31", "2024-12", 20241231),
                "val": self.mostly(
                    self.pick(5, 2.5, -1e21, "12"), "NaN", "1,2", True, [1], None
                ),
                "fy": self.mostly(self.pick(2024, "2023"), "FY24", 2024.5, None),
                "fp": self.mostly("FY", None, True, 4, "[FY]"),
                "form": self.mostly("10-K", "10-K/A", "8-K"),
                "filed": self.mostly(self.pick("2025-02-01", "2025-03-01"), "soon"),
            }
            return {
                name: value for name, value in fields.items() if not self.happens(0.03)
            }

        tags = [
            "Revenues",
            "Assets",
            "Goodwill",
            "revenues",
            "EntityCommonStockSharesOutstanding",
        ]
        return {
            tag: {
                "units": {unit: [make_fact(), make_fact()] for unit in ("USD", "usd")}
            }
            for tag in tags
        }

    def _window(self, ticker: str, start: date, end: date) -> dict[str, Any]:
        cik = ISSUER_BY_TICKER[ticker]
        return {
            "ticker": self.mostly(ticker, ticker.lower(), "", None),
            "cik": self.mostly(
                cik, cik.zfill(4), self.pick(*ISSUERS), "x1", " 7", "", None, share=0.15
            ),
            "company": self.pick(
                f"{ticker} Inc", 'Smith, "Jones" & Søn', " two\nlines ", "", None
            ),
            "valid_from": self.mostly(start, end, start - timedelta(40), None),
            "valid_to": self.mostly(end, start - timedelta(1), None),
            "identifier_quality": self.pick("current_mapping", "reviewed", None),
            "source_url": self.mostly(SOURCE_URL, "http://lists.example", None),
        }

    def _scores(self, ticker: str) -> dict[str, Any]:
        def maybe_replace(default: Any, *alternatives: Any) -> Any:
            return self.mostly(default, *alternatives, share=0.04)

        pillars = {
            name: maybe_replace(
                self.random.randint(-10, 10) * 0.3, None, None, 4.0, *NON_FINITE_VALUES
            )
            for name in PILLARS
        }
        non_null_scores = [score for score in pillars.values() if score is not None]
        is_complete = len(non_null_scores) == len(PILLARS)
        ages = {
            column: maybe_replace(30, -1, 0, limit, limit + 1, None)
            for column, limit in AgeLimits().by_age_column().items()
        }
        factors = ("fcf", "sbc", "growth", "quality")
        return {
            "cik": maybe_replace(ISSUER_BY_TICKER[ticker], None),
            "sector": maybe_replace(self.pick(*SECTORS), None),
            "membership_quality": maybe_replace("effective", "live_observation", None),
            "identifier_quality": maybe_replace("reviewed", None),
            **pillars,
            "available_pillar_count": maybe_replace(len(non_null_scores), 1, None),
            "composite_score": maybe_replace(
                sum(non_null_scores) / 4 if is_complete else None,
                -3.0,
                3.0,
                -0.0,
                0.3,
                nan,
                None,
            ),
            "is_score_eligible": maybe_replace(is_complete, not is_complete, None),
            "is_research_signal_eligible": self.mostly(is_complete, True, False, None),
            "signal_price": maybe_replace(10.0, 0.0, inf, nan, None),
            **ages,
            **{
                f"{factor}_status": self.mostly(
                    "available", "missing_sector", "Available", None
                )
                for factor in factors
            },
        }
