"""Filing metrics: earnings surprises and accounting tag usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.joins import deduplicate_by_key, spread
from factorloom.scoring.fundamentals import LineItem
from factorloom.vocabulary import QUARTER_DAYS, QUARTER_YEAR_GAP_DAYS, Tag

QUARTERLY_EPS = LineItem(
    (Tag.EARNINGS_PER_SHARE,), unit="USD/SHARES", days=QUARTER_DAYS
)
BASELINE_QUARTERS = 8
# This lookback covers the baseline for nearly every quarter. The rest fall back to scanning all earlier quarters.
NEARBY_QUARTERS = 16
CHANGE_DECIMALS = 6
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def compute_earnings_surprises(facts: DataFrame) -> DataFrame:
    """Compute each quarter's year-over-year EPS change and standardised unexpected earnings (`sue`).

    SUE is the change divided by the standard deviation of earlier changes. To avoid look-ahead bias, each quarter
    uses only quarters available on or before its own `available_date`.
    """
    changes = [F.get("baseline", i) for i in range(BASELINE_QUARTERS)]
    variance = sum((change - F.col("mean")) ** 2 for change in changes) / (
        BASELINE_QUARTERS - 1
    )
    varies = F.array_min("baseline") < F.array_max("baseline")
    return (
        _collect_baselines(_compute_yoy_changes(facts))
        .withColumn("mean", sum(changes) / BASELINE_QUARTERS)
        .select(
            "cik",
            "quarter.*",
            F.when(varies, F.try_divide("quarter.eps_change", F.sqrt(variance))).alias(
                "sue"
            ),
        )
    )


def _compute_yoy_changes(facts: DataFrame) -> DataFrame:
    """Compute the EPS change per issuer and quarter end, against the latest available quarter about a year earlier."""
    eps_facts = facts.filter(QUARTERLY_EPS.is_stated)
    quarters = deduplicate_by_key(
        eps_facts, ["cik", "period_end"], ["available_date", F.desc("period_start")]
    )
    min_gap, max_gap = QUARTER_YEAR_GAP_DAYS
    prior_year_window = (
        Window.partitionBy("cik")
        .orderBy(F.unix_date("period_end"))
        .rangeBetween(-max_gap, -min_gap)
    )
    candidates = F.collect_list(
        F.struct("period_end", "available_date", "metric_value")
    ).over(prior_year_window)
    prior_year = F.array_max(
        F.filter(
            "candidates", lambda prior: prior.available_date <= F.col("available_date")
        )
    )
    change = F.round(F.col("metric_value") - prior_year.metric_value, CHANGE_DECIMALS)
    return (
        spread(quarters, "cik")
        .withColumn("candidates", candidates)
        .select(
            "cik",
            "period_end",
            "available_date",
            F.col("metric_value").alias("eps"),
            change.alias("eps_change"),
        )
    )


def _collect_baselines(quarters: DataFrame) -> DataFrame:
    """Return each `quarter` with its `baseline`: the EPS changes of the latest earlier quarters available at the time.

    An issuer has at most one quarter per end date, so the history array is bounded by the date range, not the
    number of filings.
    """

    def with_baseline(quarter: Column, index: Column) -> Column:
        def get_available_quarters(lookback: Column | int) -> Column:
            return F.filter(
                F.slice("history", index + 2, lookback),
                lambda prior: (prior.available_date <= quarter.available_date)
                & prior.eps_change.isNotNull(),
            )

        recent = get_available_quarters(NEARBY_QUARTERS)
        available = F.when(F.size(recent) >= BASELINE_QUARTERS, recent).otherwise(
            get_available_quarters(F.size("history"))
        )
        return F.struct(
            quarter.alias("quarter"),
            F.slice(available, 1, BASELINE_QUARTERS).eps_change.alias("baseline"),
        )

    newest_first = F.sort_array(
        F.collect_list(F.struct(*quarters.drop("cik").columns)), asc=False
    )
    histories = quarters.groupBy("cik").agg(newest_first.alias("history"))
    return histories.select(
        "cik", F.inline_outer(F.transform("history", with_baseline))
    )


def summarise_tag_usage(raw_facts: DataFrame) -> DataFrame:
    """Compute the exact fact count and approximate distinct issuer and figure counts per tag and filing year."""

    def approx_distinct(*columns: Column | str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return raw_facts.groupBy(
        F.trim("metric_tag").alias("metric_tag"),
        F.year("filing_date").alias("filing_year"),
    ).agg(
        F.count("*").alias("fact_count"),
        approx_distinct(F.trim("cik")).alias("issuer_count"),
        approx_distinct(F.trim("cik"), "period_start", "period_end").alias(
            "figure_count"
        ),
    )
