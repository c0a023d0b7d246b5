"""Issuer families: connected components of tickers and issuers linked by renames, share classes and reorganisations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.text import normalise_text, issuer_id
from factorloom.operators.components import find_connected_components
from factorloom.operators.salting import salted_join, with_group_aggregates
from factorloom.sources.scratch import checkpoint


def find_issuer_families(*tables: DataFrame) -> DataFrame:
    """Return each ticker's family id (the family's minimum ticker) and the family's ticker and issuer counts.

    Every input row links its `ticker` to its `cik`. An issuer's tickers are connected to its minimum ticker
    (the anchor) rather than pairwise, so a large issuer needs only one edge per ticker.
    """
    pairs = reduce(
        DataFrame.unionByName, (table.select("ticker", "cik") for table in tables)
    )
    cleaned = pairs.select(
        normalise_text("ticker").alias("ticker"), issuer_id(F.trim("cik")).alias("cik")
    )
    links = checkpoint(cleaned.filter("ticker <> ''").distinct())

    anchors = links.groupBy("cik").agg(F.min("ticker").alias("anchor"))
    edges = checkpoint(
        salted_join(links, anchors, ["cik"], salt_by=["ticker"], how="left")
    )
    components = find_connected_components(
        edges.select("ticker", "anchor")
    ).withColumnRenamed("node", "ticker")

    members = checkpoint(
        edges.groupBy("ticker")
        .agg(F.expr("count_if(ticker = anchor) AS anchored_issuers"))
        .join(components, "ticker", "left")
        .selectExpr("ticker", "coalesce(root, ticker) AS family_id", "anchored_issuers")
    )
    count_exprs = F.count("*").alias("ticker_count"), F.sum("anchored_issuers").alias(
        "issuer_count"
    )
    members_with_counts = with_group_aggregates(
        members, ["family_id"], *count_exprs, salt_by=["ticker"]
    )
    return members_with_counts.select(
        "ticker", "family_id", "ticker_count", "issuer_count"
    )
