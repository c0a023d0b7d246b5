"""Queries that run each streaming job over all files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.warehouse import Warehouse
from factorloom.streaming import jobs


def stream_first_reported_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact files and return the first-reported facts."""
    return jobs.follow_facts(Warehouse.scratch(spark, data_dir)).read()


def stream_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price bars and corrections and return each ticker's unadjusted month-end close."""
    return (
        jobs.follow_month_closes(Warehouse.scratch(spark, data_dir))
        .read()
        .drop("state")
    )


def stream_fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the filing documents into a fact store and summarise its contents by issuer and tag."""
    facts = jobs.follow_documents(Warehouse.scratch(spark, data_dir)).read()
    return facts.groupBy("cik", "metric_tag").agg(
        F.count("*").alias("fact_count"),
        F.min("filing_date").alias("first_filing_date"),
        F.max("filing_date").alias("last_filing_date"),
        F.max("period_end").alias("last_period_end"),
    )


def stream_universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the universe captures and return the log of member additions, removals and identity changes."""
    return jobs.follow_universe(Warehouse.scratch(spark, data_dir)).read()
