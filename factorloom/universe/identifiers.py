"""Ticker-to-issuer mapping. A ticker can change issuer, so every lookup is point-in-time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.rules import Rules, first_match
from factorloom.functions.text import blanks_to_null, issuer_id, lacks_https
from factorloom.operators.intervals import flag_overlaps
from factorloom.operators.joins import deduplicate_by_key


def manual_window_rules() -> Rules:
    """Return validation rules for manually entered windows, which need both dates in order and an HTTPS source."""
    return {
        "bad_window": "NOT coalesce(valid_from < valid_to, false)",
        "bad_source": lacks_https("source_url"),
    }


def validate_registry(registry: DataFrame) -> DataFrame:
    """Normalise issuer ids and add each row's first validation error as `problem`. Overlaps flag both rows."""
    cleaned = blanks_to_null(registry)
    rules = {
        "bad_identifier": F.isnull("ticker") | issuer_id("cik").isNull(),
        **manual_window_rules(),
    }
    cleaned = cleaned.withColumns(
        {"cik": F.coalesce(issuer_id("cik"), "cik"), "problem": first_match(rules)}
    )
    overlap_error = first_match(
        {"overlap": "repeats_start OR overlaps_earlier OR overlaps_later"}
    )
    flagged = flag_overlaps(cleaned, "ticker", F.isnull("problem"))
    return flagged.select(
        *registry.columns, F.coalesce("problem", overlap_error).alias("problem")
    )


def lookup_identifier(
    df: DataFrame, registry: DataFrame, date_expr: str, until: str | None = None
) -> DataFrame:
    """Add a `registered` struct with the validated registry entry for each row's ticker as of `date_expr`.

    If `until` is given, the entry must also remain valid up to that date. Invalid entries never match and
    valid ones do not overlap, so each row has at most one match.
    """
    valid_entries = registry.filter("problem IS NULL").select(
        F.struct("*").alias("registered")
    )
    condition = f"ticker = registered.ticker AND registered.valid_from <= {date_expr} AND {date_expr} < registered.valid_to"
    if until:
        condition += f" AND {until} <= registered.valid_to"
    return df.join(valid_entries, F.expr(condition), "left")


def enrich_history(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill missing issuer ids from registry entries that cover a whole window, and add an `outcome` column.

    An existing id is never changed: if the registry disagrees, the outcome is 'conflict'.
    """
    outcome = first_match(
        {
            "unmatched": "registered IS NULL",
            "filled": "cik IS NULL",
            "confirmed": issuer_id("cik") == F.col("registered.cik"),
        },
        "conflict",
    )
    filled_columns = {
        name: F.expr(f"if(outcome = 'filled', registered.{name}, {name})")
        for name in ("cik", "identifier_quality")
    }
    joined = lookup_identifier(history, registry, "valid_from", until="valid_to")
    return (
        joined.withColumn("outcome", outcome)
        .withColumns(filled_columns)
        .drop("registered")
    )


def resolve_constituents(
    members: DataFrame, directory: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Resolve each member's issuer from the directory, falling back to the registry. Unmatched members are kept."""
    latest_entries = deduplicate_by_key(directory, ["ticker"], [F.desc("entry_no")])
    joined = lookup_identifier(
        members.join(latest_entries, "ticker", "left"), registry, f"DATE'{as_of}'"
    )
    cik_source = first_match(
        {"directory": "entry_no IS NOT NULL", "registry": "registered IS NOT NULL"},
        "none",
    )
    return joined.select(
        "ticker",
        F.coalesce("title", "company").alias("company"),
        F.expr("coalesce(string(cik_str), registered.cik) AS cik"),
        cik_source.alias("cik_source"),
    )
