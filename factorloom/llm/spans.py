"""Extract regex matches and their offsets using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 64


def find_spans(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find the leftmost, non-overlapping matches of each pattern in a DataFrame of (`document`, `text`).

    Returns `document`, `kind`, the matched `value`, the code point offsets `start` and `end` (exclusive), the byte
    offsets `byte_start` and `byte_end`, and `before`: up to `CONTEXT_CHARS` characters of preceding context, going
    back no further than the previous match of the same kind.

    Spark returns matches without offsets. Splitting on the same pattern gives the gaps between matches, and a
    running sum of gap and match lengths gives the offsets in linear time. Only the matches are shuffled.
    """
    pattern_matches = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(pattern).alias("pattern"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
        )
        for kind, pattern in patterns.items()
    )
    gaps = F.split("text", F.col("pattern")).alias("gap")
    matches = (
        texts.select("document", "text", F.inline(F.array(*pattern_matches)))
        .filter(F.size("value") > 0)
        .select(
            "document",
            "kind",
            F.posexplode(F.arrays_zip("value", gaps)).alias("ordinal", "match"),
        )
        .filter("match.value IS NOT NULL")
        .selectExpr(
            "document",
            "kind",
            "ordinal",
            "match.value",
            f"right(match.gap, {CONTEXT_CHARS}) AS before",
            "length(match.gap) + length(match.value) AS chars",
            "octet_length(match.gap) + octet_length(match.value) AS bytes",
        )
        .distinct()
    )
    running_window = Window.partitionBy("document", "kind").orderBy("ordinal")
    with_end_offsets = matches.withColumns(
        {
            "end": F.sum("chars").over(running_window),
            "byte_end": F.sum("bytes").over(running_window),
        }
    )
    return with_end_offsets.selectExpr(
        "document",
        "kind",
        "value",
        "end - length(value) AS start",
        "end",
        "byte_end - octet_length(value) AS byte_start",
        "byte_end",
        "before",
    )


def group_spans_by_document(
    doc_keys: DataFrame, spans: DataFrame, *fields: str | Column
) -> DataFrame:
    """Return (`doc_id`, `spans`) per row of `doc_keys`, where `spans` is a sorted, possibly empty array of `fields` structs."""
    doc_spans = spans.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("spans")
    )
    joined = doc_keys.select("document").join(doc_spans, "document", "left")
    return joined.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
