"""Personal data (PII) detection using format patterns and context cues.

Email addresses, IP addresses, card numbers and phone numbers are matched by format. They seed Snowball-style
bootstrapping (Agichtein and Gravano, 2000): an identifier's cues are the one or two words before it, a cue's
confidence comes from the identifiers that follow it, and an identifier takes the confidence of its best cue. For
example, a cue learned from "reach me at" flags numbers that no seed pattern matches, which in turn support new cues.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.documents import select_keyed_texts
from factorloom.llm.spans import find_spans
from factorloom.operators.joins import count_keys
from factorloom.operators.salting import salted_join
from factorloom.sources.scratch import write_scratch_table

# Quantifiers are possessive and matches start only at the beginning of a character run. This does not change the
# results, but keeps the scan linear and avoids stack overflows on long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# Candidate identifiers for bootstrapping: alphanumeric runs joined by punctuation or by a space between digits,
# with at least one digit overall.
CANDIDATE_PATTERN = r"(?<![\p{L}0-9._/@-])(?=[A-Za-z._/@-]*+[0-9])[A-Za-z0-9]++(?:(?:[._/@-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
MIN_CANDIDATE_CHARS = 6
WORD_SEPARATOR_PATTERN = r"[^\p{L}0-9]+"


@dataclass(frozen=True)
class BootstrapParams:
    """Bootstrapping parameters that control when a cue is trusted.

    A cue must precede at least `min_support` distinct known identifiers and reach `min_confidence`. Its confidence
    is the summed confidence of the values that follow it, divided by the sum of its corpus frequency and `prior`.
    This keeps a common word from being trusted just because many identifiers happen to follow it.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    prior: float = 1.0


def find_personal_data(
    docs: DataFrame, params: BootstrapParams = BootstrapParams()
) -> DataFrame:
    """Return one row per PII span: `document`, `doc_id`, `kind`, `start`, `end`, `value` and `confidence`.

    Offsets are in code points, and `end` is exclusive. Spans matched by a seed pattern have confidence 1 and may
    overlap spans of another kind. Every occurrence of a discovered identifier is reported, even without a cue,
    unless it overlaps a seed span. Cue thresholds are inclusive.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows are reported once, but each
    counts towards cue frequencies. Null ids are preserved, other columns are ignored, and empty input returns an
    empty result.
    """
    texts = select_keyed_texts(docs)
    mentions = write_scratch_table(_extract_mentions(texts))
    seeds = mentions.filter(F.col("kind") != DISCOVERED_KIND).withColumn(
        "confidence", F.lit(1.0)
    )
    known_values = _propagate_confidence(
        _build_cue_graph(mentions, texts, params),
        seeds.select("value", "confidence"),
        params,
    )
    discovered = salted_join(
        mentions.filter(F.col("kind") == DISCOVERED_KIND),
        known_values,
        ["value"],
        salt_by=["document"],
    )
    return seeds.unionByName(discovered).select(
        "document", "document.doc_id", "kind", "start", "end", "value", "confidence"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates that overlap no seed, with their cues. Every match contains a digit or '@'."""
    spans = find_spans(
        texts.filter(F.col("text").rlike("[0-9@]")),
        {**SEED_PATTERNS, DISCOVERED_KIND: CANDIDATE_PATTERN},
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("document")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    preceding_words = F.array_remove(
        F.split(F.lower("before"), WORD_SEPARATOR_PATTERN), ""
    )
    cues = _cues(
        F.try_element_at(preceding_words, F.lit(-2)),
        F.try_element_at(preceding_words, F.lit(-1)),
    )
    return (
        spans.filter(_is_valid(F.col("kind"), F.col("value")))
        .withColumn("covered", ~is_seed & F.coalesce(overlaps_seed, F.lit(False)))
        .filter("NOT covered")
        .select(
            "document",
            "kind",
            "start",
            "end",
            "value",
            F.array_compact(cues).alias("cues"),
        )
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", is_valid_ip)
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, F.length(value) >= MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0


def _cues(prev_word: Column, last_word: Column) -> Column:
    return F.array(last_word, F.concat(prev_word, F.lit(" "), last_word))


def _build_cue_graph(
    mentions: DataFrame, texts: DataFrame, params: BootstrapParams
) -> DataFrame:
    """Build (`cue`, `value`, `share`) edges, where `share` is the fraction of cue occurrences followed by the value.

    Cues that precede too few distinct values can never be trusted, so they are excluded from the corpus count.
    """
    edges = write_scratch_table(
        mentions.select(F.explode("cues").alias("cue"), "value")
        .groupBy("cue", "value")
        .count()
    )
    candidate_cues = (
        edges.groupBy("cue")
        .count()
        .filter(F.col("count") >= params.min_support)
        .select("cue")
    )
    corpus_ngrams = (
        texts.select(F.split(F.lower("text"), WORD_SEPARATOR_PATTERN).alias("words"))
        .selectExpr(
            "inline_outer(arrays_zip(concat(array(NULL), words), words)) AS (earlier, last)"
        )
        .select(F.explode(_cues(F.col("earlier"), F.col("last"))).alias("cue"))
    )
    cue_counts = count_keys(corpus_ngrams, candidate_cues).withColumnRenamed(
        "count", "occurrences"
    )
    share = F.col("count") / (F.greatest("occurrences", "count") + params.prior)
    edges_with_counts = salted_join(edges, cue_counts, ["cue"], salt_by=["value"])
    return write_scratch_table(
        edges_with_counts.select("cue", "value", share.alias("share"))
    )


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, params: BootstrapParams
) -> DataFrame:
    """Propagate confidence between values and cues, and return (`value`, `confidence`) for all known values."""
    known_values = seeds.distinct()
    for _ in range(params.passes):
        # Round so that floating-point summation order across tasks cannot move a cue across the threshold.
        confidence = F.least(
            F.round(F.sum(F.col("share") * F.col("confidence")), 9), F.lit(1.0)
        )
        trusted_cues = write_scratch_table(
            salted_join(graph, known_values, ["value"], salt_by=["cue"])
            .groupBy("cue")
            .agg(confidence.alias("confidence"), F.count("*").alias("support"))
            .filter(
                (F.col("confidence") >= params.min_confidence)
                & (F.col("support") >= params.min_support)
            )
        )
        if trusted_cues.isEmpty():
            break
        inferred_values = salted_join(
            graph, trusted_cues, ["cue"], salt_by=["value"]
        ).select("value", "confidence")
        known_values = write_scratch_table(
            seeds.unionByName(inferred_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return known_values
