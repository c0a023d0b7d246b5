"""Detect and remove benchmark contamination by searching a training corpus index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.documents import exclude_documents
from factorloom.llm.phrase_index import PhraseIndex, tokenize_words
from factorloom.operators.salting import salted_join
from factorloom.sources.scratch import materialise_and_clean_up, write_scratch_table

DOCUMENT_LOCATION_KEY = ["segment", "slot"]


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 10) -> DataFrame:
    """Return distinct word n-grams as (`item_id`, `phrase`). Shorter items yield one phrase, or none if wordless."""
    items = benchmark.select(
        "item_id", tokenize_words(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    return items.select("item_id", F.explode(ngrams).alias("phrase")).distinct()


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Check the index against a benchmark of (`item_id`, `text`), returning one report row per indexed row.

    Returns `document`, `doc_id`, `n_words`, `hit_words` (sorted zero-based positions of words in an exact n-gram
    match), `item_ids` (sorted items with an exact match), `near_item_ids` (additional items that match when up to
    `slop` inserted words are allowed) and `contaminated` (whether there is any exact match).

    Text is searched in full regardless of length, and null or empty text has no words. Duplicate documents and
    those with a null id are kept. Rows with the same `item_id` form one item, and items sharing an n-gram are all
    listed. Items with a null id contribute to `hit_words` but are not listed. Other columns are ignored. An empty
    benchmark leaves every document uncontaminated, and an empty index produces no rows.
    """
    ngrams = extract_benchmark_ngrams(benchmark, ngram_size)
    matches = write_scratch_table(index.search(ngrams, slop)).withColumn(
        "exact", F.col("extra_words") == 0
    )
    hits = (
        salted_join(matches, ngrams, ["phrase"], salt_by=DOCUMENT_LOCATION_KEY)
        .groupBy(*DOCUMENT_LOCATION_KEY)
        .agg(
            F.expr("collect_set(struct(start, end)) FILTER (WHERE exact) AS spans"),
            F.expr("collect_set(item_id) FILTER (WHERE exact) AS exact_items"),
            F.expr("collect_set(item_id) AS all_items"),
        )
    )
    array_cols = {
        "hit_words": F.expr(
            "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1))))"
        ),
        "item_ids": F.col("exact_items"),
        "near_item_ids": F.array_except("all_items", "exact_items"),
    }
    return index.documents.join(hits, DOCUMENT_LOCATION_KEY, "left").select(
        "document",
        "document.doc_id",
        "n_words",
        *(
            F.coalesce(F.sort_array(values), F.array()).alias(name)
            for name, values in array_cols.items()
        ),
        F.get("spans", 0).isNotNull().alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns. The index is discarded afterwards."""
    report = materialise_and_clean_up(
        lambda: find_contamination(PhraseIndex.build(docs), benchmark, ngram_size)
    )
    return exclude_documents(docs, report.filter("contaminated"))
