"""A positional inverted index over a corpus, with phrase and proximity search.

The corpus is split into segments of a few megabytes, with one posting list per term and segment. Even the most
frequent term is therefore distributed as evenly as the corpus, and building the index needs no shuffle. A phrase
is routed only to segments containing its rarest term. Within a segment, the posting lists are shifted by their
terms' offsets in the phrase and intersected, shortest first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.batches import (
    BATCH_BYTES,
    NOT_ALPHANUMERIC,
    Batches,
    map_batches,
    returning_memory,
    split,
    slice_texts,
)
from factorloom.llm.documents import select_keyed_texts, measured
from factorloom.llm.postings import (
    DOCUMENT_STARTS_TERM,
    MATCH_SCHEMA,
    encode_postings,
    match_phrases,
)
from factorloom.operators.salting import salted_join
from factorloom.sources.location import Location
from factorloom.sources.scratch import write_scratch_table

# Both row types share a table so they can be written in one pass: posting rows set `term`, document rows set `slot`.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int64(),
        "gaps": pa.binary(),
        "slot": pa.int64(),
        "document": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "n_words": pa.int64(),
    }
)


def tokenize_words(text: Column) -> Column:
    """Split text into words using the same rules as the index."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"), 0)


@dataclass(frozen=True)
class PhraseIndex:
    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = BATCH_BYTES
    ) -> PhraseIndex:
        """Index all documents into a new directory, at `path` if given or else under the checkpoint directory."""
        rows = map_batches(
            select_keyed_texts(docs),
            partial(_build_inverted_index, segment_bytes),
            from_arrow_schema(INDEX_SCHEMA),
        )
        return cls(
            Location(docs.sparkSession, path).write_parquet(rows)
            if path
            else write_scratch_table(rows)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(Location(spark, path).read_parquet(from_arrow_schema(INDEX_SCHEMA)))

    @property
    def documents(self) -> DataFrame:
        """The location (`segment`, `slot`), `document` key and `n_words` of every indexed row."""
        return self.rows.where("slot IS NOT NULL").select(
            "segment", "slot", "document", "n_words"
        )

    @property
    def postings(self) -> DataFrame:
        return self.rows.where("term IS NOT NULL").select(
            "segment", "term", "frequency", "gaps"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, phrases_per_block: int = 50_000
    ) -> DataFrame:
        """Find in-order matches of each `phrase` (space-joined `tokenize_words` output) within a single document.

        Returns `segment`, `slot`, `phrase`, the word offsets `start` and `end` (exclusive), and `extra_words`, the
        number of intervening words: 0 for an exact match, at most `slop`. Only the shortest match is returned for
        each start offset. Null and empty phrases match nothing, and phrases are deduplicated.
        """
        phrases = write_scratch_table(
            phrases.select("phrase").where("phrase <> ''").distinct()
        )
        n_blocks = phrases.count() // phrases_per_block + 1
        phrases = phrases.withColumn(
            "block", F.pmod(F.xxhash64("phrase"), F.lit(n_blocks))
        )
        terms = F.explode(F.array_append(F.split("phrase", " "), DOCUMENT_STARTS_TERM))
        query_terms = measured(phrases.select("block", terms.alias("term")).distinct())
        postings = self.postings.join(query_terms, "term")

        def match_segment(
            segment_postings: pa.Table, segment_phrases: pa.Table
        ) -> pa.Table:
            with returning_memory():
                return match_phrases(segment_postings, segment_phrases, slop)

        routed_phrases = _route_phrases_to_segments(
            phrases, write_scratch_table(postings.drop("gaps"))
        )
        cogrouped = postings.groupBy("segment", "block").cogroup(
            routed_phrases.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(match_segment, from_arrow_schema(MATCH_SCHEMA))


def _route_phrases_to_segments(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Join each phrase to the segments containing its rarest term. Phrases with an unindexed term are dropped."""
    term_totals = frequencies.groupBy("block", "term").agg(
        F.sum("frequency").alias("total")
    )
    phrase_terms = phrases.withColumn("term", F.explode(F.split("phrase", " ")))
    rarest_terms = (
        salted_join(
            phrase_terms, term_totals, ["block", "term"], salt_by=["phrase"], how="left"
        )
        .groupBy("block", "phrase")
        .agg(F.min(F.struct(F.coalesce("total", F.lit(0)), "term")).term.alias("term"))
    )
    return frequencies.join(measured(rarest_terms), ["block", "term"]).select(
        "segment", "block", "phrase"
    )


def _build_inverted_index(segment_bytes: int, batches: Batches) -> Batches:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in slice_texts(batch["text"], segment_bytes):
            segment = next(segment_ids)
            words = split(batch["text"][row_slice], NOT_ALPHANUMERIC)
            word_counts = np.diff(words.bounds)
            yield _build_index_batch(
                segment,
                slot=np.arange(len(word_counts)),
                document=batch["document"][row_slice],
                n_words=word_counts,
            )
            yield _build_index_batch(segment, **encode_postings(words))


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in INDEX_SCHEMA}
    return pa.record_batch(
        {**null_columns, "segment": np.full(n_rows, segment), **columns}
    ).cast(INDEX_SCHEMA)
