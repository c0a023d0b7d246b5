"""Predefined queries that run each operator with its production settings on a folder of corpus tables."""

from __future__ import annotations

import os
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import personal_data, secrets
from factorloom.llm.chat import format_chats
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.documents import select_keyed_texts
from factorloom.llm.language import fit_language_model, identify_languages
from factorloom.llm.licenses import scan_licenses
from factorloom.llm.near_duplicates import find_near_duplicates
from factorloom.llm.neighbours import GraphIndex
from factorloom.llm.packing import tokenize_and_split, pack_pieces
from factorloom.llm.phrase_index import PhraseIndex
from factorloom.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from factorloom.llm.spans import group_spans_by_document
from factorloom.sources.scratch import write_scratch_table

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
QUERY_ID_STEP = 20
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read a query's unoptimized DuckDB reference SQL, which the tests use to compute expected results."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format the maximal conversations as ChatML, with assistant spans as `start:end`."""
    spans = F.transform(
        "loss_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return format_chats(read_table(spark, folder, "conversations")).withColumn(
        "loss_spans", F.array_join(spans, ",")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans detected by format, plus a list of all spans."""
    docs = read_table(spark, folder, "documents")
    sort_fields = _kind_position(personal_data.KINDS), "start", "end", "kind"
    doc_spans = group_spans_by_document(
        select_keyed_texts(docs), personal_data.find_personal_data(docs), *sort_fields
    )
    return doc_spans.select(
        "doc_id", *_span_report_columns(personal_data.SEED_PATTERNS)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    is_held_out = _is_in_fold(1, of=3)
    statistics = write_scratch_table(
        compute_document_statistics(read_table(spark, folder, "documents"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_quality(statistics, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and its number of near-matched items."""
    index = PhraseIndex.build(read_table(spark, folder, "documents"))
    return find_contamination(
        index, read_table(spark, folder, "benchmark"), slop=2
    ).select(
        "doc_id",
        "n_words",
        _count(F.col("hit_words")).alias("n_hit"),
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
        _count(F.col("near_item_ids")).alias("n_near_items"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents")).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, keeping each piece's token `ids`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license labels, highest notice similarity and exact matches of `BASE_LICENSE_PHRASES`."""
    base_matches = F.filter(
        "notices",
        lambda notice: notice.phrase.isin(*BASE_LICENSE_PHRASES) & (notice.edits == 0),
    )
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(":", notice.label, notice.start, notice.end),
    )
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        _count(F.col("base")).alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's generic secret candidates and live tokens of known formats, with a verdict per span.

    The corpus has no repositories, so each document is treated as one, with its source as the owner.
    """
    docs = read_table(spark, folder, "documents")
    findings = secrets.find_secrets(docs).filter(
        F.col("live") | F.col("kind").isin(*secrets.GENERIC_PATTERNS)
    )
    sort_fields = (
        "start",
        _kind_position(secrets.KINDS),
        "end",
        "kind",
        "verdict",
        "live",
    )
    return group_spans_by_document(
        select_keyed_texts(docs), findings, *sort_fields
    ).select(
        "doc_id",
        *_span_report_columns(secrets.GENERIC_PATTERNS),
        _count(F.filter("spans", lambda span: span.live)).alias("n_live"),
        F.array_join("spans.verdict", ",").alias("verdicts"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near duplicates under their smallest document id, and flag that document in each group."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("document")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _kind_position(kinds: Iterable[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), F.col("kind")).alias("place")


def _span_report_columns(base_kinds: Iterable[str]) -> list[Column]:
    """Summarize `spans` as a count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
