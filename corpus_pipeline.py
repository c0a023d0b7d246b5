"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output.

Every stage takes a session, the documents and the corpus table directory. All but the last preserve the input
schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.decontamination import decontaminate
from factorloom.llm.language import fit_language_model, filter_by_language_score
from factorloom.llm.near_duplicates import drop_near_duplicates
from factorloom.llm.queries import pack_documents, read_table
from factorloom.llm.secrets import find_secrets, redact_secrets
from factorloom.sources.scratch import write_scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents it cannot classify confidently.

    Null texts and texts with no letters are dropped. If no document is labelled, only that filter applies.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with few distinct owners and update `n_chars` for those texts. No rows are dropped."""
    return redact_secrets(
        docs,
        find_secrets(docs),
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
