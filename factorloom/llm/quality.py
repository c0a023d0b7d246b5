"""Document quality scoring with gradient-boosted trees trained on whole-text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    WHITE_SPACE,
    Tokens,
    byte_mask,
    counts_to_parent_indices,
    apply_text_udf,
    flatten_to_bytes,
    split,
)
from factorloom.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from factorloom.llm.documents import text_or_empty

PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": PUNCTUATION.encode(),
    "symbols": string.punctuation.encode().translate(None, PUNCTUATION.encode()),
    "white_space": WHITE_SPACE,
    "beyond_ascii": bytes(range(128, 256)),
}
TOKEN_METRICS = (
    "count",
    "mean_length",
    "distinct",
    "most_frequent",
    "repeats_previous",
    "ends_sentence",
)
STATISTICS = (
    "bytes",
    *BYTE_CLASSES,
    *(f"{unit}_{metric}" for unit in ("word", "line") for metric in TOKEN_METRICS),
)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, a feature array in `STATISTICS` order, for each input row.

    Features other than sizes and counts are fractions between 0 and 1. Texts are never truncated, and null or empty
    text yields all zeros. Null ids and duplicate rows are kept, other columns are ignored, and empty input gives no rows.
    """
    return docs.select(
        "doc_id",
        apply_text_udf(_compute_text_statistics, "array<float>", text_or_empty()).alias(
            "statistics"
        ),
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_training_rows: int = 100_000,
) -> TreeEnsemble:
    """Train a binary `quality` classifier on at most `max_training_rows` labelled documents, sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored. A document counts once per distinct label.
    With no training examples, every score is 0.5. Ties between splits go to the first one.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    examples = (
        statistics.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .distinct()
    )
    # Filter before the limit so that the total rows sent by all tasks stay close to the sample size.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(examples.count(), 1)))
    sampled = (
        examples.filter(hash_bucket < max_training_rows)
        .orderBy(hash_bucket, *examples.columns)
        .limit(max_training_rows)
    )
    training_data = (
        sampled.select("statistics", "quality")
        .orderBy("statistics", "quality")
        .toArrow()
    )
    return fit_boosted_trees(
        _to_matrix(training_data["statistics"]),
        training_data["quality"].to_numpy(),
        params,
    )


def score_quality(statistics: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return `doc_id`, `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5) per input row."""
    scored = statistics.select(
        "doc_id", _predict_probability(model, F.col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _predict_probability(model: TreeEnsemble, statistics: Column) -> Column:
    @F.arrow_udf("double")
    def predict_batch(rows: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_matrix(rows)))

    return predict_batch(statistics)


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(rows).to_numpy().astype(np.float64).reshape(-1, len(STATISTICS))
    )


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    byte_fractions = (
        _fraction_per_text(byte_mask(data, byte_class), offsets)
        for byte_class in BYTE_CLASSES.values()
    )
    columns = [
        np.diff(offsets),
        *byte_fractions,
        *_compute_token_metrics(split(texts, WHITE_SPACE)),
        *_compute_token_metrics(split(texts, b"\r\n")),
    ]
    values = np.column_stack(columns).astype(np.float32).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(STATISTICS)).cast(
        pa.list_(pa.float32())
    )


def _compute_token_metrics(tokens: Tokens) -> list[np.ndarray]:
    """Compute `TOKEN_METRICS` over each text's words or lines."""
    counts = np.diff(tokens.bounds)
    text_indices = counts_to_parent_indices(counts)
    divisors = np.maximum(counts, 1)
    keys = text_indices << 32 | tokens.ids
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, unique_keys >> 32, frequencies)
    term_bytes, term_offsets = flatten_to_bytes(tokens.terms)
    return [
        counts,
        np.bincount(text_indices, np.diff(term_offsets)[tokens.ids], len(counts))
        / divisors,
        np.bincount(unique_keys >> 32, minlength=len(counts)) / divisors,
        max_frequencies / divisors,
        _fraction_per_text(np.diff(keys, prepend=-1) == 0, tokens.bounds),
        _fraction_per_text(
            byte_mask(term_bytes[term_offsets[1:] - 1], b".!?")[tokens.ids],
            tokens.bounds,
        ),
    ]


def _fraction_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
        np.diff(offsets), 1
    )
