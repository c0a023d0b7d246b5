"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark aggregates the partial counts. The resulting log-probability
matrix has a fixed number of columns regardless of corpus size, and is broadcast for scoring.
Its last row is a uniform background class for unknown languages. That class is never predicted, but once the
counts outweigh the smoothing, it absorbs the probability mass of texts that resemble no trained language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    Batches,
    counts_to_offsets,
    map_batches,
    apply_text_udf,
    slice_texts,
)
from factorloom.llm.documents import text_or_empty

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24
WINDOW_CHARS = 1 << 16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
DOCUMENT_COUNT = -1


@dataclass(frozen=True)
class NGramHasher:
    """Hashes lowercased character n-grams of length up to `longest` into 2 ** `bits` feature buckets."""

    longest: int = 3
    bits: int = 16

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the n-gram count matrix as compressed sparse row blocks of (row indices, row offsets, buckets).

        Texts are padded with spaces so that no n-gram crosses a text boundary. A long text spans multiple blocks.
        """
        padding = " " * (self.longest - 1)
        padded = [text + padding + " " for text in pc.utf8_lower(texts).to_pylist()]
        offsets = counts_to_offsets(np.array([len(text) for text in padded]))
        code_points = np.frombuffer(
            "".join([padding, *padded]).encode("utf-32-le"), "<u4"
        )
        for start in range(0, offsets[-1], WINDOW_CHARS):
            stop = min(start + WINDOW_CHARS, offsets[-1])
            rows = np.arange(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            hashes = np.ones(stop - start, np.uint32)
            for shift in reversed(range(self.longest)):
                hashes = (
                    hashes ^ (hashes >> 15) ^ code_points[start + shift : stop + shift]
                ) * HASH_MULTIPLIER
                yield rows, np.maximum(offsets[rows] - start, 0), (
                    hashes >> (32 - self.bits)
                ).astype(np.intp)

    def check_size(self, num_languages: int) -> None:
        if num_languages << self.bits > MAX_MODEL_CELLS:
            raise ValueError(
                f"{num_languages} languages make too large a model; use fewer than {self.bits} bits"
            )


@dataclass(frozen=True)
class LanguageModel:
    ngrams: NGramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of `lang_pred` and its posterior probability `score`. `text` must not be null.

        Returns 'und' with score 0 if the text contains no letters or the model has no languages. Ties are broken
        alphabetically.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        ngrams = self.ngrams
        languages = np.array(self.languages, object)
        log_priors = self.log_priors
        broadcast_weights = spark.sparkContext.broadcast(self.log_likelihoods)

        def predict(texts: pa.Array) -> pa.Array:
            log_joint = np.tile(log_priors[:, None], len(texts))
            for rows, row_offsets, buckets in ngrams.sparse_rows(texts):
                for class_scores, weights in zip(log_joint, broadcast_weights.value):
                    class_scores[rows] += np.add.reduceat(
                        weights.take(buckets), row_offsets, dtype=np.float64
                    )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels = np.where(
                has_letter, languages[log_joint[:-1].argmax(axis=0)], UNDETERMINED
            )
            unnormalised_probs = np.exp(log_joint - log_joint.max(axis=0))
            posterior = (
                has_letter
                * unnormalised_probs[:-1].max(axis=0)
                / unnormalised_probs.sum(axis=0)
            )
            return pa.record_batch(
                {"lang_pred": labels, "score": posterior}
            ).to_struct_array()

        return apply_text_udf(predict, "lang_pred string, score double", text)


def fit_language_model(
    docs: DataFrame, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated."""
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    ngrams.check_size(labelled.select("lang").distinct().count())
    partial_counts = map_batches(
        labelled, partial(_count_ngrams, ngrams), "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages) + 1, (1 << ngrams.bits) + 1))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    doc_counts = counts[:, DOCUMENT_COUNT] + 1
    smoothed_counts = counts[:, :DOCUMENT_COUNT] + smoothing
    likelihoods = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        ngrams,
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(likelihoods).astype("float32"),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row. See `LanguageModel.prediction`.

    Texts are never truncated, and null or empty texts get 'und' with score 0. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    predictions = docs.select(
        "doc_id",
        model.prediction(docs.sparkSession, text_or_empty()).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows classified as a trained language with probability at least `min_score`, preserving all columns."""
    prediction = model.prediction(docs.sparkSession, text_or_empty())
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _count_ngrams(ngrams: NGramHasher, batches: Batches) -> Batches:
    """Yield a task's n-gram counts per language and bucket. An extra sentinel bucket holds the document count."""
    num_buckets = 1 << ngrams.bits
    ngram_counts = defaultdict(partial(np.zeros, num_buckets, np.int64))
    doc_counts = Counter()
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            labels = batch["lang"][chunk]
            texts = batch["text"][chunk]
            for language in pc.unique(labels).to_pylist():
                language_texts = texts.filter(pc.equal(labels, language))
                doc_counts[language] += len(language_texts)
                for _, _, buckets in ngrams.sparse_rows(language_texts):
                    ngram_counts[language] += np.bincount(
                        buckets, minlength=num_buckets
                    )
    for language, bucket_counts in ngram_counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets) + 1),
                "bucket": np.append(nonzero_buckets, DOCUMENT_COUNT),
                "count": np.append(
                    bucket_counts[nonzero_buckets], doc_counts[language]
                ),
            }
        )
