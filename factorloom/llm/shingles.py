"""Executor-side helpers for word shingling, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from factorloom.llm.batches import WHITE_SPACE, counts_to_offsets, split, slice_texts

SIGNATURE_SCHEMA = "n_shingles long, fingerprint binary, halves array<long>"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `percent` percent.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `words` yields one shingle,
    and a text with no words yields none. Shingles are stored as 64-bit hashes.
    """

    words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        return [
            shingles
            for row_slice in slice_texts(texts)
            for shingles in self._sets(texts[row_slice])
        ]

    def links(
        self, intersection_size: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.percent * (
            summed_sizes - intersection_size
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        terms, term_ids, text_offsets = split(texts, WHITE_SPACE)
        term_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        # Zero-pad every text so that a short one still forms a full shingle.
        padded = np.insert(
            term_hashes[term_ids], np.repeat(text_offsets[1:], self.words), 0
        )
        hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for offset in range(self.words):
            hashes = _mix_hashes(hashes ^ padded[offset : offset + len(hashes)])
        word_counts = np.diff(text_offsets)
        starts = text_offsets[:-1] + self.words * np.arange(len(word_counts))
        stops = starts + np.maximum(word_counts - self.words + 1, word_counts > 0)
        return [
            _sorted_unique(hashes[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


@dataclass(frozen=True)
class LshBanding:
    """Tensored LSH: two collections of `halves` half keys, each a hash of `width` MinHash values (Christiani, 2019).

    Each (left, right) pair of half keys is the bucket key of one hash table. By default, 120 MinHash values give
    400 tables of six values each, where independent tables would need 2,400. Sets with similarity `s` collide in
    at least one table with probability `(1 - (1 - s ** width) ** halves) ** 2`: 0.99997 at 0.75 and 0.999999 at 0.8.
    """

    halves: int = 20
    width: int = 3

    def signatures(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Return each set's size, 128-bit fingerprint and half keys (left, then right)."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        seeds = _mix_hashes(
            _mix_hashes(np.arange(1, 2 * self.halves * self.width + 1, dtype=np.uint64))
        )
        minhashes = np.zeros((len(seeds), len(shingle_sets)), np.uint64)
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        half_keys = seeds[: 2 * self.halves, None]
        for band_row in minhashes.reshape(
            self.width, 2 * self.halves, len(shingle_sets)
        ):
            half_keys = _mix_hashes(half_keys ^ band_row)
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        )
        columns = [pa.array(sizes), fingerprints, to_long_lists(list(half_keys.T))]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "halves"]
        )


def to_long_lists(rows: list[np.ndarray]) -> pa.Array:
    """Reinterpret rows of unsigned hashes as lists of signed longs for Spark."""
    offsets = counts_to_offsets(np.array([len(row) for row in rows]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> 29)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
