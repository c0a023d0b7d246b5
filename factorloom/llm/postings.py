"""Posting list encoding and phrase matching for a single index segment.

A position is a word offset from the start of the segment. Posting lists are delta-encoded as little-endian
32-bit integers. The posting list of the empty term stores the start position of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.batches import (
    Tokens,
    to_binary_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    flatten_to_bytes,
    slice_by_weight,
)

DOCUMENT_STARTS_TERM = ""
CANDIDATE_BATCH_SIZE = 1 << 19
POSITION_MASK = (1 << 32) - 1
MATCH_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "slot": pa.int64(),
        "phrase": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "extra_words": pa.int64(),
    }
)


def encode_postings(words: Tokens) -> dict[str, pa.Array]:
    """Encode a segment's words as the posting list columns `term`, `frequency` and `gaps`."""
    sorted_entries = np.sort(
        words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
    )
    positions = np.append(sorted_entries & POSITION_MASK, words.bounds[:-1]).astype(
        "<u4"
    )
    frequencies = np.append(np.bincount(words.ids), len(words.bounds) - 1)
    offsets = counts_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    terms = pa.concat_arrays(
        [words.terms.view(pa.string()), pa.array([DOCUMENT_STARTS_TERM])]
    )
    return {
        "term": terms,
        "frequency": pa.array(frequencies),
        "gaps": to_binary_array(gaps, offsets),
    }


def match_phrases(lists: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Find phrase matches in one segment, given the posting lists of the phrases' terms."""
    if not len(phrases):
        return MATCH_SCHEMA.empty_table()
    postings = _SegmentPostings(lists)
    doc_starts = postings.positions(
        pc.index(lists["term"], DOCUMENT_STARTS_TERM).as_py()
    )
    matches = [MATCH_SCHEMA.empty_table()]
    for phrase_indices, term_ids in postings.terms_by_length(phrases["phrase"]):
        for rows, first_pos, last_pos in postings.occurrences(term_ids, slop):
            slots = np.searchsorted(doc_starts, first_pos, "right") - 1
            columns = [
                phrases["segment"].take(phrase_indices[rows]),
                slots,
                phrases["phrase"].take(phrase_indices[rows]),
                first_pos - doc_starts[slots],
                last_pos + 1 - doc_starts[slots],
                last_pos + 1 - first_pos - term_ids.shape[1],
            ]
            in_same_document = (
                slots == np.searchsorted(doc_starts, last_pos, "right") - 1
            )
            matches.append(
                pa.table(columns, schema=MATCH_SCHEMA).filter(in_same_document)
            )
    return pa.concat_tables(matches)


class _SegmentPostings:
    """A segment's posting lists in one sorted array, with each entry packed as `term_id << 32 | position`."""

    def __init__(self, lists: pa.Table) -> None:
        self.terms = lists["term"].combine_chunks()
        self.frequencies = lists["frequency"].to_numpy()
        self.bounds = counts_to_offsets(self.frequencies)
        prefix_sums = counts_to_offsets(
            flatten_to_bytes(lists["gaps"].combine_chunks())[0].view("<u4")
        )
        term_ids = counts_to_parent_indices(self.frequencies)
        self.entries = np.append(
            term_ids << 32 | prefix_sums[1:] - prefix_sums[self.bounds[term_ids]],
            np.iinfo(np.int64).max,
        )

    def positions(self, term_id: int) -> np.ndarray:
        return (
            self.entries[self.bounds[term_id] : self.bounds[term_id + 1]]
            & POSITION_MASK
        )

    def next_position(self, term_ids: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_pos`, or a sentinel larger than any position."""
        next_entries = self.entries[
            np.searchsorted(
                self.entries, term_ids << 32 | min_pos.clip(0, POSITION_MASK)
            )
        ]
        return np.minimum(next_entries - (term_ids << 32), POSITION_MASK)

    def terms_by_length(
        self, phrases: pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase indices and a term id matrix per phrase length, skipping phrases with a term not in the segment."""
        words = pc.split_pattern(phrases, " ")
        lengths = pc.list_value_length(words).to_numpy()
        term_ids = (
            pc.index_in(pc.list_flatten(words), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for length in np.unique(lengths):
            phrase_indices = np.flatnonzero(lengths == length)
            term_matrix = term_ids[
                counts_to_offsets(lengths)[phrase_indices, None] + np.arange(length)
            ]
            has_all_terms = (term_matrix >= 0).all(axis=1)
            yield phrase_indices[has_all_terms], term_matrix[has_all_terms]

    def occurrences(
        self, term_ids: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (row, first position, last position), given one phrase per row of `term_ids`."""
        rarity_order = np.argsort(self.frequencies[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), rarity_order[:, 0]]
        for row_slice in slice_by_weight(
            self.frequencies[rarest_terms] * (slop + 1), CANDIDATE_BATCH_SIZE
        ):
            counts = self.frequencies[rarest_terms[row_slice]]
            rows = counts_to_parent_indices(counts) + row_slice.start
            exact_starts = (
                self.entries[
                    concat_ranges(self.bounds[rarest_terms[row_slice]], counts)
                ]
                & POSITION_MASK
            ) - rarity_order[rows, 0]
            # Extra words before the rarest term shift the start up to `slop` positions earlier.
            starts = (exact_starts[:, None] - np.arange(slop + 1)).clip(0)
            candidates = np.sort(rows[:, None] << 32 | starts, axis=None)
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            rows = candidates >> 32
            first_pos = candidates & POSITION_MASK
            for offsets in rarity_order.T[1:]:
                expected_pos = first_pos + offsets[rows]
                within_slop = (
                    self.next_position(term_ids[rows, offsets[rows]], expected_pos)
                    <= expected_pos + slop
                )
                rows = rows[within_slop]
                first_pos = first_pos[within_slop]
            yield self._in_order(term_ids, rows, first_pos, slop)

    def _in_order(
        self, term_ids: np.ndarray, rows: np.ndarray, first_pos: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match terms in order from each start. Greedily taking each next occurrence gives the shortest match."""
        last_pos = self.next_position(term_ids[rows, 0], first_pos)
        is_valid_start = last_pos == first_pos
        for column in term_ids.T[1:]:
            last_pos = self.next_position(column[rows], last_pos + 1)
        is_match = is_valid_start & (last_pos - first_pos < term_ids.shape[1] + slop)
        return rows[is_match], first_pos[is_match], last_pos[is_match]
