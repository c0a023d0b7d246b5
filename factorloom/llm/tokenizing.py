"""Batch text tokenization using the `tokenizers` library.

Byte-level BPE never merges across word boundaries, and most words in a corpus repeat. Texts are therefore split at
word boundaries and each distinct fragment is tokenized once. The IDs match those from tokenizing the full text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from factorloom.llm.batches import (
    WHITE_SPACE,
    to_binary_array,
    counts_to_offsets,
    byte_mask,
    flatten_to_bytes,
)

ID_TYPE = np.dtype("<u4")
FRAGMENTS_PER_CALL = 256
MAX_CACHE_BYTES = 32 << 20

LETTERS = string.ascii_letters.encode()
WORD_TERMINATORS = (string.punctuation + string.digits).encode() + WHITE_SPACE
# UTF-8 lead bytes of all whitespace characters.
WHITE_SPACE_LEAD_BYTES = WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


class BatchTokenizer:
    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._added = list(tokenizer.get_added_tokens_decoder().values())
        self._keeps_bytes_and_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
            and all(
                token.content.isascii() and not (token.lstrip or token.rstrip)
                for token in self._added
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. No special tokens are added."""
        if not self._keeps_bytes_and_words:
            return self._encode_whole(texts)
        data, offsets = flatten_to_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        fragments = to_binary_array(data, split_offsets).dictionary_encode()
        ids, id_byte_offsets = flatten_to_bytes(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_byte_offsets[np.searchsorted(split_offsets, offsets)]
            // ID_TYPE.itemsize,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets at text and word boundaries. Texts containing an added token are not split."""
        split_mask = _word_start_mask(data, offsets)
        split_mask[1:-1] |= byte_mask(data[:-1], LETTERS) & byte_mask(
            data[1:], WORD_TERMINATORS
        )
        for token in self._added:
            for text_index in pc.indices_nonzero(
                pc.match_substring(texts, token.content)
            ).to_pylist():
                split_mask[offsets[text_index] : offsets[text_index + 1]] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for (encoding,) in encodings]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), counts_to_offsets(
            np.array([len(seq) for seq in ids])
        )

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return token IDs for distinct fragments, caching them across batches up to MAX_CACHE_BYTES."""
        # Build the hash table on the small batch and probe it with the larger cache to keep the table small.
        matches = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        uncached = fragments.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._encode_fragments(uncached)])
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Tokenize concatenated fragments, then split the IDs by fragment byte length.

        A fragment that starts a word can safely be appended to any other, so many can share one tokenizer call.
        """
        data, offsets = flatten_to_bytes(fragments)
        can_append = _word_start_mask(data, offsets)[offsets[:-1]]
        can_append[::FRAGMENTS_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(~can_append, True)]).view(
                pa.string()
            )
        )
        return to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes followed by non-whitespace in the same text. Includes an entry for the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = byte_mask(data[:-1], WHITE_SPACE) & ~byte_mask(
        data[1:], WHITE_SPACE_LEAD_BYTES
    )
    is_word_start[offsets - 1] = False
    return is_word_start
