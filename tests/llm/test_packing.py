import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factorloom.llm.bin_slack import plan_packing_patterns
from factorloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from factorloom.llm.queries import packed_pieces
from factorloom.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_documents


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_whole_text_tokenization(name):
    rng = random.Random(7)
    fragments = [
        *"ab Z1'\n\t\r.,é中😀  　\x85\x1c\x00",
        "'s",
        "'ll",
        "  ",
        "\n\n",
        " the",
        "<|",
        "|>",
    ]
    texts = [
        "",
        "a <|endoftext|> b",
        *("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)),
    ]
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer = BatchTokenizer(Path(get_tokenizer_path(name)).read_text())
    for batch in (texts, [""], [" "], ["a\n", " "]):
        token_ids, offsets = tokenizer.encode(pa.array(batch))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("seed", range(30))
def test_each_bin_has_minimum_slack_for_remaining_items(seed):
    rng, capacity = random.Random(seed), 23
    remaining = Counter(rng.choices(rng.sample(range(1, capacity + 1), 5), k=12))
    for pattern, repeats in plan_packing_patterns(dict(remaining), capacity):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(Counter(pattern).elements()) == max(
                total for total in sums if total <= capacity
            )
            assert Counter(pattern) <= remaining
            remaining -= Counter(pattern)
    assert not remaining


def test_plan_size_is_bounded_for_large_item_counts():
    rng = random.Random(8)
    counts = {length: rng.randrange(10**9) for length in range(1, 2048)}
    plan = list(plan_packing_patterns(counts, 2048))
    assert len(plan) < 3 * 2048
    assert sum(sum(pattern.values()) * repeats for pattern, repeats in plan) == sum(
        counts.values()
    )


def test_packs_each_token_exactly_once_with_high_utilization(
    spark, tmp_path, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, " a" * 2047, " a" * 2048, *sample_texts]
    pieces = packed_pieces(spark, write_documents(tmp_path, texts)).collect()
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        [text or "" for text in texts], False, False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == dict(enumerate(map(len, token_ids)))
    assert (
        max(sequence_lengths.values()) == 2048
        and sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.99
    )


def test_sequences_decode_to_original_documents(spark):
    rows = [(doc_id, generate_text(doc_id % 20, doc_id)) for doc_id in range(60)] + [
        (None, "no id"),
        *[(70, "copy")] * 40,
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), get_tokenizer_path(), 50256, 128),
        128,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    decoded = defaultdict(list)
    for sequence in assemble_sequences(packed_df, 70_000, 128).collect():
        *pieces, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [70_000] * (128 - sum(sequence.lengths))
        for doc_id, token_ids in zip(sequence.doc_ids, pieces):
            assert token_ids[-1] == 50256
            decoded[doc_id].append(tokenizer.decode(token_ids.tolist()))
    assert Counter(
        (doc_id, text) for doc_id, texts in decoded.items() for text in texts
    ) == Counter(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert packed_pieces(spark, write_documents(tmp_path, [])).collect() == []
