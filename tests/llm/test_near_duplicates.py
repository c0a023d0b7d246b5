import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import near_duplicates
from factorloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from factorloom.llm.queries import near_duplicate_groups
from factorloom.llm.shingles import LshBanding, ShingleSimilarity
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_documents,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_near_duplicates(texts):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    components = np.arange(len(texts))
    for left, right in combinations(range(len(texts)), 2):
        min_size, max_size = sorted([len(shingles[left]), len(shingles[right])])
        if 4 * min_size >= 3 * max_size > 0 and 7 * len(
            shingles[left] & shingles[right]
        ) >= 3 * (min_size + max_size):
            min_id, max_id = sorted(components[[left, right]])
            components[components == max_id] = min_id
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(components.tolist())
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def generate_borderline_texts():
    """Generate clusters and an edit chain near the similarity threshold, plus texts that share only boilerplate."""
    rng = random.Random(9)
    texts = [generate_text(100, 1)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(generate_text(120, seed), rng.randint(1, 4), rng)
        for seed in (2, 3)
        for _ in range(70)
    ]
    texts += [
        f"{generate_text(60, 4)} {generate_text(rng.randint(6, 30), 100 + seed)}"
        for seed in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, tmp_path, sample_texts):
    threshold_texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "i j k l m n",
        "i j k l m n o",
    ]
    short_texts = ["one two", "ONE\ttwo", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *short_texts,
        *sample_texts,
        *generate_borderline_texts(),
    ]
    assert sorted(
        near_duplicate_groups(spark, write_documents(tmp_path, texts)).collect()
    ) == brute_force_near_duplicates(texts)


def test_small_block_comparison_alone_preserves_components_in_skewed_buckets(
    spark, monkeypatch
):
    confirm = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda df, *args: confirm(df.filter("NOT crowded"), *args),
    )
    texts = generate_borderline_texts()
    actual_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=3000
    )
    assert sorted(actual_df.select(COLUMNS).collect()) == brute_force_near_duplicates(
        texts
    )


def test_half_key_collision_rate_matches_expected_probability():
    paired_texts = [
        f"{generate_text(304, i // 2)} {generate_text(50, 5000 + i)}"
        for i in range(600)
    ]
    shingle_sets = ShingleSimilarity().sets(pa.array(paired_texts))
    half_keys = np.array(
        LshBanding().signatures(shingle_sets).field("halves").to_pylist()
    )
    collisions = half_keys[::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.02)
    assert collisions[:, :20].any(axis=1).all() and collisions[:, 20:].any(axis=1).all()


def test_handles_null_ids_and_duplicate_rows(spark):
    text = generate_text(80, 1)
    other = generate_text(80, 2)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (5, f"{text} more"),
        (5, other),
        (None, "alone"),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(4, text), (5, other), (None, "alone"), (6, None), (7, "")]
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert near_duplicate_groups(spark, write_documents(tmp_path, [])).collect() == []
