import hashlib
import random
from collections import Counter, defaultdict

import pytest

from factorloom.llm.decontamination import decontaminate, find_contamination
from factorloom.llm.phrase_index import PhraseIndex
from factorloom.llm.queries import benchmark_overlap
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    plain_words,
    generate_text,
    read_rows,
    write_documents,
    write_table,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_benchmark_overlap_matches_brute_force(spark, tmp_path, sample, sample_texts):
    items = [row["text"] for row in read_rows(sample, "benchmark")] + [
        None,
        "",
        "ab " * 12,
        "中文 字 end",
        "X",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        f"{items[2].upper()}; {items[10]}",
        items[3][:30],
        items[3][30:60],
    ]
    write_table(tmp_path, "benchmark", item_id=range(len(items)), text=items)
    actual = collect_by_doc_id(
        benchmark_overlap(spark, write_documents(tmp_path, texts))
    )

    ngram_index = defaultdict(set)
    for item_id, words in enumerate(map(plain_words, items)):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, words in enumerate(map(plain_words, texts)):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(6)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 25)) for _ in range(120)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 5)) for _ in range(60)]

    expected = set()
    for doc_id, words in enumerate(texts):
        for phrase in phrases:
            for start in (
                position for position, word in enumerate(words) if word == phrase[0]
            ):
                remaining = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in remaining if word == term), None)
                    for term in phrase
                ]
                if None not in ends:
                    expected.add(
                        (
                            doc_id,
                            " ".join(phrase),
                            start,
                            ends[-1],
                            ends[-1] - start - len(phrase),
                        )
                    )

    path = str(tmp_path / "index")
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), path, segment_bytes=150
    )
    index = PhraseIndex.open(spark, path)
    phrases_df = spark.createDataFrame(
        [(" ".join(phrase),) for phrase in phrases] + [(None,), ("",)], "phrase string"
    )
    matches_df = index.search(phrases_df, slop, phrases_per_block=20).join(
        index.documents, ["segment", "slot"]
    )
    assert_rows_equal(
        matches_df.select("document.doc_id", "phrase", "start", "end", "extra_words"),
        expected,
    )


def test_match_with_inserted_word_is_near_match_but_not_contaminated(spark):
    words = generate_text(10, 1).split()
    index = PhraseIndex.build(
        documents(spark, [(1, " ".join([*words[:5], "well", *words[5:]]))])
    )
    (row,) = find_contamination(
        index, documents(spark, [(7, " ".join(words))], ITEMS_SCHEMA), slop=1
    ).collect()
    assert (row.near_item_ids, row.item_ids, row.hit_words, row.contaminated) == (
        [7],
        [],
        [],
        False,
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [
            (None, "a leak"),
            (None, "fine"),
            (1, "leak"),
            (1, "fine"),
            (1, "fine"),
            (2, None),
        ],
    )
    clean_df = decontaminate(
        docs_df,
        documents(spark, [(None, "LEAK"), (5, "a leak"), (5, "a leak")], ITEMS_SCHEMA),
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(clean_df.select("doc_id", "text").collect()) == {
        (None, "fine"): 1,
        (1, "fine"): 2,
        (2, None): 1,
    }


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            documents(spark, []), documents(spark, [(1, "item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [(1, "text")]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
