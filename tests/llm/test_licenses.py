"""Tests for license notice detection. The misspelt notices are synthetic."""

import random

import pytest

from factorloom.llm.licenses import Notice, scan_licenses
from factorloom.llm.queries import license_notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    plain_words,
    generate_text,
    write_documents,
)

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_exact_phrase_search_matches_brute_force(spark, tmp_path, sample_texts):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "licenses",
        "All rights\nreserved",
        "all",
        ", ",
        *"é _",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        "cc by " * 5000,
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
    ]
    actual = collect_by_doc_id(license_notices(spark, write_documents(tmp_path, texts)))

    for doc_id, text in enumerate(texts):
        words, row = plain_words(text), actual[doc_id]
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            row.score == 1 if matches else 0 <= row.score <= 1
        )


def test_seed_filter_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(5)
    phrase = "general public license"

    def misspell_phrase():
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "aeil é", k=rng.randint(0, 1)
            )
        return "".join(chars)

    texts = [
        f"{generate_text(seed % 2, seed)} {misspell_phrase()} {generate_text(seed % 3, -seed)}"
        for seed in range(800)
    ]
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts)), [Notice("gpl", phrase, 2)])
    )
    for doc_id, words in enumerate(map(plain_words, texts)):
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(ngram, phrase) for ngram in ngrams)
        assert [notice.edits for notice in actual[doc_id].notices] == [min_edits] * (
            min_edits <= 2
        ), texts[doc_id]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 © 2020 -- ALL  righst\treserved!  Under the Apache Licence"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [
        (notice.label, notice.edits, notice.first_word, text[notice.start : notice.end])
        for notice in row.notices
    ] == [
        ("reserved", 2, 3, "ALL  righst\treserved"),
        ("apache", 1, 8, "Apache Licence"),
    ]


def test_handles_null_ids_duplicate_rows_and_empty_inputs(spark):
    docs_df = documents(spark, [(None, "MIT License"), (None, "MIT License")])
    assert [
        (row.doc_id, row.notices[0].label) for row in scan_licenses(docs_df).collect()
    ] == [(None, "mit")] * 2
    assert scan_licenses(docs_df, []).collect() == [(None, 2, [])] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more characters"):
        scan_licenses(docs_df, [Notice("short", "ab", 2)])
