"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from factorloom.llm.personal_data import BootstrapParams, find_personal_data
from factorloom.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    write_documents,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path, sample_texts):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "4111111111111112",
        "99999999999",
        "\n",
        "😀",
        "(",
        "_x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *("".join(rng.choices(fragments, k=12)) for _ in range(1500)),
    ]
    actual = collect_by_doc_id(
        personal_data_spans(spark, write_documents(tmp_path, texts))
    )

    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        spans, row = find_reference_spans(text), actual[doc_id]
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )


def build_chained_cue_corpus():
    """Build a bootstrapping corpus: emails seed a cue that finds handles, which seed a cue that finds a badge ID."""
    lines = [f"reach me via user{i}@example.org" for i in range(30)]
    lines += [f"reach me via HX-4400{i}" for i in range(6)]
    lines += [f"staff badge HX-4400{i}" for i in range(6)]
    lines += ["staff badge 77/QZ/123", "stray 77/QZ/123", "invoice total 123456789"]
    lines += [
        *(f"the user{i}@example.org" for i in range(5)),
        "the 555000111",
        *["the end"] * 40,
    ]
    return [
        (doc_id, f"{generate_text(4, doc_id)} {line}, {generate_text(4, -doc_id)}")
        for doc_id, line in enumerate(lines)
    ]


def test_bootstrapping_finds_identifiers_over_multiple_passes(spark):
    rows = build_chained_cue_corpus()
    texts = dict(rows)
    handles = {f"HX-4400{i}" for i in range(6)}

    def find_identifiers(passes):
        return (
            find_personal_data(documents(spark, rows), BootstrapParams(passes))
            .filter("kind = 'identifier'")
            .collect()
        )

    assert {span.value for span in find_identifiers(1)} == handles
    spans = find_identifiers(2)
    assert sorted(span.value for span in spans) == sorted([*handles, "77/QZ/123"] * 2)
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value
        and 0.5 <= span.confidence < 1
        for span in spans
    )


def test_handles_long_repetitive_text_null_ids_and_duplicate_rows(spark):
    long_text = f"{'1 ' * 100_000}x {'7' * 200_000} {'a.' * 100_000} b@{'c.' * 50_000}d"
    rows = [
        (1, long_text),
        (None, "at 10.0.0.1"),
        (2, "a@b.c"),
        (2, "a@b.c"),
        (2, "or d@e.f"),
        (3, "1.1.1.1, " * 20_000),
    ]
    span_counts = (
        find_personal_data(documents(spark, rows))
        .groupBy("doc_id", "kind")
        .count()
        .collect()
    )
    assert set(span_counts) == {
        (1, "email", 1),
        (None, "ip", 1),
        (2, "email", 2),
        (3, "ip", 20_000),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert personal_data_spans(spark, write_documents(tmp_path, [])).collect() == []
