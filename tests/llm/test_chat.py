"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from factorloom.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import documents

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    logs = {
        conv_id: [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 5))
        ]
        for conv_id in range(250)
    }
    rows = [
        (key, key % 3 + n * (1 + key % 2), *turn)
        for key, log in logs.items()
        for n, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    expected = {
        conv_id: (render_chatml(log), list(logs.values()).count(log))
        for conv_id, log in logs.items()
        if not any(
            other[: len(log)] == log and (len(other) > len(log) or key < conv_id)
            for key, other in logs.items()
        )
    }

    parts_by_id = defaultdict(list)
    for row in (
        format_chats(
            documents(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
        )
        .orderBy("part")
        .collect()
    ):
        assert row.n_turns <= turns_per_part
        parts_by_id[row.conv_id].append(row)
    assert {
        key: ("".join(row.text for row in parts), parts[0].n_copies)
        for key, parts in parts_by_id.items()
    } == expected


def test_part_sizes_are_independent_of_turn_numbering(spark):
    turn_numbers = {
        1: [None] * 10,
        2: [7] * 10,
        3: range(-10, 0),
        4: range(0, 10**10, 10**9),
    }
    rows = [
        (key, turn, "user", f"{key}.{n}")
        for key, turns in turn_numbers.items()
        for n, turn in enumerate(turns)
    ]
    chats = (
        format_chats(documents(spark, rows * 2, TURNS_SCHEMA), turns_per_part=4)
        .orderBy("part")
        .collect()
    )
    for key in turn_numbers:
        parts = [chat for chat in chats if chat.conv_id == key]
        assert [(chat.part, chat.n_turns) for chat in parts] == [(0, 4), (1, 4), (2, 2)]
        assert all(
            render_chatml([("user", f"{key}.{n}")])
            in "".join(chat.text for chat in parts)
            for n in range(10)
        )


def test_loss_spans_cover_trained_role_text_and_end_token(spark):
    rows = [
        (1, 0, "human", "😀?"),
        (1, 1, "bot", "jä"),
        (1, 2, "human", "more"),
        (1, 3, "bot", ""),
    ]
    (chat,) = format_chats(
        documents(spark, rows, TURNS_SCHEMA), ChatTemplate("[", "] ", "</s>", "bot")
    ).collect()
    assert chat.text == "[human] 😀?</s>[bot] jä</s>[human] more</s>[bot] </s>"
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == [
        "jä</s>",
        "</s>",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 100_000
    rows = [
        *[
            (1, 0, None, "hi"),
            (1, 0, None, "hi"),
            (1, 1, "assistant", None),
            (1, None, "system", "first"),
        ],
        *[
            (2, 0, "user", "one"),
            (2, 0, "user", "two"),
            (3, 7, "user", "two"),
            (3, 7, "user", "one"),
        ],
        *[(4, 0, "user", long_text), (None, 0, "user", "of no conversation")],
        *[(5, 0, "us", "er:x"), (6, 0, "us:er", "x")],
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(documents(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert set(chats) == {1, 2, 4, 5, 6}
    assert chats[1].text == render_chatml(
        [("system", "first"), ("unknown", "hi"), ("assistant", "")]
    )
    assert (chats[2].n_turns, chats[2].n_copies) == (2, 2)
    assert chats[4].text == render_chatml([("user", long_text)])


def test_empty_input_returns_no_rows(spark):
    assert format_chats(documents(spark, [], TURNS_SCHEMA)).collect() == []
