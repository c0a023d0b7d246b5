"""License notice detection with fuzzy matching.

A notice that allows `k` edits is split into `k + 1` seeds, at least one of which must match exactly. An
Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching runs only on a small window around each.
Texts and notices are normalised before comparison to words separated by single spaces, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorloom.llm.batches import NOT_ALPHANUMERIC, apply_text_udf
from factorloom.llm.documents import text_or_empty

TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SCAN_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, edits: int, similarity: double,"
    " first_word: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    max_edits: int


# Phrases that identify common licenses. Shorter phrases tolerate fewer edits.
NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1.0 universal", 1),
    Notice("gpl", "general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license, version 2.0", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "mit license", 0),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words` and the matched `notices`, ordered by position, for each input row.

    Matches start and end at word boundaries. Each has a `label` and `phrase`, the number of `edits` (character
    insertions, deletions or substitutions), `similarity` (1 - edits / phrase length), a zero-based `first_word`
    index, and `start` and exclusive `end` code point offsets into the original text. When matches of the same
    phrase overlap, the one with the fewest edits is kept, with ties going to the earliest.

    Texts are never truncated, and null or empty texts have no words or notices. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    if any(
        len(_normalise_spacing(notice.phrase).strip()) <= notice.max_edits
        for notice in notices
    ):
        raise ValueError("a notice must have more characters than edits")
    result_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    def scan(texts: pa.Array) -> pa.Array:
        matcher = _NoticeMatcher(notices)
        return pa.array([matcher.scan(text) for text in texts.to_pylist()], result_type)

    return docs.select(
        "doc_id", apply_text_udf(scan, SCAN_SCHEMA, text_or_empty()).alias("scan")
    ).select("doc_id", "scan.*")


def _normalise_spacing(text: str) -> str:
    """Return the ASCII-lowercased words joined by single spaces, with a leading and a trailing space."""
    return b" ".join(
        [b"", *text.encode().lower().translate(TO_SPACES).split(), b""]
    ).decode()


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    notice: int
    edits: int


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = notices
        self.phrases = [_normalise_spacing(notice.phrase)[1:-1] for notice in notices]
        self.patterns = [
            regex.compile(
                f" (?! )((?:{regex.escape(phrase)}){{e<={notice.max_edits}}})(?<! ) ",
                regex.BESTMATCH,
            )
            for notice, phrase in zip(notices, self.phrases)
        ]
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, end)]
                )
        self.seeds.make_automaton()

    def scan(self, text: str) -> dict[str, Any]:
        normalised = _normalise_spacing(text)
        matches = (
            _drop_overlapping_matches({*self._verified(normalised)})
            if self.notices
            else []
        )
        return {
            "n_words": normalised.count(" ") - 1,
            "notices": list(self._placed(matches, normalised, text)),
        }

    def _verified(self, normalised: str) -> Iterator[_NoticeMatch]:
        """Verify each seed hit by fuzzy matching at every word boundary where its notice could start."""
        alignments = {
            (idx, hit_end + 1 - end)
            for hit_end, entries in self.seeds.iter(normalised)
            for idx, end in entries
        }
        for notice_idx, start in alignments:
            max_edits = self.notices[notice_idx].max_edits
            stop = start + len(self.phrases[notice_idx]) + max_edits + 1
            for boundary in range(max(start - max_edits - 1, 0), start + max_edits):
                if match := self.patterns[notice_idx].match(normalised, boundary, stop):
                    yield _NoticeMatch(
                        *match.span(1), notice_idx, sum(match.fuzzy_counts)
                    )

    def _placed(
        self, matches: list[_NoticeMatch], normalised: str, text: str
    ) -> Iterator[dict[str, Any]]:
        word_spans = [word.span() for word in WORD.finditer(text)] if matches else []
        prev_start, first_word = 0, -1
        for start, end, notice_idx, edits in matches:
            first_word = first_word + normalised.count(" ", prev_start, start)
            prev_start = start
            yield {
                "label": self.notices[notice_idx].label,
                "phrase": self.notices[notice_idx].phrase,
                "edits": edits,
                "similarity": 1 - edits / len(self.phrases[notice_idx]),
                "first_word": first_word,
                "start": word_spans[first_word][0],
                "end": word_spans[first_word + normalised.count(" ", start, end)][1],
            }


def _drop_overlapping_matches(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        positions = {(match.notice, pos) for pos in range(match.start, match.end)}
        if covered_positions.isdisjoint(positions):
            selected.append(match)
            covered_positions |= positions
    return sorted(selected)
