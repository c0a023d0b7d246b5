"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request stores each conversation once per turn. To deduplicate
these snapshots, each turn gets a rolling hash of the preceding turns. A conversation whose full hash matches
one of these prefix hashes is removed with an anti-join. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.documents import measured
from factorloom.operators.ranking import with_row_number
from factorloom.sources.scratch import write_scratch_table

TURN_KEY = ["conv_id", "sort_key"]
PART_KEY = ["conv_id", "part"]
HASH_LANES = ["low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening` + role + `separator` + text + `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations from (`conv_id`, `turn`, `role`, `text`) rows, dropping duplicates and prefixes.

    Returns `conv_id`, `part`, `n_turns`, `n_copies` (the number of identical logged conversations), the rendered
    `text`, and `loss_spans`: the `start` and exclusive `end`, in code points, of each message from the trained
    role, including its closing delimiter. Each part holds up to `turns_per_part` turns, regardless of numbering,
    so a typical conversation is one row and no task has to hold a very long one in full.

    Conversations are compared by their ordered roles and texts, not by turn numbers. Among duplicates, the
    smallest id is kept. Null roles become 'unknown' and null text becomes an empty string. Null turn numbers sort
    first, ties are broken by digest, and duplicate rows count once. Rows with a null `conv_id` are dropped.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias(
        "digest"
    )
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.struct("turn", digest).alias("sort_key"),
        role.alias("role"),
        text.alias("text"),
    )
    hashed_turns = write_scratch_table(_hash_turns(turns, turns_per_part))
    # Nearly all turns are in part 0, so the lookup only needs the later parts.
    part_lookup = measured(hashed_turns.filter("part > 0").select(*TURN_KEY, "part"))
    parts = (
        turns.join(part_lookup, TURN_KEY, "left")
        .fillna({"part": 0})
        .groupBy(*PART_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("sort_key", "role", "text"))).alias(
                "turns"
            )
        )
        .join(_select_maximal_parts(hashed_turns), PART_KEY)
    )
    return parts.select(
        *PART_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _loss_spans(F.col("turns"), template).alias("loss_spans"),
    )


def _hash_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct turn to a `part` and hash its digest and position in the conversation once per lane."""
    numbered_turns = with_row_number(
        turns.select(*TURN_KEY).distinct(), ["conv_id"], ["sort_key"], "place"
    )
    hashes = (
        F.xxhash64(F.lit(lane), "place", "sort_key.digest")
        .cast("decimal(20, 0)")
        .alias(lane)
        for lane in HASH_LANES
    )
    return numbered_turns.select(
        *TURN_KEY, F.expr(f"(place - 1) div {turns_per_part} AS part"), *hashes
    )


def _select_maximal_parts(hashed_turns: DataFrame) -> DataFrame:
    """Return the parts left after dropping duplicate and prefix conversations. A prefix hash sums its turn hashes."""
    maximal_conversations = (
        hashed_turns.groupBy("conv_id")
        .agg(*(F.sum(lane).alias(lane) for lane in HASH_LANES))
        .groupBy(*HASH_LANES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(_compute_prefix_hashes(hashed_turns).distinct(), HASH_LANES, "left_anti")
    )
    return (
        hashed_turns.select(*PART_KEY)
        .distinct()
        .join(maximal_conversations.drop(*HASH_LANES), "conv_id")
    )


def _compute_prefix_hashes(hashed_turns: DataFrame) -> DataFrame:
    """Compute each turn's prefix hash per lane: the total of earlier parts plus preceding turns in the same part."""

    def sum_preceding(lane: str, partition_by: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(lane).over(window), F.lit(0))

    totals = hashed_turns.groupBy(*PART_KEY).agg(
        *(F.sum(lane).alias(lane) for lane in HASH_LANES)
    )
    offsets = totals.select(
        *PART_KEY,
        *(
            sum_preceding(lane, ["conv_id"], "part").alias(f"carried_{lane}")
            for lane in HASH_LANES
        ),
    )
    sums = (
        (F.col(f"carried_{lane}") + sum_preceding(lane, PART_KEY, "sort_key")).alias(
            lane
        )
        for lane in HASH_LANES
    )
    return hashed_turns.join(offsets, PART_KEY).select(*sums)


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.opening),
        turn.role,
        F.lit(template.separator),
        turn.text,
        F.lit(template.closing),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + F.length(_render_turn(turn, template))
        span = F.struct(
            (end - F.length(turn.text) - len(template.closing)).alias("start"),
            end.alias("end"),
        )
        spans = F.when(
            turn.role == template.trained_role, F.array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_value = F.expr(
        "struct(0L AS end, cast(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans, lambda acc: acc.spans)
