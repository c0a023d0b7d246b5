"""Pack documents into fixed-length training sequences with few splits and little padding.

A document is split only if it exceeds the sequence length. Full-length pieces form their own sequences and are never
shuffled. For the remainders, Spark computes a length histogram, which is used to build a minimum bin slack plan.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_binary_array,
    counts_to_offsets,
    map_batches,
    counts_to_parent_indices,
    concat_ranges,
    slice_texts,
)
from factorloom.llm.bin_slack import PackingPattern, plan_packing_patterns
from factorloom.llm.documents import text_or_empty
from factorloom.llm.tokenizing import ID_TYPE, BatchTokenizer
from factorloom.sources.scratch import write_scratch_table, create_small_dataframe

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SALT_BUCKETS = 256


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and the `ids` as
    little-endian uint32. Texts are never truncated, and a null or empty text yields only the EOS token. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result. The tokenizer's
    JSON file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json.value)
            for chunk in slice_texts(batch["text"], BATCH_BYTES):
                token_ids, offsets = tokenizer.encode(batch["text"][chunk])
                doc_tokens = np.diff(offsets) + 1
                piece_counts = -(-doc_tokens // capacity)
                rows = counts_to_parent_indices(piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
                )
                lengths = np.minimum(doc_tokens[rows] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(rows),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[rows],
                        "ids": to_binary_array(
                            np.insert(token_ids, offsets[1:], eos_id),
                            counts_to_offsets(lengths),
                        ),
                    }
                )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        tokenize_partition,
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and `offset`, packing contiguously from offset 0.

    Sequence ids are unique but not consecutive. Pieces of equal length are ordered by a hash of `doc_id`, then by
    `doc_id` itself. Empty input returns an empty result.
    """
    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
    staged = write_scratch_table(
        pieces.select(*columns, F.monotonically_increasing_id().alias("serial"))
    )
    remainders = staged.filter(F.col("length") != capacity).withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(SALT_BUCKETS))
    )
    histogram = dict(remainders.groupBy("length").count().collect())
    if max(histogram, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    plan = list(plan_packing_patterns(histogram, capacity))

    # The plan stays small: a few entries per length up to the capacity, regardless of the number of pieces.
    runs = create_small_dataframe(
        pieces.sparkSession,
        _group_runs_by_length(plan).items(),
        "length long, runs array<struct<rank: long, sequence: long, offset: long, copies: long>>",
    )
    packed = (
        _rank_within_length(remainders)
        .join(F.broadcast(runs), "length")
        .withColumn(
            "run", F.expr("element_at(filter(runs, run -> run.rank <= rank), -1)")
        )
        .selectExpr(
            *columns,
            "run.sequence + (rank - run.rank) div run.copies AS sequence_id",
            "run.offset + (rank - run.rank) % run.copies * length AS offset",
        )
    )
    num_planned_sequences = sum(pattern.repeats for pattern in plan)
    full_pieces = staged.filter(F.col("length") == capacity)
    return packed.unionByName(
        full_pieces.selectExpr(
            *columns, f"serial + {num_planned_sequences} AS sequence_id", "0L AS offset"
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, the padded `ids`, and its pieces' `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            F.expr("pieces.doc_id doc_ids"),
            F.expr("pieces.length lengths"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length. Salt buckets are ranked separately to avoid skew on common lengths."""
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    preceding_count = (F.sum("count").over(cumulative_window) - F.col("count")).alias(
        "earlier"
    )
    offsets = (
        pieces.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "serial")
    )
    return pieces.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )


def _group_runs_by_length(
    plan: list[PackingPattern],
) -> dict[int, list[dict[str, int]]]:
    """Convert the packing plan into runs of consecutive ranks, keyed by piece length.

    A run starts at `rank` and places `copies` pieces at `offset` in each sequence from `sequence` onwards.
    """
    runs = defaultdict(list)
    next_rank = Counter()
    sequence_id = 0
    for length_counts, repeats in plan:
        offset = 0
        for length, copies in length_counts.items():
            runs[length].append(
                {
                    "rank": next_rank[length],
                    "sequence": sequence_id,
                    "offset": offset,
                    "copies": copies,
                }
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return runs
