"""Executor-side helpers for processing Arrow text batches as NumPy arrays. Text values must not be null."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
# Spark's default batch sizes assume small rows. With full documents, a batch is tens of MB, held in several copies.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}

Batches = Iterator[pa.RecordBatch]

# Token separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text `i` spans tokens `bounds[i]:bounds[i + 1]`, and token `j` is `terms[ids[j]]`."""

    terms: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices of about `target_weight`. A slice exceeds the target by at most its last element."""
    chunk_ids = (np.cumsum(weights) - weights) // target_weight
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def slice_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Share NumPy's system allocator with Arrow and release unused memory on exit, as workers outlive their stage."""
    original_pool = pa.default_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in chunks of about 1 MB to keep intermediate arrays small."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            for texts in batches:
                yield pa.concat_arrays(
                    [func(texts[chunk]) for chunk in slice_texts(texts)]
                )

    _configure_batch_limits(SparkSession.active())
    return apply_in_chunks(text)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with small batches and release unused memory afterwards."""

    def process_partition(batches: Batches) -> Batches:
        with returning_memory():
            yield from transform(batches)

    _configure_batch_limits(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _configure_batch_limits(spark: SparkSession) -> None:
    """Apply any `SMALL_BATCH_CONFIG` settings not already set on the session. They do not affect results."""
    for key, value in SMALL_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given element offsets into an Arrow binary array with one value per segment."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split(texts: pa.Array, separators: bytes) -> Tokens:
    """Lower-case ASCII letters and split on separator bytes into non-empty tokens."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_token = ~byte_mask(data, separators)
    after_boundary = np.append(True, ~in_token)
    after_boundary[offsets] = True
    is_start = in_token & after_boundary[:-1]
    token_bytes = data[in_token]
    encoded = to_binary_array(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    ).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
