"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.scratch import create_small_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    document row kind value start end score count node group salt _salt _place rank length ids part words term
    phrase segment slot statistics prediction scan spans kept vector shard block dimension digest turns bytes owner
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "ÉÈ İı ß ſ K 😀 中文 字 end",
    "a" * 200_000,
    "ab " * 60_000,
]


def generate_text(num_words: int, seed: int, alphabet: str = "ghijklmnoprstuvw") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions."""
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def write_table(data_dir: Path, table_name: str, **columns: Sequence) -> str:
    pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, texts: Sequence[str | None]) -> str:
    """Write a documents table with sequential IDs starting at 0 and return its directory."""
    return write_table(
        data_dir,
        "documents",
        doc_id=pa.array(range(len(texts)), pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array(["en"] * len(texts), pa.string()),
        source=pa.array(["site"] * len(texts), pa.string()),
        n_chars=pa.array([len(text or "") for text in texts], pa.int64()),
    )


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
