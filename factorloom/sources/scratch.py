"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.sources.location import Location


class _ScratchTable(Location):
    """A temporary folder created by `write_scratch_table`. No other location is ever deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


_intermediates: ContextVar[list[_ScratchTable]] = ContextVar("intermediates")


def get_scratch_folder(spark: SparkSession) -> Location:
    """This application's folder under spark.checkpoint.dir. Only a local session may do without it."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="factorloom-")
        )
    return Location(spark, context.getCheckpointDir())


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table and reading it back. Loops must use this instead of a checkpoint.

    A checkpoint retains Spark's size estimate. Every join multiplies two such estimates, so after a dozen
    iterations the planner would stall on numbers with millions of digits. A table reports its actual size.
    """
    table = _ScratchTable(
        df.sparkSession, get_scratch_folder(df.sparkSession).new_child().path
    )
    materialised_df = table.write_parquet(df)
    _intermediates.get([]).append(table)
    return materialised_df


def materialise_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of `compute` to a scratch table, then delete the intermediate scratch tables it created."""
    token = _intermediates.set(intermediate_tables := [])
    try:
        df = compute()
    finally:
        _intermediates.reset(token)
    result = write_scratch_table(df)
    for table in intermediate_tables:
        table.remove()
    return result


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids Python workers and provides size statistics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
