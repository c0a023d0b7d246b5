"""Paths and I/O on any file system that Spark can access. No operation overwrites or deletes data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Standard CSV: a header row, quotes escaped by doubling, ISO dates, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD = rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z"


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Location:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def new_child(self) -> Location:
        return self / generate_unique_name()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of the file or folder in bytes, or 0 if the path does not exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_parquet(self, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads from it."""
        df.write.parquet(self.path)
        return self.read_parquet(df.schema)

    def write_partitioned(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Write a new table partitioned by `partition_column` to enable partition pruning."""
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(self.path)
        return self.read_parquet(df.schema).select(*df.columns)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read CSV whose header matches the schema. Values that cannot be parsed as their type become null.

        Spark cannot split files in multiLine mode, so an initial scan checks whether any value spans lines.
        """
        partial_records = self.spark.read.text(self.path).filter(
            ~F.col("value").rlike(CSV_RECORD)
        )
        options = {
            "multiLine": not partial_records.isEmpty(),
            "enforceSchema": False,
            "enableDateTimeParsingFallback": False,
        }
        return (
            self.spark.read.schema(schema)
            .options(**CSV_DIALECT, **options)
            .csv(self.path)
        )

    def write_csv(self, df: DataFrame, order_by: Sequence[str | Column]) -> None:
        """Write a new folder of CSV files, globally sorted in file name order. Nulls are written as empty fields.

        Ties are broken by source partition ID, so that many rows with the same sort key spread across tasks.
        """
        sorted_df = (
            df.withColumn("_source", F.spark_partition_id())
            .orderBy(*order_by, "_source")
            .drop("_source")
        )
        sorted_df.write.options(**CSV_DIALECT).csv(self.path)

    def read_json(self) -> dict[str, Any]:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, record: dict[str, Any]) -> None:
        """Create a small JSON file atomically, so that readers never see a partial write."""
        content = json.dumps(
            record, indent=2, allow_nan=False, default=lambda value: value.isoformat()
        )
        temp_path = self._path_class(
            self._hadoop_path.getParent(), f".draft-{generate_unique_name()}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    @property
    def _path_class(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._path_class(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
