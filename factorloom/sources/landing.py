"""Read raw tables from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.session import tune_partitions
from factorloom.sources.location import Location
from factorloom.sources.schemas import LANDING_SCHEMAS
from factorloom.sources.scratch import create_small_dataframe

MANUALLY_MAINTAINED_TABLES = {"membership_history", "identifier_registry"}
OPTIONAL_TABLES = {
    "identifier_registry",
    "refresh_marks",
    "balance_facts",
    "delisting_events",
}


class Landing:
    """Reader for landing tables, each stored as `<name>.parquet` (a single file or a folder of files).

    The two manually maintained tables may be `<name>.csv` instead. A missing optional table is read as empty.
    Reading a large table tunes the session's partition settings to its size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(path))

    def read(self, table: str) -> DataFrame:
        schema = LANDING_SCHEMAS[table]
        csv = self.folder / f"{table}.csv"
        parquet = self.folder / f"{table}.parquet"
        if table in MANUALLY_MAINTAINED_TABLES and csv.exists():
            return csv.read_csv(schema)
        if table in OPTIONAL_TABLES and not parquet.exists():
            return create_small_dataframe(self.spark, [], schema)
        tune_partitions(self.spark, parquet.size())
        return parquet.read_parquet(schema)

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a text table with at least one partition per core, as small compressed files can be costly to parse."""
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= parallelism:
            return df
        row_position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        return (
            df.withColumn("_place", row_position_hash)
            .repartition(parallelism, "_place")
            .drop("_place")
        )

    def read_as_delivered(self, table: str) -> DataFrame:
        """Read a table with the schema stored in its files, so that checks can detect missing or mistyped columns."""
        if (
            table in MANUALLY_MAINTAINED_TABLES
            and (self.folder / f"{table}.csv").exists()
        ):
            return self.read(table)
        return self.spark.read.parquet((self.folder / f"{table}.parquet").path)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        tune_partitions(self.spark, (self.folder / f"{table}.parquet").size())
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches one.
        return reader.parquet((self.folder / f"{{{table}.parquet}}").path)
