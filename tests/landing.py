"""Helpers for creating small test tables and landing folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.schemas import LANDING_SCHEMAS

Record = Mapping[str, Any]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TIME_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def parse_column_types(schema: str) -> dict[str, str]:
    return dict(field.split() for field in schema.split(","))


def create_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Create an Arrow table from records. Missing columns are null, and dates and timestamps may be ISO strings."""
    column_types = parse_column_types(schema)

    def parse_value(name: str, value: Any) -> Any:
        parser = TIME_PARSERS.get(column_types[name])
        return parser(value) if parser and isinstance(value, str) else value

    rows = [
        {name: parse_value(name, value) for name, value in record.items()}
        for record in records
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Record | Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from records, or from sequences of values in schema order."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(parse_column_types(schema), row))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_landing_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each named landing table. Other tables get an empty file if they have none yet."""
    for name, schema in LANDING_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(create_arrow_table(schema, tables.get(name, [])), part_file)
    return str(folder)
