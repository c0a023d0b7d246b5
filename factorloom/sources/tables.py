"""Versioned tables with atomic commits.

Each write goes to a new folder and is then committed by updating a version pointer. A job that fails
before the commit leaves the table unchanged, and readers of the previous version are unaffected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import broadcast_if_small, semi_join, anti_join
from factorloom.sources.location import Location

log = logging.getLogger(__name__)

MAX_PARTS = 8
INITIAL_PART = "initial"


class VersionPointer:
    """Pointer to a folder's current version: the highest-numbered record under `_latest`.

    Concurrent writers are not supported.
    """

    def __init__(self, folder: Location) -> None:
        self._records = folder / "_latest"

    def read(self) -> dict[str, Any] | None:
        version_number = self._last_number()
        return self._record(version_number).read_json() if version_number else None

    def switch(self, record: dict[str, Any]) -> None:
        self._record(self._last_number() + 1).write_json(record)
        log.info("a new version is in service: %s", self._records.path)

    def _last_number(self) -> int:
        stems = (name.removesuffix(".json") for name in self._records.child_names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _record(self, version_number: int) -> Location:
        return self._records / f"{version_number:010d}.json"


class Table:
    """A Parquet table that is fully replaced on each write. Reads fall back to `initial` until the first write."""

    def __init__(
        self, folder: Location, initial: Callable[[], DataFrame] | None = None
    ) -> None:
        self.folder = folder
        self._initial = initial
        self._pointer = VersionPointer(folder)

    def exists(self) -> bool:
        return self._initial is not None or self._pointer.read() is not None

    def read(self) -> DataFrame:
        version = self._pointer.read()
        if version is not None:
            return self._scan(version["parts"], version["schema"])
        if self._initial is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self._initial()

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        return (self._pointer.read() or {}).get("notes", {})

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self._commit([self._write_part(rows)], rows, notes)

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        return (self.folder / parts[0]).read_parquet(schema)

    def _write_part(self, rows: DataFrame) -> str:
        part = self.folder.new_child()
        rows.write.parquet(part.path)
        return part.name

    def _commit(
        self, parts: Sequence[str], rows: DataFrame, notes: dict[str, Any]
    ) -> None:
        self._pointer.switch(
            {"parts": parts, "schema": rows.schema.toDDL(), "notes": notes}
        )


class CsvTable(Table):
    """A sorted CSV table or report that is fully replaced on each write."""

    def __init__(
        self,
        folder: Location,
        order_by: Sequence[str | Column],
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        super().__init__(folder, initial)
        self._order = order_by

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        return (self.folder / parts[0]).read_csv(schema)

    def _write_part(self, rows: DataFrame) -> str:
        part = self.folder.new_child()
        part.write_csv(rows, self._order)
        return part.name


class KeyedTable(Table):
    """A merge-on-read Parquet table in which an upsert replaces all rows for a key.

    An upsert writes only the new rows as a delta part, and each key is read from the latest part containing it.
    Refresh cost therefore scales with the changes, without partitioning by key. The `initial` rows are never
    copied: regardless of table size, keys that were never upserted are read from the current `initial` data.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        super().__init__(folder, initial)
        self.key = list(key)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Replace the stored rows for every key in `rows`, and return the new rows read back from storage."""
        version = self._pointer.read()
        schema = rows.schema.toDDL()
        existing_parts = (
            [part for part in version["parts"] if part != INITIAL_PART]
            if version
            else []
        )
        new_part = self._write_part(rows)
        parts = self._fold([*existing_parts, new_part], schema)
        self._commit([INITIAL_PART, *parts] if self._initial else parts, rows, {})
        return self._read_part(new_part, schema)

    def _fold(self, parts: list[str], schema: str) -> list[str]:
        """Compact parts without changing data: all if delta rows outnumber base rows, or only the deltas at MAX_PARTS."""
        base_part, *delta_parts = parts
        if len(delta_parts) < 2:
            return parts
        if self._count(delta_parts, schema) > self._count([base_part], schema):
            return [self._write_part(self._scan(parts, schema))]
        if len(parts) >= MAX_PARTS:
            return [base_part, self._write_part(self._scan(delta_parts, schema))]
        return parts

    def _count(self, parts: Sequence[str], schema: str) -> int:
        return reduce(
            DataFrame.unionByName, (self._read_part(part, schema) for part in parts)
        ).count()

    def _read_part(self, part: str, schema: str) -> DataFrame:
        return (
            self._initial()
            if part == INITIAL_PART
            else (self.folder / part).read_parquet(schema)
        )

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        base, *deltas = [self._read_part(part, schema) for part in parts]
        if not deltas:
            return base
        indexed_deltas = (
            delta.withColumn("_part", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        changes = reduce(DataFrame.unionByName, indexed_deltas)
        latest_part_per_key = broadcast_if_small(
            changes.groupBy(*self.key).agg(F.max("_part").alias("_part"))
        )
        if len(deltas) > 1:
            changes = semi_join(changes, latest_part_per_key, [*self.key, "_part"])
        return anti_join(base, latest_part_per_key, self.key).unionByName(
            changes.drop("_part")
        )
