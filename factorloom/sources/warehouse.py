"""Directory layout and table definitions for the warehouse that the jobs maintain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.text import normalise_text
from factorloom.sources.landing import Landing
from factorloom.sources.location import Location
from factorloom.sources.scratch import get_scratch_folder
from factorloom.sources.tables import CsvTable, KeyedTable, Table

HISTORY_ORDER = ["valid_from", "ticker"]


class Warehouse:
    """The tables and output locations under a warehouse root.

    Prices, facts, refresh marks and the membership history fall back to the landing tables until first written.
    Scores can therefore be built from a landing folder alone, and use the stored tables once ingestion has run.
    """

    def __init__(self, spark: SparkSession, landing_path: str, path: str) -> None:
        self.spark = spark
        self.landing = Landing(spark, landing_path)
        self.root = root = Location(spark, str(path))

        self.prices = KeyedTable(root / "prices", ["ticker"], self._landed_prices)
        self.facts = KeyedTable(root / "facts", ["cik"], self._landed_facts)
        self.marks = KeyedTable(
            root / "marks", ["ticker"], partial(self.landing.read, "refresh_marks")
        )
        self.source_profiles = KeyedTable(root / "source_profiles", ["cik"])
        self.sectors = Table(root / "sectors")
        self.universe = Table(root / "universe")
        self.universe_history = Table(root / "universe_history")
        self.membership_history = CsvTable(
            root / "membership_history",
            HISTORY_ORDER,
            partial(self.landing.read, "membership_history"),
        )

        self.source_backfills = root / "source_backfills"
        self.landing_audits = root / "landing_audits"
        self.builds = root / "builds"
        self.audits = root / "audits"
        self.snapshots = root / "snapshots"
        self.dashboards = root / "dashboards"
        self.datasets = root / "datasets"
        self.backtests = root / "backtests"
        self.studies = root / "studies"
        self.streams = root / "streams"
        self.runs = root / "runs"

    @classmethod
    def scratch(cls, spark: SparkSession, landing_path: str) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder for a one-off run."""
        return cls(spark, landing_path, get_scratch_folder(spark).new_child().path)

    def report(self, name: str, sort_columns: Sequence[str] = ()) -> CsvTable:
        """Return the named CSV report. `sort_columns` is only needed for writing."""
        return CsvTable(self.root / "reports" / name, sort_columns)

    def _landed_prices(self) -> DataFrame:
        prices = self.landing.read("daily_prices")
        return prices.withColumns(
            {"ticker": normalise_text("ticker"), "origin": F.lit("stored")}
        )

    def _landed_facts(self) -> DataFrame:
        return self.landing.read("company_facts").withColumn("origin", F.lit("stored"))
