"""Score builds: materialise every layer of the scoring model as tables in a new directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.errors import RefusedError
from factorloom.ingestion.sectors import read_current_sectors
from factorloom.policy import Policy
from factorloom.scoring.factors import COMPOSITE_DIAGNOSTIC_INPUTS, COMPOSITE_FACTORS
from factorloom.scoring.facts import get_first_reported_facts, stage_facts
from factorloom.scoring.panel import Layers, assemble_panel
from factorloom.scoring.prices import VENDOR_COLUMNS, adjust_prices, stage_series
from factorloom.scoring.scores import ALL_PILLARS, COMPOSITE_COLUMNS, with_scores
from factorloom.sources.archive import read_manifest, served_id
from factorloom.sources.location import Location
from factorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """The tables of one run, read back from storage. Created only after all of them have been written."""

    folder: Location
    policy: Policy
    tables: Mapping[str, DataFrame]

    @property
    def run_id(self) -> str:
        return self.folder.name

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.tables[table_name]

    def manifest(self) -> dict[str, Any]:
        return read_manifest(self.folder)

    @classmethod
    def load(cls, warehouse: Warehouse, run_id: str | None = None) -> Build:
        """Load a stored build, defaulting to the latest one that passed its quality gates."""
        run_id = run_id or served_id(warehouse.builds)
        if run_id is None:
            raise RefusedError(
                f"no score build is in service in {warehouse.builds.path}"
            )
        folder = warehouse.builds / run_id
        manifest = read_manifest(folder)
        tables = {
            name: (folder / name).read_parquet(schema)
            for name, schema in manifest["tables"].items()
        }
        return cls(folder, Policy.from_json(manifest["policy"]), tables)


class MaterialisedLayers(Layers):
    """Layers that are written to the build directory and read back from it."""

    def __init__(self, warehouse: Warehouse, policy: Policy) -> None:
        super().__init__(warehouse, policy)
        self.folder = warehouse.builds.new_child()
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        location = self.folder / name
        self.tables[name] = (
            location.write_partitioned(df, by) if by else location.write_parquet(df)
        )
        log.info("build %s: wrote %s", self.folder.name, name)
        return self.tables[name]

    def membership(self) -> DataFrame:
        return self.write("membership", super().membership())

    def sectors(self) -> DataFrame:
        return self.write(
            "sectors", read_current_sectors(self.warehouse).select("ticker", "sector")
        )

    def grid(self) -> DataFrame:
        return self.write("grid", super().grid())

    def facts(self) -> DataFrame:
        staged = stage_facts(self.warehouse.facts.read().drop("origin"))
        return self.write("first_reported_facts", get_first_reported_facts(staged))

    def bars(self) -> DataFrame:
        staged = stage_series(self.warehouse.prices.read(), VENDOR_COLUMNS)
        return self.write("adjusted_prices", adjust_prices(staged))


def write_layers(warehouse: Warehouse, policy: Policy) -> Build:
    """Write prices, facts, sectors, grid, the date-partitioned panel, five factors, four pillars and the composite.

    Layers are fully rebuilt, because a new dividend or split changes all of a ticker's earlier adjusted prices.
    The factor, pillar and composite tables are projections of the stored panel. Recomputing their scores would
    leave a separate copy of the peer data on every executor for each table.
    """
    layers = MaterialisedLayers(warehouse, policy)
    scored = with_scores(
        assemble_panel(layers, COMPOSITE_FACTORS, COMPOSITE_DIAGNOSTIC_INPUTS)
    )
    panel = layers.write("panel", scored, by="rebalance_date")
    projections = {
        **{
            factor.table_name: factor.table(panel, with_provenance=True)
            for factor in COMPOSITE_FACTORS
        },
        **{pillar.table_name: pillar.table(panel) for pillar in ALL_PILLARS},
        "composite": panel.selectExpr(*COMPOSITE_COLUMNS),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(layers.write, name, df) for name, df in projections.items()),
    )
    return Build(layers.folder, policy, layers.tables)
