"""Pillar and composite scores. A score is null if any component is null: weights are never redistributed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.scoring.factors import (
    EARNINGS_GROWTH,
    FCF_YIELD,
    GROWTH,
    MOMENTUM,
    SBC,
    Factor,
)
from factorloom.vocabulary import GRID_COLUMNS, PANEL_KEY, PILLARS

COMPOSITE_COLUMNS = [
    *GRID_COLUMNS,
    *PILLARS,
    "available_pillar_count",
    "composite_score",
    "is_score_eligible",
]
PILLAR_COUNT = f"({' + '.join(f'int({pillar} IS NOT NULL)' for pillar in PILLARS)})"
PILLAR_MEAN = f"(({' + '.join(PILLARS)}) / {len(PILLARS)})"
HAS_ALL_PILLARS = f"({PILLAR_COUNT} = {len(PILLARS)})"


@dataclass(frozen=True)
class Pillar:
    """A group of factors, scored as the mean of their z-scores."""

    name: str
    factors: tuple[Factor, ...]

    @property
    def score(self) -> str:
        return f"{self.name}_score"

    @property
    def formula(self) -> str:
        return f"(({' + '.join(factor.zscore for factor in self.factors)}) / {len(self.factors)})"

    @property
    def table_name(self) -> str:
        return f"{self.name}_pillar"

    def table(self, scored_panel: DataFrame) -> DataFrame:
        return scored_panel.selectExpr(
            *PANEL_KEY,
            "sector",
            *(factor.zscore for factor in self.factors),
            self.score,
        )


VALUE_PILLAR = Pillar("value", (FCF_YIELD, SBC))
SINGLE_FACTOR_PILLARS = (
    Pillar("growth", (GROWTH,)),
    Pillar("momentum", (MOMENTUM,)),
    Pillar("quality", (EARNINGS_GROWTH,)),
)
ALL_PILLARS = (VALUE_PILLAR, *SINGLE_FACTOR_PILLARS)


def with_pillars(panel: DataFrame, pillars: Sequence[Pillar]) -> DataFrame:
    """Add the given pillars' scores to a panel that already contains their factor z-scores."""
    return panel.selectExpr(
        "*", *(f"{pillar.formula} AS {pillar.score}" for pillar in pillars)
    )


def with_scores(panel: DataFrame) -> DataFrame:
    """Add the four pillar scores, their non-null count, the equal-weighted composite and its eligibility flag."""
    return with_pillars(panel, ALL_PILLARS).selectExpr(
        "*",
        f"{PILLAR_COUNT} AS available_pillar_count",
        f"{PILLAR_MEAN} AS composite_score",
        f"{HAS_ALL_PILLARS} AS is_score_eligible",
    )
