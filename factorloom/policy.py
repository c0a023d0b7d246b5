"""Configuration that controls which data a score build may use."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

# Jobs never derive their data cutoff from the system clock. This as-of date applies when none is given.
DEFAULT_AS_OF = date(2025, 3, 17)


@dataclass(frozen=True)
class AgeLimits:
    """Maximum age of each type of scoring input, in days since its period end."""

    annual: int = 550
    shares: int = 400
    quarter: int = 200

    def __post_init__(self) -> None:
        if min(self.annual, self.shares, self.quarter) < 1:
            raise ValueError(f"age limits must be at least one day: {self}")

    def by_age_column(self) -> dict[str, int]:
        """Map each age column of a research sample to its limit."""
        return {
            "fcf_age_days": self.annual,
            "sbc_age_days": self.annual,
            "growth_age_days": self.annual,
            "shares_age_days": self.shares,
            "quarter_age_days": self.quarter,
        }


@dataclass(frozen=True)
class Policy:
    """Build settings: the as-of date, whether observed-only index membership is allowed, and the age limits."""

    as_of: date = DEFAULT_AS_OF
    allow_observed_universe: bool = False
    limits: AgeLimits = AgeLimits()

    def to_json(self) -> dict[str, Any]:
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> Policy:
        return cls(
            as_of=date.fromisoformat(record["as_of"]),
            allow_observed_universe=record["allow_observed_universe"],
            limits=AgeLimits(**record["limits"]),
        )
