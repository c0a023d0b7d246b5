"""Point-in-time equity factor research on Spark: ingestion, scoring, quality gates and studies."""

from factorloom.policy import AgeLimits, Policy
from factorloom.session import build_session
from factorloom.sources.landing import Landing
from factorloom.sources.warehouse import Warehouse

__all__ = ["AgeLimits", "Landing", "Policy", "Warehouse", "build_session"]
