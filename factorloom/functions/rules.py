"""Helpers for evaluating named rules. A condition that evaluates to null is treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions import Expression, column

Rules = Mapping[str, Expression]


def first_match(rules: Rules, otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule, or `otherwise` if none match."""
    matches = [F.when(column(condition), name) for name, condition in rules.items()]
    return F.coalesce(*matches, F.lit(otherwise))


def explode_matches(rules: Rules) -> Column:
    """Explode the names of all matching rules into one row each."""
    empty_array = F.expr("cast(array() AS array<string>)")
    matches = [
        F.when(column(rule), F.array(F.lit(name))).otherwise(empty_array)
        for name, rule in rules.items()
    ]
    return F.explode(F.concat(*matches))


def count_matches(rules: Rules) -> list[Column]:
    """Return one aggregate per rule that counts matching rows, aliased to the rule name."""
    return [
        F.count_if(column(condition)).alias(name) for name, condition in rules.items()
    ]
