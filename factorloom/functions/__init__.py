"""Column expressions. All of them run inside the JVM and are safe under ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(expressions: Mapping[str, Expression]) -> list[Column]:
    """Convert each expression to a Column aliased to its key."""
    return [column(expression).alias(name) for name, expression in expressions.items()]
