"""Aggregate column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: str, name: str | None = None) -> Column:
    """Sum a column, coalescing a null result to 0. The alias is ``name``, or the column name by default."""
    return F.expr(f"coalesce(sum({column}), 0) AS {name or column}")
