"""Column names that cannot clash with a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has, whatever their case."""
    return "_" * (1 + max(map(len, df.columns), default=0))
