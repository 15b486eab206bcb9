"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: str, salts: int = 64) -> DataFrame:
    """Left join of ``left`` with ``right`` (one row per ``key``), a hot key spread over ``salts`` tasks.

    The distinct (key, salt) pairs of ``left`` fetch their value first, at most ``salts`` rows
    per key; the rows of ``left`` then join on both columns. Rows whose key is null keep nulls.
    """
    salted = left.withColumn(_SALT, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    values = salted.select(key, _SALT).distinct().join(right, key)
    return salted.join(values, [key, _SALT], "left").drop(_SALT)
