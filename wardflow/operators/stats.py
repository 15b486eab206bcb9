"""Grouped quantiles: exact nearest-rank quantiles without collecting a group, and approximate ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.sequence import ordered_neighbours, with_value_bucket


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact row count ``stays`` plus approximate quantiles (rank error <= n / accuracy).

    Uses Spark's mergeable quantile summaries: every row is read, each task keeps a bounded
    summary, summaries are merged after the shuffle.
    """
    names = list(quantiles)
    probs = [float(quantiles[n]) for n in names]
    out = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx(value, probs, accuracy).alias("__q"),
    )
    return out.select(*group, "stays", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    buckets: int = 1000,
) -> DataFrame:
    """Per group: row count ``stays`` and nearest-rank quantiles.

    The q-quantile is the smallest value v with count(values <= v) >= ceil(q * n). Rows are
    first counted per distinct value, so a value that fills a group is one row. Running counts
    then go through value buckets: no task ranks a whole group, however large. A group with
    NULL values only has NULL quantiles.
    """
    running = _running_counts(df, group, value, buckets)

    def quantile(share: float) -> Column:
        rank = F.ceil(F.lit(float(share)).cast("decimal(12,9)") * F.col("__upto_total"))
        return F.min(F.when(F.col("__upto") >= rank, F.col(value)))

    return running.groupBy(*group).agg(
        F.sum("__rows").alias("stays"), *[quantile(share).alias(name) for name, share in quantiles.items()]
    )


def exact_median(df: DataFrame, group: Sequence[str], value: str, buckets: int = 1000) -> DataFrame:
    """Per group ``median``: the middle value, or the mean of the two middle ones; NULL without values."""
    upto, half = F.col("__upto"), F.col("__upto_total") / 2
    lower, upper = (F.min(F.when(reached, F.col(value))) for reached in (upto >= half, upto > half))
    return _running_counts(df, group, value, buckets).groupBy(*group).agg(((lower + upper) / 2).alias("median"))


def _running_counts(df: DataFrame, group: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Each distinct value of each group with its rows and the known values up to it and in all."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__rows"), F.count(value).alias("__known"))
    return ordered_neighbours(
        with_value_bucket(counts, value, buckets), entity=group, order=[value], bucket=F.col("__b"),
        running={"__upto": "__known"}, running_totals=True,
    )
