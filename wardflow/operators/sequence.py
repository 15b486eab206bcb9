"""Neighbours, positions and running sums along an ordered per-entity sequence.

A plain ``Window.partitionBy(entity)`` sends every row of one entity to one task; a
patient with an extreme number of stays (or a constant entity, as for a global rank)
would then be a single hot task. Here the sequence is split into *groups* by a coarse,
order-preserving bucket column (a time bucket, or a hash range for a global rank):

1. inside each (entity, bucket) group: ``lag``/``lead``/``row_number``/running sums;
2. per group, a small summary: row count, first and last row, group sums
   (a partial-plus-final aggregate, no extra shuffle of the rows);
3. over the summaries of one entity (one row per non-empty bucket, so bounded by the
   number of buckets): the previous group's last row, the next group's first row and
   the offsets of preceding groups;
4. a join of the summaries back onto the rows by (entity, bucket); the rows are already
   partitioned by those keys, so only the summaries move.

The result is exactly what a single window over the whole entity would give.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PREFIX = "__seq_"


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def ordered_neighbours(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    prev: Mapping[str, str] | None = None,
    nxt: Mapping[str, str] | None = None,
    position: str | None = None,
    running: Mapping[str, str] | None = None,
    total: str | None = None,
    running_totals: bool = False,
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sequence columns to ``df``.

    entity   columns that identify one sequence (may be empty for a single global sequence)
    order    columns that order a sequence; together with ``entity`` they must be unique
    bucket   expression that is non-decreasing along ``order`` within an entity
    prev     {output: source column} value of the previous row, NULL for the first
    nxt      {output: source column} value of the next row, NULL for the last
    position output name for the zero-based position in the sequence
    running  {output: source column} inclusive running sum along the sequence
    total    output name for the number of rows in the entity's sequence
    running_totals  also add ``<output>_total``, each running column's sum over the sequence
    latest   {output: source column} value of the nearest earlier row where it is not NULL
    """
    prev = dict(prev or {})
    nxt = dict(nxt or {})
    running = dict(running or {})
    latest = dict(latest or {})
    entity = list(entity)
    order = list(order)
    b = f"{_PREFIX}b"
    rn = f"{_PREFIX}rn"
    gc = f"{_PREFIX}gc"

    rows = df.withColumn(b, bucket)
    keys = entity + [b]
    w1 = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    w1_run = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    inner = [F.row_number().over(w1).alias(rn)]
    inner += [F.lag(src).over(w1).alias(f"{_PREFIX}p_{out}") for out, src in prev.items()]
    inner += [F.lead(src).over(w1).alias(f"{_PREFIX}n_{out}") for out, src in nxt.items()]
    inner += [F.sum(src).over(w1_run).alias(f"{_PREFIX}r_{out}") for out, src in running.items()]
    w1_before = w1.rowsBetween(Window.unboundedPreceding, -1)
    inner += [F.last(src, ignorenulls=True).over(w1_before).alias(f"{_PREFIX}l_{out}") for out, src in latest.items()]
    rows = rows.select("*", *inner)

    # Per-group summary: count, first row (for the previous group's lead), last row (for
    # the next group's lag) and group sums. Ordering is by the struct's leading fields.
    aggs = [F.count(F.lit(1)).alias(gc)]
    if nxt:
        aggs.append(F.min(F.struct(*order, *[F.col(s).alias(o) for o, s in nxt.items()])).alias("__seq_first"))
    if prev:
        aggs.append(F.max(F.struct(*order, *[F.col(s).alias(o) for o, s in prev.items()])).alias("__seq_last"))
    aggs += [F.sum(src).alias(f"{_PREFIX}gs_{out}") for out, src in running.items()]
    for out, src in latest.items():
        aggs.append(F.max(F.when(F.col(src).isNotNull(), F.struct(*order, F.col(src).alias(out)))).alias(f"{_PREFIX}gl_{out}"))
    groups = rows.groupBy(*keys).agg(*aggs)

    w2 = Window.partitionBy(*entity).orderBy(b) if entity else Window.orderBy(b)
    before = w2.rowsBetween(Window.unboundedPreceding, -1)
    g_cols = [F.col(c).alias(f"{_PREFIX}k{i}") for i, c in enumerate(keys)] + [F.col(gc)]
    if nxt:
        g_cols.append(F.lead("__seq_first").over(w2).alias("__seq_nfirst"))
    if prev:
        g_cols.append(F.lag("__seq_last").over(w2).alias("__seq_plast"))
    if position is not None:
        g_cols.append(F.coalesce(F.sum(gc).over(before), F.lit(0)).alias(f"{_PREFIX}off"))
    for out in running:
        g_cols.append(F.sum(f"{_PREFIX}gs_{out}").over(before).alias(f"{_PREFIX}ro_{out}"))
    for out in latest:
        g_cols.append(F.last(f"{_PREFIX}gl_{out}", ignorenulls=True).over(before)[out].alias(f"{_PREFIX}lo_{out}"))
    whole = w2.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if total is not None:
        g_cols.append(F.sum(gc).over(whole).alias(f"{_PREFIX}tot"))
    if running_totals:
        for out in running:
            g_cols.append(F.sum(f"{_PREFIX}gs_{out}").over(whole).alias(f"{_PREFIX}rt_{out}"))
    groups = groups.select(*g_cols)

    gkeys = [f"{_PREFIX}k{i}" for i in range(len(keys))]
    cond = [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, gkeys)]
    joined = rows.join(groups, cond, "inner")

    out_cols = [F.col(c) for c in df.columns]
    for out in prev:
        out_cols.append(
            F.when(F.col(rn) == 1, F.col(f"__seq_plast.{out}")).otherwise(F.col(f"{_PREFIX}p_{out}")).alias(out)
        )
    for out in nxt:
        out_cols.append(
            F.when(F.col(rn) == F.col(gc), F.col(f"__seq_nfirst.{out}")).otherwise(F.col(f"{_PREFIX}n_{out}")).alias(out)
        )
    if position is not None:
        out_cols.append((F.col(f"{_PREFIX}off") + F.col(rn) - 1).cast("bigint").alias(position))
    for out in running:
        # SQL running-sum semantics: NULL until the first non-NULL value of the sequence.
        ro, r = F.col(f"{_PREFIX}ro_{out}"), F.col(f"{_PREFIX}r_{out}")
        out_cols.append(F.when(r.isNull(), ro).otherwise(F.coalesce(ro, F.lit(0)) + r).alias(out))
    out_cols += [F.coalesce(f"{_PREFIX}l_{out}", f"{_PREFIX}lo_{out}").alias(out) for out in latest]
    if total is not None:
        out_cols.append(F.col(f"{_PREFIX}tot").cast("bigint").alias(total))
    if running_totals:
        out_cols += [F.col(f"{_PREFIX}rt_{out}").alias(f"{out}_total") for out in running]
    return joined.select(*out_cols)


def next_in_circle(
    df: DataFrame, entity: Sequence[str], order: Sequence[str], bucket: Column, source: str, out: str
) -> DataFrame:
    """Add ``out``, the next row's ``source`` in each entity's sequence; the last row gets the first one's.

    ``source`` must not be NULL.
    """
    first = df.groupBy(*entity).agg(F.min(F.struct(*order, source))[source].alias("__first"))
    rows = ordered_neighbours(df, entity, order, bucket, nxt={out: source}).join(first, list(entity))
    return rows.withColumn(out, F.coalesce(out, "__first")).drop("__first")


def hash_bucket(key: Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of a 64-bit hash as a bucket; non-decreasing in the hash value."""
    return F.shiftright(key, 64 - bits)


def with_value_bucket(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Add ``__b``, a bucket index that never falls as the numeric ``column`` grows; NULL comes last.

    Buckets end at approximate quantiles of the column, so each holds a like share of the rows.
    Only the ``buckets`` boundary values reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(column, probs, 10 * buckets)).collect()[0][0] or []
    splits = sorted({float(b) for b in bounds if b is not None and math.isfinite(b)})
    if not splits:  # no values at all
        return df.withColumn("__b", F.lit(0).cast("bigint"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=column, outputCol="__bd", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("__b", F.col("__bd").cast("bigint")).drop("__bd")
