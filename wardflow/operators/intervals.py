"""Operators on time intervals: which stay an event fell into, and orders merged into periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import day_bucket


def _days(start: str, end: str):
    """The day of ``start``, the day of ``end`` and all between."""
    return F.explode(F.sequence(day_bucket(start, 1), day_bucket(end, 1)))


def attribute_to_stays(labs: DataFrame, stays: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give lab results without a ``hadm_id`` the stay of their patient in which they were drawn.

    ``stay_source`` tells whether the stay was 'recorded', 'matched' or 'none'. Where stays
    overlap, the one admitted last counts, then the largest id. Results are matched by patient
    and day, so a patient with very many results or stays is spread over many tasks. Results are
    dealt to ``partitions`` tasks, if given: the more results, the more there should be.
    """

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(partitions, *keys) if partitions else rows

    labs = labs.withColumn("day", F.when(F.col("hadm_id").isNull(), day_bucket("charttime", 1)))
    spans = stays.where("admittime <= dischtime").select("subject_id", "admittime", "dischtime", F.col("hadm_id").alias("stay"))
    spans = spans.withColumn("day", _days("admittime", "dischtime"))
    missing = labs.where("hadm_id is null").select("labevent_id", "subject_id", "charttime", "day")
    fitting = dealt(missing, "subject_id", "day").join(spans, ["subject_id", "day"]).where("charttime between admittime and dischtime")
    matched = dealt(fitting, "labevent_id").groupBy("labevent_id").agg(F.max(F.struct("admittime", "stay"))["stay"].alias("stay"))
    source = F.when(F.col("hadm_id").isNotNull(), "recorded").when(F.col("stay").isNotNull(), "matched").otherwise("none")
    return labs.drop("day").join(matched, "labevent_id", "left").withColumn("stay_source", source).withColumn(
        "hadm_id", F.coalesce("hadm_id", "stay")
    ).drop("stay")


def _merge(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join overlapping or touching ``start_time`` to ``end_time`` spans of equal ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("start_time") <= reached, 0).otherwise(1))
    numbered = opened.withColumn("period", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "period").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    return merged.drop("period")


def merge_periods(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, start_time, end_time``: spans that overlap or touch become one period.

    Spans without both times, or that end before they start, are left out. Spans that start on
    one day are merged first, so that a key with very many of them is spread over tasks and
    only each day's few separate periods meet.
    """
    usable = spans.where("start_time <= end_time").select(*keys, "start_time", "end_time")
    return _merge(_merge(usable.withColumn("day", day_bucket("start_time", 1)), [*keys, "day"]), keys)
