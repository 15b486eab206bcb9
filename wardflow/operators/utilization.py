"""Per-stay event counts and the previous stay's counts.

Each count is aggregated per stay *before* it is joined to the stays (partial aggregation
happens map-side), so the event tables shuffle once, as small (hadm_id, count) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.episodes import STAY_ORDER, stay_bucket
from wardflow.operators.sequence import ordered_neighbours

ABNORMAL_FLAG = "abnormal"


def abnormal_lab_counts(labs: DataFrame, flag: str = ABNORMAL_FLAG) -> DataFrame:
    """``num_abnormal_labs`` per stay: rows whose flag is exactly ``flag``; repeats count each time."""
    return (
        labs.where((F.col("flag") == F.lit(flag)) & F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("num_abnormal_labs"))
    )


def procedure_counts(procedures: DataFrame) -> DataFrame:
    """``num_procedures`` per stay: rows with a sequence number (0 when none has one)."""
    return (
        procedures.where(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count("seq_num").alias("num_procedures"))
    )


def medication_counts(prescriptions: DataFrame) -> DataFrame:
    """``num_medications`` per stay: rows with an order id, not distinct."""
    return (
        prescriptions.where(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count("poe_id").alias("num_medications"))
    )


COUNT_COLUMNS = ["num_procedures", "num_medications", "num_abnormal_labs"]


def stay_event_counts(
    stays: DataFrame, procedures: DataFrame, prescriptions: DataFrame, labs: DataFrame
) -> DataFrame:
    """Every stay with its three counts; a count is NULL when the stay has no such rows."""
    base = stays.select("hadm_id", "subject_id", "admittime")
    return (
        base.join(procedure_counts(procedures), "hadm_id", "left")
        .join(medication_counts(prescriptions), "hadm_id", "left")
        .join(abnormal_lab_counts(labs), "hadm_id", "left")
        .select("hadm_id", "subject_id", "admittime", *COUNT_COLUMNS)
    )


def event_counts(procedures: DataFrame, prescriptions: DataFrame, labs: DataFrame) -> DataFrame:
    """The three counts of every stay that has any such rows, without reading the stays."""
    counted = [procedure_counts(procedures), medication_counts(prescriptions), abnormal_lab_counts(labs)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    return every.groupBy("hadm_id").agg(*[F.max(c).alias(c) for c in COUNT_COLUMNS])


def previous_utilization(stay_counts: DataFrame) -> DataFrame:
    """The previous stay's three counts as ``prev_num_*``, over all given stays.

    Values are copied as they are: a NULL count of the previous stay stays NULL. The
    sequence pass runs over the stay keys only; the counts are then attached to the
    previous stay's id by one key join.
    """
    seq = ordered_neighbours(
        stay_counts.select("hadm_id", "subject_id", "admittime"),
        entity=["subject_id"],
        order=STAY_ORDER,
        bucket=stay_bucket(),
        prev={"prev_hadm_id": "hadm_id"},
    )
    return attach_previous_counts(seq.select("hadm_id", "prev_hadm_id"), stay_counts).drop("prev_hadm_id")


def attach_previous_counts(with_prev: DataFrame, stay_counts: DataFrame) -> DataFrame:
    """Add the counts of each row's ``prev_hadm_id`` as ``prev_num_*``.

    First stays have no previous one and would all meet in one task as NULL keys. They join
    by their own id instead, marked so that they match nothing.
    """
    prev = stay_counts.select(
        F.col("hadm_id").alias("__key"), F.lit(False).alias("__first"), *[F.col(c).alias(f"prev_{c}") for c in COUNT_COLUMNS]
    )
    keyed = with_prev.select(
        "*", F.coalesce("prev_hadm_id", "hadm_id").alias("__key"), F.col("prev_hadm_id").isNull().alias("__first")
    )
    return keyed.join(prev, ["__key", "__first"], "left").drop("__key", "__first")
