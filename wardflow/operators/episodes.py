"""Stay-level operators: readmission labels, death exclusion, stay length and history.

Stays of one patient are ordered by ``admittime`` then ``hadm_id``. Labels look at the
next stay over *all* stays (a readmission that ends in death still marks the stay before
it); history features look back over *surviving* stays only, so the "previous stay" of the
two can differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import day_bucket, fractional_days, whole_days
from wardflow.operators.sequence import ordered_neighbours

STAY_ORDER = ["admittime", "hadm_id"]
# Width of the time buckets that split a patient's stay sequence (see operators.sequence).
BUCKET_DAYS = 365
READMISSION_HORIZON_DAYS = 30
DEATH_LOCATION = "DIED"


def stay_bucket(bucket_days: int = BUCKET_DAYS):
    return day_bucket("admittime", bucket_days)


def readmission_labels(
    stays: DataFrame,
    horizon_days: int = READMISSION_HORIZON_DAYS,
    bucket_days: int = BUCKET_DAYS,
    with_previous_stay: bool = False,
    **sequence: Mapping[str, str],
) -> DataFrame:
    """Add ``next_admittime``, ``days_to_next`` and ``readmitted_30`` to every stay.

    ``days_to_next`` is whole 24-hour periods from this discharge to the next admission,
    rounded down; it can be negative for overlapping stays, which still count. A last stay
    gets ``readmitted_30 = 0`` (never NULL). With ``with_previous_stay`` the same pass also
    adds ``prev_hadm_id``, the previous stay over all stays, so per-stay values of the
    previous stay can later be attached by a key join instead of another sequence pass.
    ``sequence`` names further columns that :func:`ordered_neighbours` adds in this pass.
    """
    labelled = ordered_neighbours(
        stays,
        entity=["subject_id"],
        order=STAY_ORDER,
        bucket=stay_bucket(bucket_days),
        nxt={"next_admittime": "admittime"},
        prev={"prev_hadm_id": "hadm_id"} if with_previous_stay else None,
        **sequence,
    )
    days = whole_days("dischtime", "next_admittime")
    return labelled.withColumn("days_to_next", days).withColumn(
        "readmitted_30",
        F.when(F.col("days_to_next") <= horizon_days, 1).otherwise(0).cast("int"),
    )


def exclude_deaths(stays: DataFrame, value: str = DEATH_LOCATION) -> DataFrame:
    """Drop stays discharged exactly as ``value``; a NULL discharge location is kept."""
    return stays.where(~F.col("discharge_location").eqNullSafe(F.lit(value)))


def with_length(stays: DataFrame) -> DataFrame:
    """``length``: discharge minus admission in fractional days, unclamped."""
    return stays.withColumn("length", fractional_days("admittime", "dischtime"))


def survivor_history(survivors: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """History over the given (surviving) stays of each patient.

    ``prev_length`` previous stay's length, ``No_of_admission`` zero-based position,
    ``last_admittime`` previous admission time and ``days_since_last`` whole days since it.
    Expects a ``length`` column.
    """
    hist = ordered_neighbours(
        survivors,
        entity=["subject_id"],
        order=STAY_ORDER,
        bucket=stay_bucket(bucket_days),
        prev={"prev_length": "length", "last_admittime": "admittime"},
        position="No_of_admission",
    )
    return hist.withColumn("days_since_last", whole_days("last_admittime", "admittime"))


STAY_FEATURE_SOURCE = [
    "hadm_id", "subject_id", "admittime", "dischtime", "admission_type",
    "admission_location", "discharge_location", "insurance",
]
STAY_FEATURE_COLUMNS = STAY_FEATURE_SOURCE + [
    "next_admittime", "days_to_next", "readmitted_30", "length", "prev_length",
    "No_of_admission", "last_admittime", "days_since_last",
]


def stay_features(stays: DataFrame, bucket_days: int = BUCKET_DAYS, with_previous_stay: bool = False) -> DataFrame:
    """Label all stays, drop deaths, then add length and history over the survivors.

    One sequence pass over all stays gives both: the next stay whatever its end, and the
    nearest earlier stay that the patient survived.
    """
    survived = ~F.col("discharge_location").eqNullSafe(F.lit(DEATH_LOCATION))
    rows = with_length(stays.select(*STAY_FEATURE_SOURCE)).withColumn("__survived", survived.cast("bigint"))
    rows = rows.withColumn("__stay", F.when(survived, F.struct("length", "admittime")))
    labelled = readmission_labels(
        rows, bucket_days=bucket_days, with_previous_stay=with_previous_stay,
        running={"__survived_upto": "__survived"}, latest={"__before": "__stay"},
    )
    history = exclude_deaths(labelled).select(
        "*", F.col("__before.length").alias("prev_length"), F.col("__before.admittime").alias("last_admittime"),
        (F.col("__survived_upto") - 1).alias("No_of_admission"),
    ).withColumn("days_since_last", whole_days("last_admittime", "admittime"))
    return history.select(*STAY_FEATURE_COLUMNS, *(["prev_hadm_id"] if with_previous_stay else []))


def readmission_episodes(labelled: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Chain each patient's stays into episodes.

    A stay opens a new episode when it is the patient's first or the stay before it has
    ``readmitted_30 = 0``; so ``episode_no`` is one plus the number of earlier stays with
    ``readmitted_30 = 0``. Expects the output of :func:`readmission_labels`.
    """
    ends = labelled.withColumn("__ends", (1 - F.col("readmitted_30")).cast("bigint"))
    numbered = ordered_neighbours(
        ends,
        entity=["subject_id"],
        order=STAY_ORDER,
        bucket=stay_bucket(bucket_days),
        running={"__ends_upto": "__ends"},
    ).withColumn("episode_no", (F.col("__ends_upto") - F.col("__ends") + 1).cast("int"))
    return numbered.groupBy("subject_id", "episode_no").agg(
        F.min(F.struct("admittime", "hadm_id")).alias("__first"),
        F.max(F.struct("admittime", "hadm_id", "dischtime")).alias("__last"),
        F.count(F.lit(1)).alias("stays"),
    ).select(
        "subject_id",
        "episode_no",
        F.col("__first.hadm_id").alias("first_hadm_id"),
        "stays",
        F.col("__first.admittime").alias("start_time"),
        F.col("__last.dischtime").alias("end_time"),
    )


def readmission_delay_histogram(labelled: DataFrame) -> DataFrame:
    """Readmitted stays of ``readmission_labels`` counted by whole days to the next admission.

    Days below zero (the next admission began before this discharge) share the bucket -1.
    Adds each bucket's share of all readmissions and the running share up to it. The
    aggregate has at most horizon + 2 rows, so the running sum over it is cheap.
    """
    days = F.greatest(F.col("days_to_next"), F.lit(-1)).cast("bigint").alias("days_to_next")
    hist = labelled.where(F.col("readmitted_30") == 1).groupBy(days).agg(
        F.count(F.lit(1)).alias("readmissions")
    )
    total = F.sum("readmissions").over(Window.partitionBy())
    running = F.sum("readmissions").over(Window.orderBy("days_to_next"))
    return hist.select(
        "days_to_next", "readmissions",
        (F.col("readmissions") / total.cast("double")).alias("share"),
        (running.cast("double") / total.cast("double")).alias("cumulative_share"),
    )


# Stay-length bands in days, as (label, upper bound); the last band has no upper bound.
LENGTH_BANDS = [("<1", 1), ("1-3", 3), ("3-7", 7), ("7-14", 14), ("14+", None)]


def length_band(length="length") -> F.Column:
    """Band of a stay length in days; lengths below one day (negative ones included) are '<1'."""
    x = F.col(length) if isinstance(length, str) else length
    expr = None
    for label, upper in LENGTH_BANDS:
        if upper is None:
            return expr.otherwise(F.lit(label))
        cond = x < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
