"""Merge newly arrived stays and events into an existing cohort table.

Store layout under ``store``:

- ``inputs/<table>/batch=<id>/``  every load, written once per batch id (rerun = overwrite)
- ``cohort/merge=<n>/``           the cohort rows of the patients that merge n touched
- ``touched/merge=<n>/``          those patients, with or without cohort rows

A batch touches a patient when it brings the patient's stays, demographics, or events of
the patient's stays. Only touched patients are recomputed -- from all of their inputs,
old and new, with the same operators as the full build. A patient's current rows are those
of the last merge that touched them: nothing is rewritten, untouched patients keep their
files, and a patient whose last stay now ends in death has no rows left. A stay or patient
that is sent again replaces the earlier version. Merging a batch again gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.cohort import COHORT_COLUMNS, build_cohort
from wardflow.sources.staging import STUDY_TABLES
from wardflow.sources.tables import path_exists

EVENT_TABLES = ["diagnoses_icd", "procedures_icd", "prescriptions", "labevents"]
VERSIONED = {"admissions": "hadm_id", "patients": "subject_id"}


def _last_number(spark: SparkSession, path: str, column: str) -> int:
    return (spark.read.parquet(path).agg(F.max(column)).first()[0] or 0) if path_exists(spark, path) else 0


def _load_number(spark: SparkSession, store: str, batch_id: str) -> int:
    """Place of a batch in the order of loads; a batch that is sent again keeps its place."""
    own = f"{store}/loads/batch={batch_id}"
    number = _last_number(spark, own, "load")
    if not number:
        number = _last_number(spark, f"{store}/loads", "load") + 1
        spark.range(number, number + 1).toDF("load").write.mode("overwrite").parquet(own)
    return number


def read_inputs(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All loads of a table; of stays and patients only the rows of the last load that has them."""
    rows = spark.read.parquet(f"{store}/inputs/{name}").drop("batch")
    if name in VERSIONED:
        last = F.max("__load").over(Window.partitionBy(VERSIONED[name]))
        rows = rows.withColumn("__last", last).where("__load = __last").drop("__last")
    return rows.drop("__load")


def current_cohort(spark: SparkSession, store: str) -> DataFrame:
    """The merged cohort as it stands."""
    last = spark.read.parquet(f"{store}/touched").groupBy("subject_id").agg(F.max("merge").alias("merge"))
    return spark.read.parquet(f"{store}/cohort").join(last.hint("merge"), ["subject_id", "merge"]).select(*COHORT_COLUMNS)


def only_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``listed``, which may be as long as a table.

    Both sides are shuffled: Spark judges a list of ids by its small files and would otherwise
    gather millions of them in the driver to send them to every task.
    """
    return rows.join(listed.select(key).hint("merge"), key, "left_semi")


def merge_batch(
    spark: SparkSession, store: str, batch: dict[str, DataFrame], codes: DataFrame, batch_id: str
) -> DataFrame:
    """Add ``batch`` (the six study inputs, any may be empty) and refresh the touched patients."""
    load = F.lit(_load_number(spark, store, batch_id))
    for name in STUDY_TABLES:
        batch[name].withColumn("__load", load).write.mode("overwrite").parquet(f"{store}/inputs/{name}/batch={batch_id}")
    arrived = {name: spark.read.parquet(f"{store}/inputs/{name}/batch={batch_id}") for name in STUDY_TABLES}
    stay_owner = spark.read.parquet(f"{store}/inputs/admissions").select("hadm_id", "subject_id")
    stays = reduce(DataFrame.unionByName, [arrived[name].select("hadm_id").distinct() for name in ["admissions", *EVENT_TABLES]])
    owners = only_listed(stay_owner, stays, "hadm_id").select("subject_id")
    touched = arrived["patients"].select("subject_id").unionByName(owners).where(F.col("subject_id").isNotNull()).distinct()
    merge = _last_number(spark, f"{store}/touched", "merge") + 1
    pending = f"{store}/pending/merge={merge}"
    touched.write.mode("overwrite").parquet(pending)
    touched = spark.read.parquet(pending)

    inputs = {name: read_inputs(spark, store, name) for name in STUDY_TABLES}
    for name in VERSIONED:
        inputs[name] = only_listed(inputs[name], touched, "subject_id")
    for name in EVENT_TABLES:
        inputs[name] = only_listed(inputs[name], inputs["admissions"], "hadm_id")
    rebuilt = build_cohort(
        inputs["admissions"], inputs["patients"], inputs["diagnoses_icd"], codes,
        inputs["procedures_icd"], inputs["prescriptions"], inputs["labevents"],
    )
    # The list of touched patients comes last: until it is there, the new rows do not count.
    rebuilt.write.mode("overwrite").parquet(f"{store}/cohort/merge={merge}")
    touched.write.mode("overwrite").parquet(f"{store}/touched/merge={merge}")
    return current_cohort(spark, store)
