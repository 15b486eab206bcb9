"""Shared readers and DuckDB-dialect SQL fragments used by the reference SQL of the jobs."""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import run_name, shared_dir
from wardflow.sources.tables import STUDY_COLUMNS, read_table


def stays(spark: SparkSession, root: str) -> DataFrame:
    """The study's stay columns; rows without a patient or stay id cannot be placed and are left out."""
    cols, keys = STUDY_COLUMNS["admissions"]
    df = read_table(spark, root, "admissions", cols)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def rate(readmissions: str = "readmissions", stays_col: str = "stays"):
    return F.try_divide(F.col(readmissions).cast("double"), F.col(stays_col).cast("double"))


# Reference SQL fragments (DuckDB dialect): whole 24-hour periods rounded down, and
# fractional days, between two timestamps.
def sql_whole_days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def sql_fraction_days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


# Every stay labelled with its next admission (deaths included).
SQL_LABELS_CTE = f"""
labels_next AS (
  SELECT subject_id, hadm_id, admittime, dischtime, admission_type, admission_location,
         discharge_location, insurance,
         lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime
  FROM admissions
  WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
),
labels AS (
  SELECT *, {sql_whole_days('dischtime', 'next_admittime')} AS days_to_next,
         CASE WHEN {sql_whole_days('dischtime', 'next_admittime')} <= 30 THEN 1 ELSE 0 END AS readmitted_30
  FROM labels_next
)"""

# Surviving stays with length and history over survivors.
SQL_STAY_FEATURES_CTE = SQL_LABELS_CTE + f""",
survivors AS (
  SELECT *, {sql_fraction_days('admittime', 'dischtime')} AS length
  FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'
),
stay_features AS (
  SELECT *,
    lag(length) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev_length,
    CAST(row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) - 1 AS BIGINT) AS No_of_admission,
    lag(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS last_admittime
  FROM survivors
),
stay_features_full AS (
  SELECT *, {sql_whole_days('last_admittime', 'admittime')} AS days_since_last FROM stay_features
)"""


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """Fingerprint of this library's source: derived tables written by one version are never
    read back by another."""
    if not _CODE_VERSION:
        h = hashlib.md5()
        pkg = pathlib.Path(__file__).resolve().parent.parent
        for f in sorted(pkg.rglob("*.py")):
            h.update(f.read_bytes())
        _CODE_VERSION.append(h.hexdigest()[:10])
    return _CODE_VERSION[0]


def output_path(spark: SparkSession, root: str, name: str, base: str | None = None) -> str:
    """Where job ``name`` writes its table for the input folder ``root``.

    Each call names a new folder, so results of earlier runs stay readable; only a ``base`` of
    the caller's own is written over.
    """
    if base:
        return f"{base.rstrip('/')}/{name}"
    return f"{runs_path(spark, root, name)}/{run_name()}"


def runs_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds all runs of job ``name`` for ``root`` by this library version."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "tables", tag, code_version(), name)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier run) and read it back.

    Reading back cuts the lineage: later stages start from the written files, so a lost
    executor never forces the whole upstream plan to be recomputed.
    """
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
