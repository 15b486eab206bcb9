"""Stage the study inputs once as Parquet, keeping only the columns the study uses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import HOSP_SCHEMAS, STUDY_COLUMNS, read_table, staged_path

STUDY_TABLES = ["admissions", "patients", "diagnoses_icd", "procedures_icd", "prescriptions", "labevents"]


def study_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` pruned to the study's columns, rows without the table's key left out."""
    cols, keys = STUDY_COLUMNS[name]
    df = read_table(spark, root, name, cols)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def stage_table(spark: SparkSession, root: str, name: str, base: str | None = None) -> DataFrame:
    """Write the pruned table to its staging folder ; read it back."""
    path = staged_path(spark, root, name, base)
    study_table(spark, root, name).write.mode("overwrite").parquet(path)
    schema = HOSP_SCHEMAS[name]
    cols = STUDY_COLUMNS[name][0]
    return spark.read.schema(
        type(schema)([f for f in schema.fields if f.name in cols])
    ).parquet(path).select(*cols)


def stage_all(spark: SparkSession, root: str, base: str | None = None) -> dict[str, DataFrame]:
    with ThreadPoolExecutor(len(STUDY_TABLES)) as pool:  # small tables are written beside large ones
        return dict(zip(STUDY_TABLES, pool.map(lambda name: stage_table(spark, root, name, base), STUDY_TABLES)))
