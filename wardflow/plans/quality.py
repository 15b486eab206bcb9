"""Input validation: count rows that break each named rule, before the cohort is built.

Each table is scanned once with all of its rule counters in one aggregate; the checks that
need another table are anti-joins on the key. Nothing fails: every check is reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import read_table


def _rows(df: DataFrame, table: str, checks: dict[str, F.Column]) -> DataFrame:
    one = df.agg(*[c.alias(n) for n, c in checks.items()])
    arr = F.array(*[F.struct(F.lit(n).alias("check_name"), F.lit(table).alias("table_name"),
                             F.col(n).cast("bigint").alias("bad_rows")) for n in checks])
    return one.select(F.explode(arr).alias("r")).select("r.*")


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nine checks over admissions, patients, diagnoses and labs, each with its bad-row count."""
    adm = read_table(spark, root, "admissions", ["subject_id", "hadm_id", "admittime", "dischtime"])
    pat = read_table(spark, root, "patients", ["subject_id"])
    dx = read_table(spark, root, "diagnoses_icd", ["hadm_id", "icd_code", "icd_version"])
    labs = read_table(spark, root, "labevents", ["labevent_id", "hadm_id", "flag"])
    stays = adm.select("hadm_id").where(F.col("hadm_id").isNotNull())
    cnt = F.count(F.lit(1))

    admissions = _rows(adm, "admissions", {
        "stay_ends_before_start": F.count(F.when(F.col("dischtime") < F.col("admittime"), 1)),
        "stay_key_repeated": cnt - F.countDistinct("hadm_id"),
    })
    orphans = adm.join(pat.where(F.col("subject_id").isNotNull()).distinct(), "subject_id", "left_anti")
    without_patient = _rows(orphans, "admissions", {"stay_without_patient": cnt})
    diagnoses = _rows(dx, "diagnoses_icd", {
        "unknown_code_version": F.count(F.when(F.col("icd_version").isNull() | ~F.col("icd_version").isin(9, 10), 1)),
        "null_diagnosis_code": F.count(F.when(F.col("icd_code").isNull(), 1)),
    })
    dx_orphans = _rows(
        dx.where(F.col("hadm_id").isNotNull()).join(stays, "hadm_id", "left_anti"), "diagnoses_icd",
        {"diagnosis_without_stay": cnt},
    )
    lab_orphans = _rows(
        labs.where(F.col("hadm_id").isNotNull()).select("hadm_id").join(stays, "hadm_id", "left_anti"), "labevents",
        {"lab_without_stay": cnt},
    )
    variant = (F.col("flag") != "abnormal") & (F.lower(F.regexp_replace(F.col("flag"), r"^\s+|\s+$", "")) == "abnormal")
    lab_rules = _rows(labs, "labevents", {
        "lab_flag_variant": F.count(F.when(variant, 1)),
        "repeated_lab_rows": cnt - F.countDistinct("labevent_id"),
    })
    parts = [admissions, without_patient, diagnoses, dx_orphans, lab_orphans, lab_rules]
    return reduce(DataFrame.unionByName, parts)


INPUT_QUALITY_REPORT_SQL = """
SELECT 'stay_ends_before_start' AS check_name, 'admissions' AS table_name,
       count(*) FILTER (WHERE dischtime < admittime)::BIGINT AS bad_rows FROM admissions
UNION ALL SELECT 'stay_without_patient', 'admissions',
       count(*) FILTER (WHERE subject_id IS NULL OR subject_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL)) FROM admissions
UNION ALL SELECT 'stay_key_repeated', 'admissions', count(*) - count(DISTINCT hadm_id) FROM admissions
UNION ALL SELECT 'unknown_code_version', 'diagnoses_icd',
       count(*) FILTER (WHERE icd_version IS NULL OR icd_version NOT IN (9, 10)) FROM diagnoses_icd
UNION ALL SELECT 'null_diagnosis_code', 'diagnoses_icd', count(*) FILTER (WHERE icd_code IS NULL) FROM diagnoses_icd
UNION ALL SELECT 'diagnosis_without_stay', 'diagnoses_icd',
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL)) FROM diagnoses_icd
UNION ALL SELECT 'lab_without_stay', 'labevents',
       count(*) FILTER (WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL)) FROM labevents
UNION ALL SELECT 'lab_flag_variant', 'labevents',
       count(*) FILTER (WHERE flag <> 'abnormal' AND lower(regexp_replace(flag, '^\\s+|\\s+$', '', 'g')) = 'abnormal') FROM labevents
UNION ALL SELECT 'repeated_lab_rows', 'labevents', count(*) - count(DISTINCT labevent_id) FROM labevents
"""
