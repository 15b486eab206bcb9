"""Loading, staging and cohort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import cohort as co
from wardflow.operators.episodes import exclude_deaths, readmission_labels
from wardflow.plans.common import SQL_LABELS_CTE, output_path, rate, runs_path, stays, write_table
from wardflow.plans.comorbidity import SQL_COMORBIDITY_CTE
from wardflow.plans.common import SQL_STAY_FEATURES_CTE
from wardflow.plans.events import SQL_STAY_EVENT_COUNTS_CTE
from wardflow.sources.staging import STUDY_TABLES, stage_all, stage_table, study_table
from wardflow.sources.tables import input_state, newest_run, read_table


def load_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Stays with the study's eight columns, by name and declared type; staged as Parquet."""
    return stage_table(spark, root, "admissions")


def load_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients' id, gender and age; staged as Parquet."""
    return stage_table(spark, root, "patients")


def load_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses (stay, code as text, version); staged as Parquet."""
    return stage_table(spark, root, "diagnoses_icd")


def load_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Procedures (stay, sequence number, code); staged as Parquet."""
    return stage_table(spark, root, "procedures_icd")


def load_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Medication orders (stay, order id) -- only these two columns are read; staged."""
    return stage_table(spark, root, "prescriptions")


LOAD_ADMISSIONS_SQL = """
SELECT subject_id, hadm_id, admittime, dischtime, admission_type, admission_location, discharge_location, insurance
FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
"""
LOAD_PATIENTS_SQL = "SELECT subject_id, gender, anchor_age FROM patients WHERE subject_id IS NOT NULL"
LOAD_DIAGNOSES_SQL = "SELECT hadm_id, icd_code, icd_version FROM diagnoses_icd WHERE hadm_id IS NOT NULL"
LOAD_PROCEDURES_SQL = "SELECT hadm_id, seq_num, icd_code FROM procedures_icd WHERE hadm_id IS NOT NULL"
LOAD_PRESCRIPTIONS_SQL = "SELECT hadm_id, poe_id FROM prescriptions WHERE hadm_id IS NOT NULL"


def stage_hosp_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stage the six inputs; one row per table with rows read and rows written."""
    rows = []
    for name in STUDY_TABLES:
        read = read_table(spark, root, name, STUDY_COLUMNS_FOR_COUNT[name]).count()
        staged = stage_table(spark, root, name, base).count()
        rows.append((name, read, staged))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


STUDY_COLUMNS_FOR_COUNT = {
    "admissions": ["hadm_id"], "patients": ["subject_id"], "diagnoses_icd": ["hadm_id"],
    "procedures_icd": ["hadm_id"], "prescriptions": ["hadm_id"], "labevents": ["hadm_id"],
}

STAGE_HOSP_TABLES_SQL = """
SELECT 'admissions' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL)::BIGINT AS rows_written FROM admissions
UNION ALL SELECT 'patients', count(*), count(subject_id) FROM patients
UNION ALL SELECT 'diagnoses_icd', count(*), count(hadm_id) FROM diagnoses_icd
UNION ALL SELECT 'procedures_icd', count(*), count(hadm_id) FROM procedures_icd
UNION ALL SELECT 'prescriptions', count(*), count(hadm_id) FROM prescriptions
UNION ALL SELECT 'labevents', count(*), count(hadm_id) FROM labevents
"""


def cohort_from_tables(codes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return co.build_cohort(
        tables["admissions"], tables["patients"], tables["diagnoses_icd"], codes,
        tables["procedures_icd"], tables["prescriptions"], tables["labevents"],
    )


def cohort_plan(spark: SparkSession, root: str) -> DataFrame:
    """The cohort as a lazy plan straight from the input tables (nothing written)."""
    tables = {name: study_table(spark, root, name) for name in STUDY_TABLES}
    return cohort_from_tables(read_table(spark, root, "comorbidity_codes"), tables)


def build_cohort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the six inputs, build the cohort, write it and read it back.

    The new table takes the place of earlier ones for all later jobs; results that still read an
    earlier one stay readable.
    """
    out = out or output_path(spark, root, _cohort_name(spark, root))
    return write_table(cohort_from_tables(read_table(spark, root, "comorbidity_codes"), stage_all(spark, root)), out)


def cohort_from_exports(spark: SparkSession, exports: str, codes: DataFrame) -> DataFrame:
    """The cohort of a folder of gzip CSV exports, with the comorbidity code table given apart."""
    return write_table(cohort_from_tables(codes, stage_all(spark, exports)), output_path(spark, exports, "cohort-from-exports"))


def _cohort_name(spark: SparkSession, root: str) -> str:
    """Name of the cohort of ``root``'s present files; other files give another."""
    return f"cohort-{input_state(spark, root, [*STUDY_TABLES, 'comorbidity_codes'])}"


def cohort_table(spark: SparkSession, root: str) -> DataFrame:
    """The written cohort of ``root``'s present files, built first when absent.

    Jobs downstream of the cohort (features, splits, metrics, models) start from this table
    instead of re-deriving the cohort from the raw inputs in every action.
    """
    path = newest_run(spark, runs_path(spark, root, _cohort_name(spark, root)))
    return spark.read.parquet(path) if path else build_cohort(spark, root)


_PROFILE_SELECT = ", ".join(f"p.{c}" for c in co.PROFILE_COLUMNS)

BUILD_COHORT_SQL = f"""
WITH {SQL_STAY_FEATURES_CTE}, {SQL_COMORBIDITY_CTE}, {SQL_STAY_EVENT_COUNTS_CTE}
SELECT f.hadm_id, f.subject_id, f.admittime, f.dischtime, f.admission_type, f.admission_location,
       f.discharge_location, f.insurance, f.next_admittime, f.days_to_next, f.readmitted_30, f.length,
       f.prev_length, f.No_of_admission, f.last_admittime, f.days_since_last,
       pt.gender, pt.anchor_age, {_PROFILE_SELECT},
       u.prev_num_procedures, u.prev_num_medications, u.prev_num_abnormal_labs
FROM stay_features_full f
LEFT JOIN patients pt USING (subject_id)
LEFT JOIN profile p USING (hadm_id)
LEFT JOIN util_hist u USING (hadm_id)
"""


def stays_with_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Surviving stays with their patient's gender and age (NULL when the patient is unknown)."""
    return co.surviving_demographics(stays(spark, root), study_table(spark, root, "patients"))


STAYS_WITH_DEMOGRAPHICS_SQL = """
SELECT a.hadm_id, a.subject_id, p.gender, p.anchor_age
FROM admissions a LEFT JOIN patients p USING (subject_id)
WHERE a.discharge_location IS DISTINCT FROM 'DIED' AND a.subject_id IS NOT NULL AND a.hadm_id IS NOT NULL
"""


def readmission_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by patient age band ('unknown' without an age)."""
    survivors = exclude_deaths(readmission_labels(stays(spark, root)))
    joined = co.attach_demographics(survivors, study_table(spark, root, "patients"))
    return (
        joined.withColumn("age_band", co.age_band("anchor_age"))
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


READMISSION_RATE_BY_AGE_BAND_SQL = f"""
WITH {SQL_LABELS_CTE},
b AS (
  SELECT l.readmitted_30,
    CASE WHEN p.anchor_age IS NULL THEN 'unknown'
         WHEN p.anchor_age < 30 THEN '18-29' WHEN p.anchor_age < 40 THEN '30-39'
         WHEN p.anchor_age < 50 THEN '40-49' WHEN p.anchor_age < 60 THEN '50-59'
         WHEN p.anchor_age < 70 THEN '60-69' WHEN p.anchor_age < 80 THEN '70-79'
         WHEN p.anchor_age < 90 THEN '80-89' ELSE '90+' END AS age_band
  FROM labels l LEFT JOIN patients p USING (subject_id)
  WHERE l.discharge_location IS DISTINCT FROM 'DIED'
)
SELECT age_band, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM b GROUP BY age_band
"""


def cohort_drift_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per anchor year group: cohort size, 30-day readmission rate and mean comorbidity score,
    to watch the cohort shift over time. Starts from the written cohort table."""
    cohort = cohort_table(spark, root).select("subject_id", "readmitted_30", "comorbidity_score")
    patients = read_table(spark, root, "patients", ["subject_id", "anchor_year_group"])
    return co.drift_by_year_group(cohort, patients)


COHORT_DRIFT_BY_YEAR_SQL = f"""
WITH c AS ({BUILD_COHORT_SQL})
SELECT coalesce(p.anchor_year_group, 'unknown') AS anchor_year_group, count(*)::BIGINT AS stays,
       sum(c.readmitted_30)::BIGINT AS readmissions, sum(c.readmitted_30) / count(*) AS rate,
       count(c.comorbidity_score)::BIGINT AS scored_stays, avg(c.comorbidity_score) AS mean_comorbidity_score
FROM c LEFT JOIN patients p USING (subject_id)
GROUP BY 1
"""
