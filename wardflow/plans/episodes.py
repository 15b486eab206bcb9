"""Jobs over the stays table: labels, history features, stay length and readmission reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import episodes as ep
from wardflow.operators.stats import approx_quantiles, exact_quantiles
from wardflow.plans.common import (
    SQL_LABELS_CTE,
    SQL_STAY_FEATURES_CTE,
    rate,
    sql_fraction_days,
    stays,
)


def readmission_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every stay with its next admission, days to it and the 30-day readmission label."""
    labelled = ep.readmission_labels(stays(spark, root))
    return labelled.select("hadm_id", "subject_id", "next_admittime", "days_to_next", "readmitted_30")


READMISSION_LABELS_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT hadm_id, subject_id, next_admittime, days_to_next, readmitted_30 FROM labels
"""


def exclude_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Stays not discharged as 'DIED' (unknown discharge location kept)."""
    return ep.exclude_deaths(stays(spark, root)).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "discharge_location"
    )


EXCLUDE_DEATHS_SQL = """
SELECT subject_id, hadm_id, admittime, dischtime, discharge_location
FROM admissions
WHERE discharge_location IS DISTINCT FROM 'DIED' AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
"""


def length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Length of every stay in fractional days, negative when it ends before it starts."""
    return ep.with_length(stays(spark, root)).select("hadm_id", "length")


LENGTH_OF_STAY_SQL = f"""
SELECT hadm_id, {sql_fraction_days('admittime', 'dischtime')} AS length
FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
"""


def _survivor_history(spark: SparkSession, root: str) -> DataFrame:
    return ep.survivor_history(ep.with_length(ep.exclude_deaths(stays(spark, root))))


def previous_length(spark: SparkSession, root: str) -> DataFrame:
    """Length of the patient's previous surviving stay, for each surviving stay."""
    return _survivor_history(spark, root).select("hadm_id", "prev_length")


def prior_admission_count(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based count of the patient's earlier surviving stays."""
    return _survivor_history(spark, root).select("hadm_id", "No_of_admission")


def days_since_last(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since the patient's previous surviving admission."""
    return _survivor_history(spark, root).select("hadm_id", "last_admittime", "days_since_last")


PREVIOUS_LENGTH_SQL = f"WITH {SQL_STAY_FEATURES_CTE} SELECT hadm_id, prev_length FROM stay_features_full"
PRIOR_ADMISSION_COUNT_SQL = f"WITH {SQL_STAY_FEATURES_CTE} SELECT hadm_id, No_of_admission FROM stay_features_full"
DAYS_SINCE_LAST_SQL = (
    f"WITH {SQL_STAY_FEATURES_CTE} SELECT hadm_id, last_admittime, days_since_last FROM stay_features_full"
)


def stay_features(spark: SparkSession, root: str) -> DataFrame:
    """Labels over all stays, then length and history over surviving stays."""
    return ep.stay_features(stays(spark, root))


STAY_FEATURES_SQL = f"""
WITH {SQL_STAY_FEATURES_CTE}
SELECT hadm_id, subject_id, admittime, dischtime, admission_type, admission_location,
       discharge_location, insurance, next_admittime, days_to_next, readmitted_30, length,
       prev_length, No_of_admission, last_admittime, days_since_last
FROM stay_features_full
"""


def _surviving_labelled(spark: SparkSession, root: str) -> DataFrame:
    return ep.exclude_deaths(ep.readmission_labels(stays(spark, root)))


def _rate_by(df: DataFrame, *keys) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


def readmission_rate_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    """Stays, readmissions and 30-day readmission rate of surviving stays per admission type."""
    return _rate_by(_surviving_labelled(spark, root), "admission_type")


READMISSION_RATE_BY_ADMISSION_TYPE_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT admission_type, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'
GROUP BY admission_type
"""


def readmission_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend of surviving stays and their readmission rate, by month of admission."""
    df = _surviving_labelled(spark, root).select(
        F.year("admittime").alias("admit_year"), F.month("admittime").alias("admit_month"), "readmitted_30"
    )
    return _rate_by(df, "admit_year", "admit_month")


READMISSION_RATE_BY_MONTH_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT CAST(year(admittime) AS INT) AS admit_year, CAST(month(admittime) AS INT) AS admit_month,
       count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions, sum(readmitted_30) / count(*) AS rate
FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'
GROUP BY 1, 2
"""


def readmission_rate_by_insurance(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays per insurance; stays without insurance form the NULL group."""
    return _rate_by(_surviving_labelled(spark, root), "insurance")


READMISSION_RATE_BY_INSURANCE_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT insurance, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'
GROUP BY insurance
"""


def patient_stay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: stays, deaths, readmissions and first and last admission time."""
    labelled = ep.readmission_labels(stays(spark, root))
    return labelled.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count(F.when(F.col("discharge_location") == ep.DEATH_LOCATION, 1)).alias("deaths"),
        F.sum("readmitted_30").cast("bigint").alias("readmissions"),
        F.min("admittime").alias("first_admittime"),
        F.max("admittime").alias("last_admittime"),
    )


PATIENT_STAY_SUMMARY_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT subject_id, count(*)::BIGINT AS stays,
       count(*) FILTER (WHERE discharge_location = 'DIED')::BIGINT AS deaths,
       sum(readmitted_30)::BIGINT AS readmissions,
       min(admittime) AS first_admittime, max(admittime) AS last_admittime
FROM labels GROUP BY subject_id
"""


def readmission_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Chains of stays where each begins within 30 days of the previous discharge."""
    return ep.readmission_episodes(ep.readmission_labels(stays(spark, root)))


READMISSION_EPISODES_SQL = f"""
WITH {SQL_LABELS_CTE},
marked AS (
  SELECT *, CASE WHEN lag(readmitted_30) OVER w IS NULL OR lag(readmitted_30) OVER w = 0 THEN 1 ELSE 0 END AS starts
  FROM labels WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS episode_no
  FROM marked
)
SELECT subject_id, episode_no, arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id,
       count(*)::BIGINT AS stays, min(admittime) AS start_time,
       arg_max(dischtime, (admittime, hadm_id)) AS end_time
FROM numbered GROUP BY subject_id, episode_no
"""


def frequent_readmitters(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` patients with the most stays followed by a 30-day readmission (a top-k report)."""
    labelled = ep.readmission_labels(stays(spark, root))
    per_patient = labelled.groupBy("subject_id").agg(
        F.sum("readmitted_30").cast("bigint").alias("readmissions"),
        F.count(F.lit(1)).alias("stays"),
    )
    ranked = per_patient.orderBy(F.col("readmissions").desc(), F.col("subject_id").asc()).limit(top)
    # ``top`` rows at most: numbering them needs no distributed sort.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("readmissions").desc(), F.col("subject_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "subject_id", "readmissions", "stays"
    )


FREQUENT_READMITTERS_SQL = f"""
WITH {SQL_LABELS_CTE},
p AS (SELECT subject_id, sum(readmitted_30)::BIGINT AS readmissions, count(*)::BIGINT AS stays
      FROM labels GROUP BY subject_id)
SELECT CAST(row_number() OVER (ORDER BY readmissions DESC, subject_id) AS INT) AS rank,
       subject_id, readmissions, stays
FROM p ORDER BY readmissions DESC, subject_id LIMIT 20
"""


def length_of_stay_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, shortest and longest stay length per admission type (all stays)."""
    return (
        ep.with_length(stays(spark, root))
        .groupBy("admission_type")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.avg("length").alias("mean_length"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL = f"""
WITH l AS (SELECT admission_type, {sql_fraction_days('admittime', 'dischtime')} AS length
           FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL)
SELECT admission_type, count(*)::BIGINT AS stays, avg(length) AS mean_length,
       min(length) AS min_length, max(length) AS max_length
FROM l GROUP BY admission_type
"""

LOS_QUANTILES = {"p50_length": 0.5, "p90_length": 0.9}


def length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of stay length per admission type."""
    df = ep.with_length(stays(spark, root)).select("admission_type", "length")
    return exact_quantiles(df, ["admission_type"], "length", LOS_QUANTILES)


LENGTH_OF_STAY_QUANTILES_SQL = f"""
WITH l AS (SELECT admission_type, {sql_fraction_days('admittime', 'dischtime')} AS length
           FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL),
r AS (SELECT admission_type, length,
             row_number() OVER (PARTITION BY admission_type ORDER BY length) AS rn,
             count(*) OVER (PARTITION BY admission_type) AS n
      FROM l)
SELECT admission_type, max(n)::BIGINT AS stays,
       min(length) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_length,
       min(length) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_length
FROM r GROUP BY admission_type
"""


def approx_length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stay length per admission type (rank error 1e-4)."""
    df = ep.with_length(stays(spark, root)).select("admission_type", "length")
    return approx_quantiles(df, ["admission_type"], "length", LOS_QUANTILES)


def readmission_rate_by_discharge_location(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays per discharge location (unknown location as NULL group)."""
    return _rate_by(_surviving_labelled(spark, root), "discharge_location")


READMISSION_RATE_BY_DISCHARGE_LOCATION_SQL = f"""
WITH {SQL_LABELS_CTE}
SELECT discharge_location, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'
GROUP BY discharge_location
"""


def readmission_rate_by_prior_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by the number of earlier surviving stays (0..4, '5+')."""
    df = ep.stay_features(stays(spark, root))
    band = F.when(F.col("No_of_admission") >= 5, F.lit("5+")).otherwise(F.col("No_of_admission").cast("string"))
    return _rate_by(df.withColumn("prior_admissions", band), "prior_admissions")


READMISSION_RATE_BY_PRIOR_ADMISSIONS_SQL = f"""
WITH {SQL_STAY_FEATURES_CTE}
SELECT CASE WHEN No_of_admission >= 5 THEN '5+' ELSE CAST(No_of_admission AS VARCHAR) END AS prior_admissions,
       count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions, sum(readmitted_30) / count(*) AS rate
FROM stay_features_full GROUP BY 1
"""


def days_to_readmission(spark: SparkSession, root: str) -> DataFrame:
    """How soon readmissions come: surviving stays followed by a 30-day readmission, counted by
    whole days from discharge to the next admission (-1 for overlapping stays), with each
    day's share and the running share."""
    return ep.readmission_delay_histogram(_surviving_labelled(spark, root))


DAYS_TO_READMISSION_SQL = f"""
WITH {SQL_LABELS_CTE},
h AS (SELECT greatest(days_to_next, -1)::BIGINT AS days_to_next, count(*)::BIGINT AS readmissions
      FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED' AND readmitted_30 = 1 GROUP BY 1)
SELECT days_to_next, readmissions, readmissions / sum(readmissions) OVER () AS share,
       sum(readmissions) OVER (ORDER BY days_to_next) / sum(readmissions) OVER () AS cumulative_share
FROM h
"""


def readmission_rate_by_length_band(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by stay-length band ('<1', '1-3', '3-7', '7-14',
    '14+' days), to see whether short stays come back more often."""
    df = ep.with_length(_surviving_labelled(spark, root))
    return _rate_by(df.withColumn("length_band", ep.length_band("length")), "length_band")


READMISSION_RATE_BY_LENGTH_BAND_SQL = f"""
WITH {SQL_LABELS_CTE},
b AS (SELECT readmitted_30, {sql_fraction_days('admittime', 'dischtime')} AS length
      FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED')
SELECT CASE WHEN length < 1 THEN '<1' WHEN length < 3 THEN '1-3' WHEN length < 7 THEN '3-7'
            WHEN length < 14 THEN '7-14' ELSE '14+' END AS length_band,
       count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions, sum(readmitted_30) / count(*) AS rate
FROM b GROUP BY 1
"""
