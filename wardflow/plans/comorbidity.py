"""Jobs over coded diagnoses: Elixhauser flags, van Walraven scores and condition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators import comorbidity as cm
from wardflow.operators import episodes as ep
from wardflow.plans.common import SQL_LABELS_CTE, rate, stays
from wardflow.sources.tables import read_table


def _dx(spark, root):
    return read_table(spark, root, "diagnoses_icd", ["hadm_id", "icd_code", "icd_version"])


def _codes(spark, root):
    return read_table(spark, root, "comorbidity_codes")


def elixhauser_flags_icd9(spark: SparkSession, root: str) -> DataFrame:
    """31 condition flags per stay from ICD-9 codes."""
    return cm.flags_for_version(_dx(spark, root), _codes(spark, root), 9)


def elixhauser_flags_icd10(spark: SparkSession, root: str) -> DataFrame:
    """31 condition flags per stay from ICD-10 codes."""
    return cm.flags_for_version(_dx(spark, root), _codes(spark, root), 10)


def van_walraven_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted comorbidity score per stay and ICD version, severity hierarchy applied."""
    return cm.scores_by_version(_dx(spark, root), _codes(spark, root))


def comorbidity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stay: flags and score combined over ICD-9 and ICD-10 by maximum."""
    return cm.comorbidity_profile(_dx(spark, root), _codes(spark, root))


def _long_flags(profile: DataFrame) -> DataFrame:
    return profile.unpivot("hadm_id", cm.CONDITIONS, "condition", "flag")


def _all_conditions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cm.CONDITIONS], "condition string")


def condition_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Stays and distinct patients carrying each condition, and the share of profiled stays."""
    profile = comorbidity_profile(spark, root)
    with_all = profile.withColumn("__all", F.lit(1))
    long = with_all.unpivot("hadm_id", cm.CONDITIONS + ["__all"], "condition", "flag").where(F.col("flag") == 1)
    subjects = stays(spark, root).select("hadm_id", "subject_id")
    counted = long.join(subjects, "hadm_id", "left").groupBy("condition").agg(
        F.count(F.lit(1)).alias("stays"), F.countDistinct("subject_id").alias("patients")
    )
    # The "__all" pseudo-condition counts every profiled stay; the share's denominator is
    # read from it with a window over the 32 result rows.
    names = spark.createDataFrame([(c,) for c in cm.CONDITIONS + ["__all"]], "condition string")
    per = names.join(counted, "condition", "left").withColumn(
        "__total", F.max(F.when(F.col("condition") == "__all", F.col("stays"))).over(Window.partitionBy())
    )
    return per.where(F.col("condition") != "__all").select(
        "condition",
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        F.try_divide(F.coalesce("stays", F.lit(0)).cast("double"), F.col("__total").cast("double")).alias("share"),
    )


def readmission_rate_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays carrying each condition (all 31 listed)."""
    survivors = ep.exclude_deaths(ep.readmission_labels(stays(spark, root))).select("hadm_id", "readmitted_30")
    long = _long_flags(comorbidity_profile(spark, root)).where(F.col("flag") == 1)
    counted = long.join(survivors, "hadm_id", "inner").groupBy("condition").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").alias("readmissions")
    )
    per = _all_conditions(spark).join(counted, "condition", "left")
    return per.select(
        "condition",
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce("readmissions", F.lit(0)).cast("bigint").alias("readmissions"),
    ).withColumn("rate", rate())


SCORE_BANDS = [("negative", None, 0), ("0", 0, 1), ("1-4", 1, 5), ("5-9", 5, 10), ("10-14", 10, 15), ("15+", 15, None)]


def score_band(score) -> F.Column:
    """Band of a comorbidity score; 'none' when the stay has no profile."""
    s = F.col(score) if isinstance(score, str) else score
    expr = F.when(s.isNull(), F.lit("none"))
    for name, lo, hi in SCORE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (s >= lo)
        if hi is not None:
            cond = cond & (s < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def readmission_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by comorbidity score band."""
    survivors = ep.exclude_deaths(ep.readmission_labels(stays(spark, root))).select("hadm_id", "readmitted_30")
    profile = comorbidity_profile(spark, root).select("hadm_id", "comorbidity_score")
    joined = survivors.join(profile, "hadm_id", "left").withColumn("score_band", score_band("comorbidity_score"))
    return (
        joined.groupBy("score_band")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


def readmission_rate_by_comorbidity_count(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by how many of the 31 conditions the stay carries
    ('0' to '5', '6+'; 'none' for stays without coded diagnoses)."""
    survivors = ep.exclude_deaths(ep.readmission_labels(stays(spark, root))).select("hadm_id", "readmitted_30")
    profile = comorbidity_profile(spark, root)
    count = sum((F.col(c) for c in cm.CONDITIONS[1:]), F.col(cm.CONDITIONS[0]))
    counted = profile.select("hadm_id", count.alias("conditions"))
    band = (
        F.when(F.col("conditions").isNull(), F.lit("none"))
        .when(F.col("conditions") >= 6, F.lit("6+"))
        .otherwise(F.col("conditions").cast("string"))
    )
    joined = survivors.join(counted, "hadm_id", "left").withColumn("condition_count", band)
    return (
        joined.groupBy("condition_count")
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


def unmatched_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """Normalised diagnosis codes that match no comorbidity prefix of their version."""
    dx = read_table(spark, root, "diagnoses_icd", ["hadm_id", "icd_code", "icd_version"])
    return cm.unmatched_codes(dx, _codes(spark, root))


# ---- Reference SQL (DuckDB). Matching is written with starts_with over all code-table rows.

def _norm_sql(col: str) -> str:
    return f"replace(upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '.', '')"


def _flag_cols_sql(prefix: str = "") -> str:
    return ",\n  ".join(
        f"max(CASE WHEN condition = '{c}' THEN 1 ELSE 0 END)::INT AS {prefix}{c}" for c in cm.CONDITIONS
    )


def _weight_cols_sql() -> str:
    return ",\n  ".join(f"max(CASE WHEN condition = '{c}' THEN weight END) AS w_{c}" for c in cm.CONDITIONS)


def _score_sql() -> str:
    masked = {low: high for high, low in cm.SCORE_HIERARCHY.items()}
    terms = []
    for c in cm.CONDITIONS:
        cond = f"{c} = 1" + (f" AND {masked[c]} = 0" if c in masked else "")
        terms.append(f"CASE WHEN {cond} THEN coalesce(w_{c}, 0) ELSE 0 END")
    return "(" + " + ".join(terms) + ")::INT"


SQL_COMORBIDITY_CTE = f"""
dxn AS (
  SELECT hadm_id, icd_version, {_norm_sql('icd_code')} AS code
  FROM diagnoses_icd WHERE hadm_id IS NOT NULL AND icd_version IN (9, 10)
),
dxm AS (
  SELECT d.hadm_id, d.icd_version, c.condition, c.weight
  FROM dxn d LEFT JOIN comorbidity_codes c
    ON c.icd_version = d.icd_version AND d.code IS NOT NULL AND starts_with(d.code, c.code_prefix)
),
fv AS (
  SELECT hadm_id, icd_version,
  {_flag_cols_sql()},
  {_weight_cols_sql()}
  FROM dxm GROUP BY hadm_id, icd_version
),
sv AS (SELECT *, {_score_sql()} AS score FROM fv),
profile AS (
  SELECT hadm_id, {", ".join(f"max({c})::INT AS {c}" for c in cm.CONDITIONS)}, max(score)::INT AS comorbidity_score
  FROM sv GROUP BY hadm_id
)"""

_FLAG_LIST = ", ".join(cm.CONDITIONS)

ELIXHAUSER_FLAGS_ICD9_SQL = f"WITH {SQL_COMORBIDITY_CTE} SELECT hadm_id, {_FLAG_LIST} FROM fv WHERE icd_version = 9"
ELIXHAUSER_FLAGS_ICD10_SQL = f"WITH {SQL_COMORBIDITY_CTE} SELECT hadm_id, {_FLAG_LIST} FROM fv WHERE icd_version = 10"
VAN_WALRAVEN_SCORES_SQL = f"WITH {SQL_COMORBIDITY_CTE} SELECT hadm_id, icd_version, score FROM sv"
COMORBIDITY_PROFILE_SQL = f"WITH {SQL_COMORBIDITY_CTE} SELECT hadm_id, {_FLAG_LIST}, comorbidity_score FROM profile"

_CONDITION_VALUES = ", ".join(f"('{c}')" for c in cm.CONDITIONS)
_PROFILE_LONG = " UNION ALL ".join(f"SELECT hadm_id, '{c}' AS condition FROM profile WHERE {c} = 1" for c in cm.CONDITIONS)

CONDITION_PREVALENCE_SQL = f"""
WITH {SQL_COMORBIDITY_CTE},
conds AS (SELECT * FROM (VALUES {_CONDITION_VALUES}) t(condition)),
long AS ({_PROFILE_LONG}),
c AS (SELECT l.condition, count(*) AS stays, count(DISTINCT a.subject_id) AS patients
      FROM long l LEFT JOIN admissions a USING (hadm_id) GROUP BY l.condition)
SELECT conds.condition, coalesce(c.stays, 0)::BIGINT AS stays, coalesce(c.patients, 0)::BIGINT AS patients,
       coalesce(c.stays, 0) / (SELECT count(*) FROM profile) AS share
FROM conds LEFT JOIN c USING (condition)
"""

READMISSION_RATE_BY_CONDITION_SQL = f"""
WITH {SQL_LABELS_CTE}, {SQL_COMORBIDITY_CTE},
conds AS (SELECT * FROM (VALUES {_CONDITION_VALUES}) t(condition)),
long AS ({_PROFILE_LONG}),
surv AS (SELECT hadm_id, readmitted_30 FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'),
c AS (SELECT l.condition, count(*) AS stays, sum(s.readmitted_30) AS readmissions
      FROM long l JOIN surv s USING (hadm_id) GROUP BY l.condition)
SELECT conds.condition, coalesce(c.stays, 0)::BIGINT AS stays, coalesce(c.readmissions, 0)::BIGINT AS readmissions,
       CASE WHEN coalesce(c.stays, 0) = 0 THEN NULL ELSE c.readmissions / c.stays END AS rate
FROM conds LEFT JOIN c USING (condition)
"""

READMISSION_RATE_BY_SCORE_BAND_SQL = f"""
WITH {SQL_LABELS_CTE}, {SQL_COMORBIDITY_CTE},
surv AS (SELECT hadm_id, readmitted_30 FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'),
b AS (
  SELECT s.readmitted_30,
    CASE WHEN p.comorbidity_score IS NULL THEN 'none'
         WHEN p.comorbidity_score < 0 THEN 'negative'
         WHEN p.comorbidity_score = 0 THEN '0'
         WHEN p.comorbidity_score <= 4 THEN '1-4'
         WHEN p.comorbidity_score <= 9 THEN '5-9'
         WHEN p.comorbidity_score <= 14 THEN '10-14'
         ELSE '15+' END AS score_band
  FROM surv s LEFT JOIN profile p USING (hadm_id)
)
SELECT score_band, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM b GROUP BY score_band
"""

UNMATCHED_DIAGNOSIS_CODES_SQL = f"""
WITH d AS (SELECT icd_version, {_norm_sql('icd_code')} AS code, hadm_id FROM diagnoses_icd
           WHERE icd_version IN (9, 10) AND icd_code IS NOT NULL)
SELECT icd_version::INT AS icd_version, code, count(*)::BIGINT AS rows, count(DISTINCT hadm_id)::BIGINT AS stays
FROM d
WHERE NOT EXISTS (SELECT 1 FROM comorbidity_codes c WHERE c.icd_version = d.icd_version AND starts_with(d.code, c.code_prefix))
GROUP BY icd_version, code
"""

_CONDITION_SUM = " + ".join(f"p.{c}" for c in cm.CONDITIONS)

READMISSION_RATE_BY_COMORBIDITY_COUNT_SQL = f"""
WITH {SQL_LABELS_CTE}, {SQL_COMORBIDITY_CTE},
surv AS (SELECT hadm_id, readmitted_30 FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'),
b AS (
  SELECT s.readmitted_30, CASE WHEN p.hadm_id IS NULL THEN 'none'
                               WHEN {_CONDITION_SUM} >= 6 THEN '6+'
                               ELSE CAST({_CONDITION_SUM} AS VARCHAR) END AS condition_count
  FROM surv s LEFT JOIN profile p USING (hadm_id)
)
SELECT condition_count, count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions,
       sum(readmitted_30) / count(*) AS rate
FROM b GROUP BY condition_count
"""
