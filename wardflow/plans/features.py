"""Feature-preparation jobs over the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.plans.cohort import BUILD_COHORT_SQL, cohort_table


def fill_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of every cohort stay with a first-admission flag and missing numbers filled."""
    return fx.fill_missing(cohort_table(spark, root))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Observed values of the four categorical inputs in indicator order."""
    return fx.category_vocabulary(cohort_table(spark, root))


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """0/1 indicator per stay and category value (long form), none dropped."""
    cohort = cohort_table(spark, root)
    return fx.one_hot_long(cohort, fx.collect_vocabulary(cohort))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready features in long form: 39 filled numeric inputs then indicators, with the label."""
    cohort = cohort_table(spark, root)
    return fx.feature_matrix_long(fx.fill_missing(cohort), fx.collect_vocabulary(cohort))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split of cohort stays: exactly ceil(n / 5) test stays, seed 22."""
    return fx.holdout_split(cohort_table(spark, root))


def holdout_split_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split by patient (about a fifth of patients in test), seed 22."""
    return fx.holdout_split_by_group(cohort_table(spark, root))


def _train_labels(spark: SparkSession, root: str) -> DataFrame:
    cohort = cohort_table(spark, root)
    split = fx.holdout_split(cohort)
    return cohort.select("hadm_id", F.col("readmitted_30").alias("label")).join(
        split.where(F.col("split") == "train"), "hadm_id"
    )


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature matrix scaled by the training split's mean and population deviation."""
    cohort = cohort_table(spark, root)
    return fx.standardize(fx.fill_missing(cohort), fx.collect_vocabulary(cohort), fx.holdout_split(cohort))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights n / (2 * class rows) over the training split."""
    return fx.balanced_class_weights(_train_labels(spark, root))


def imbalance_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Negatives / positives over the training split."""
    return fx.imbalance_ratio(_train_labels(spark, root))


# ---- Reference SQL (DuckDB)

def _fill_sql() -> str:
    parts = ["hadm_id", "readmitted_30::INT AS label"] + fx.CATEGORICAL
    for c in fx.NUMERIC:
        if c == "is_first_admission":
            parts.append("CASE WHEN days_since_last IS NULL THEN 1.0 ELSE 0.0 END AS is_first_admission")
        else:
            parts.append(f"coalesce(CAST({c} AS DOUBLE), {fx.SPECIAL_FILLS.get(c, 0.0)}) AS {c}")
    return ",\n  ".join(parts)


SQL_FEATURES_CTE = f"""
cohort AS ({BUILD_COHORT_SQL}),
filled AS (SELECT {_fill_sql()} FROM cohort),
vocab_long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cohort" for c in fx.CATEGORICAL)}
),
vocab AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INT) AS position
  FROM (SELECT DISTINCT column_name, value FROM vocab_long WHERE value IS NOT NULL)
),
cats_long AS (
  {" UNION ALL ".join(f"SELECT hadm_id, '{c}' AS column_name, {c} AS value FROM cohort" for c in fx.CATEGORICAL)}
),
onehot AS (
  SELECT c.hadm_id, v.column_name || '_' || v.value AS feature,
         CASE WHEN c.value = v.value THEN 1.0 ELSE 0.0 END AS value
  FROM cats_long c JOIN vocab v USING (column_name)
),
numeric_long AS (
  {" UNION ALL ".join(f"SELECT hadm_id, '{c}' AS feature, {c} AS value FROM filled" for c in fx.NUMERIC)}
)"""

FILL_MISSING_FEATURES_SQL = f"WITH {SQL_FEATURES_CTE} SELECT * FROM filled"
CATEGORY_VOCABULARY_SQL = f"WITH {SQL_FEATURES_CTE} SELECT column_name, value, position FROM vocab"
ONE_HOT_CATEGORIES_SQL = f"WITH {SQL_FEATURES_CTE} SELECT hadm_id, feature, value FROM onehot"
FEATURE_MATRIX_SQL = f"""
WITH {SQL_FEATURES_CTE}
SELECT l.hadm_id, l.feature, l.value, f.label
FROM (SELECT * FROM numeric_long UNION ALL SELECT * FROM onehot) l JOIN filled f USING (hadm_id)
"""
