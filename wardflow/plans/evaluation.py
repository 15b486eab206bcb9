"""Metric jobs. Each evaluates the model-free stand-in scorer over every cohort stay, so the
metric code is checked independently of any trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import metrics as mx
from wardflow.plans.cohort import BUILD_COHORT_SQL, cohort_table


def _preds(spark: SparkSession, root: str) -> DataFrame:
    return mx.standin_predictions(cohort_table(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    return mx.classification_report(_preds(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve (ties count half)."""
    return mx.roc_auc(_preds(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve points thinned to the corners, with the origin."""
    return mx.roc_curve(_preds(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the four (label, prediction) cells."""
    return mx.confusion_matrix(_preds(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC from a histogram of 2,000 score bins."""
    return mx.approx_roc_auc(_preds(spark, root))


SQL_STANDIN_CTE = f"""
cohort AS ({BUILD_COHORT_SQL}),
preds AS (
  SELECT hadm_id, readmitted_30::INT AS label, least(No_of_admission, 10) / 10.0 AS score,
         CASE WHEN least(No_of_admission, 10) / 10.0 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM cohort
),
sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM preds GROUP BY score)"""

CONFUSION_MATRIX_SQL = f"""
WITH {SQL_STANDIN_CTE},
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT g.label::INT AS label, g.prediction::INT AS prediction,
       (SELECT count(*) FROM preds p WHERE p.label = g.label AND p.prediction = g.prediction)::BIGINT AS count
FROM grid g
"""

ROC_AUC_SQL = f"""
WITH {SQL_STANDIN_CTE},
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM sc),
pairs AS (SELECT sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS num
          FROM sc a, sc b)
SELECT P::BIGINT AS positives, N::BIGINT AS negatives, CASE WHEN P * N > 0 THEN num / (P * N) END AS auc
FROM t, pairs
"""

ROC_CURVE_SQL = f"""
WITH {SQL_STANDIN_CTE},
c AS (
  SELECT score, pos, neg,
         sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fps,
         sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps,
         row_number() OVER (ORDER BY score DESC) AS i, count(*) OVER () AS m,
         lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg
  FROM sc
),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM sc),
kept AS (SELECT * FROM c WHERE i = 1 OR i = m OR next_pos <> pos OR next_neg <> neg)
SELECT 0 AS point, 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INT), score, fps / N, tps / P FROM kept, t
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SQL_STANDIN_CTE},
k AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM preds),
c AS (
  SELECT '0' AS row_name, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r, tn + fp AS s, tp + fp + fn + tn AS n FROM k
  UNION ALL
  SELECT '1', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, tp + fn, tp + fp + fn + tn FROM k
),
cf AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM c)
SELECT row_name, p AS precision, r AS recall, f AS f1, s::BIGINT AS support FROM cf
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), (tp + fp + fn + tn)::BIGINT FROM k
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), max(n)::BIGINT FROM cf
UNION ALL SELECT 'weighted avg', sum(p * s) / max(n), sum(r * s) / max(n), sum(f * s) / max(n), max(n)::BIGINT FROM cf
"""
