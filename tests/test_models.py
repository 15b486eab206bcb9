import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T
from wardflow.operators import models as ml


def _planted(spark, n_train=600, n_test=200, dims=6, seed=1, shuffle_labels=False):
    """Made-up rows with a planted signal: the label depends on the first two features."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n_train + n_test, dims))
    p = 1 / (1 + np.exp(-(1.5 * X[:, 0] - 1.0 * X[:, 1] - 0.8)))
    y = (rng.random(len(p)) < p).astype(int)
    if shuffle_labels:
        y = rng.permutation(y)
    X[:5, :] = X[n_train : n_train + 5, :]  # exact duplicates across the split: zero distances
    rows = [(int(i), int(y[i]), Vectors.dense(X[i].tolist())) for i in range(len(y))]
    schema = T.StructType([
        T.StructField("hadm_id", T.LongType()), T.StructField("label", T.IntegerType()),
        T.StructField("features", VectorUDT()),
    ])
    df = spark.createDataFrame(rows, schema)
    train = df.where(F.col("hadm_id") < n_train)
    test = df.where(F.col("hadm_id") >= n_train)
    neg = int((y[:n_train] == 0).sum())
    pos = int((y[:n_train] == 1).sum())
    n = neg + pos
    w = F.when(F.col("label") == 1, n / (2.0 * pos)).otherwise(n / (2.0 * neg))
    data = ml.ModelData(train.withColumn("weight", w), test.withColumn("weight", F.lit(1.0)), [f"x{i}" for i in range(dims)], neg, pos)
    return data, X, y


def _check_predictions(preds, n_test, probability=True):
    pdf = preds.toPandas()
    assert len(pdf) == n_test and pdf.hadm_id.is_unique
    if probability:
        assert ((pdf.score >= 0) & (pdf.score <= 1)).all()
        assert ((pdf.score > 0.5).astype(int) == pdf.prediction).all()


@pytest.fixture(scope="module")
def planted(spark):
    return _planted(spark)


def test_logistic_objective_matches_newton(spark, planted):
    data, X, y = planted
    Xtr, ytr = X[:600], y[:600]
    n = len(ytr)
    w = np.where(ytr == 1, n / (2.0 * ytr.sum()), n / (2.0 * (n - ytr.sum())))
    A = np.c_[Xtr, np.ones(n)]
    beta = np.zeros(A.shape[1])
    for _ in range(50):  # Newton on 1/2 |coef|^2 + C * sum w * logloss, C = 1, intercept unpenalised
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - ytr))
        g[:-1] += beta[:-1]
        H = A.T @ (A * (w * p * (1 - p))[:, None])
        H[:-1, :-1] += np.eye(A.shape[1] - 1)
        beta -= np.linalg.solve(H, g)
    rows = dict(ml.logistic_coefficients(data.train, data.feature_names, data.n_train))
    assert abs(rows["(intercept)"] - beta[-1]) < 1e-4
    for j, name in enumerate(data.feature_names):
        assert abs(rows[name] - beta[j]) < 1e-4


def test_stratified_folds_balanced(spark, planted):
    data, _, y = planted
    folds = ml.stratified_folds(data.train, 5).groupBy("fold", "label").count().toPandas()
    for lab in (0, 1):
        c = folds[folds.label == lab]["count"]
        assert c.max() - c.min() <= 1


def test_training_rows_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert ml.fit_partitions(spark, 0) == ml.fit_partitions(spark, 5_000) == 1
    assert ml.fit_partitions(spark, 5_000 * cores) == ml.fit_partitions(spark, 400_000 * cores) == cores
    assert ml.fit_partitions(spark, 1_000_000 * cores) == 2 * cores


def test_boosting_keeps_no_nodes_of_rows_between_levels(spark):
    assert not ml.boosted_trees_classifier().getCacheNodeIds()
