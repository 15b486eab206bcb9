"""Readmission classifiers on MLlib, trained on a shared, standardised training split.

Every model returns predictions ``(hadm_id, label, prediction, score)`` for the test split.
Regularisation follows the "C times the sum of weighted losses plus half the squared
norm" convention: MLlib averages the loss, so ``regParam = 1 / (C * sum of weights)``;
with balanced weights the sum of weights equals the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.operators.forest import forest_scores
from wardflow.operators.sequence import hash_bucket, ordered_neighbours


LEAST_ROWS, MOST_ROWS = 5_000, 500_000  # of a partition that iterative fits read


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """How many files training rows are written to: iterative fits launch one task per file and pass.

    Every core gets one, unless files would be so small that starting tasks takes longer than
    their work, or so large that a task can't hold its rows.
    """
    return max(1, min(-(-rows // LEAST_ROWS), max(spark.sparkContext.defaultParallelism, -(-rows // MOST_ROWS))))


@dataclass
class ModelData:
    """Standardised training and test rows with ``features`` vectors and ``weight``."""

    train: DataFrame
    test: DataFrame
    feature_names: list[str]
    negatives: int
    positives: int

    @property
    def n_train(self) -> int:
        return self.negatives + self.positives

    @property
    def ratio(self) -> float | None:
        return self.negatives / self.positives if self.positives else None


def prepare_model_data(
    cohort: DataFrame, split: DataFrame, vocab: list[tuple[str, str]], out: str | None = None
) -> ModelData:
    """Fill, encode and split the cohort; scale by training statistics; add balanced weights.

    The vocabulary is learned before the split, the scaler after it, on training rows only.
    When ``out`` is given the prepared rows are written there and read back, so every model
    trained afterwards starts from the same files.
    """
    rows = fx.fill_missing(cohort).join(split.select("hadm_id", "split"), "hadm_id")
    train = rows.where(F.col("split") == "train")
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    neg, pos = int(counts.get(0, 0)), int(counts.get(1, 0))
    n = neg + pos
    numbers = [(F.col(c) - F.lit(mean)) / F.lit(spread) for c, (mean, spread) in zip(fx.NUMERIC, fx.fit_scaler(train, fx.NUMERIC))]
    features = F.array(*numbers)
    if vocab:
        features = F.concat(features, _scaled_indicators(train, vocab))
    weight = F.when(F.col("label") == 1, F.lit(n / (2.0 * pos) if pos else 0.0)).otherwise(
        F.lit(n / (2.0 * neg) if neg else 0.0)
    )
    assembled = rows.select("hadm_id", "label", "split", array_to_vector(features).alias("features"), weight.alias("weight"))
    names = [*fx.NUMERIC, *(fx.indicator_name(c, v) for c, v in vocab)]
    if out:
        assembled.repartition(fit_partitions(cohort.sparkSession, rows.count())).write.mode("overwrite").partitionBy("split").parquet(out)
        assembled = cohort.sparkSession.read.parquet(out)
    train = assembled.where(F.col("split") == "train").drop("split")
    test = assembled.where(F.col("split") == "test").drop("split")
    return ModelData(train, test, names, neg, pos)


def _scaled_indicators(train: DataFrame, vocab: list[tuple[str, str]]) -> Column:
    return fx.per_value(
        fx.fit_indicators(train, vocab), "known:string,present:double,absent:double",
        lambda has, entry: F.when(has.eqNullSafe(entry["known"]), entry["present"]).otherwise(entry["absent"]),
    )


def _with_label_double(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


def probability_predictions(model, test: DataFrame) -> DataFrame:
    """``score`` = positive-class probability; ``prediction`` = 1 only when score > 0.5."""
    score = vector_to_array("probability")[1]
    return score_predictions(model.transform(test).select("hadm_id", "label", score.alias("score")))


def score_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("hadm_id", "label", (F.col("score") > 0.5).cast("int").alias("prediction"), "score")


def margin_predictions(model, test: DataFrame) -> DataFrame:
    """``score`` = signed margin; ``prediction`` = 1 only when it is positive."""
    margin = vector_to_array("rawPrediction")[1]
    return model.transform(test).select("hadm_id", "label", (margin > 0).cast("int").alias("prediction"), margin.alias("score"))


def logistic_regression(data: ModelData, C: float = 1.0, max_iter: int = 3000) -> DataFrame:
    """Class-balanced L2 logistic regression; intercept not penalised."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=max_iter,
        regParam=1.0 / (C * data.n_train), elasticNetParam=0.0, standardization=False,
        family="binomial", tol=1e-8,
    )
    model = lr.fit(_with_label_double(data.train))
    return probability_predictions(model, data.test)


def decision_tree(
    data: ModelData, max_depth: int = 10, seed: int = 42, max_bins: int = 128, leaf_share: float = 0.01
) -> DataFrame:
    """Class-balanced Gini tree; score is the weighted positive share of the leaf.

    A leaf holds at least ``leaf_share`` of the training rows: smaller ones follow chance.
    """
    dt = DecisionTreeClassifier(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxDepth=max_depth,
        impurity="gini", seed=seed, maxBins=max_bins, minInstancesPerNode=max(1, int(leaf_share * data.n_train)),
    )
    return probability_predictions(dt.fit(_with_label_double(data.train)), data.test)


def random_forest(
    data: ModelData, trees: int = 200, seed: int = 42, max_depth: int = 30, max_bins: int = 128
) -> DataFrame:
    """Class-balanced bootstrap forest, square-root feature sampling, grown to pure leaves or ``max_depth``."""
    weights = tuple(data.n_train / (2.0 * rows) if rows else 0.0 for rows in (data.negatives, data.positives))
    return score_predictions(forest_scores(data.train, data.test, weights, trees, max_depth, max_bins, seed))


def _svm(train: DataFrame, n: int, C: float, max_iter: int):
    svc = LinearSVC(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=max_iter,
        regParam=1.0 / (C * n), standardization=False, tol=1e-4,
    )
    return svc.fit(_with_label_double(train))


def linear_svm(data: ModelData, C: float = 0.1, max_iter: int = 3000) -> DataFrame:
    """Class-balanced linear SVM (hinge loss); ``score`` is the signed margin."""
    model = _svm(data.train, data.n_train, C, max_iter)
    return margin_predictions(model, data.test)


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: rows of each label, in seeded hash order, dealt round-robin to ``folds`` folds."""
    h = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col("hadm_id")))
    ranked = ordered_neighbours(
        h, entity=["label"], order=["__h", "hadm_id"], bucket=hash_bucket(F.col("__h")), position="__pos"
    )
    return ranked.withColumn("fold", F.pmod(F.col("__pos"), F.lit(folds)).cast("int")).drop("__h", "__pos")


def _balanced(df: DataFrame) -> tuple[DataFrame, int]:
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    neg, pos = int(counts.get(0, 0)), int(counts.get(1, 0))
    if not neg or not pos:
        raise ValueError("a calibration fold lacks one of the two classes")
    n = neg + pos
    w = F.when(F.col("label") == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * neg)))
    return df.withColumn("weight", w), n


def _calibration_fold(train: DataFrame, f: int, C: float, max_iter: int):
    """Fit the balanced SVM without fold ``f`` and Platt's sigmoid on fold ``f``'s margins."""
    fit_rows, n = _balanced(train.where(F.col("fold") != f))
    svc = _svm(fit_rows, n, C, max_iter)
    held = svc.transform(train.where(F.col("fold") == f)).select(
        "label", vector_to_array("rawPrediction")[1].alias("m")
    )
    k = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    p, q = int(k.get(1, 0)), int(k.get(0, 0))
    if not p or not q:
        raise ValueError("a calibration fold lacks one of the two classes")
    t = F.when(F.col("label") == 1, F.lit((p + 1.0) / (p + 2.0))).otherwise(F.lit(1.0 / (q + 2.0)))
    doubled = held.select("m", t.alias("t")).select(
        "m", F.explode(F.array(
            F.struct(F.lit(1.0).alias("y"), F.col("t").alias("w")),
            F.struct(F.lit(0.0).alias("y"), (1 - F.col("t")).alias("w")),
        )).alias("r")
    ).select(F.col("r.y").alias("y"), F.col("r.w").alias("w"), "m")
    sig = LogisticRegression(
        featuresCol="mv", labelCol="y", weightCol="w", regParam=0.0, standardization=False,
        maxIter=200, tol=1e-10, family="binomial",
    ).fit(VectorAssembler(inputCols=["m"], outputCol="mv").transform(doubled))
    return svc, float(sig.coefficients[0]), float(sig.intercept)


def calibrated_svm(
    data: ModelData, C: float = 0.1, folds: int = 5, max_iter: int = 3000, seed: int = 42
) -> DataFrame:
    """Linear SVM calibrated by Platt's sigmoid over stratified folds; scores averaged.

    For each fold: fit the balanced SVM on the other folds, fit a sigmoid of the margin on
    the held-out fold with targets (P+1)/(P+2) and 1/(N+2) (each held-out row enters twice,
    as label 1 with weight t and as label 0 with weight 1 - t). The class weights apply to
    the SVM only. The folds are independent Spark jobs and are submitted concurrently; the
    test rows are then scored by all fold models in one pass.
    """
    from concurrent.futures import ThreadPoolExecutor

    train = stratified_folds(data.train.drop("weight"), folds, seed).persist()
    try:
        with ThreadPoolExecutor(max_workers=folds) as pool:
            fitted = list(pool.map(lambda f: _calibration_fold(train, f, C, max_iter), range(folds)))
    finally:
        train.unpersist()
    scored = data.test.select("hadm_id", "label", "features")
    probs = []
    for f, (svc, a, b) in enumerate(fitted):
        svc = svc.copy().setRawPredictionCol(f"__raw{f}").setPredictionCol(f"__pred{f}")
        scored = svc.transform(scored)
        margin = vector_to_array(f"__raw{f}")[1]
        probs.append(1.0 / (1.0 + F.exp(-(F.lit(a) * margin + F.lit(b)))))
    score = sum(probs, F.lit(0.0)) / float(folds)
    return scored.select("hadm_id", "label", score.alias("score")).select(
        "hadm_id", "label", (F.col("score") > 0.5).cast("int").alias("prediction"), "score"
    )


def boosted_trees_classifier(
    rounds: int = 200, learning_rate: float = 0.1, max_depth: int = 4, seed: int = 42, max_bins: int = 128, label: str = "label"
) -> GBTClassifier:
    """Shallow trees are walked anew for each level: that is faster than keeping every row's node between levels."""
    return GBTClassifier(
        featuresCol="features", labelCol=label, weightCol="weight", maxIter=rounds, stepSize=learning_rate,
        maxDepth=max_depth, seed=seed, lossType="logistic", maxBins=max_bins, checkpointInterval=10, cacheNodeIds=False,
    )


def boosted_trees(
    data: ModelData, rounds: int = 200, learning_rate: float = 0.1, max_depth: int = 4, seed: int = 42,
    max_bins: int = 128,
) -> DataFrame:
    """Log-loss gradient boosting; positives weighted by negatives / positives, negatives by 1."""
    ratio = data.ratio or 1.0
    train = data.train.withColumn("weight", F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))
    gbt = boosted_trees_classifier(rounds, learning_rate, max_depth, seed, max_bins, label="label_d")
    return probability_predictions(gbt.fit(_with_label_double(train)), data.test)


def logistic_coefficients(data_all: DataFrame, names: list[str], n: int, C: float = 1.0, max_iter: int = 3000):
    """Fit the balanced L2 logistic regression on ``data_all``; return (feature, coefficient) rows."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=max_iter,
        regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False, family="binomial", tol=1e-10,
    )
    model = lr.fit(_with_label_double(data_all))
    coefs = [float(x) for x in model.coefficients.toArray()]
    return [("(intercept)", float(model.intercept))] + list(zip(names, coefs))
