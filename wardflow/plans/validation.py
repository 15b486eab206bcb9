"""Train and check readmission models beyond the study's one split: own classifiers, later patients, folds."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.operators.metrics import grouped_auc
from wardflow.operators.models import boosted_trees_classifier
from wardflow.operators.sequence import hash_bucket, next_in_circle
from wardflow.operators.training import TrainedModel, fit_model, load_model
from wardflow.plans.cohort import cohort_table
from wardflow.plans.common import write_table
from wardflow.session import ensure_checkpoint_dir, run_dir
from wardflow.sources.tables import read_table

FOLDS = 5
EXCHANGES = 5


@dataclass
class Trained:
    """A fitted model, its scores of the held-out stays, and the training stays' negatives per positive."""

    model: TrainedModel
    predictions: DataFrame

    @property
    def ratio(self) -> float:
        return self.model.ratio


def train_and_score(
    spark: SparkSession, root: str, classifier: Estimator | None = None, test_share: float = fx.TEST_FRACTION, seed: int | None = None
) -> Trained:
    """Train any MLlib classifier or pipeline on a part of the cohort and score the rest.

    ``ceil(test_share * stays)`` stays are held out, the same ones for the same seed. A scaler
    belongs into the caller's pipeline, so that it learns from training stays only. The default
    is the study's logistic regression and a new draw each time.
    """
    ensure_checkpoint_dir(spark)
    cohort, folder = cohort_table(spark, root), run_dir(spark, "trained")
    split = fx.holdout_split(cohort, test_fraction=test_share, seed=random.randrange(1 << 31) if seed is None else seed)
    split = write_table(split, f"{folder}/split")
    train, test = (cohort.join(split.where(F.col("split") == part), "hadm_id", "left_semi") for part in ("train", "test"))
    model = fit_model(train, f"{folder}/train", classifier, fx.collect_vocabulary(cohort))
    return Trained(model, write_table(model.score(test), f"{folder}/predictions"))


def naive_bayes_readmission(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes, a model of few passes over the data, trained on 70 per cent of the stays."""
    classifier = NaiveBayes(modelType="gaussian", weightCol="weight")
    return train_and_score(spark, root, classifier, test_share=0.3, seed=7).predictions


def by_period(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cohort stays of earlier anchor year groups, and those of the newest group that has any."""
    periods = read_table(spark, root, "patients", ["subject_id", "anchor_year_group"]).dropna()
    stays = cohort_table(spark, root).join(periods, "subject_id")
    newest = stays.agg(F.max("anchor_year_group")).first()[0]
    return stays.where(F.col("anchor_year_group") < newest), stays.where(F.col("anchor_year_group") == newest)


def temporal_validation(spark: SparkSession, root: str) -> DataFrame:
    """Train on patients of earlier periods, store the model, reload it and score the newest period's stays."""
    earlier, newest = by_period(spark, root)
    folder = run_dir(spark, "temporal-validation")
    fit_model(earlier, f"{folder}/train").save(spark, f"{folder}/model")
    return write_table(load_model(spark, f"{folder}/model").score(newest), f"{folder}/scores")


def patient_fold(folds: int = FOLDS, seed: int = fx.SPLIT_SEED):
    """A patient's fold from 1 to ``folds``, by a seeded hash of the patient alone."""
    return (F.pmod(fx.split_hash("subject_id", seed), F.lit(folds)) + 1).cast("int")


def cross_validated_scores(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Score every cohort stay with a model that never saw its patient.

    The AUC of each fold, and of all stays together (fold NULL), is written beside the scores.
    """
    cohort, folder = cohort_table(spark, root).withColumn("fold", patient_fold(folds)), run_dir(spark, "cross-validation")
    vocabulary = fx.collect_vocabulary(cohort)

    def score(fold: int) -> DataFrame:
        inside = cohort.where(F.col("fold") == fold)
        model = fit_model(cohort.where(F.col("fold") != fold), f"{folder}/train-{fold}", vocabulary=vocabulary)
        return model.score(inside).join(inside.select("hadm_id", "subject_id", "fold"), "hadm_id")

    with ThreadPoolExecutor(folds) as pool:  # the folds' fits are independent jobs
        scored = reduce(DataFrame.unionByName, pool.map(score, range(1, folds + 1)))
    scored = write_table(scored.select("hadm_id", "subject_id", "fold", "label", "prediction", "score"), f"{folder}/scores")
    fold_aucs(scored).coalesce(1).write.parquet(f"{folder}/auc")
    return scored


def fold_aucs(scored: DataFrame) -> DataFrame:
    """``fold, positives, negatives, auc`` of cross-validated scores; fold NULL stands for all stays."""
    return grouped_auc(scored.withColumn("fold", F.explode(F.array("fold", F.lit(None).cast("int")))), ["fold"])


def exchanged_inputs(test: DataFrame, exchanges: int, seed: int = fx.SPLIT_SEED) -> DataFrame:
    """Every stay of ``test`` once per exchange, with the model inputs of another stay as ``other``.

    In each exchange the stays stand in a random order of their own, and each takes the values
    of the next, the last those of the first: every value is used once.
    """
    inputs = F.struct(*fx.NUMERIC, *fx.CATEGORICAL)
    rows = test.withColumn("inputs", inputs).withColumn("exchange", F.explode(F.sequence(F.lit(1), F.lit(exchanges))))
    rows = rows.withColumn("drawn", F.xxhash64(F.lit(seed), "exchange", "hadm_id"))
    return next_in_circle(rows, ["exchange"], ["drawn", "hadm_id"], hash_bucket(F.col("drawn")), "inputs", "other")


def input_importance(spark: SparkSession, root: str, exchanges: int = EXCHANGES) -> DataFrame:
    """How much the boosted trees' test AUC falls when one input is exchanged between test stays.

    The trees are fitted once. A category is exchanged as a whole, before its indicators are made.
    """
    ensure_checkpoint_dir(spark)
    cohort, folder = cohort_table(spark, root), run_dir(spark, "input-importance")
    split = write_table(fx.holdout_split(cohort), f"{folder}/split")
    train, test = (cohort.join(split.where(F.col("split") == part), "hadm_id", "left_semi") for part in ("train", "test"))
    model = fit_model(train, f"{folder}/train", boosted_trees_classifier(), fx.collect_vocabulary(cohort))

    names = [*fx.NUMERIC, *fx.CATEGORICAL]
    rows = write_table(exchanged_inputs(fx.fill_missing(test), exchanges), f"{folder}/exchanged")
    inputs = F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, names))).alias("input")
    rows = rows.select("hadm_id", "label", "exchange", "inputs", "other", inputs).where("input is not null or exchange = 1")
    mixed = [F.when(F.col("input") == name, F.col(f"other.{name}")).otherwise(F.col(f"inputs.{name}")).alias(name) for name in names]
    scored = model.score_filled(rows.select("hadm_id", "label", "exchange", "input", *mixed), ["input", "exchange"])
    aucs = write_table(grouped_auc(write_table(scored, f"{folder}/scores"), ["input", "exchange"]), f"{folder}/auc")
    base = aucs.where("input is null").first()["auc"]
    drops = aucs.where("input is not null").groupBy("input").agg(F.avg(F.lit(base) - F.col("auc")).alias("auc_drop"))
    # One row per model input, so ranking them in one partition is cheap.
    rank = F.expr("row_number() over (order by auc_drop desc, input)").alias("importance_rank")
    return drops.select("input", F.lit(base).alias("base_auc"), (F.lit(base) - F.col("auc_drop")).alias("permuted_auc"), "auc_drop", rank)
