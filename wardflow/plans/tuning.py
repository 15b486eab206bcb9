"""Choose a classifier's settings on some patients and test the choice once on others."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.operators.metrics import grouped_auc, roc_auc
from wardflow.operators.training import TrainedModel, balanced_logistic, training_rows
from wardflow.plans.cohort import cohort_table
from wardflow.plans.common import write_table
from wardflow.plans.validation import FOLDS, patient_fold
from wardflow.session import ensure_checkpoint_dir, run_dir

C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
FOLD_SEED = fx.SPLIT_SEED + 1  # folds are drawn apart from the test patients


@dataclass
class Tuned:
    """The chosen setting, its model fitted on all patients but the test ones, and the AUCs.

    ``fold_aucs`` maps each setting to the AUC of every fold, None where a fold has one class only.
    """

    chosen: Any
    model: TrainedModel
    fold_aucs: dict[Any, list[float | None]]
    test_auc: float | None

    def mean_auc(self, setting: Any) -> float | None:
        return mean_known(self.fold_aucs[setting])


def mean_known(values: list[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def tune(spark: SparkSession, root: str, candidates: Mapping[Any, Callable[[int], Estimator]], folds: int = FOLDS) -> Tuned:
    """Cross-validate candidate settings over patients and test the best one once.

    ``candidates`` maps a setting to a function that makes its classifier or pipeline for a
    number of training stays; any MLlib classifier will do. Every candidate sees the same folds,
    whose training stays are written once, with class weights of their own. Scaling belongs into
    the pipeline. The highest mean AUC wins, of equal ones the first.
    """
    ensure_checkpoint_dir(spark)
    cohort, folder = cohort_table(spark, root), run_dir(spark, "tuning")
    vocabulary = fx.collect_vocabulary(cohort)
    parts = fx.holdout_split_by_group(cohort).select("hadm_id", "split", patient_fold(folds, FOLD_SEED).alias("fold"))
    stays = write_table(fx.fill_missing(cohort).join(parts, "hadm_id"), f"{folder}/stays")
    search, test = (stays.where(F.col("split") == part) for part in ("train", "test"))
    settings = list(candidates)

    with ThreadPoolExecutor(folds) as pool:  # fits are independent jobs, each too small to fill a cluster
        numbers = range(1, folds + 1)
        prepared = dict(zip(numbers, pool.map(
            lambda fold: training_rows(search.where(F.col("fold") != fold), f"{folder}/train-{fold}", vocabulary), numbers
        )))

        def score(fold: int, place: int) -> DataFrame:
            rows = prepared[fold]
            model = rows.fit(candidates[settings[place]](rows.stays))
            return model.score_filled(search.where(F.col("fold") == fold), ["fold"]).withColumn("place", F.lit(place))

        fits = [pool.submit(partial(score, fold, place)) for fold in numbers for place in range(len(settings))]
        scored = reduce(DataFrame.unionByName, [fit.result() for fit in fits])
    found = grouped_auc(write_table(scored, f"{folder}/scores"), ["place", "fold"]).collect()  # one row per fit
    aucs = {(r["place"], r["fold"]): r["auc"] for r in found}
    fold_aucs = {setting: [aucs.get((place, fold)) for fold in numbers] for place, setting in enumerate(settings)}
    chosen = max(settings, key=lambda setting: mean_known(fold_aucs[setting]) or 0.0)

    everyone = training_rows(search, f"{folder}/train", vocabulary)
    model = everyone.fit(candidates[chosen](everyone.stays))
    model.save(spark, f"{folder}/model")
    test_auc = roc_auc(write_table(model.score_filled(test), f"{folder}/test-scores")).first()["auc"]
    return Tuned(chosen, model, fold_aucs, test_auc)


def tune_readmission_model(spark: SparkSession, root: str) -> DataFrame:
    """Search the penalty of the study's logistic regression; one row per value tried."""
    tuned = tune(spark, root, {c: partial(balanced_logistic, C=c) for c in C_VALUES})
    rows = [(c, tuned.mean_auc(c), int(c == tuned.chosen), tuned.test_auc if c == tuned.chosen else None) for c in C_VALUES]
    return spark.createDataFrame(rows, "c double, mean_auc double, chosen int, test_auc double")
