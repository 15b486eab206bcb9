"""Checks on a readmission model in use: patient groups, providers, calibration, reasons and drifting inputs."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.operators.metrics import grouped_auc, standin_predictions
from wardflow.operators.sequence import ordered_neighbours, with_value_bucket
from wardflow.operators.training import TrainedModel, balanced_logistic, fit_model, with_features
from wardflow.plans.cohort import cohort_table
from wardflow.plans.common import output_path, write_table
from wardflow.plans.evaluation import SQL_STANDIN_CTE
from wardflow.plans.validation import by_period, cross_validated_scores
from wardflow.session import run_dir
from wardflow.sources.tables import read_table


def subgroup_audit(preds: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """How predictions serve each value of each attribute; ``attributes`` maps names to SQL expressions."""
    pairs = ", ".join(f"struct('{name}' as attribute, cast({value} as string) as group_value)" for name, value in attributes.items())
    rows = preds.select("label", "prediction", "score", F.explode(F.expr(f"array({pairs})")).alias("g")).select("*", "g.*")
    keys, hit = ["attribute", "group_value"], F.col("prediction") == 1
    counts = rows.groupBy(*keys).agg(
        F.count("*").alias("stays"), F.count_if(F.col("label") == 1).alias("readmissions"), F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("label") == 1, hit.cast("int"))).alias("recall"),
        F.avg(F.when(F.col("label") == 0, hit.cast("int"))).alias("false_positive_rate"),
    )
    aucs = grouped_auc(rows, keys).select(F.col("attribute").alias("a"), F.col("group_value").alias("v"), "auc")
    return counts.join(aucs, (F.col("attribute") == F.col("a")) & F.col("group_value").eqNullSafe(F.col("v"))).drop("a", "v")


def prediction_subgroup_audit(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in scorer's results by gender, age, insurance and race, unknown values as groups of their own."""
    cohort = cohort_table(spark, root)
    races = read_table(spark, root, "admissions", ["hadm_id", "race"]).dropDuplicates(["hadm_id"])
    rows = standin_predictions(cohort).join(cohort.select("hadm_id", "gender", "anchor_age", "insurance"), "hadm_id").join(races, "hadm_id")
    return subgroup_audit(rows, {"gender": "gender", "age": "anchor_age div 10 * 10", "insurance": "insurance", "race": "race"})


PREDICTION_SUBGROUP_AUDIT_SQL = f"""
WITH {SQL_STANDIN_CTE},
known AS (
  SELECT p.*, c.gender, (c.anchor_age // 10 * 10)::VARCHAR AS age, c.insurance, a.race
  FROM preds p JOIN cohort c USING (hadm_id) JOIN (SELECT DISTINCT hadm_id, race FROM admissions) a USING (hadm_id)
),
rows AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS attribute, {c} AS group_value, label, prediction, score FROM known" for c in ("gender", "age", "insurance", "race"))}
),
pairs AS (
  SELECT p.attribute, p.group_value, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM rows p JOIN rows n ON p.attribute = n.attribute AND p.group_value IS NOT DISTINCT FROM n.group_value AND p.label = 1 AND n.label = 0
  GROUP BY ALL
)
SELECT r.attribute, r.group_value, count(*) AS stays, count(*) FILTER (WHERE label = 1) AS readmissions, avg(score)::DOUBLE AS mean_score,
       avg(prediction) FILTER (WHERE label = 1) AS recall, avg(prediction) FILTER (WHERE label = 0) AS false_positive_rate,
       any_value(auc)::DOUBLE AS auc
FROM rows r LEFT JOIN pairs q ON r.attribute = q.attribute AND r.group_value IS NOT DISTINCT FROM q.group_value
GROUP BY r.attribute, r.group_value
"""


def provider_readmission_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each admitting provider's readmissions against those expected for patients of the same risk.

    The risks come from a logistic regression over all stays without class weights, so they add
    up to the readmissions. Stays without a provider form a group of their own.
    """
    cohort = cohort_table(spark, root)
    model = fit_model(cohort, run_dir(spark, "risk-model"), balanced_logistic(cohort.count(), balanced=False))
    providers = read_table(spark, root, "admissions", ["hadm_id", "admit_provider_id"]).dropDuplicates(["hadm_id"])
    sums = model.score(cohort).join(providers, "hadm_id").groupBy("admit_provider_id").agg(
        F.count("*").alias("stays"), F.sum("label").alias("readmissions"), F.sum("score").alias("expected")
    )
    return sums.withColumn("ratio", F.col("readmissions") / F.col("expected"))


def calibrated_risk(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores with the risk they stand for: the best non-decreasing fit of the label; written as a table."""
    scored = VectorAssembler(inputCols=["score"], outputCol="scores").transform(cross_validated_scores(spark, root))
    model = IsotonicRegression(featuresCol="scores", labelCol="label", predictionCol="risk").fit(scored)
    return write_table(model.transform(scored).select("hadm_id", "label", "score", "risk"), output_path(spark, root, "calibrated-risk"))


def score_effects(model: TrainedModel, cohort: DataFrame) -> DataFrame:
    """``hadm_id, input, effect, reason_rank``: how much each input raises or lowers each stay's log-odds.

    ``model`` is a scaled logistic regression. A category's effect is the sum over its indicators.
    """
    scaler, regression = model.classifier.stages
    spread = [s or float("inf") for s in scaler.std.toArray().tolist()]
    parts = [F.struct(F.lit(c / s).alias("slope"), F.lit(m).alias("mean")) for c, s, m in zip(regression.coefficients.toArray().tolist(), spread, scaler.mean.toArray().tolist())]
    effects = F.zip_with(vector_to_array("features"), F.array(*parts), lambda x, part: (x - part["mean"]) * part["slope"])
    names = [*fx.NUMERIC, *(column for column, _ in model.vocabulary)]
    inputs = []
    for name in [*fx.NUMERIC, *fx.CATEGORICAL]:
        own = F.slice("effects", names.index(name) + 1 if name in names else 1, names.count(name))
        inputs.append(F.struct(F.lit(name).alias("input"), F.aggregate(own, F.lit(0.0), lambda a, b: a + b).alias("effect")))
    rows = with_features(fx.fill_missing(cohort), model.vocabulary).select("hadm_id", effects.alias("effects"))
    ranked = F.array_sort(F.array(*inputs), lambda a, b: F.when(a["effect"] > b["effect"], -1).when(a["effect"] < b["effect"], 1)
                          .when(a["input"] < b["input"], -1).otherwise(1))
    return rows.select("hadm_id", F.posexplode(ranked).alias("at", "r")).select("hadm_id", "r.input", "r.effect", (F.col("at") + 1).alias("reason_rank"))


def prediction_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why the newest period's stays score as they do, under the model of the earlier periods."""
    earlier, newest = by_period(spark, root)
    return score_effects(fit_model(earlier, run_dir(spark, "reasons-model")), newest)


def drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``input, drift, train_mean, new_mean`` between two tables of filled model inputs.

    Drift is the largest gap between the two running shares of a number's values, or half the sum
    of the gaps between a category's shares. Values are counted before they are compared.
    """
    rows = old.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
    sides = rows.agg(F.count_if(F.col("new") == 0), F.count_if(F.col("new") == 1)).first()
    gap = [F.try_divide(F.col(side), F.lit(n).cast("double")) for side, n in zip(("in_old", "in_new"), sides)]
    counts = [F.count_if(F.col("new") == i).alias(side) for i, side in enumerate(("in_old", "in_new"))]

    def counted(names, kind):
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast(kind).alias("value")) for c in names]))
        return rows.select("new", pairs.alias("v")).groupBy("v.input", "v.value").agg(*counts)

    numbers = ordered_neighbours(
        with_value_bucket(counted(fx.NUMERIC, "double"), "value", 256).withColumnsRenamed({"in_old": "o", "in_new": "n"}),
        ["input"], ["value"], bucket=F.col("__b"), running={"in_old": "o", "in_new": "n"},
    )
    means = [F.try_divide(F.sum(F.col("value") * F.col(side)), F.lit(n).cast("double")) for side, n in zip("on", sides)]
    numeric = numbers.groupBy("input").agg(F.max(F.abs(gap[0] - gap[1])).alias("drift"), means[0].alias("train_mean"), means[1].alias("new_mean"))
    categories = counted(fx.CATEGORICAL, "string").groupBy("input").agg((F.sum(F.abs(gap[0] - gap[1])) / 2).alias("drift"))
    return numeric.unionByName(categories, allowMissingColumns=True)


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input of the newest period's stays differs from the earlier periods'."""
    return drift(*map(fx.fill_missing, by_period(spark, root)))
