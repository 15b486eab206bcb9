import math

import pytest
from pyspark.sql import functions as F

from wardflow.operators import features as fx
from wardflow.plans import cohort as cj
from wardflow.plans import features as fj
from tests.compare import assert_same

CASES = [
    ("fill_missing_features", fj.FILL_MISSING_FEATURES_SQL, ["hadm_id"]),
    ("category_vocabulary", fj.CATEGORY_VOCABULARY_SQL, ["column_name", "value"]),
    ("one_hot_categories", fj.ONE_HOT_CATEGORIES_SQL, ["hadm_id", "feature"]),
    ("feature_matrix", fj.FEATURE_MATRIX_SQL, ["hadm_id", "feature"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(fj, name)(spark, root), root, sql, key)


def test_holdout_split_exact_and_stable(spark, sf001):
    cohort = cj.cohort_plan(spark, sf001)
    n = cohort.count()
    a = fx.holdout_split(cohort).toPandas().set_index("hadm_id")["split"]
    b = fx.holdout_split(cohort.repartition(3).orderBy(F.rand(7))).toPandas().set_index("hadm_id")["split"]
    assert len(a) == n
    assert (a == "test").sum() == math.ceil(0.2 * n)
    assert a.sort_index().equals(b.sort_index())


def test_holdout_split_ignores_label(spark, sf001):
    cohort = cj.cohort_plan(spark, sf001)
    flipped = cohort.withColumn("readmitted_30", 1 - F.col("readmitted_30"))
    a = fx.holdout_split(cohort).toPandas().set_index("hadm_id")["split"].sort_index()
    b = fx.holdout_split(flipped).toPandas().set_index("hadm_id")["split"].sort_index()
    assert a.equals(b)


def test_split_by_patient_disjoint(spark, sf001):
    s = fj.holdout_split_by_patient(spark, sf001).toPandas()
    per = s.groupby("subject_id")["split"].nunique()
    assert (per == 1).all()
    share = (s.groupby("subject_id")["split"].first() == "test").mean()
    assert 0.15 <= share <= 0.25


def test_standardize_uses_train_stats(spark, sf001):
    out = fj.standardize_features(spark, sf001).toPandas()
    cohort = cj.cohort_plan(spark, sf001)
    long = fx.feature_matrix_long(fx.fill_missing(cohort), fx.collect_vocabulary(cohort)).toPandas()
    m = long.merge(out[["hadm_id", "split"]].drop_duplicates(), on="hadm_id")
    train = m[m.split == "train"].groupby("feature")["value"].agg(["mean", lambda s: s.std(ddof=0)])
    train.columns = ["m", "s"]
    j = m.merge(out, on=["hadm_id", "feature"], suffixes=("", "_z")).merge(train, left_on="feature", right_index=True)
    s = j["s"].where(j["s"] != 0, 1.0)
    assert ((j["value"] - j["m"]) / s - j["value_z"]).abs().max() < 1e-9


def test_weights_and_ratio(spark, sf001):
    w = {r.label: r for r in fj.balanced_class_weights(spark, sf001).collect()}
    n = sum(r.rows for r in w.values())
    for r in w.values():
        assert abs(r.weight - n / (2 * r.rows)) < 1e-12
    r = fj.imbalance_ratio(spark, sf001).collect()[0]
    assert r.negatives == w[0].rows and r.positives == w[1].rows
    assert abs(r.ratio - r.negatives / r.positives) < 1e-12
