"""Model inputs from the cohort: imputation, category indicators, splits, scaling, weights.

The category vocabulary is the one piece of the data that must reach the driver: it
defines the width of the model input. It is collected once and put into the plan as a
constant, so every row-level step stays inside Spark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.comorbidity import CONDITIONS
from wardflow.operators.sequence import hash_bucket, ordered_neighbours

CATEGORICAL = ["gender", "admission_type", "admission_location", "insurance"]
# Paralysis is computed and scored but is not a model input.
MODEL_CONDITIONS = [c for c in CONDITIONS if c != "para"]
NUMERIC = (
    ["anchor_age"]
    + MODEL_CONDITIONS
    + ["comorbidity_score", "No_of_admission", "days_since_last", "prev_length",
       "prev_num_procedures", "prev_num_medications", "prev_num_abnormal_labs", "is_first_admission"]
)
# Missing values filled before the general zero fill.
SPECIAL_FILLS = {
    "days_since_last": -1.0,
    "prev_length": 0.0,
    "prev_num_procedures": 0.0,
    "prev_num_medications": 0.0,
    "prev_num_abnormal_labs": 0.0,
}
LABEL = "readmitted_30"
SPLIT_SEED = 22
TEST_FRACTION = 0.2


def fill_missing(cohort: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model inputs: label, the four categories as they are, 39 numeric inputs as doubles, then ``keep``.

    ``is_first_admission`` is decided before filling; ``days_since_last`` NULL -> -1,
    previous-stay values NULL -> 0, any other numeric NULL -> 0.
    """
    cols = [F.col("hadm_id"), F.col(LABEL).cast("int").alias("label")] + [F.col(c) for c in CATEGORICAL]
    for c in NUMERIC:
        if c == "is_first_admission":
            expr = F.col("days_since_last").isNull().cast("double")
        else:
            expr = F.coalesce(F.col(c).cast("double"), F.lit(SPECIAL_FILLS.get(c, 0.0)))
        cols.append(expr.alias(c))
    return cohort.select(*cols, *keep)


def category_vocabulary(cohort: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Distinct non-NULL values per categorical column, numbered in code-point order."""
    long = cohort.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")
    ).select("v.*")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def collect_vocabulary(cohort: DataFrame, columns: Sequence[str] = CATEGORICAL) -> list[tuple[str, str]]:
    """The vocabulary as ``[(column, value), ...]`` in indicator order.

    It is as wide as the model input, one entry per indicator, and does not grow with the stays.
    """
    order = {c: i for i, c in enumerate(columns)}
    rows = category_vocabulary(cohort, columns).collect()
    return [(r.column_name, r.value) for r in sorted(rows, key=lambda r: (order[r.column_name], r.position))]


def indicator_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def per_value(vocab: Sequence[tuple], fields: str, make: Callable[[Column, Column], Column]) -> Column:
    """``make(the row's category, entry)`` for each vocabulary entry, as one array.

    Entries are (column, *fields) and reach the plan as one constant per column, so that the
    plan stays small however many values a column has.
    """
    names = [f.split(":")[0] for f in fields.split(",")]
    parts = []
    for column in dict.fromkeys(entry[0] for entry in vocab):
        entries = json.dumps([dict(zip(names, entry[1:])) for entry in vocab if entry[0] == column])
        known = F.from_json(F.lit(entries), f"array<struct<{fields}>>")
        parts.append(F.transform(known, partial(make, F.col(column))))
    return F.concat(*parts) if parts else F.array()


def _indicator_rows(vocab: Sequence[tuple[str, str]]) -> Column:
    """(feature, value) for each vocabulary entry: 1.0 where the row has the value, else 0.0."""
    return per_value(
        [(c, indicator_name(c, v), v) for c, v in vocab], "feature:string,known:string",
        lambda has, entry: F.struct(entry["feature"].alias("feature"), has.eqNullSafe(entry["known"]).cast("double").alias("value")),
    )


def _to_long(df: DataFrame, features: Column, keep: Sequence[str]) -> DataFrame:
    return df.select(*keep, F.explode(features).alias("__fv")).select(*keep, "__fv.feature", "__fv.value")


def one_hot_long(cohort: DataFrame, vocab: Sequence[tuple[str, str]]) -> DataFrame:
    """``hadm_id, feature, value``: every indicator of every stay."""
    if not vocab:
        return cohort.select("hadm_id", F.lit("").alias("feature"), F.lit(0.0).alias("value")).limit(0)
    return _to_long(cohort, _indicator_rows(vocab), ["hadm_id"])


def feature_matrix_long(filled: DataFrame, vocab: Sequence[tuple[str, str]]) -> DataFrame:
    """Every model feature of every stay: 39 numeric inputs, then the indicators."""
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMERIC])
    if vocab:
        features = F.concat(features, _indicator_rows(vocab))
    return _to_long(filled, features, ["hadm_id", "label"]).select("hadm_id", "feature", "value", "label")


def split_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def holdout_split(
    df: DataFrame, key: str = "hadm_id", test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Exactly ceil(test_fraction * n) rows 'test', chosen by the lowest seeded hash of ``key``.

    Independent of row order, partitioning and the label. The global rank is computed
    without a single-partition sort (hash-range buckets, see operators.sequence).
    """
    h = df.select(key).withColumn("__h", split_hash(key, seed))
    ranked = ordered_neighbours(
        h, entity=[], order=["__h", key], bucket=hash_bucket(F.col("__h")), position="__pos", total="__n"
    )
    n_test = F.ceil(F.lit(test_fraction).cast("decimal(12,9)") * F.col("__n")).cast("bigint")
    return ranked.select(
        key, F.when(F.col("__pos") < n_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def holdout_split_by_group(
    df: DataFrame, group: str = "subject_id", key: str = "hadm_id",
    test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED,
) -> DataFrame:
    """Whole groups (patients) go to 'test' when their seeded hash falls in the lowest fraction."""
    scale = 1_000_000
    u = F.pmod(split_hash(group, seed), F.lit(scale))
    return df.select(
        key, group, F.when(u < int(test_fraction * scale), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def standardize(filled: DataFrame, vocab: Sequence[tuple[str, str]], split: DataFrame) -> DataFrame:
    """``hadm_id, split, feature, value``: (x - mean) / population deviation, both from 'train' rows.

    A deviation of 0 counts as 1. Rows are joined and scaled while there is one per stay, and
    then expanded to one per feature.
    """
    rows = filled.join(split.select("hadm_id", "split"), "hadm_id")
    train = rows.where(F.col("split") == "train")
    features = F.array(*[
        F.struct(F.lit(c).alias("feature"), ((F.col(c) - mean) / spread).alias("value"))
        for c, (mean, spread) in zip(NUMERIC, fit_scaler(train, NUMERIC))
    ])
    if vocab:
        scales = [(c, indicator_name(c, v), v, *scaled) for c, v, *scaled in fit_indicators(train, vocab)]
        features = F.concat(features, per_value(
            scales, "feature:string,known:string,present:double,absent:double",
            lambda has, entry: F.struct(
                entry["feature"].alias("feature"),
                F.when(has.eqNullSafe(entry["known"]), entry["present"]).otherwise(entry["absent"]).alias("value"),
            ),
        ))
    return _to_long(rows, features, ["hadm_id", "split"])


def fit_indicators(train: DataFrame, vocab: Sequence[tuple[str, str]]) -> list[tuple[str, str, float, float]]:
    """(column, value, scaled 1, scaled 0) per indicator. Its mean is its value's share of ``train``."""
    columns = list(dict.fromkeys(c for c, _ in vocab))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    counts = train.select(pairs.alias("v")).groupBy("v.column", "v.value").count().collect()
    seen = {(r["column"], r["value"]): r["count"] for r in counts}
    n = sum(count for (column, _), count in seen.items() if column == columns[0]) if columns else 0
    scales = []
    for column, value in vocab:
        mean = seen.get((column, value), 0) / max(n, 1)
        spread = (mean * (1 - mean)) ** 0.5 or 1.0
        scales.append((column, value, (1 - mean) / spread, -mean / spread))
    return scales


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> list[tuple[float, float]]:
    """Mean and population standard deviation (0 -> 1) of each column over ``train``.

    One aggregate; only 2 numbers per feature reach the driver.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c), F.stddev_pop(c)]
    row = train.agg(*aggs).collect()[0]
    out = []
    for i in range(len(cols)):
        m, s = row[2 * i], row[2 * i + 1]
        m = 0.0 if m is None else float(m)
        s = 1.0 if (s is None or s == 0) else float(s)
        out.append((m, s))
    return out


def balanced_class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label value: rows and weight n / (2 * rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias("label"), "rows", (n / (F.lit(2) * F.col("rows"))).cast("double").alias("weight")
    )


def imbalance_ratio(train: DataFrame, label: str = "label") -> DataFrame:
    """Negatives, positives and negatives / positives (NULL without positives)."""
    return train.agg(
        F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
    ).withColumn("ratio", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))
