import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow.functions.time import day_bucket
from wardflow.operators.sequence import hash_bucket, ordered_neighbours
from wardflow.operators.stats import exact_quantiles


def _events(spark, seed=0):
    """Made-up sequences: one hot entity holding a third of the rows, tied times, NULL values."""
    rng = np.random.default_rng(seed)
    rows = []
    base = dt.datetime(2110, 1, 1)
    for i in range(1500):
        ent = 0 if i % 3 == 0 else int(rng.integers(1, 60))
        t = base + dt.timedelta(hours=int(rng.integers(0, 24 * 400)) // 6 * 6)
        v = None if rng.random() < 0.1 else int(rng.integers(0, 5))
        rows.append((ent, i, t, v))
    return spark.createDataFrame(rows, "e long, id long, t timestamp_ntz, v long"), pd.DataFrame(rows, columns=["e", "id", "t", "v"])


@pytest.mark.parametrize("width", [1, 7, 100000])
def test_matches_single_window(spark, width):
    df, pdf = _events(spark)
    got = ordered_neighbours(
        df, ["e"], ["t", "id"], day_bucket("t", width),
        prev={"pv": "v", "pid": "id"}, nxt={"nid": "id"}, position="pos", running={"rs": "v"}, total="n",
    ).toPandas().set_index("id").sort_index()
    pdf = pdf.sort_values(["e", "t", "id"])
    g = pdf.groupby("e")
    want = pd.DataFrame({
        "id": pdf["id"],
        "pv": g["v"].shift(1),
        "pid": g["id"].shift(1),
        "nid": g["id"].shift(-1),
        "pos": g.cumcount(),
        "rs": g["v"].cumsum(),
        "n": g["id"].transform("size"),
    }).set_index("id").sort_index()
    for c in ["pv", "pid", "nid", "pos", "n"]:
        a = got[c].astype("float").fillna(-999).to_numpy()
        b = want[c].astype("float").fillna(-999).to_numpy()
        assert np.array_equal(a, b), c
    # running sum skips NULLs like SQL SUM (NULL until the first value)
    a = got["rs"].astype("float").fillna(-999).to_numpy()
    b = pdf.assign(rs=g["v"].transform(lambda s: s.fillna(0).cumsum().where(s.notna().cumsum() > 0)))
    b = b.set_index("id").sort_index()["rs"].astype("float").fillna(-999).to_numpy()
    assert np.array_equal(a, b)


def test_global_rank_by_hash(spark):
    df = spark.range(5000).withColumn("h", F.xxhash64("id"))
    got = ordered_neighbours(df, [], ["h", "id"], hash_bucket(F.col("h"), 6), position="pos", total="n").toPandas()
    want = got.sort_values(["h", "id"]).reset_index(drop=True)
    assert (want["pos"].to_numpy() == np.arange(5000)).all()
    assert (got["n"] == 5000).all()


def test_exact_quantiles_nearest_rank(spark):
    rng = np.random.default_rng(2)
    g = rng.integers(0, 4, 20000)
    v = np.round(rng.exponential(3.0, 20000), 1)  # many ties
    df = spark.createDataFrame(pd.DataFrame({"g": g, "v": v}))
    got = exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p01": 0.01}, buckets=20).toPandas().set_index("g")
    for key in range(4):
        s = np.sort(v[g == key])
        n = len(s)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p01", 0.01)):
            assert got.loc[key, name] == s[int(np.ceil(q * n)) - 1]
        assert got.loc[key, "stays"] == n


def test_exact_quantiles_of_one_dominant_value_and_unknown_values(spark):
    df = spark.range(9000).select(
        F.when(F.col("id") % 9 == 0, "rare").otherwise("common").alias("g"),
        F.when(F.col("id") % 9 == 1, F.col("id") * 1.0).otherwise(F.lit(5.0)).alias("v"),
    ).unionByName(spark.createDataFrame([("none", None), (None, 2.0), (None, None)], "g string, v double"))
    got = {r.g: (r.stays, r.p50, r.p95) for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    common = sorted([float(i) for i in range(9000) if i % 9 == 1] + [5.0] * 7000)
    assert got == {
        "common": (8000, 5.0, common[7599]), "rare": (1000, 5.0, 5.0), "none": (1, None, None), None: (2, 2.0, 2.0),
    }
