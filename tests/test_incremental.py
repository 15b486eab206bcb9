from datetime import datetime

from pyspark.sql import functions as F

from wardflow.plans.incremental import merge_batch, only_listed
from wardflow.sources.staging import STUDY_TABLES
from wardflow.sources.tables import HOSP_SCHEMAS, STUDY_COLUMNS


def batch(spark, **tables):
    """Study inputs, empty but for the given rows (column name -> value)."""
    found = {}
    for name in STUDY_TABLES:
        columns = STUDY_COLUMNS[name][0]
        schema = [HOSP_SCHEMAS[name][c] for c in columns]
        rows = [tuple(row.get(c) for c in columns) for row in tables.get(name, [])]
        found[name] = spark.createDataFrame(rows, type(HOSP_SCHEMAS[name])(schema))
    return found


def stay(subject, hadm, day, where="HOME"):
    return {"subject_id": subject, "hadm_id": hadm, "admittime": datetime(2150, 1, day), "dischtime": datetime(2150, 1, day + 1), "discharge_location": where}


def test_later_versions_of_stays_replace_earlier_ones(spark, tmp_path):
    codes = spark.createDataFrame([("chf", 10, "I50", 7)], "condition string, icd_version int, code_prefix string, weight int")
    store = str(tmp_path)
    ids = lambda df: sorted((r.hadm_id, r.discharge_location, r.readmitted_30) for r in df.collect())
    first = batch(spark, admissions=[stay(1, 10, 1), stay(1, 11, 9), stay(2, 20, 1), stay(3, 30, 1)])
    assert ids(merge_batch(spark, store, first, codes, "a")) == [(10, "HOME", 1), (11, "HOME", 0), (20, "HOME", 0), (30, "HOME", 0)]
    # Stay 11 and patient 2's only stay now end in death; patient 3 is left alone.
    second = batch(spark, admissions=[stay(1, 11, 9, "DIED"), stay(2, 20, 1, "DIED")])
    for _ in range(2):  # a repeated batch changes nothing
        assert ids(merge_batch(spark, store, second, codes, "b")) == [(10, "HOME", 1), (30, "HOME", 0)]
    rows = spark.read.parquet(f"{store}/cohort")
    assert [r.merge for r in rows.where("subject_id = 3").collect()] == [1]
    # The first batch sent again does not bring back older versions.
    assert ids(merge_batch(spark, store, first, codes, "a")) == [(10, "HOME", 1), (30, "HOME", 0)]
    labs = batch(spark, labevents=[{"hadm_id": 10, "flag": "abnormal"}], admissions=[stay(1, 12, 20)])
    assert merge_batch(spark, store, labs, codes, "c").where(F.col("hadm_id") == 12).first().prev_num_abnormal_labs is None


def test_long_lists_of_ids_are_not_gathered_in_the_driver(spark, capsys):
    listed = only_listed(spark.range(9).toDF("hadm_id"), spark.range(3, 12).toDF("hadm_id"), "hadm_id")
    assert sorted(r.hadm_id for r in listed.collect()) == [3, 4, 5, 6, 7, 8]
    listed.explain()
    assert "Broadcast" not in capsys.readouterr().out
