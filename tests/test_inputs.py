import gzip

import duckdb
import pytest

from tests.conftest import data_root
from wardflow.operators import features as fx
from wardflow.operators.utilization import COUNT_COLUMNS, attach_previous_counts
from wardflow.plans import cohort as cohort_jobs
from wardflow.plans import events as event_jobs
from wardflow.plans import features as feature_jobs
from wardflow.sources.tables import NULL_TOKENS, read_table
from wardflow.streaming import lab_counts, labels

TABLES = ["admissions", "patients", "diagnoses_icd", "procedures_icd", "prescriptions", "labevents", "comorbidity_codes"]


def copy_as_csv(source: str, target, names=TABLES, rows: int = 1_000_000) -> None:
    for name in names:
        duckdb.sql(f"COPY (SELECT * FROM '{source}/{name}.parquet' LIMIT {rows}) TO '{target}/{name}.csv.gz' (HEADER, COMPRESSION gzip, NULLSTR 'NULL')")


def test_gzip_csv_gives_the_same_cohort(spark, tmp_path):
    root = data_root("sf0.001")
    copy_as_csv(root, tmp_path)
    url = f"file://{tmp_path}"
    expected, got = (cohort_jobs.cohort_plan(spark, r).drop("length", "prev_length") for r in (root, url))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    codes = read_table(spark, url, "diagnoses_icd", ["icd_code"])
    assert codes.where("icd_code like '0%'").count() == read_table(spark, root, "diagnoses_icd", ["icd_code"]).where("icd_code like '0%'").count() > 0


def test_new_files_give_a_new_cohort(spark, tmp_path):
    copy_as_csv(data_root("sf0.001"), tmp_path)
    before = cohort_jobs.cohort_table(spark, str(tmp_path)).count()
    copy_as_csv(data_root("sf0.001"), tmp_path, ["admissions"], rows=40)
    assert 0 < cohort_jobs.cohort_table(spark, str(tmp_path)).count() < before


def test_ten_thousand_and_one_categories(spark, sf001):
    cohort = cohort_jobs.cohort_table(spark, sf001).limit(3).drop("insurance").crossJoin(
        spark.range(1).selectExpr("'plan 7' as insurance")
    )
    vocab = [("gender", "F"), *(("insurance", f"plan {i}") for i in range(10_001))]
    long = fx.one_hot_long(cohort, vocab)
    assert long.count() == 3 * 10_002
    assert long.where("value = 1 and feature like 'insurance%'").select("feature").distinct().collect()[0][0] == "insurance_plan 7"


def test_first_stays_are_spread_over_tasks(spark):
    stays = spark.range(8_000).selectExpr("id as hadm_id", "if(id % 2 = 0, null, id - 1) as prev_hadm_id")
    counts = spark.range(8_000).selectExpr("id as hadm_id", *[f"id as {c}" for c in COUNT_COLUMNS])
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = attach_previous_counts(stays, counts)
        sizes = [len(part) for part in joined.rdd.glom().collect()]
        assert max(sizes) < 2 * sum(sizes) / len(sizes)
        assert joined.where("prev_num_procedures <=> if(hadm_id % 2 = 0, null, hadm_id - 1)").count() == 8_000
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_csv_text_is_read_as_it_was_written(spark, tmp_path):
    kept = [" NA ", "042", 'says "no", then\nleaves\r\n  early', "na", "Null", "\\N", "a\\", "é,;'", "-", "0", "#"]
    rows = [f'{i},"{text.replace(chr(34), chr(34) * 2)}",x\n' for i, text in enumerate([*kept, *NULL_TOKENS])]
    rows += [f"{100 + i},{text},x\n" for i, text in enumerate(NULL_TOKENS)]
    with gzip.open(tmp_path / "diagnoses_icd.csv.gz", "wt", encoding="utf-8", newline="") as f:
        f.write("hadm_id,icd_code,extra\n" + "".join(rows))
    found = dict(read_table(spark, str(tmp_path), "diagnoses_icd", ["hadm_id", "icd_code"]).collect())
    assert [found[i] for i in range(len(kept))] == kept
    assert len(found) == len(kept) + 2 * len(NULL_TOKENS) == sum(v is None for v in found.values()) + len(kept)


def test_a_time_that_cannot_be_read_fails(spark, tmp_path):
    (tmp_path / "admissions.csv").write_text("hadm_id,admittime\n1,2130-01-02 03:04:05.000006\n2,soon\n")
    times = read_table(spark, str(tmp_path), "admissions", ["admittime", "hadm_id"])
    assert times.where("hadm_id = 1").first().admittime.microsecond == 6
    with pytest.raises(Exception, match="admissions.admittime can't be read"):
        times.collect()


def test_results_outlive_a_rebuild(spark, tmp_path):
    copy_as_csv(data_root("sf0.001"), tmp_path)
    staged = cohort_jobs.load_patients(spark, str(tmp_path))
    split = feature_jobs.holdout_split(spark, str(tmp_path))
    assert cohort_jobs.build_cohort(spark, str(tmp_path)).count() == split.count() and staged.count() > 0


def test_streams_follow_a_replaced_file(spark, tmp_path):
    for rows in (40, 90):
        for name in ("labevents", "admissions"):
            duckdb.sql(f"COPY (SELECT * FROM '{data_root('sf0.001')}/{name}.parquet' LIMIT {rows}) TO '{tmp_path}/{name}.parquet'")
        labs = lab_counts.stream_abnormal_lab_counts(spark, str(tmp_path))
        assert sorted(labs.collect()) == sorted(event_jobs.abnormal_lab_counts(spark, str(tmp_path)).collect())
        assert labels.stream_readmission_labels(spark, str(tmp_path)).count() == min(rows, spark.read.parquet(f"{tmp_path}/admissions.parquet").count())
