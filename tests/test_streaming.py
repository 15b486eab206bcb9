import os
import tempfile

import pyarrow.parquet as pq

from wardflow.plans import episodes as epj
from wardflow.plans import events as evj
from wardflow.plans.validation import temporal_validation
from wardflow.streaming import labels as label_stream
from wardflow.streaming import lab_counts
from wardflow.streaming import scores as score_stream
from tests.compare import assert_same


def _split_files(src: str, dst: str, parts: int, order_by: str | None = None, reverse: bool = False):
    """Cut a table into ``parts`` files in ``dst`` (made up arrival batches for the test)."""
    t = pq.read_table(src)
    if order_by:
        t = t.sort_by([(order_by, "descending" if reverse else "ascending")])
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def test_lab_counts_stream_restart_matches_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="labstream-")
    staging, source = os.path.join(work, "all"), os.path.join(work, "src")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_files(os.path.join(odd, "labevents.parquet"), staging, 4)
    # first two files arrive, the job runs and stops
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    lab_counts.start(spark, source, f"{work}/result", f"{work}/ckpt", files_per_trigger=1).awaitTermination()
    # the rest arrive; the job restarts from its checkpoint, then runs once more with nothing new
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    lab_counts.start(spark, source, f"{work}/result", f"{work}/ckpt", files_per_trigger=1).awaitTermination()
    lab_counts.start(spark, source, f"{work}/result", f"{work}/ckpt").awaitTermination()
    assert_same(lab_counts.result(spark, f"{work}/result"), odd, evj.ABNORMAL_LAB_COUNTS_SQL, ["hadm_id"])


def test_label_stream_out_of_order_matches_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="staystream-")
    staging, source = os.path.join(work, "all"), os.path.join(work, "src")
    os.makedirs(staging)
    os.makedirs(source)
    # latest stays arrive first, so earlier stays arrive after their successors
    files = _split_files(os.path.join(odd, "admissions.parquet"), staging, 3, order_by="admittime", reverse=True)
    os.link(files[0], os.path.join(source, os.path.basename(files[0])))
    label_stream.start(spark, source, f"{work}/store", f"{work}/ckpt").awaitTermination()
    for f in files[1:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    label_stream.start(spark, source, f"{work}/store", f"{work}/ckpt", files_per_trigger=1).awaitTermination()
    assert_same(label_stream.result(spark, f"{work}/store"), odd, epj.READMISSION_LABELS_SQL, ["hadm_id"])


def test_stream_jobs_over_table(spark, sf001):
    assert_same(lab_counts.stream_abnormal_lab_counts(spark, sf001), sf001, evj.ABNORMAL_LAB_COUNTS_SQL, ["hadm_id"])
    assert_same(label_stream.stream_readmission_labels(spark, sf001), sf001, epj.READMISSION_LABELS_SQL, ["hadm_id"])


def test_discharge_scores_do_not_depend_on_arrival(spark, odd):
    work = tempfile.mkdtemp(prefix="scorestream-")
    staging, source = os.path.join(work, "all"), os.path.join(work, "src")
    os.makedirs(staging)
    os.makedirs(source)
    prepared = score_stream.prepare(spark, odd)
    # Later stays arrive first, one delivery comes twice, and the job stops in between.
    files = _split_files(os.path.join(odd, "admissions.parquet"), staging, 3, order_by="admittime", reverse=True)
    os.link(files[0], os.path.join(source, "first.parquet"))
    score_stream.start(spark, source, prepared, f"{work}/store", f"{work}/ckpt").awaitTermination()
    early = dict(score_stream.result(spark, f"{work}/store").select("hadm_id", "score").collect())
    for name, file in {"again": files[0], "second": files[1], "third": files[2]}.items():
        os.link(file, os.path.join(source, f"{name}.parquet"))
    score_stream.start(spark, source, prepared, f"{work}/store", f"{work}/ckpt", files_per_trigger=1).awaitTermination()
    found = {r.hadm_id: r for r in score_stream.result(spark, f"{work}/store").collect()}
    expected = {r.hadm_id: r.score for r in temporal_validation(spark, odd).collect()}
    assert set(found) == set(expected)
    assert all(abs(found[stay].score - score) < 1e-4 for stay, score in expected.items())
    assert any(abs(found[stay].score - score) > 1e-3 for stay, score in early.items())  # revised by earlier stays
    owners = dict(spark.read.parquet(f"{odd}/admissions.parquet").select("hadm_id", "subject_id").collect())
    assert all(r.subject_id == owners[stay] for stay, r in found.items())
