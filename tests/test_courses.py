import datetime
import re

import numpy as np
import pytest

from tests.compare import assert_same
from wardflow.operators.intervals import attribute_to_stays, merge_periods
from wardflow.plans import courses

CASES = [
    ("lab_stay_attribution", courses.LAB_STAY_ATTRIBUTION_SQL, ["labevent_id"]),
    ("medication_periods", courses.MEDICATION_PERIODS_SQL, ["hadm_id", "drug", "start_time"]),
    ("stay_lab_values", courses.STAY_LAB_VALUES_SQL, ["hadm_id", "itemid"]),
    ("lab_repeat_intervals", courses.LAB_REPEAT_INTERVALS_SQL, ["itemid"]),
    ("readmission_reasons", courses.READMISSION_REASONS_SQL, ["version", "category", "next_version", "next_category"]),
    ("patient_timeline", courses.PATIENT_TIMELINE_SQL, ["subject_id", "event_no"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(courses, name)(spark, root), root, sql, key)


def at(hours: float) -> datetime.datetime:
    return datetime.datetime(2130, 5, 1) + datetime.timedelta(hours=hours)


def test_periods_match_brute_force(spark):
    draw = np.random.default_rng(2)
    spans = [("a b"[i % 3 : i % 3 + 1], int(s), int(s + e)) for i, (s, e) in enumerate(zip(draw.integers(0, 2_000, 300), draw.integers(-3, 25, 300)))]
    spans += [("a", 2_100, 2_124), ("a", 2_124, 2_130), ("a", 2_131, 2_131)]  # touching, and of no length
    rows = [(k, at(s), at(e)) for k, s, e in spans] * 2 + [("a", None, at(1)), ("a", at(1), None)]
    found = merge_periods(spark.createDataFrame(rows, "k string, start_time timestamp_ntz, end_time timestamp_ntz"), ["k"])
    expected = []
    for key in {k for k, _, _ in spans}:
        periods = []
        for start, end in sorted((s, e) for k, s, e in spans if k == key and s <= e):
            if periods and start <= periods[-1][1]:
                periods[-1][1] = max(end, periods[-1][1])
            else:
                periods.append([start, end])
        expected += [(key, at(s), at(e)) for s, e in periods]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_results_go_to_the_stay_admitted_last_and_a_busy_patient_is_spread(spark):
    stays = [(1, 10, at(0), at(900)), (1, 11, at(50), at(70)), (1, 12, at(50), at(60)), (1, 13, at(100), at(90)), (2, 14, at(0), at(9))]
    labs = [(i, 1, None, at(i)) for i in range(1_000)] + [(2_000, 2, 99, at(5)), (2_001, 2, None, at(9)), (2_002, 3, None, at(5))]
    stays = spark.createDataFrame(stays, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    labs = spark.createDataFrame(labs, "labevent_id long, subject_id long, hadm_id long, charttime timestamp_ntz")
    found = {r.labevent_id: (r.hadm_id, r.stay_source) for r in attribute_to_stays(labs, stays).collect()}
    for i in range(1_000):
        stay = 12 if 50 <= i <= 60 else 11 if 60 < i <= 70 else 10 if i <= 900 else None
        assert found[i] == (stay, "matched" if stay else "none")
    assert [found[i] for i in (2_000, 2_001, 2_002)] == [(99, "recorded"), (14, "matched"), (None, "none")]


def test_results_are_dealt_to_as_many_tasks_as_asked(spark, capsys):
    stays = spark.createDataFrame([(1, 10, at(0), at(9))], "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    labs = spark.createDataFrame([(i, 1, None, at(i)) for i in range(20)], "labevent_id long, subject_id long, hadm_id long, charttime timestamp_ntz")
    found = attribute_to_stays(labs, stays, partitions=20)
    assert found.where("stay_source = 'matched'").count() == 10
    found.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(subject_id#\d+L, day#\d+L, 20\)", plan) and re.search(r"hashpartitioning\(labevent_id#\d+L, 20\)", plan)
