"""Jobs on what happened in the course of a stay: lab results, treatment periods, reasons to return, the whole record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.codes import normalize_code
from wardflow.functions.time import day_bucket
from wardflow.operators import labs as lab_ops
from wardflow.operators.episodes import exclude_deaths, readmission_labels
from wardflow.operators.intervals import attribute_to_stays, merge_periods
from wardflow.operators.sequence import ordered_neighbours
from wardflow.plans.common import SQL_LABELS_CTE, output_path, stays, write_table
from wardflow.sources.tables import read_table

RESULTS_PER_TASK = 250_000


def lab_stay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """All lab results once, those without a stay number placed in the stay they were drawn in; written as a table."""
    labs = read_table(spark, root, "labevents", ["labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "flag"])
    partitions = -(-labs.count() // RESULTS_PER_TASK) or 1
    once = lab_ops.dedupe_labevents(labs.repartition(partitions, "labevent_id"))
    found = attribute_to_stays(once, stays(spark, root), partitions).select(*labs.columns, "stay_source")
    return write_table(found, output_path(spark, root, "labevents-with-stays"))


LAB_STAY_ATTRIBUTION_SQL = """
WITH labs AS (SELECT DISTINCT labevent_id, subject_id, hadm_id, itemid, charttime, flag FROM labevents),
fits AS (
  SELECT l.labevent_id, arg_max(a.hadm_id, (a.admittime, a.hadm_id)) AS stay
  FROM labs l JOIN admissions a ON a.subject_id = l.subject_id AND l.charttime BETWEEN a.admittime AND a.dischtime
  WHERE l.hadm_id IS NULL GROUP BY l.labevent_id
)
SELECT labevent_id, subject_id, coalesce(hadm_id, stay) AS hadm_id, itemid, charttime, flag,
       CASE WHEN hadm_id IS NOT NULL THEN 'recorded' WHEN stay IS NOT NULL THEN 'matched' ELSE 'none' END AS stay_source
FROM labs LEFT JOIN fits USING (labevent_id)
"""


def medication_periods(spark: SparkSession, root: str) -> DataFrame:
    """Continuous treatment periods per stay and drug, merged from its orders."""
    orders = read_table(spark, root, "prescriptions", ["hadm_id", "drug", "starttime", "stoptime"])
    return merge_periods(orders.withColumnsRenamed({"starttime": "start_time", "stoptime": "end_time"}), ["hadm_id", "drug"])


MEDICATION_PERIODS_SQL = """
WITH orders AS (SELECT hadm_id, drug, starttime, stoptime FROM prescriptions WHERE starttime <= stoptime),
opened AS (
  SELECT *, CASE WHEN starttime <= max(stoptime) OVER (PARTITION BY hadm_id, drug ORDER BY starttime, stoptime
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM orders
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY hadm_id, drug ORDER BY starttime, stoptime ROWS UNBOUNDED PRECEDING) AS period FROM opened
)
SELECT hadm_id, drug, min(starttime) AS start_time, max(stoptime) AS end_time FROM numbered GROUP BY hadm_id, drug, period
"""


def stay_lab_values(spark: SparkSession, root: str) -> DataFrame:
    """Measured lab values per stay and analyte: first, last, extremes and how many lie out of range."""
    columns = ["labevent_id", "hadm_id", "itemid", "charttime", "valuenum", "ref_range_lower", "ref_range_upper"]
    return lab_ops.stay_values(read_table(spark, root, "labevents", columns))


STAY_LAB_VALUES_SQL = """
WITH labs AS (
  SELECT DISTINCT labevent_id, hadm_id, itemid, charttime, valuenum, ref_range_lower AS low, ref_range_upper AS high
  FROM labevents WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
)
SELECT hadm_id, itemid, count(*) AS results, arg_min(valuenum, (charttime, labevent_id)) AS first_value,
       arg_max(valuenum, (charttime, labevent_id)) AS last_value, min(valuenum) AS min_value, max(valuenum) AS max_value,
       count(*) FILTER (WHERE (NOT isnan(low) AND valuenum < low) OR (NOT isnan(high) AND valuenum > high)) AS out_of_range
FROM labs GROUP BY hadm_id, itemid
"""


def lab_repeat_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Median hours between consecutive draws of each analyte within a stay."""
    labs = read_table(spark, root, "labevents", ["itemid", "subject_id", "hadm_id", "charttime"])
    timed = write_table(lab_ops.repeat_intervals(labs), output_path(spark, root, "lab-repeat-hours"))
    return lab_ops.intervals_by_item(timed, read_table(spark, root, "d_labitems", ["itemid", "label"]))


LAB_REPEAT_INTERVALS_SQL = """
WITH draws AS (SELECT DISTINCT itemid, subject_id, hadm_id, charttime FROM labevents WHERE hadm_id IS NOT NULL),
timed AS (
  SELECT itemid, (epoch_us(lead(charttime) OVER (PARTITION BY itemid, subject_id, hadm_id ORDER BY charttime))
    - epoch_us(charttime)) / 3600000000.0 AS hours FROM draws
)
SELECT itemid, any_value(label) AS label, count(*) AS draws, count(hours) AS intervals, median(hours) AS median_hours
FROM timed LEFT JOIN d_labitems USING (itemid) GROUP BY itemid
"""


def readmission_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Main diagnosis categories of stays that were followed by a readmission, against those of the readmission."""
    labelled = readmission_labels(stays(spark, root), with_previous_stay=True)
    first = exclude_deaths(labelled).where("readmitted_30 = 1").select("hadm_id")
    pairs = first.join(labelled.select(F.col("prev_hadm_id").alias("hadm_id"), F.col("hadm_id").alias("next_hadm_id")), "hadm_id")
    codes = read_table(spark, root, "diagnoses_icd", ["hadm_id", "seq_num", "icd_code", "icd_version"])
    category = F.substring(normalize_code("icd_code"), 1, 3)
    main = codes.where("seq_num = 1").dropDuplicates(["hadm_id"]).withColumn("category", category).where("category <> ''")
    after = main.select(F.col("hadm_id").alias("next_hadm_id"), F.col("icd_version").alias("next_version"), F.col("category").alias("next_category"))
    before = main.select("hadm_id", F.col("icd_version").alias("version"), "category")
    counts = pairs.join(before, "hadm_id", "left").join(after, "next_hadm_id", "left").groupBy(
        "version", "category", "next_version", "next_category"
    ).agg(F.count("*").alias("readmissions"))
    return counts.withColumn("share", F.expr("readmissions / sum(readmissions) over (partition by version, category)"))


READMISSION_REASONS_SQL = f"""
WITH {SQL_LABELS_CTE},
nexts AS (
  SELECT hadm_id, discharge_location, readmitted_30,
         lead(hadm_id) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_hadm_id FROM labels
),
codes AS (
  SELECT DISTINCT hadm_id, icd_version AS version, left(replace(upper(trim(icd_code, ' \t\n')), '.', ''), 3) AS category
  FROM diagnoses_icd WHERE seq_num = 1
),
main AS (SELECT * FROM codes WHERE category <> ''),
counts AS (
  SELECT a.version, a.category, b.version AS next_version, b.category AS next_category, count(*) AS readmissions
  FROM nexts n LEFT JOIN main a USING (hadm_id) LEFT JOIN main b ON b.hadm_id = n.next_hadm_id
  WHERE n.readmitted_30 = 1 AND n.discharge_location IS DISTINCT FROM 'DIED' GROUP BY ALL
)
SELECT *, readmissions / sum(readmissions) OVER (PARTITION BY version, category) AS share FROM counts
"""

# Kinds of events in the order in which they are listed at one time.
EVENT_TYPES = ["admission", "procedure", "medication", "lab", "diagnosis", "discharge"]
EVENT_ORDER = ["event_time", "kind", "code", "icd_version", "hadm_id", "value"]


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's stays, diagnoses, procedures, drugs and lab results in one time order; written as a table.

    Rows of a table that repeat verbatim count once. Events are numbered by patient and year, so
    a patient with very many events is spread over tasks.
    """
    admissions = read_table(spark, root, "admissions").distinct()
    ends = admissions.select("hadm_id", "dischtime")
    labs = read_table(spark, root, "labevents", ["labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"])
    sources = {
        "admission": (admissions, "admittime", "admission_type"),
        "procedure": (read_table(spark, root, "procedures_icd").distinct(), "chartdate", "icd_code"),
        "medication": (read_table(spark, root, "prescriptions").distinct(), "starttime", "drug"),
        "lab": (lab_ops.dedupe_labevents(labs), "charttime", "itemid"),
        "diagnosis": (read_table(spark, root, "diagnoses_icd").distinct().join(ends, "hadm_id"), "dischtime", "icd_code"),
        "discharge": (admissions, "dischtime", "discharge_location"),
    }
    events = []
    for kind, (table, time, code) in sources.items():
        version = "icd_version" if "icd_version" in table.columns else "cast(null as int)"
        value = "valuenum" if "valuenum" in table.columns else "cast(null as double)"
        events.append(table.where(f"{time} is not null").selectExpr(
            "subject_id", f"cast({time} as timestamp_ntz) as event_time", f"{EVENT_TYPES.index(kind)} as kind", f"'{kind}' as event_type",
            "hadm_id", f"cast({code} as string) as code", f"{version} as icd_version", f"{value} as value",
        ))
    merged = write_table(reduce(DataFrame.unionByName, events), output_path(spark, root, "events"))
    numbered = ordered_neighbours(merged, ["subject_id"], EVENT_ORDER, bucket=day_bucket("event_time", 365), position="place")
    timeline = numbered.select(
        "subject_id", (F.col("place") + 1).alias("event_no"), "event_time", "event_type", "hadm_id", "code", "icd_version", "value"
    )
    return write_table(timeline, output_path(spark, root, "timeline"))


PATIENT_TIMELINE_SQL = """
WITH stays AS (SELECT DISTINCT * FROM admissions),
events AS (
  SELECT subject_id, admittime AS event_time, 0 AS kind, 'admission' AS event_type, hadm_id, admission_type AS code,
         NULL::INT AS icd_version, NULL::DOUBLE AS value FROM stays
  UNION ALL SELECT subject_id, chartdate::TIMESTAMP, 1, 'procedure', hadm_id, icd_code, icd_version, NULL FROM (SELECT DISTINCT * FROM procedures_icd)
  UNION ALL SELECT subject_id, starttime, 2, 'medication', hadm_id, drug, NULL, NULL FROM (SELECT DISTINCT * FROM prescriptions)
  UNION ALL SELECT subject_id, charttime, 3, 'lab', hadm_id, itemid::VARCHAR, NULL, valuenum FROM (SELECT DISTINCT * FROM labevents)
  UNION ALL SELECT d.subject_id, s.dischtime, 4, 'diagnosis', hadm_id, icd_code, icd_version, NULL
    FROM (SELECT DISTINCT * FROM diagnoses_icd) d JOIN stays s USING (hadm_id)
  UNION ALL SELECT subject_id, dischtime, 5, 'discharge', hadm_id, discharge_location, NULL, NULL FROM stays
)
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY event_time, kind, code NULLS LAST, icd_version NULLS LAST,
         hadm_id NULLS LAST, value NULLS LAST) AS event_no,
       event_time, event_type, hadm_id, code, icd_version, value
FROM events WHERE event_time IS NOT NULL
"""
