"""Jobs over the event tables: per-stay counts, utilisation history and lab summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import labs as lab_ops
from wardflow.operators.episodes import exclude_deaths, readmission_labels
from wardflow.operators import utilization as util
from wardflow.plans.common import SQL_LABELS_CTE, output_path, rate, stays, write_table
from wardflow.sources.tables import read_table


def _procedures(spark, root):
    return read_table(spark, root, "procedures_icd", ["hadm_id", "seq_num"])


def _prescriptions(spark, root):
    return read_table(spark, root, "prescriptions", ["hadm_id", "poe_id"])


def _lab_flags(spark, root):
    return read_table(spark, root, "labevents", ["hadm_id", "flag"])


def abnormal_lab_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Abnormal lab results per stay, reading only ``hadm_id`` and ``flag``; written as a table."""
    counts = util.abnormal_lab_counts(_lab_flags(spark, root))
    return write_table(counts, out or output_path(spark, root, "abnormal_lab_counts"))


ABNORMAL_LAB_COUNTS_SQL = """
SELECT hadm_id, count(*)::BIGINT AS num_abnormal_labs FROM labevents
WHERE flag = 'abnormal' AND hadm_id IS NOT NULL GROUP BY hadm_id
"""


def procedure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Coded procedures per stay (rows with a sequence number)."""
    return util.procedure_counts(_procedures(spark, root))


PROCEDURE_COUNTS_SQL = """
SELECT hadm_id, count(seq_num)::BIGINT AS num_procedures FROM procedures_icd
WHERE hadm_id IS NOT NULL GROUP BY hadm_id
"""


def medication_counts(spark: SparkSession, root: str) -> DataFrame:
    """Medication orders per stay (rows with an order id)."""
    return util.medication_counts(_prescriptions(spark, root))


MEDICATION_COUNTS_SQL = """
SELECT hadm_id, count(poe_id)::BIGINT AS num_medications FROM prescriptions
WHERE hadm_id IS NOT NULL GROUP BY hadm_id
"""


def stay_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every stay with procedure, medication and abnormal-lab counts (NULL when none)."""
    return util.stay_event_counts(
        stays(spark, root), _procedures(spark, root), _prescriptions(spark, root), _lab_flags(spark, root)
    )


SQL_STAY_EVENT_COUNTS_CTE = """
pc AS (SELECT hadm_id, count(seq_num)::BIGINT AS num_procedures FROM procedures_icd
       WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
mc AS (SELECT hadm_id, count(poe_id)::BIGINT AS num_medications FROM prescriptions
       WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
lc AS (SELECT hadm_id, count(*)::BIGINT AS num_abnormal_labs FROM labevents
       WHERE flag = 'abnormal' AND hadm_id IS NOT NULL GROUP BY hadm_id),
sec AS (
  SELECT a.hadm_id, a.subject_id, a.admittime, pc.num_procedures, mc.num_medications, lc.num_abnormal_labs
  FROM admissions a LEFT JOIN pc USING (hadm_id) LEFT JOIN mc USING (hadm_id) LEFT JOIN lc USING (hadm_id)
  WHERE a.subject_id IS NOT NULL AND a.hadm_id IS NOT NULL
),
util_hist AS (
  SELECT hadm_id,
    lag(num_procedures) OVER w AS prev_num_procedures,
    lag(num_medications) OVER w AS prev_num_medications,
    lag(num_abnormal_labs) OVER w AS prev_num_abnormal_labs
  FROM sec WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)"""

STAY_EVENT_COUNTS_SQL = f"""
WITH {SQL_STAY_EVENT_COUNTS_CTE}
SELECT hadm_id, subject_id, admittime, num_procedures, num_medications, num_abnormal_labs FROM sec
"""


def utilization_history(spark: SparkSession, root: str) -> DataFrame:
    """The previous stay's three counts for every stay (deaths included, NULLs kept)."""
    return util.previous_utilization(stay_event_counts(spark, root))


UTILIZATION_HISTORY_SQL = f"""
WITH {SQL_STAY_EVENT_COUNTS_CTE}
SELECT hadm_id, prev_num_procedures, prev_num_medications, prev_num_abnormal_labs FROM util_hist
"""


def _items(spark, root):
    return read_table(spark, root, "d_labitems")


def abnormal_lab_rate_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Per analyte: results, abnormal results and rate, with its dictionary entry."""
    labs = read_table(spark, root, "labevents", ["itemid", "flag"])
    return lab_ops.abnormal_rate_by_item(labs, _items(spark, root))


ABNORMAL_LAB_RATE_BY_ITEM_SQL = """
SELECT l.itemid, d.label, d.fluid, d.category, count(*)::BIGINT AS results,
       count(*) FILTER (WHERE l.flag = 'abnormal')::BIGINT AS abnormal,
       count(*) FILTER (WHERE l.flag = 'abnormal') / count(*) AS rate
FROM labevents l LEFT JOIN d_labitems d USING (itemid)
GROUP BY l.itemid, d.label, d.fluid, d.category
"""


def top_abnormal_lab_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten analytes with the most abnormal in-stay results."""
    labs = read_table(spark, root, "labevents", ["itemid", "hadm_id", "flag"])
    return lab_ops.top_abnormal_items(labs, _items(spark, root), top=10)


TOP_ABNORMAL_LAB_ITEMS_SQL = """
WITH c AS (SELECT itemid, count(*)::BIGINT AS abnormal FROM labevents
           WHERE flag = 'abnormal' AND hadm_id IS NOT NULL GROUP BY itemid)
SELECT CAST(row_number() OVER (ORDER BY abnormal DESC, itemid) AS INT) AS rank, c.itemid, d.label, c.abnormal
FROM c LEFT JOIN d_labitems d USING (itemid)
ORDER BY abnormal DESC, itemid LIMIT 10
"""


def approx_patients_per_lab_item(spark: SparkSession, root: str) -> DataFrame:
    """Per analyte: exact result count and estimated distinct patients (1% standard error)."""
    labs = read_table(spark, root, "labevents", ["itemid", "subject_id"])
    return lab_ops.patients_per_item(labs)


def dedupe_labevents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lab table with re-delivered copies removed, written as a table."""
    labs = read_table(spark, root, "labevents")
    return write_table(lab_ops.dedupe_labevents(labs), out or output_path(spark, root, "labevents_dedup"))


DEDUPE_LABEVENTS_SQL = "SELECT DISTINCT * FROM labevents"


def dedupe_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses with verbatim repeats removed: one row per (stay, sequence number)."""
    dx = read_table(spark, root, "diagnoses_icd", ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"])
    return dx.dropDuplicates(["hadm_id", "seq_num"])


DEDUPE_DIAGNOSES_SQL = "SELECT DISTINCT subject_id, hadm_id, seq_num, icd_code, icd_version FROM diagnoses_icd"


def lab_turnaround_by_item(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per analyte: median hours from draw to stored result and the share stored more than a
    day late, over lab results with re-delivered copies removed.

    The copy removal is one shuffle of four lab columns; its narrow (itemid, hours) result is
    written once and the counting and median passes read that table.
    """
    labs = read_table(spark, root, "labevents", ["labevent_id", "itemid", "charttime", "storetime"])
    timed = lab_ops.turnaround_hours(lab_ops.dedupe_labevents(labs))
    timed = write_table(timed, out or output_path(spark, root, "lab_turnaround_hours"))
    return lab_ops.turnaround_by_item(timed, _items(spark, root))


LAB_TURNAROUND_BY_ITEM_SQL = """
WITH l AS (SELECT DISTINCT labevent_id, itemid, charttime, storetime FROM labevents),
t AS (SELECT itemid, (epoch_us(storetime) - epoch_us(charttime)) / 3600000000.0 AS hours FROM l),
r AS (SELECT itemid, hours, row_number() OVER (PARTITION BY itemid ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY itemid) AS n
      FROM t WHERE hours IS NOT NULL),
m AS (SELECT itemid, min(hours) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_hours FROM r GROUP BY itemid),
c AS (SELECT itemid, count(*)::BIGINT AS results, count(hours)::BIGINT AS stored,
             count(*) FILTER (WHERE hours > 24)::BIGINT AS late
      FROM t GROUP BY itemid)
SELECT c.itemid, d.label, d.fluid, c.results, c.stored, m.median_hours, c.late,
       CASE WHEN c.stored > 0 THEN c.late / c.stored END AS late_share
FROM c LEFT JOIN m USING (itemid) LEFT JOIN d_labitems d USING (itemid)
"""


def abnormal_labs_last_day(spark: SparkSession, root: str) -> DataFrame:
    """Per surviving stay: abnormal lab results drawn in the 24 hours before discharge, a
    discharge-readiness measure (0 when none)."""
    labs = read_table(spark, root, "labevents", ["labevent_id", "hadm_id", "charttime", "flag"])
    return lab_ops.abnormal_before_discharge(labs, exclude_deaths(stays(spark, root)))


ABNORMAL_LABS_LAST_DAY_SQL = """
WITH s AS (SELECT hadm_id, subject_id, dischtime FROM admissions
           WHERE discharge_location IS DISTINCT FROM 'DIED' AND subject_id IS NOT NULL AND hadm_id IS NOT NULL),
l AS (SELECT DISTINCT labevent_id, hadm_id, charttime FROM labevents WHERE flag = 'abnormal' AND hadm_id IS NOT NULL)
SELECT s.hadm_id, s.subject_id, count(l.labevent_id)::BIGINT AS abnormal_labs_last_day
FROM s LEFT JOIN l ON l.hadm_id = s.hadm_id
  AND l.charttime >= s.dischtime - INTERVAL 24 HOUR AND l.charttime <= s.dischtime
GROUP BY s.hadm_id, s.subject_id
"""


def readmission_rate_by_last_day_labs(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by abnormal lab results in the 24 hours before
    discharge ('0', '1-2', '3-5', '6+'), to test that measure of discharge readiness."""
    survivors = exclude_deaths(readmission_labels(stays(spark, root)))
    labs = read_table(spark, root, "labevents", ["labevent_id", "hadm_id", "charttime", "flag"])
    # The counts need only each surviving stay's discharge time, not its label.
    counts = lab_ops.abnormal_before_discharge(labs, exclude_deaths(stays(spark, root)))
    n = F.col("abnormal_labs_last_day")
    band = F.when(n == 0, F.lit("0")).when(n <= 2, F.lit("1-2")).when(n <= 5, F.lit("3-5")).otherwise(F.lit("6+"))
    joined = survivors.select("hadm_id", "readmitted_30").join(counts.select("hadm_id", n), "hadm_id", "inner")
    return (
        joined.groupBy(band.alias("last_day_abnormal_labs"))
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


READMISSION_RATE_BY_LAST_DAY_LABS_SQL = f"""
WITH {SQL_LABELS_CTE},
s AS (SELECT hadm_id, dischtime, readmitted_30 FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'),
l AS (SELECT DISTINCT labevent_id, hadm_id, charttime FROM labevents WHERE flag = 'abnormal' AND hadm_id IS NOT NULL),
c AS (SELECT s.hadm_id, any_value(s.readmitted_30) AS readmitted_30, count(l.labevent_id) AS n
      FROM s LEFT JOIN l ON l.hadm_id = s.hadm_id
        AND l.charttime >= s.dischtime - INTERVAL 24 HOUR AND l.charttime <= s.dischtime
      GROUP BY s.hadm_id)
SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 2 THEN '1-2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS last_day_abnormal_labs,
       count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions, sum(readmitted_30) / count(*) AS rate
FROM c GROUP BY 1
"""


# Medication-order bands of a stay, as (label, upper bound inclusive); the last has none.
MEDICATION_BANDS = [("0", 0), ("1-9", 9), ("10-29", 29), ("30-59", 59), ("60+", None)]


def medication_burden_by_readmission(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate of surviving stays by the stay's medication orders (counted as
    ``medication_counts`` does; no orders is '0'), to see whether heavy medication use
    predicts return. Orders are summed per stay before the key join to the stays."""
    survivors = exclude_deaths(readmission_labels(stays(spark, root))).select("hadm_id", "readmitted_30")
    counts = util.medication_counts(_prescriptions(spark, root))
    n = F.coalesce(F.col("num_medications"), F.lit(0))
    band = None
    for label, upper in MEDICATION_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = F.when(n <= upper, F.lit(label)) if band is None else band.when(n <= upper, F.lit(label))
    joined = survivors.join(counts, "hadm_id", "left")
    return (
        joined.groupBy(band.alias("medication_orders"))
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("readmitted_30").cast("bigint").alias("readmissions"))
        .withColumn("rate", rate())
    )


MEDICATION_BURDEN_BY_READMISSION_SQL = f"""
WITH {SQL_LABELS_CTE},
s AS (SELECT hadm_id, readmitted_30 FROM labels WHERE discharge_location IS DISTINCT FROM 'DIED'),
m AS (SELECT hadm_id, count(poe_id) AS n FROM prescriptions WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
b AS (SELECT s.readmitted_30, coalesce(m.n, 0) AS n FROM s LEFT JOIN m USING (hadm_id))
SELECT CASE WHEN n <= 0 THEN '0' WHEN n <= 9 THEN '1-9' WHEN n <= 29 THEN '10-29'
            WHEN n <= 59 THEN '30-59' ELSE '60+' END AS medication_orders,
       count(*)::BIGINT AS stays, sum(readmitted_30)::BIGINT AS readmissions, sum(readmitted_30) / count(*) AS rate
FROM b GROUP BY 1
"""
