"""Lab-result summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import day_bucket, seconds_between
from wardflow.operators.sequence import ordered_neighbours
from wardflow.operators.stats import exact_median, exact_quantiles
from wardflow.operators.utilization import ABNORMAL_FLAG

# A result counts as late when it is stored more than this many hours after the draw.
LATE_HOURS = 24.0


def abnormal_rate_by_item(labs: DataFrame, items: DataFrame, flag: str = ABNORMAL_FLAG) -> DataFrame:
    """Per analyte: results, abnormal results and their share, with the dictionary entry."""
    per_item = labs.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(F.col("flag") == F.lit(flag), 1)).alias("abnormal"),
    )
    return per_item.join(items.select("itemid", "label", "fluid", "category"), "itemid", "left").select(
        "itemid", "label", "fluid", "category", "results", "abnormal",
        (F.col("abnormal") / F.col("results")).alias("rate"),
    )


def top_abnormal_items(labs: DataFrame, items: DataFrame, top: int = 10, flag: str = ABNORMAL_FLAG) -> DataFrame:
    """The ``top`` analytes with the most abnormal in-stay results (ties by itemid)."""
    counts = (
        labs.where((F.col("flag") == F.lit(flag)) & F.col("hadm_id").isNotNull())
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("abnormal"))
    )
    order = [F.col("abnormal").desc(), F.col("itemid").asc()]
    best = counts.orderBy(*order).limit(top)
    ranked = best.join(items.select("itemid", "label"), "itemid", "left")
    # At most ``top`` rows remain, so numbering them in one partition is cheap.
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "itemid", "label", "abnormal"
    )


def patients_per_item(labs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per analyte: exact result count and an estimate of distinct patients (HyperLogLog++)."""
    return labs.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("results"),
        F.approx_count_distinct("subject_id", relative_sd).cast("double").alias("patients_estimate"),
    )


def dedupe_labevents(labs: DataFrame) -> DataFrame:
    """One row per ``labevent_id``; re-delivered copies are identical, so any copy is kept."""
    return labs.dropDuplicates(["labevent_id"])


def turnaround_hours(labs: DataFrame) -> DataFrame:
    """``itemid`` and the hours from draw to stored result (NULL when not stored; negative
    when the store time precedes the draw time)."""
    return labs.select("itemid", (seconds_between("charttime", "storetime") / 3600).cast("double").alias("hours"))


def turnaround_by_item(timed: DataFrame, items: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per analyte of ``turnaround_hours`` rows: results, results with a store time, the exact
    nearest-rank median hours, and how many (and what share) were stored more than
    ``late_hours`` after the draw.

    Counts are one grouped aggregate with map-side combine; the median comes from the two-pass
    exact quantile operator, so a hot analyte is never ranked whole in one task. The passes
    read ``timed`` several times, so it should be a written table.
    """
    counts = timed.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("results"),
        F.count("hours").alias("stored"),
        F.count(F.when(F.col("hours") > F.lit(late_hours), 1)).alias("late"),
    )
    median = exact_quantiles(timed, ["itemid"], "hours", {"median_hours": 0.5}).drop("stays")
    return (
        counts.join(median, "itemid", "left")
        .join(items.select("itemid", "label", "fluid"), "itemid", "left")
        .select(
            "itemid", "label", "fluid", "results", "stored", "median_hours", "late",
            F.try_divide(F.col("late").cast("double"), F.col("stored").cast("double")).alias("late_share"),
        )
    )


def abnormal_before_discharge(
    labs: DataFrame, stays: DataFrame, hours: int = 24, flag: str = ABNORMAL_FLAG
) -> DataFrame:
    """Per stay of ``stays``: abnormal lab results drawn in the ``hours`` before its discharge
    (draw time within [discharge - hours, discharge]); 0 when there are none.

    Only flagged in-stay rows are shuffled, copies of a result removed first; the count is
    joined back to the stays on the same key, so the stay-keyed partitioning is reused.
    """
    flagged = (
        labs.where((F.col("flag") == F.lit(flag)) & F.col("hadm_id").isNotNull())
        .select("labevent_id", "hadm_id", "charttime")
        .dropDuplicates(["labevent_id"])
    )
    ends = stays.select("hadm_id", "dischtime")
    window_start = F.col("dischtime") - F.expr(f"INTERVAL {int(hours)} HOURS")
    late = (
        flagged.join(ends, "hadm_id", "inner")
        .where((F.col("charttime") >= window_start) & (F.col("charttime") <= F.col("dischtime")))
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("abnormal_labs_last_day"))
    )
    return stays.select("hadm_id", "subject_id").join(late, "hadm_id", "left").select(
        "hadm_id", "subject_id", F.coalesce(F.col("abnormal_labs_last_day"), F.lit(0)).cast("bigint").alias("abnormal_labs_last_day")
    )


def stay_values(labs: DataFrame) -> DataFrame:
    """Per stay and analyte: count, first, last, least and greatest numeric result, and how many lie out of range.

    Copies of a result count once. A bound of the normal range that is missing rules nothing out.
    """
    known = labs.where(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull() & ~F.isnan("valuenum"))
    low, high = F.col("ref_range_lower"), F.col("ref_range_upper")
    outside = (~F.isnan(low) & (F.col("valuenum") < low)) | (~F.isnan(high) & (F.col("valuenum") > high))
    at = F.struct("charttime", "labevent_id", "valuenum")
    return dedupe_labevents(known).groupBy("hadm_id", "itemid").agg(
        F.count("*").alias("results"), F.min(at)["valuenum"].alias("first_value"), F.max(at)["valuenum"].alias("last_value"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"), F.count_if(outside).alias("out_of_range"),
    )


def repeat_intervals(labs: DataFrame) -> DataFrame:
    """``itemid, hours`` for every draw of an analyte in a stay: the time to its next draw there, NULL after the last.

    Results of one time, copies included, are one draw.
    """
    draws = labs.where("hadm_id is not null").select("itemid", "subject_id", "hadm_id", "charttime").distinct()
    timed = ordered_neighbours(
        draws, ["itemid", "subject_id", "hadm_id"], ["charttime"], bucket=day_bucket("charttime", 30), nxt={"next_time": "charttime"}
    )
    return timed.select("itemid", (seconds_between("charttime", "next_time") / 3600).cast("double").alias("hours"))


def intervals_by_item(timed: DataFrame, items: DataFrame) -> DataFrame:
    """Per analyte of ``repeat_intervals`` rows: draws, intervals and their exact median in hours."""
    counts = timed.groupBy("itemid").agg(F.count("*").alias("draws"), F.count("hours").alias("intervals"))
    medians = exact_median(timed, ["itemid"], "hours").withColumnRenamed("median", "median_hours")
    found = counts.join(medians, "itemid").join(items.select("itemid", "label"), "itemid", "left")
    return found.select("itemid", "label", "draws", "intervals", "median_hours")
