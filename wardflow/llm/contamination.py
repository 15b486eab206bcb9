"""Find documents that hold benchmark questions, also when numbers, names or units were exchanged."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.caches import kept
from wardflow.plans.common import write_table
from wardflow.session import run_dir

WINDOW = 8  # template tokens
ENOUGH_WINDOWS = 6  # on one alignment: 13 tokens in a row, or more in parts
SHORTEST = 4  # tokens; shorter questions fit anywhere and have to stand as a sentence of their own
FILTER_BITS = 23
UNITS = frozenset(
    "mm cm m km in inch inches ft feet yard yards mile miles mg g kg lb lbs oz pound pounds ton tons ml l liter liters"
    " litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months"
    " year years percent degree degrees dollar dollars euro euros cent cents mph kmh watt watts volt volts".split()
)
NUMBER, UNIT, CAPITAL, CLOSING = 1, 2, 4, 8  # flags in the low bits of a word's hash
LOW_BITS = np.uint64(15)
TOKEN = re.compile(r"\d(?:[\d.,]*\d)?|[^\W\d_]+(?:['’][^\W\d_]+)*")
WEIGHTS = np.random.default_rng(11).integers(0, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WINDOWS = "key long, place int, slots array<long>"
TEMPLATE, WORDING, EXACT, SENTENCE = range(4)  # readings of a text
MOST_KEPT = 1_000_000


class _Words(dict):
    """Chunk between spaces -> hashes of its words and numbers, with flags."""

    def __missing__(self, chunk: str) -> bytes:
        found = []
        for word in TOKEN.findall(chunk):
            low = word.lower()
            flags = NUMBER if word[0].isdigit() else UNIT * (low in UNITS) + CAPITAL * (word[0] != low[0] and word[1:] == low[1:])
            found.append(xxhash.xxh64_intdigest(word.casefold().encode("utf-8", "surrogatepass")) & ~15 | flags)
        if found and re.search(r"[.!?:\n][^\w]*$", chunk):
            found[-1] |= CLOSING
        packed = np.array(found, dtype=np.uint64).tobytes()
        if len(chunk) < 40 and len(self) < MOST_KEPT:
            self[chunk] = packed
        return packed


def readings(text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Readings of a text, each as tokens and the value in each slot (0 for a plain word).

    TEMPLATE  Numbers, units after a number, and capitalised words inside a sentence are typed
              placeholders; a run of names is one placeholder.
    WORDING   Names are plain words too, so that it is the same in any letter case.
    EXACT     Every word and number as it is, without slots.
    SENTENCE  Like EXACT, but tokens that start or end a sentence differ from others.
    """
    known = kept("words", _Words)
    raw = np.frombuffer(b"".join(map(known.__getitem__, (text or "").replace("\n", "\n ").split(" "))), dtype=np.uint64)
    before = np.concatenate([[np.uint64(CLOSING)], raw[:-1]]) if len(raw) else raw
    number = raw & np.uint64(NUMBER) > 0
    unit = (raw & np.uint64(UNIT) > 0) & (before & np.uint64(NUMBER) > 0)
    name = (raw & np.uint64(CAPITAL) > 0) & (before & np.uint64(CLOSING) == 0) & ~number & ~unit
    value = raw & ~LOW_BITS
    wording = np.where(number | unit, number * np.uint64(1) + unit * np.uint64(2), value)
    slots = np.where(number | unit, value, np.uint64(0))
    keep = np.ones(len(raw), dtype=bool)
    keep[1:] = ~(name[1:] & name[:-1])
    template = np.where(name, np.uint64(3), wording)[keep], np.where(name, value, slots)[keep]
    ends = (raw & np.uint64(CLOSING) > 0) | number  # after a number often only signs follow, as in "12 + 7 = ?"
    ends[-1:] = True
    sentence = value | (before & np.uint64(CLOSING) > 0) * np.uint64(1) | ends * np.uint64(2)
    return [template, (wording, slots), (value, np.zeros_like(value)), (sentence, np.zeros_like(value))]


def window_keys(codes: np.ndarray, size: int, reading: int) -> np.ndarray:
    """Hash of every run of ``size`` tokens; each reading has its own."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    keys = np.full(n, size + reading * (WINDOW + 1), dtype=np.uint64)
    for i in range(size):
        keys += codes[i : i + n] * WEIGHTS[i]
    return (keys ^ (keys >> np.uint64(29))) * WEIGHTS[0]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of each question as template and wording, those with at least half plain words.

    Questions without such a window, as in arithmetic, give all their exact windows instead.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                read, before = readings(text), len(rows)
                for reading in (TEMPLATE, WORDING, EXACT):
                    codes, slots = read[reading]
                    if reading == EXACT:
                        if len(rows) > before or not len(codes):
                            break
                        if len(codes) + any(read[WORDING][0] == NUMBER) < SHORTEST:
                            reading, codes = SENTENCE, read[SENTENCE][0]
                    elif len(codes) < SHORTEST:
                        continue
                    size = min(WINDOW, len(codes))
                    keys = window_keys(codes, size, reading).view(np.int64).tolist()
                    plain = np.lib.stride_tricks.sliding_window_view(slots == 0, size).sum(axis=1) * 2 >= size
                    rows += [
                        (item, reading, size, int(plain.sum()), keys[i], i, slots[i : i + size].view(np.int64).tolist())
                        for i in np.flatnonzero(plain)
                    ]
            yield pd.DataFrame(rows, columns=["item_id", "reading", "size", "windows", "key", "place", "slots"])

    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(cut, f"item_id long, reading int, size int, windows int, {WINDOWS}")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, matched_windows, verbatim`` for documents that hold a benchmark question.

    A question counts as found where its windows in one reading line up with the document's and
    the exchanged values are consistent, so that one value always stands for the same other
    value, or where enough windows hold the question's own values, whatever the others do.
    Questions made up mostly of values are found word for word and as a whole only. Of others,
    a part is enough from 13 tokens on. Clean documents, null texts and rows without doc_id give
    no row; repeated documents give one row per question.

    Document windows are first held against a bitmap of the benchmark's windows, whose size is
    fixed, and only those that pass are joined, so the text itself is never shuffled.
    """
    spark = docs.sparkSession
    asked = write_table(benchmark_windows(benchmark), run_dir(spark, "benchmark-windows"))
    sizes = [tuple(r) for r in asked.select("reading", "size").distinct().collect()]  # at most WINDOW for each reading
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    filled = asked.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(bit, F.lit(8)).cast("int"))).alias("bits")
    ).toPandas()  # at most 2**(FILTER_BITS - 3) rows
    bitmap = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    bitmap[filled["byte"].to_numpy(dtype=np.int64)] = filled["bits"].to_numpy(dtype=np.uint8)
    shared = spark.sparkContext.broadcast(np.unpackbits(bitmap, bitorder="little").astype(bool))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                read = readings(text)
                for reading, size in sizes:
                    codes, slots = read[reading]
                    keys = window_keys(codes, size, reading)
                    for i in np.flatnonzero(known[keys >> np.uint64(64 - FILTER_BITS)]).tolist():
                        rows.append((doc_id, int(keys[i].view(np.int64)), i, slots[i : i + size].view(np.int64).tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "place", "slots"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seen = texts.mapInPandas(search, f"doc_id long, {WINDOWS}")
    asked = asked.withColumnsRenamed({"slots": "asked_slots", "place": "asked_place"})
    aligned = seen.join(asked, "key").groupBy("doc_id", "item_id", "reading", (F.col("place") - F.col("asked_place")).alias("shift")).agg(
        F.countDistinct("asked_place").alias("matched_windows"), F.first("windows").alias("windows"),
        F.size(F.collect_set(F.when(F.col("asked_slots") == F.col("slots"), F.col("asked_place")))).alias("same_windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked_slots", "slots")))).alias("pairs"),  # of one question
    )
    enough = F.when(F.col("reading") >= EXACT, F.col("windows")).otherwise(F.least(F.lit(ENOUGH_WINDOWS), "windows"))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.asked_slots"))
    found = aligned.where((F.col("same_windows") >= enough) | (F.col("matched_windows") >= enough) & consistent)
    same = F.forall("pairs", lambda p: p["asked_slots"] == p["slots"])
    # Only the template tells an exchanged name from a part left out; without it all windows have to be there.
    by_template = F.bool_or(F.when(F.col("reading") == TEMPLATE, same))
    verbatim = F.coalesce(by_template, F.bool_or(same & (F.col("matched_windows") == F.col("windows"))))
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_windows").alias("matched_windows"), verbatim.alias("verbatim"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions found in the documents under ``root``."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
