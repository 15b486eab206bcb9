"""Pack documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.encoding import share_tokenizer, word_table
from wardflow.plans.common import write_table
from wardflow.session import run_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``capacity`` tokens."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(shared)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = table.encode(text) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, the longest placed first.

    ``open_at[g]`` counts the open sequences with g free tokens. A length goes where the sum
    of the squared counts ends up smallest; ties go to the tightest fit, a new sequence last.
    """
    open_at = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (open[g - size] - open[g] + 1).
        change = 2.0 * (open_at[: capacity - size + 1] - open_at[size:] + 1)
        change[0] = 1 - 2 * open_at[size]  # filled to the brim: it leaves the sum
        change[open_at[size:] == 0] = np.inf
        change[-1] = 2 * open_at[capacity - size] + 1 if size < capacity else 0
        gap = size + int(change.argmin())
        if gap == capacity:
            chosen, opened = opened, opened + 1
        else:
            chosen = waiting[gap].pop()
            open_at[gap] -= 1
        if gap > size:
            waiting[gap - size].append(chosen)
            open_at[gap - size] += 1
        sequence[i], offset[i] = chosen, capacity - gap
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are dealt out evenly, whatever their document, and each task packs its share; a
    task leaves a handful of sequences partly filled, so its share should hold thousands.
    """
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame()])
        if len(rows):
            sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 40) + sequence, offset=offset)

    return pieces.repartition(tasks).mapInPandas(place, PLACED)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Only documents longer than ``capacity`` are cut. A null or empty text is the closing id
    alone; repeated rows are packed as often as they occur; a null doc_id stays null; other
    columns are ignored; no documents give no rows.
    """
    pieces = token_pieces(docs, capacity, tokenizer)
    return pack(write_table(pieces, run_dir(docs.sparkSession, "packing")), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents under ``root`` into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
