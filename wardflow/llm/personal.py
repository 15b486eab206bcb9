"""Find and redact personal data: fixed patterns, and a character tagger for other spellings of the same."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.caches import drop_caches
from wardflow.llm.tagger import Tagger, fit_tagger

KINDS = ("email", "ip", "card", "phone")
MARK = "[0-9@]| dot "  # every kind holds at least one of these
SAMPLE_PLACES = 3_000  # places with personal data, and as many without, that the tagger learns from
WINDOW, STEP = 192, 128
BLOCK = 128  # windows that the tagger reads at once, in some 25 MB
Span = tuple[int, int, int]  # kind, start, stop

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plausible(kind: int, text: str) -> bool:
    """Whether the digits and parts of a span can be what its kind says, however they are separated."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return bool(re.fullmatch(r"[^@]*[A-Za-z0-9][^@]*(?:@| at )[^@]*[A-Za-z0-9][^@]*", text))
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first and not overlapping within a kind.

    A match whose digits fail the kind's check is dropped; nothing shorter is tried there.
    """
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((0, start, match.end()))
            last = match.end()
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], s[0]))


def respell(kind: int, text: str, choice: int) -> str:
    """Another way people write the same data, which the patterns do not match."""
    if kind == 0:
        return text.replace("@", (" @ ", "(@)", " [@] ")[choice % 4]) if choice % 4 < 3 else text.replace("@", " at ").replace(".", " dot ")
    if kind == 1:
        return text.replace(".", (" . ", "[.]", ",")[choice % 3])
    if kind == 2:
        digits = re.sub("[^0-9]", "", text)
        return (".", "/", "_")[choice % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return ("00", "(+)", "tel:")[choice % 3] + re.sub("[ .()-]+", "/" if choice % 2 else "-", text[1:])


def labelled_windows(docs: DataFrame, places: int = SAMPLE_PLACES) -> pd.DataFrame:
    """``text, spans`` of short windows for training: the patterns' own spans are the labels.

    Windows lie around characters that personal data must hold. At most ``places`` with a span
    and as many without are taken, spread over the corpus by a hash of their text, so equal
    windows count once and the sample does not grow with the corpus.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans, at = pattern_spans(text), -1
                for mark in re.finditer(MARK, text):
                    if mark.start() <= at:
                        continue
                    start = max(0, mark.start() - WINDOW // 3)
                    at = start + WINDOW
                    inside = [[k, a - start, b - start] for k, a, b in spans if a >= start and b <= at]
                    if all(b <= start or a >= at or (a >= start and b <= at) for _, a, b in spans):
                        rows.append((text[start:at], inside, bool(inside)))
            yield pd.DataFrame(rows, columns=["text", "spans", "holds"])

    texts = docs.select(F.col("text").cast("string")).where(F.col("text").rlike(MARK))
    windows = texts.mapInPandas(cut, "text string, spans array<array<int>>, holds boolean")
    some = [windows.where(which).select("text", "spans").distinct().orderBy(F.xxhash64("text"), "text").limit(places) for which in ("holds", "not holds")]
    return some[0].unionByName(some[1]).toPandas()


def with_respellings(windows: pd.DataFrame) -> Iterator[tuple[str, list[Span]]]:
    """Each window as it is, and once more with its personal data spelled differently."""
    for number, (text, spans) in enumerate(zip(windows["text"], windows["spans"])):
        spans = sorted((tuple(map(int, s)) for s in spans), key=lambda s: (s[1], -s[2]))
        spans = [s for i, s in enumerate(spans) if not any(o[2] > s[1] for o in spans[:i])]
        yield text, spans
        parts, moved, at = [], [], 0
        for kind, start, stop in spans:
            parts += [text[at:start], respell(kind, text[start:stop], number)]
            end = sum(map(len, parts))
            moved.append((kind, end - len(parts[-1]), end))
            at = stop
        if spans:
            yield "".join([*parts, text[at:]]), moved


def fit(docs: DataFrame, places: int = SAMPLE_PLACES) -> Tagger | None:
    """Learn the tagger from ``docs``; None if they hold no personal data to learn from."""
    windows = labelled_windows(docs, places)
    return fit_tagger(list(with_respellings(windows)), len(KINDS)) if windows["spans"].map(len).any() else None


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in whole texts, read through overlapping windows.

    Each character takes its label from the window in which it lies furthest from an edge, and
    spans are read from the labels of the whole text. Windows without a digit, an @ or a spelled
    out dot are not read, since a span without any is never plausible.
    """
    places = []
    for row, text in enumerate(texts):
        marks = np.fromiter((m.start() for m in re.finditer(MARK, text)), np.int64)
        # Window k holds the characters from k * STEP on and decides those away from its edges.
        numbers = np.unique(np.concatenate([np.maximum(0, (marks - WINDOW) // STEP + 1), marks // STEP])) if len(marks) else []
        places += [(row, int(k) * STEP) for k in numbers]
    labels = {row: np.zeros(len(texts[row]), np.int8) for row, _ in places}
    edge = (WINDOW - STEP) // 2
    for at in range(0, len(places), BLOCK):
        some = places[at : at + BLOCK]
        for (row, start), found in zip(some, tagger.labels([texts[row][start : start + WINDOW] for row, start in some])):
            skip = edge if start else 0
            stop = len(found) if start + WINDOW >= len(texts[row]) else STEP + edge
            labels[row][start + skip : start + stop] = found[skip:stop]
    return [tagger.spans(labels[row]) if row in labels else [] for row in range(len(texts))]


def all_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text, the spans of the patterns and those that the tagger adds beside them."""
    drop_caches()
    for text, tagged in zip(texts, tagged_spans(texts, tagger) if tagger else [[]] * len(texts)):
        base = pattern_spans(text)
        added = [s for s in tagged if plausible(s[0], text[s[1] : s[2]]) and all(s[2] <= a or s[1] >= b for _, a, b in base)]
        yield base, added


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for kind, start, stop in sorted(spans, key=lambda s: (s[1], s[0])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Personal data in the whole text of every row of ``docs(doc_id, text)``.

    doc_id
    n_email, n_ip, n_card, n_phone   spans that the patterns match
    base_sha256                      over those, listed as kind:start:stop in order of start
    spans                            all spans, the tagger's included, listed the same way

    Places are in code points, stop exclusive. Null and empty texts hold nothing; repeated
    rows give repeated rows; without a tagger only the patterns count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # some 10 KB

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for base, added in all_spans(batch["text"].tolist(), shared.value):
                counts = [sum(s[0] == kind for s in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + added)))
            found = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    # Texts that cannot hold personal data are not sent to Python.
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(MARK), text).otherwise("").alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return texts.mapInPandas(search, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        cleaned = []
        for text, (base, added) in zip(texts, all_spans(texts.tolist(), shared.value)):
            parts, at = [], 0
            for kind, start, stop in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, stop)
            cleaned.append("".join([*parts, text[at:]]))
        return pd.Series(cleaned)

    text = F.col("text").cast("string")
    marked = text.rlike(MARK)
    return docs.withColumn("text", F.when(marked, clean(F.when(marked, text).otherwise(""))).otherwise(text))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``, with a tagger learned from them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_personal_data(docs, fit(docs))
