"""Language identification with one interpolated Kneser-Ney character model per language."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.columns import free_name

ORDER = 4
SAMPLE_CHARACTERS = 2_000_000  # per language, about; the models are fitted on this much text
CHECKED = 8  # one sampled text in so many calibrates scores and rejection instead
STRICTNESS = 6.0  # spreads above its language's usual entropy at which a text is rejected
LEAST_SPREAD = 0.05
PIECE = 100  # characters read in one language when a text may mix several
UNKNOWN = "und"
SPACE = 32
WEIGHTS = np.random.default_rng(5).integers(0, 1 << 63, ORDER + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS: list[np.ndarray] = []


def letters(text: str | None) -> np.ndarray:
    """Lower-case letters of a whole text as code points, everything between them one space."""
    if not _LETTERS:
        table = np.full(0x110000, SPACE, dtype=np.uint64)
        for code in range(0x110000):
            if (c := chr(code)).isalpha():
                table[code] = ord(c.lower()) if len(c.lower()) == 1 else code
        _LETTERS.append(table)
    codes = _LETTERS[0][np.frombuffer(f" {text or ''}".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    return codes[keep]


def gram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each place, from the first full one on."""
    n = len(codes) - order + 1
    keys = np.full(max(0, n), WEIGHTS[ORDER] * np.uint64(order), dtype=np.uint64)
    for back in range(order if n > 0 else 0):
        keys += codes[order - 1 - back : len(codes) - back] * WEIGHTS[back]
    return keys


def _rows_keys(grams: np.ndarray) -> np.ndarray:
    order = grams.shape[1]
    return WEIGHTS[ORDER] * np.uint64(order) + (grams[:, ::-1] * WEIGHTS[:order]).sum(axis=1, dtype=np.uint64)


@dataclass
class Level:
    """Grams of one length: sorted hashes with log probabilities, and contexts with their back-off weights."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


def _fit_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Interpolated Kneser-Ney models, one column of ``counts`` per language.

    The longest grams use their counts, shorter ones the number of different characters seen
    before them. What absolute discounting takes off is shared out by the next shorter level.
    """
    steps = []
    for _ in range(ORDER):
        steps.append((grams, counts))
        grams, (_, first, member) = grams[:, 1:], np.unique(_rows_keys(grams[:, 1:]), return_index=True, return_inverse=True)
        counts, grams = np.stack([np.bincount(member, counts[:, k] > 0) for k in range(counts.shape[1])], axis=1), grams[first]
    levels: list[Level] = []
    for grams, counts in reversed(steps):
        ones, twos = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(ones / np.maximum(ones + 2 * twos, 1), 0.1, 0.95)
        contexts, member = np.unique(_rows_keys(grams[:, :-1]), return_inverse=True)
        per_context = lambda values: np.stack([np.bincount(member, column) for column in values.T], axis=1)
        total, kinds = per_context(counts), per_context(counts > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if levels:
            below = np.exp(levels[-1].log_p[np.searchsorted(levels[-1].keys, _rows_keys(grams[:, 1:]))])
        else:
            below = 1 / (len(grams) + 1)  # one share for characters never seen
        p = np.maximum(counts - discount, 0) / np.maximum(total, 1)[member] + rest[member] * below
        keys = _rows_keys(grams)
        order = np.argsort(keys)
        levels.append(Level(keys[order], np.log(p[order]).astype(np.float32), contexts, np.log(rest).astype(np.float32)))
    return levels


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]
    sharpness: float = 20.0
    usual: np.ndarray | None = None  # per language: mean entropy of its own texts
    spread: float = 0.1  # between texts of one language
    noise: float = 2.0  # of a single character's surprise

    def entropies(self, text: str | None) -> tuple[int, np.ndarray]:
        """Letters in the text and, per language, nats per character over the whole text."""
        codes = letters(text)
        count = int((codes != SPACE).sum())
        total = np.zeros(len(self.languages))
        if not count or not self.languages:
            return count, total
        codes = self._padded(codes)
        n = len(codes) - ORDER + 1
        for at in range(0, n, 1 << 20):
            total -= self._log_p(codes[at : at + (1 << 20) + ORDER - 1])
        return count, total / n

    @staticmethod
    def _padded(codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.full(ORDER - 1, SPACE, dtype=np.uint64), codes[1:] if codes[0] == SPACE else codes])

    def excess(self, text: str) -> float:
        """Nats per character above the usual, each piece of the text read in the language that suits it best."""
        codes = self._padded(letters(text))
        n, total = len(codes) - ORDER + 1, 0.0
        for at in range(0, n, PIECE):
            total += (-self._log_p(codes[at : at + PIECE + ORDER - 1]) - min(PIECE, n - at) * self.usual).min()
        return total / n

    def _log_p(self, codes: np.ndarray) -> np.ndarray:
        total, missing = np.zeros(len(self.languages)), np.arange(len(codes) - ORDER + 1)
        for order in range(ORDER, 0, -1):
            level = self.levels[order - 1]
            keys = gram_keys(codes, order)[missing + ORDER - order]
            at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
            known = level.keys[at] == keys
            total += level.log_p[at[known]].sum(axis=0, dtype=np.float64)
            missing = missing[~known]
            if not len(missing):
                return total
            before = gram_keys(codes, order - 1)[missing + ORDER - order]
            at = np.minimum(np.searchsorted(level.contexts, before), len(level.contexts) - 1)
            total += level.log_rest[at[level.contexts[at] == before]].sum(axis=0, dtype=np.float64)
        return total - len(missing) * math.log(len(self.levels[0].keys) + 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Best language, confidence from 0 to 1, and whether the text looks like none of them."""
        count, entropy = self.entropies(text)
        if not count or not self.languages:
            return UNKNOWN, 0.0, True
        best = int(entropy.argmin())
        score = 1 / np.exp((entropy[best] - entropy) * self.sharpness).sum()
        limit = STRICTNESS * (self.spread + self.noise / math.sqrt(count))
        odd = self.usual is not None and entropy[best] > self.usual[best] + limit and self.excess(text) > limit
        return self.languages[best], float(score), bool(odd)

    def calibrate(self, known: pd.DataFrame) -> None:
        """Fit confidence and rejection on ``lang, letters, entropies`` of texts that the counts left out."""
        known = known[(known["letters"] > 0) & known["lang"].isin(self.languages)]
        if known.empty:
            return
        entropy, right = np.stack(known["entropies"].to_numpy()), known["lang"].map(self.languages.index).to_numpy()
        own = entropy[np.arange(len(right)), right]
        gap = own[:, None] - entropy
        losses = {s: np.logaddexp.reduce(gap * s, axis=1).mean() + 1e-4 * s for s in (1, 2, 5, 10, 20, 50)}
        self.sharpness = min(losses, key=losses.get)
        usual = pd.Series(own).groupby(right).median()
        self.usual = usual.reindex(range(len(self.languages)), fill_value=usual.max()).to_numpy()
        self.spread = max(LEAST_SPREAD, 1.5 * float(np.median(np.abs(own - self.usual[right]))))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            codes = np.concatenate([np.concatenate([np.full(ORDER - 1, SPACE, np.uint64), letters(t)]) for t in texts])
            _, first, counts = np.unique(gram_keys(codes, ORDER), return_index=True, return_counts=True)
            grams = np.stack([codes[first + i] for i in range(ORDER)], axis=1)
            yield pd.DataFrame({"lang": lang, "gram": list(grams.astype(np.int64)), "n": counts})


def fit_languages(labelled: DataFrame, sample_characters: int = SAMPLE_CHARACTERS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Each language gives whole texts, chosen by a hash of the text, until they hold about
    ``sample_characters``. That bounds the counts gathered here however large the corpus is.
    The first text of each language always counts, so that no labelled language is left out.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    place = F.struct(F.length(F.trim("text")) == 0, drawn, F.xxhash64("text").alias("text"))  # blank texts last
    found = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n"), F.min(place)["text"].alias("first")).collect()
    totals = {r["lang"]: r["n"] or 1 for r in found}
    if not totals:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, sample_characters / n))])
    first = F.xxhash64("text") == F.create_map(*[F.lit(x) for r in found for x in (r["lang"], r["first"])])[F.col("lang")]
    sample = rows.where(first | (drawn < share[F.col("lang")] * (1 << 20)))
    sample = sample.withColumn("checks", ~first & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(CHECKED)) == 0))

    counted = sample.where("not checks").mapInPandas(_count_grams, "lang string, gram array<long>, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return LanguageModel([], [])
    languages = sorted(counted["lang"].unique())
    grams = np.stack(counted["gram"].to_numpy()).astype(np.uint64)
    _, first, member = np.unique(_rows_keys(grams), return_index=True, return_inverse=True)
    counts = np.zeros((len(first), len(languages)))
    np.add.at(counts, (member, counted["lang"].map(languages.index).to_numpy()), counted["n"].to_numpy())
    model = LanguageModel(languages, _fit_levels(grams[first], counts))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.entropies(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "letters": [n for n, _ in found], "entropies": [e for _, e in found]})

    model.calibrate(sample.where("checks").mapInPandas(measure, "lang string, letters long, entropies array<double>").toPandas())
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``; only the text decides.

    Texts that are null or have no letter are ``und`` with score 0 and rejected, as are all
    texts when nothing was learned. Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    docs = docs.drop("lang_pred", "score", "rejected")
    found = free_name(docs)
    return docs.withColumn(found, identify(F.col("text").cast("string"))).select("*", f"{found}.*").drop(found)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents under ``root``, learned without the quarter that is held out.

    A document is held out when the CRC-32 of its id leaves 2 on division by 4.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(docs.where("not held_out"))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
