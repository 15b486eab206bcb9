import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import words
from wardflow.llm import divergence


def brute_force(rows, top):
    found, used, held = {}, defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        some = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        used[lang, source].update(some)
        held[lang].update(set(some))
    for lang, documents in held.items():
        kept = [term for term, n in documents.items() if n >= 3]
        sources = {s: c for (l, s), c in used.items() if l == lang}

        def shares(counts):
            whole = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // whole for t in kept}

        common, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            more = [(-((p[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if sources[s][t] and p[t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                found |= {(lang, s, part, i.decode()): (-v, rank) for rank, (v, i) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("most", [200_000, 9])
def test_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(divergence, "MOST_TERMS", most)
    monkeypatch.setattr(divergence, "TASK_ROWS", 300)
    draw, stock = np.random.default_rng(4), [*words(150, 8), "Éa", "éa", "漢字", "a b", "x ", "İ"]
    rows = [
        (" ".join(draw.choice(stock[int(s) * 7 :], draw.integers(0, 40))) + "\t9,Zé!", str(draw.choice(["xx", "yy"])), f"s{s}")
        for s in draw.integers(0, 9, 200)
    ]
    rows += [("shared shared", "xx", None), (None, "xx", "empty"), ("ab\0cd", None, "s1"), ("ab", None, "s1"), ("AB cd", "", "")] * 2
    rows += [("lone", "zz", "s1"), ("words", "zz", "s2")]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "text string, lang string, source string, rank int, term string")
    got = {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in divergence.source_divergence(docs, top=20).collect()}
    assert got == brute_force(rows, 20)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
