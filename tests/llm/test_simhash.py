import re

import numpy as np
import xxhash

from tests.llm.texts import prose, words
from wardflow.llm import simhash


def slow_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    low = {i: i for i in prints}
    while True:
        new = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == low:
            return low
        low = new


def test_groups_match_brute_force(spark):
    base = words(400, 1)
    texts = [prose(60, s) for s in range(20)] + [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 400, 10)]
    texts += [None, "", "  \t", "ONE", "one", "Éa b", "éa B", "one two", texts[0], texts[0].upper()]
    docs = spark.createDataFrame([(i + 7, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = {i + 7: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints)
    got = simhash.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints.items())


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (None, "a b c"), (None, "other words here")], schema)
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(docs).collect()) == ["2", "2", "2", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_search_finds_every_close_pair_once_it_splits(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    draw = np.random.default_rng(2)
    prints = draw.integers(-(2**63), 2**63, 300, dtype=np.int64)
    flips = np.int64(1) << draw.integers(0, 62, (2, 300))
    prints = np.unique(np.concatenate([prints, prints ^ flips[0], prints ^ flips[0] ^ flips[1]]))
    expected = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 2 or (int(prints[i]) ^ int(prints[j])) & (2**64 - 1) and ((int(prints[i]) ^ int(prints[j])) & (2**64 - 1)).bit_count() <= 2}
    tree, found = simhash.plant(prints[::3], 4), set()
    for _, rows, home in simhash.route(tree, prints, 2):
        a, b = simhash.near_pairs(prints[rows], home, 2)
        found |= {(max(i, j), min(i, j)) for i, j in zip(rows[a].tolist(), rows[b].tolist())}
    assert found == expected
