import hashlib

import numpy as np

from tests.llm.texts import prose
from wardflow.llm import personal
from wardflow.llm.personal import find_personal_data, fit, luhn, pattern_spans, redact, respell


def card(draw) -> str:
    digits = "".join(map(str, draw.integers(0, 10, 15)))
    digits += next(str(d) for d in range(10) if luhn(digits + str(d)))
    return " ".join(digits[i : i + 4] for i in range(0, 16, 4))


def invented(kind: int, seed: int) -> str:
    """Personal data made up for the tests."""
    draw = np.random.default_rng(seed)
    if kind == 0:
        return f"{prose(1, seed)}.{draw.integers(99)}@mail.example.com"
    if kind == 1:
        return ".".join(map(str, draw.integers(0, 256, 4)))
    if kind == 2:
        return card(draw)
    return f"+{draw.integers(10, 99)} {draw.integers(100, 999)} {draw.integers(100000, 999999)}"


def test_patterns():
    text = "a.b@c-d.org x@y 1.2.3.256 1.2.3.4.5 4111 1111-11111111 4111111111111112 +49 (30) 123-4567 +1 2"
    spans = [(personal.KINDS[k], text[a:b]) for k, a, b in pattern_spans(text)]
    assert spans == [("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 123-4567")]
    assert [s[0] for s in pattern_spans("4111-1111 11111111, a@b.c@d.e")] == [2, 0]
    assert pattern_spans("0" * 5_000 + ".0.0.01") == [(1, 0, 5_007)]
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []  # in linear time


def test_tagger_finds_other_spellings_and_leaves_clean_text_alone(spark):
    rows = [(i, f"{prose(12, i)} {invented(i % 4, i)} {prose(12, 900 + i)}") for i in range(400)]
    rows += [(1000 + i, f"{prose(9, i)} {i * 37} {prose(9, i + 1)} page {i}, {i % 12}.{i % 28}.20{i % 90:02}") for i in range(300)]
    tagger = fit(spark.createDataFrame(rows, "doc_id long, text string"))

    cases, where = [], {}
    for i in range(2000, 2080):
        value = respell(i % 4, invented(i % 4, i), i // 4)
        before = prose(60 + i % 50, i) + " "
        where[i] = (personal.KINDS[i % 4], len(before), len(before) + len(value))
        cases.append((i, f"{before}{value} {prose(70, i + 1)}"))
    clean = [(i, f"{prose(50, i)} {i} of {i * 7} items, room {i % 90}") for i in range(3000, 3050)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in cases + clean], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in find_personal_data(docs, tagger).collect()}
    hits = 0
    for i, (kind, start, stop) in where.items():
        spans = [s.split(":") for s in found[i].spans.split(",") if s]
        hits += any(k == kind and int(a) < stop and int(b) > start for k, a, b in spans)
    assert hits >= 0.8 * len(where)
    assert not any(found[i].spans for i, _ in clean)
    hidden = redact(docs.where("doc_id >= 3000"), tagger).select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in hidden) == clean


def test_odd_rows_without_a_tagger(spark):
    long = "é" * 150_000 + " 1.2.3.4"
    rows = [(1, None), (2, ""), (2, ""), (None, "a@b.cc"), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert fit(docs.where("doc_id < 3")) is None
    found = find_personal_data(docs, None).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_email, r.n_ip, r.spans) for r in found] == [
        (None, 1, 0, "email:0:6"), (1, 0, 0, ""), (2, 0, 0, ""), (2, 0, 0, ""), (3, 0, 1, "ip:150001:150008")
    ]
    assert found[4].base_sha256 == hashlib.sha256(b"ip:150001:150008").hexdigest()
    assert [r.text for r in redact(docs, None).orderBy("doc_id").collect()] == ["[EMAIL]", None, "", "", "é" * 150_000 + " [IP]"]
    assert find_personal_data(docs.limit(0), None).count() == 0
