import hashlib
import random

from wardflow.llm.archives import archive_pages, capture_index, merge_runs, url_key, write_archives

COLUMNS = "page_id long, url string, html string, archive string"


def test_pages_survive_the_archives(spark):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (5, "http://www.Example.org/b?y=2&x=1", long, "a"), (3, "http://example.org/a", long, None),
        (9, "http://example.org/a", long, None), (4, None, "short", None), (6, "not a url [", "short", None),
        (7, "http://example.org/c", None, None), (8, "http://example.org/c d\n", "", None),
        (11, "http://example.org:99/", "x" * 300_000, None), (3, "http://example.org/a", long, None),
    ]
    found = archive_pages(spark.createDataFrame(rows, COLUMNS)).orderBy("range_no", "position").collect()
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = min(r[0] for r in rows if r[2] == html) if len(payload) >= 100 else page_id
        kind = ("response", None) if first == page_id else ("revisit", first)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys)


def test_archives_are_cut_by_bytes(spark, tmp_path):
    sizes = [10, 900, 5_000, 40_000, 90_000, 300_000] * 20
    pages = spark.createDataFrame([(i, None, str(i % 10) * size) for i, size in enumerate(sizes)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/archives", archive_bytes=200_000)
    held = {}
    for row in capture_index(f"{tmp_path}/archives", spark).collect():
        held.setdefault(row.archive, []).append((row.record_length, row.page_id))
    assert sorted(page for records in held.values() for _, page in records) == list(range(len(sizes)))
    assert all(len(records) == 1 or sum(length for length, _ in records) <= 200_000 for records in held.values())
    assert max(map(len, held.values())) > 5


def test_no_pages_give_no_captures(spark):
    assert archive_pages(spark.createDataFrame([], COLUMNS)).count() == 0


def test_loser_tree_merges_like_a_sort():
    draw = random.Random(4)
    for runs in (0, 1, 2, 5, 8, 13):
        lists = [sorted((draw.randrange(9), i) for _ in range(draw.randrange(7))) for i in range(runs)]
        merged = [lists[run][place] for run, place in merge_runs(lists)]
        assert merged == sorted(x for part in lists for x in part)


def test_url_keys_sort_by_host_then_path():
    assert url_key("HTTPS://www.Example.org:443/A?b=2&a=1") == "org,example)/a?a=1&b=2"
    assert url_key(None) == url_key("") == ")/"
