"""Write web pages as WARC archives and merge the archives' capture lists into one ordered index."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans.common import write_table
from wardflow.session import run_dir

END = "\r\n\r\n"
SMALLEST_SHARED = 100  # bytes; shorter payloads are always stored
ARCHIVE_BYTES = 1 << 26  # a whole archive is read at once
SMALL_RECORD = 12  # records up to 2**12 bytes share archives
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string,"
    " refers_to long, archive string, record_offset long, record_length long"
)
ORDERED = CAPTURES + ", range_no int, position long"
ORDER = ["url_key", "captured_at", "page_id", "archive", "record_offset"]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row of ``pages(page_id, url, html)`` under the folder ``path``.

    Of the pages with one payload of at least 100 bytes, the smallest page_id is stored in
    full and the others as revisits that refer to it. A null html is an empty payload, a null
    url leaves out the target, rows that repeat the stored page_id are stored again. The
    capture date is the time of the call. An archive holds at most ``archive_bytes``, or one record
    that is larger.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    stored = pages.where(F.col("size") >= SMALLEST_SHARED).groupBy("digest").agg(F.min("page_id").alias("stored_id"), F.count("*").alias("copies"))
    # Once written, the list of repeated payloads has a known size: if it is short, Spark
    # broadcasts it and the pages themselves are not shuffled.
    stored = write_table(stored.where("copies > 1").drop("copies"), run_dir(pages.sparkSession, "repeated-payloads"))
    pages = pages.join(stored, "digest", "left")

    revisit = F.col("page_id") != F.col("stored_id")  # null when either is
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise("WARC-Type: response"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), "stored_id", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # Each record ends with two line ends, which is what the text writer puts after a row.
    records = pages.select(F.concat(header, F.lit(END), block).alias("record"), F.monotonically_increasing_id().alias("row"))
    # Records of about one size go together, and of as many rows of a task in a row as would fit
    # if all had that size: so archives are cut by bytes without moving or counting the pages.
    size_class = F.greatest(F.lit(SMALL_RECORD), F.ceil(F.log2(F.octet_length("record") + len(END)))).cast("int")
    records = records.withColumn("size_class", size_class)
    fit = F.greatest(F.lit(1), F.floor(archive_bytes / F.pow(F.lit(2), "size_class")))
    row_in_task = F.col("row").bitwiseAND((1 << 33) - 1)
    records = records.select("record", "size_class", F.floor(row_in_task / fit).alias("cut"))
    records.write.option("lineSep", END).partitionBy("size_class", "cut").text(path)


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels reversed, then path and sorted query, all lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:  # not a URL: it sorts by its own text
        return (url or "").lower()
    query = "&".join(sorted(parts.query.split("&")))
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{query}" if query else "")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header fields, payload, offset and length of each record in one archive."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body].decode("utf-8").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines if line)
        end = body + int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        yield fields, content[payload:end], at, end + 4 - at
        at = end + 4


def _captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The capture list of each archive, sorted by URL key and time."""
    columns = [c.split()[0] for c in CAPTURES.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for fields, payload, at, length in read_records(content):
                ids = [fields.get(k, "")[len(RECORD_ID) + 1 : -1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                if fields["WARC-Type"] == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size = int(payload_length(content, at, length))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                page_id, stored_id = (int(i) if i else None for i in ids)
                rows.append((url_key(fields.get("WARC-Target-URI")), fields["WARC-Date"], page_id, size, digest,
                             fields["WARC-Type"], stored_id, path, at, length))
            run = pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
            yield run.sort_values(ORDER)


def payload_length(content: bytes, at: int, length: int) -> bytes:
    """Length that the HTTP header kept in a revisit record states for the page."""
    return content[at : at + length].rpartition(b"Content-Length: ")[2].split(b"\r\n", 1)[0]


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, place in the run) in global order.

    Every inner node keeps the loser of its match, so the next smallest item costs one match
    per level, log2(runs) in all. Equal items come from the lower-numbered run first.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * size
    # An exhausted or missing run loses against all others.
    heads = [(0, run[0], i) if i < len(runs) and (run := runs[i]) else (1, (), i) for i in range(size)]
    losers = [0] * size
    winners = [*range(size), *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while not heads[best][0]:
        yield best, place[best]
        place[best] += 1
        heads[best] = (0, runs[best][place[best]], best) if place[best] < len(runs[best]) else (1, (), best)
        node = (size + best) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge what every archive has in this task's key range."""
    rows = pd.concat([*batches, pd.DataFrame()], ignore_index=True)
    if rows.empty:
        return
    keys = list(zip(rows["url_key"], rows["captured_at"], rows["page_id"].fillna(-1), rows["archive"], rows["record_offset"]))
    parts = [list(g) for g in rows.groupby("archive", sort=True).indices.values()]
    parts = [sorted(g, key=keys.__getitem__) for g in parts]  # linear where the shuffle kept the run's order
    order = [parts[run][i] for run, i in merge_runs([[keys[i] for i in g] for g in parts])]
    yield rows.iloc[order].assign(range_no=TaskContext.get().partitionId(), position=range(len(rows)))


def capture_index(archives: str, spark: SparkSession) -> DataFrame:
    """All captures of the archives in a folder, globally ordered by URL key and time.

    Each archive gives one sorted run; the key space is cut into ranges (a single busy URL may
    span several, as time and page_id are part of the key) and each task merges its range's part of every
    run. ``(range_no, position)`` numbers the result in order.
    """
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    runs = write_table(files.mapInPandas(_captures, CAPTURES), run_dir(spark, "capture-runs"))
    return runs.repartitionByRange(*ORDER).mapInPandas(_merge_range, ORDERED)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return the index read back from them.

    Page rows keep their number: repeated rows give repeated records, no pages give no rows.
    """
    path = run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return capture_index(path, pages.sparkSession)


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages under ``root`` and list their captures by URL and time."""
    found = archive_pages(spark.read.parquet(f"{root}/pages.parquet"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "record_offset", "record_length", "range_no", "position")
