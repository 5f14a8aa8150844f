"""Writing web pages to WARC archives and reading archives back.

Spark's text writer puts one record after another into plain WARC files. A reader can't trust the
letters `WARC/1.1` to begin a record, for a payload may hold them. So it takes each such place as a
candidate, notes where that record would end, and keeps only the candidates on the chain that leads
from the file's start from each record to the next.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

_CANDIDATE = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32, 40 bits (8 digits) at a time."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, archive_bytes: int = 32 << 20) -> None:
    """Write one record per row of `pages` (page_id, url, html) to WARC files under `path`.

    Of the pages with equal payloads of at least `revisit_bytes`, the one with the largest page_id
    is a response record and the others are revisit records that refer to it, without the payload.
    A null html is an empty payload. Rows that repeat the largest page_id are all responses, and a
    row without page_id has a record without one. Files hold about `archive_bytes`.
    """
    html = F.coalesce("html", F.lit(""))
    measured = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    measured = measured.withColumn("digest", sha1_base32(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html").cast("long"))
    groups = measured.where(F.col("bytes") >= revisit_bytes).groupBy("digest", "bytes").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # Written first, so that Spark knows its size and moves no page to join a small table.
    repeated = write_table(groups.where("n > 1 and first_id is not null").drop("n"), new_run_dir(pages.sparkSession, "repeated-payloads"))
    size = pages.select(F.avg(F.octet_length("html"))).first()[0] or 0
    joined = measured.join(repeated, ["digest", "bytes"], "left")
    again = F.col("first_id").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("first_id")))

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v for v in value), F.lit("\r\n"))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    joined = joined.select("*", http.alias("http"), again.alias("again"))
    length = F.octet_length("http") + F.when(F.col("again"), 0).otherwise(F.col("bytes"))
    url = F.regexp_replace(F.col("url"), "[\\x00-\\x20\\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(F.col("again"), F.concat(line("WARC-Refers-To", page(F.col("first_id"))), line("WARC-Profile", _PROFILE))).otherwise(""),
        line("Content-Type", "application/http;msgtype=response"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"), F.col("http"), F.when(F.col("again"), "").otherwise(F.col("html")),
    )
    rows = max(1, int(archive_bytes / (size + 600)))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", rows).text(path)


def record_chain(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which candidates are records: those on the chain from offset 0, by pointer jumping.

    Each turn marks what the marked candidates point to and doubles the reach of every pointer.
    Raises ValueError if the chain doesn't end at `size`, where the file ends.
    """
    n = len(starts)
    follower = np.searchsorted(starts, ends)
    broken = (follower == n) | (np.append(starts, -1)[follower] != ends)
    jump = np.append(np.where(broken, n, follower), n)
    marked = np.zeros(n + 1, bool)
    marked[0] = n > 0 and starts[0] == 0
    while (jump[:n] < n).any():
        marked[jump[marked]] = True
        jump = jump[jump]
    last = np.nonzero(marked[:n])[0][-1:]
    if size and (not len(last) or ends[last[0]] != size):
        raise ValueError(f"the archive is damaged after offset {starts[last[0]] if len(last) else 0}")
    return marked[:n]


def parse_archive(data: bytes):
    """For each record of an archive: its fields by lower-case name, its HTTP header and its payload."""
    found = list(_CANDIDATE.finditer(data))
    fields = [{k.lower(): v for k, v in _FIELD.findall(m[1])} for m in found]
    lengths = [int(x) if (x := f.get(b"content-length", b"")).isdigit() and len(x) < 18 else -1 for f in fields]
    starts = np.array([m.start() for m in found], np.int64)
    ends = np.array([m.end() + n + 4 if n >= 0 else -1 for m, n in zip(found, lengths)], np.int64)
    for i in np.nonzero(record_chain(starts, ends, len(data)))[0]:
        block = data[found[i].end() : found[i].end() + lengths[i]]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields[i], http, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under `path`, as written by `write_archives`.

    Columns: page_id, url, payload_bytes and payload_digest (both of the full payload, also for
    revisits), record_type, refers_to (the page_id a revisit refers to) and, if `payloads`, payload
    (null for revisits). A task holds one archive in memory at a time.
    """

    def number(name: bytes | None) -> int | None:
        digits = (name or b"").removeprefix(b"<urn:page:").removesuffix(b">")
        return int(digits) if re.fullmatch(rb"-?\d+", digits) else None

    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows: list[tuple] = []
                for field, http, payload in parse_archive(data.as_py()):
                    revisit = field[b"warc-type"] == b"revisit"
                    size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
                    digest = field[b"warc-payload-digest"].removeprefix(b"sha1:") if revisit else b32encode(hashlib.sha1(payload).digest())
                    url = field.get(b"warc-target-uri")
                    row = (number(field[b"warc-record-id"]), url and url.decode(), size, digest.decode(), field[b"warc-type"].decode(), number(field.get(b"warc-refers-to")))
                    rows.append((*row, None if revisit else payload) if payloads else row)
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names[: len(rows[0])])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, _RECORDS + ", payload binary" * payloads)
