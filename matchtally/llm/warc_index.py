"""Web pages as WARC archives, and one globally ordered index over all captures.

``write_archives`` turns every page into a WARC/1.1 record and writes the
archives with Spark's text writer: a record is its value, the blank lines that
end a record are the line separator, so the files land in any store Spark can
write. A payload that an earlier page already holds is not stored again but
becomes a revisit record. ``read_archives`` parses archives by their declared
lengths and checks every stored payload against its digest.

``merge_index`` builds the index as an external merge: each archive gives a run
of captures sorted by URL key and time, range partitioning hands every task one
slice of the key space, and a loser tree merges the runs found there. A URL
captured very often is spread over tasks by time and id.

Null html is an empty payload, and a null URL has an empty key. Rows that repeat
an id with the same payload are records of the same type.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import read, staged
from matchtally.session import run_folder

END = "\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = """url_key string, time string, page_id long, url string, record_type string, refers_to long,
             payload_bytes long, payload_digest string, archive string, offset long"""
COLUMNS = [x.split()[0] for x in CAPTURE.split(",")]


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, 40 bits at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def write_archives(pages: DataFrame, path: str, time: Column, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit: int = 0) -> None:
    """Write one record per page under ``path``, as gzipped archives.

    Of equal payloads of at least ``least_revisit`` bytes, the smallest id is
    stored; the others revisit it. Only digests decide that; the payloads move
    once, to meet the decision.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), time.alias("time"), payload.alias("payload"))
    size = F.octet_length("payload").cast("long")
    digests = rows.select("page_id", base32_sha1(F.col("payload").cast("binary")).alias("digest"), size.alias("size"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (digests.where(F.col("size") >= least_revisit).join(firsts, "digest").where("page_id > first")
                .groupBy(F.col("page_id").alias("r_id"), F.col("digest").alias("r_digest")).agg(F.min("first").alias("refers_to")))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    rows = rows.join(revisits, (F.col("page_id") == F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size.cast("string"), F.lit(END + END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    one_line = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))
    urn = lambda value: F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("page_id"))), field("WARC-Target-URI", one_line),
        field("WARC-Date", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), field("WARC-Refers-To", urn(F.col("refers_to"))),
        field("WARC-Profile", F.when(again, REVISIT)), F.lit("Content-Type: application/http;msgtype=response" + END),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """The sort key of a URL: host labels from the right, then path and query (``com,example)/a?b``)."""
    if not url:
        return ""
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each record of an unpacked archive."""
    at = 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()) and line.strip():
            at += len(line)
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"the record at {start} is cut short")
        at += len(line) + size
        yield start, fields, block


def _number(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures, sorted by key, time and id."""
    for batch in batches:
        for path, content in zip(batch[0], batch[1]):
            run = []
            for offset, fields, block in records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                head, _, payload = block.partition(b"\r\n\r\n")
                size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                digest, kind, url = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"], fields.get("warc-target-uri")
                if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"{path}: the payload at {offset} differs from its digest")
                run.append((url_key(url or ""), fields.get("warc-date", ""), _number(fields.get("warc-record-id")), url, kind,
                            _number(fields.get("warc-refers-to")), size, digest, path.as_py(), offset))
            run.sort(key=sort_key)
            for start in range(0, len(run), 10_000):
                yield pa.RecordBatch.from_pylist([dict(zip(COLUMNS, x)) for x in run[start:start + 10_000]], RUN_SCHEMA)


RUN_SCHEMA = pa.schema([(x.split()[0], pa.int64() if x.split()[1] == "long" else pa.string()) for x in CAPTURE.split(",")])


def sort_key(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``; those of one archive are sorted by key, time and id."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(_runs, CAPTURE)


def merge_runs(runs: list[list]) -> Iterator:
    """The items of sorted lists in one order, by a loser tree: one comparison per level and item."""
    k = len(runs)
    if k < 2:
        yield from (runs[0] if runs else [])
        return
    at, heads = [0] * k, [run[0] if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    tree, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while heads[best] is not None:
        yield heads[best]
        at[best] += 1
        heads[best] = runs[best][at[best]] if at[best] < len(runs[best]) else None
        node = (best + k) // 2
        while node:
            if beats(tree[node], best):
                tree[node], best = best, tree[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    keys = zip(table["url_key"].to_pylist(), table["time"].to_pylist(), [-1 if x is None else x for x in table["page_id"].to_pylist()])
    runs: list[list] = [[]]
    for n, key in enumerate(keys):
        if runs[-1] and key < runs[-1][-1][0]:
            runs.append([])  # the next run begins where the order breaks
        runs[-1].append((key, n))
    yield from table.take(pa.array([n for _, n in merge_runs(runs)])).combine_chunks().to_batches(10_000)


def merge_index(captures: DataFrame, slices: int | None = None) -> DataFrame:
    """All captures in the order of URL key, time and id, over partitions and within them.

    ``slices`` is the number of key ranges (default: the session's shuffle
    partitions); one range's captures, without their payloads, fit in a task.
    """
    spark = captures.sparkSession
    runs = staged(captures, "capture-runs")  # range bounds are drawn from a first pass
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(slices, "url_key", "time", "page_id").mapInArrow(_merge, CAPTURE)


def run_capture_index(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and index their captures.

    The pages carry no capture time; their ids rise with it and stand in for seconds.
    """
    path = run_folder(spark, "archives")
    write_archives(read(spark, root, "pages"), path, F.timestamp_seconds("page_id"))
    index = merge_index(read_archives(spark, path))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time", "url", "archive", "offset")
