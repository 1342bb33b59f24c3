"""Web archives (WARC) of pages, and their merged capture index.

Pages are written as WARC records, each payload once; later reading turns
every archive into a run of captures sorted by URL key and time. Runs are
split at common key ranges, and each range merges its part of all runs with
a loser tree, so the result is ordered across all archives while no task
sees more than one range.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.store import materialize, shared_root
from panelkit.sources.tables import scan_table

#: Records end with two line ends, so Spark's text writer with this line
#: separator writes a valid archive to any file system.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_number long"
)


def header(name: str, value: Column) -> Column:
    """One header line; none if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, smallest_shared: int = 1000, records_per_file: int = 10_000) -> None:
    """Write ``pages`` (page_id, url, html, captured_at) as gzipped WARC
    files in folder ``path``.

    Of pages with equal payloads of at least ``smallest_shared`` bytes, the
    one with the largest page_id is stored; the others become revisit
    records that refer to it. Repeated rows of that page are all stored. A
    null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        "page_id", "url", html.alias("html"), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest"),
    )
    shared = (
        keyed.filter(F.col("bytes") >= smallest_shared).groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("captures")).filter("captures > 1").drop("captures")
    )
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", F.col("bytes")), F.lit("\r\n")
    )
    page_uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page_uri("page_id")),
        header("WARC-Date", F.col("date")),
        header("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("WARC-Refers-To", F.when(revisit, page_uri("stored"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")),
    )
    (
        keyed.join(shared, F.col("digest") == F.col("shared_digest"), "left").select(record.alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)
    )


def url_key(url: str | None) -> str:
    """A URL as host parts from the top domain down, then path and query, in
    lower case without scheme, ``www``, port and fragment; empty for null."""
    host, path = re.fullmatch(r"(?:[^:/?#]*:)?(?://)?([^/?#]*)([^#]*).*", url or "", re.DOTALL).groups()
    host = re.sub(r"^(?:.*@)?(?:www\d*\.)?|:\d*$", "", host.lower())
    return f"{','.join(reversed(host.split('.')))}){path.lower() or '/'}" if url else ""


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record in turn."""

    def headers(source: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
            found[name] = value
        return found

    while stream.readline():
        warc = headers(stream)
        block = io.BytesIO(stream.read(int(warc["Content-Length"])))
        block.readline()
        yield warc, headers(block), block.read()
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"record {warc.get('WARC-Record-ID')} is longer than its Content-Length")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """A sorted run of captures from each archive in ``path``. Stored
    payloads are held against their digests."""

    def page(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").rstrip(">")
        return int(digits) if digits else None

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                run = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for number, (warc, http, payload) in enumerate(read_records(stream)):
                        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if warc["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{archive}: record {number} does not match its digest")
                        url = warc.get("WARC-Target-URI")
                        run.append((
                            url_key(url), warc.get("WARC-Date", ""), page(warc["WARC-Record-ID"]), url, warc["WARC-Type"],
                            page(warc.get("WARC-Refers-To")), int(http["Content-Length"]), digest, archive, number,
                        ))
                run.sort(key=capture_order)
                names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
                kinds = [pa.int64() if f.endswith("long") else pa.string() for f in INDEX_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in run], kind) for i, kind in enumerate(kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(index, INDEX_SCHEMA)


def capture_order(capture: Sequence) -> tuple:
    """URL key, time, page_id (null first)."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser
    of its match, so the next smallest item costs one match per level."""
    done = (1,)
    streams = [iter(r) for r in runs]
    heads = [(0, item) if (item := next(s, None)) is not None else done for s in streams]
    k = len(streams)
    losers = [-1] * max(k, 1)

    def replay(i: int) -> int:
        """Take stream i up to the root; the first to reach an open match waits there."""
        node = (i + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = i
                return -1
            if heads[losers[node]] < heads[i]:
                i, losers[node] = losers[node], i
            node //= 2
        return i

    winner = -1
    for i in range(k):
        winner = max(winner, replay(i))
    while k and heads[winner] != done:
        yield heads[winner][1]
        item = next(streams[winner], None)
        heads[winner] = done if item is None else (0, item)
        winner = replay(winner)


def capture_histories(captures: DataFrame) -> DataFrame:
    """Merge the runs of ``captures`` into one index ordered by URL key, time
    and page_id: partitions are in order, and so are the rows in each."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")), strict=True)
        runs: dict[str, list[tuple]] = {}
        for i, (archive, key) in enumerate(zip(table.column("archive").to_pylist(), keys, strict=True)):
            runs.setdefault(archive, []).append((capture_order(key), i))
        for run in runs.values():
            run.sort()  # linear for a run that arrives in order
        yield from table.take(pa.array([i for _, i in merge_runs(list(runs.values()))])).to_batches(max_chunksize=10_000)

    ranges = materialize(captures, "capture-runs").repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.mapInArrow(merge, INDEX_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and return the capture
    index. The pages carry no fetch times: all get the same one, so their ids
    give the order."""
    captured_at = F.lit("2024-01-01 00:00:00").cast("timestamp")
    path = f"{shared_root(spark, 'panelkit-archives')}/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    write_archives(scan_table(spark, folder, "pages").withColumn("captured_at", captured_at), path)
    return capture_histories(read_captures(spark, path))
