"""Remove lines that stand in many documents, such as menus and notices.

An index keeps what is known of every line as sorted runs in levels. A new
batch of documents is anti-joined with the runs, so that lines on which
nothing can change any more are left out, and adds the others as a run of its
own. When a level has too many runs they are merged into one of the next
level, so each line is rewritten a logarithmic number of times however many
batches arrive. The index is stored, so that later batches meet it too.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import broadcast_if_small
from panelkit.sources.store import TableStore, materialize, shared_root
from panelkit.sources.tables import scan_table

SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """What makes two lines equal: the line without outer white space and with
    A-Z in lower case, as a 128-bit digest. None for shorter lines."""
    line = line.strip(SPACE).lower()
    if len(line) < least_chars or (not line.isascii() and len(line.decode()) < least_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def keyed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each document (doc_id, text_key) and different line of at
    least ``least_chars`` characters: its key, and the line numbers it has."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, places = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate((text or b"").split(b"\n")):
                    key = line_key(line, least_chars)
                    if key is not None:
                        found.setdefault(key, []).append(number)
                rows += [row] * len(found)
                keys += found.keys()
                places += found.values()
            own = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))], columns)

    columns = ["doc_id", "text_key", "key", "places"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_key", "text").mapInArrow(split, f"doc_id {kind}, text_key long, key binary, places array<int>")


class LineIndex:
    """How many documents hold each line, and the greatest doc_id among them.

    ``fan_in`` runs of one level make one of the next. Runs and their list
    are versions in ``store``; the list changes last, so a failed or repeated
    step leaves a whole index. Every addition must bring new documents.
    """

    def __init__(self, store: TableStore, least_docs: int = 5, fan_in: int = 4):
        self.store, self.least_docs, self.fan_in = store, least_docs, fan_in
        listed = store.read("runs").orderBy("place").collect() if store.exists("runs") else []
        self.runs: list[tuple[int, str]] = [(r["level"], r["path"]) for r in listed]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch, a row for each document and different line."""
        new = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for _, path in self.runs:
            # Already common, and kept by a document that this batch can't replace.
            settled = self.store.spark.read.parquet(path).filter(F.col("n_docs") >= self.least_docs).select("key", F.col("last_doc").alias("kept_by"))
            new = new.join(settled, (new["key"] == settled["key"]) & (settled["kept_by"] >= new["last_doc"]), "left_anti")
        runs = [*self.runs, (0, self._write(new))]
        while sum(level == runs[-1][0] for level, _ in runs) >= self.fan_in:
            level = runs[-1][0]
            full = [path for own, path in runs if own == level]
            runs = [r for r in runs if r[0] != level] + [(level + 1, self._write(self._merged(full)))]
        listed = [(place, level, path) for place, (level, path) in enumerate(runs)]
        self.store.write(self.store.spark.createDataFrame(listed, "place int, level int, path string").coalesce(1), "runs")
        self.runs = runs

    def common(self) -> DataFrame:
        """Lines in at least ``least_docs`` documents: key and last_doc."""
        return self._merged([path for _, path in self.runs]).filter(F.col("n_docs") >= self.least_docs).select("key", "last_doc")

    def _write(self, run: DataFrame) -> str:
        return self.store.write(run.sortWithinPartitions("key"), "run", commit=False).path

    def _merged(self, paths: list[str]) -> DataFrame:
        together = reduce(DataFrame.unionByName, [self.store.spark.read.parquet(p) for p in paths])
        return together.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def newest_first(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Cut rows into about equal batches by falling doc_id."""
    cuts = sorted(set(lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02)), reverse=True)
    bounds = [None, *cuts, None]
    parts = []
    for high, low in zip(bounds, bounds[1:], strict=False):
        part = lines if high is None else lines.filter(F.coalesce(F.col("doc_id") <= high, F.lit(True)))
        parts.append(part if low is None else part.filter(F.col("doc_id") > low))
    return parts


def without_lines(text: pd.Series, places: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""

    def cut(t: str | None, gone) -> str | None:
        if t is None or gone is None:
            return t
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([cut(t, gone) for t, gone in zip(text, places, strict=True)], dtype=object)


def drop_common_lines(
    docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 4, store: TableStore | None = None
) -> DataFrame:
    """``docs`` (doc_id: a number, text and any others) without the lines that
    at least ``least_docs`` documents hold, except in the one with the largest
    doc_id.

    Lines are compared without outer white space and with A-Z in lower case;
    those of fewer than ``least_chars`` characters always stay. The struct
    ``lines`` is added: ``total`` lines before and ``dropped`` ones; a column
    of that name is replaced. A null or empty text is one empty line, and
    comes back empty. Every row is a document: rows that share the largest
    doc_id all keep the line, and a row without an id loses it to any row
    with one. No rows give no rows.

    With the ``store`` of an earlier call, lines count together with those of
    the earlier documents, which must be others.
    """
    spark = docs.sparkSession
    keyed = docs.drop("lines").withColumn("text_key", F.xxhash64("text"))
    lines = materialize(keyed_lines(keyed, least_chars), "document-lines")
    index = LineIndex(store or TableStore(spark, f"{shared_root(spark, 'panelkit-scratch')}/{spark.sparkContext.applicationId}/lines-{uuid.uuid4().hex}"), least_docs)
    for batch in newest_first(lines, batches):
        index.add(batch)
    # Stored first, so that Spark knows its size and can split a common line's rows.
    common = broadcast_if_small(materialize(index.common(), "common-lines"))
    # Rows equal in id and text lose the same lines.
    gone = (
        lines.join(common, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("gone"))
    )
    found = keyed.join(gone, keyed["doc_id"].eqNullSafe(gone["gone_id"]) & (keyed["text_key"] == gone["gone_key"]), "left")
    text = F.coalesce("text", F.lit(""))
    total = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    cut = F.pandas_udf(without_lines, "string")(F.when(F.col("gone").isNotNull(), text), F.col("gone"))
    return found.withColumns({
        "lines": F.struct(total.cast("long").alias("total"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("dropped")),
        "text": F.coalesce(cut, text),
    }).drop("text_key", "gone_id", "gone_key", "gone")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps of its lines."""
    kept = drop_common_lines(scan_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
