"""Remove long passages that occur more than once in a corpus.

Matches are found in suffix arrays. A suffix counts by its first ``length``
bytes, so its place in the sorted array is the fingerprint of those bytes:
equal beginnings lie side by side. Arrays form a logarithmic family: a new
batch gets its own array, is merge-scanned against the arrays there are, and
arrays of equal size merge, so every suffix is merged a few times at most.

Most suffixes never meet. Each one is dealt by the smallest 32-byte string
near its beginning, which equal suffixes share, and those whose string
occurs nowhere else are left out before any text is sent. Of what a text or a
task holds several times, such as a row of dots or a license that many texts
quote, one copy is sent, and the others are known to be repeats at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from panelkit.llm.words import mix, text_bytes
from panelkit.operators.joins import broadcast_if_small
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

GRAM = 32
#: Places of one common string that a task takes; more are split by where
#: the suffix begins before it.
TOGETHER = 50_000

#: Strings with at least this share of all places, and so many at least, go
#: to every task, 1 / COMMON at most; the others are joined.
COMMON = 1e-5
COMMON_PLACES = 1000

#: Different stretches that a task remembers to send them once.
REMEMBERED = 200_000

_CODES = np.random.default_rng(41).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD6E8FEB86659FD93


def fingerprints(raw: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` bytes from each place on. Those of long
    strings are put together from those of half the length."""
    if len(raw) < length:
        return np.empty(0, np.uint64)
    step, power, size = _CODES[raw], _BASE, 1
    total, done = None, 0
    while True:
        if length & size:
            n = len(raw) - length + 1
            part = step[done : done + n]
            total = part if total is None else total * np.uint64(power) + part
            done += size
        if done == length:
            return mix(total)
        step = step[:-size] * np.uint64(power) + step[size:]
        power, size = power * power % 2**64, size * 2


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that have the same smallest GRAM-byte string within
    their first ``length`` bytes: that string's fingerprint and place, and
    the first and last suffix. Of equal strings the leftmost counts, so the
    choice depends on the suffix's own bytes alone."""
    grams = fingerprints(raw, GRAM)
    width = length - GRAM + 1
    n = len(grams) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.pad(ranked, (0, -len(ranked) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(onward[:n], upto[width - 1 : width - 1 + n])
    first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    at = (smallest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return grams[at], at, first, np.append(first[1:], n) - 1


def once_each(raw: np.ndarray, found: tuple[np.ndarray, ...], length: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, np.ndarray]]:
    """Of runs of suffixes that a text holds several times, as in a row of
    dots, the first one each; and the spans (first, last) of all of them."""
    anchor, _, first, last = found
    if len(np.unique(anchor)) == len(anchor):
        return found, (first[:0], last[:0])
    # A run is shorter than a suffix, so its first and last suffix cover it.
    suffixes = fingerprints(raw, length)
    runs = mix(suffixes[first] * np.uint64(_BASE) + suffixes[last]) + (last - first).astype(np.uint64)
    _, one, of, times = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
    first, last = first[times[of] > 1], last[times[of] > 1]
    begins = np.flatnonzero(np.concatenate(([True], first[1:] != last[:-1] + 1))[: len(first)])
    ends = np.append(begins[1:], len(first))[: len(begins)] - 1
    return tuple(column[np.sort(one)] for column in found), (first[begins], last[ends])


class IndexFamily:
    """Sorted suffixes in arrays of growing size, and which were met again."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, dtype=bool)

    def add(self, suffixes: np.ndarray) -> None:
        """Index a batch and mark every suffix that now has an equal one."""
        number = np.arange(len(self.repeated), len(self.repeated) + len(suffixes))
        self.repeated = np.concatenate((self.repeated, np.zeros(len(suffixes), dtype=bool)))
        order = np.argsort(suffixes, kind="stable")
        level = self.merged((suffixes[order], number[order]))
        for keys, numbers in self.levels:
            at = np.minimum(np.searchsorted(keys, level[0]), len(keys) - 1)
            equal = keys[at] == level[0]
            self.repeated[numbers[at[equal]]] = True
            self.repeated[level[1][equal]] = True
        # Suffixes equal within the batch were found while merging it; all of
        # them are repeated already, and one stands for them in the index.
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            keys, numbers = self.levels.pop()
            keys, numbers = np.concatenate((keys, level[0])), np.concatenate((numbers, level[1]))
            order = np.argsort(keys, kind="stable")
            level = self.merged((keys[order], numbers[order]))
        if len(level[0]):
            self.levels.append(level)

    def merged(self, level: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Mark equal neighbours and keep the first of them."""
        keys, numbers = level
        equal = keys[1:] == keys[:-1]
        self.repeated[numbers[1:][equal]] = True
        self.repeated[numbers[:-1][equal]] = True
        first = np.concatenate(([True], ~equal))[: len(keys)]
        return keys[first], numbers[first]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Suffixes that occur again: text_key, first, last (places where equal
    ``length``-byte strings begin) for texts (text_key, body, chosen). Only
    one row of each text is ``chosen``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("body"))
            found, known = [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                runs, repeats = once_each(raw[a:b], anchors(raw[a:b], length), length)
                found.append(runs)
                known.append((repeats[0], repeats[0], *repeats))
            for rows, is_known in ((found, False), (known, True)):
                n = np.array([len(f[0]) for f in rows], dtype=np.int64)
                if not n.sum():
                    continue
                own = batch.column("text_key").take(pa.array(np.repeat(np.arange(len(n)), n)))
                anchor, *places = (np.concatenate([f[i] for f in rows]) for i in range(4))
                anchor = pa.nulls(len(anchor), pa.int64()) if is_known else pa.array(anchor.view(np.int64))
                yield pa.RecordBatch.from_arrays([own, anchor, *(pa.array(p, pa.int32()) for p in places)], ["text_key", "anchor", "at", "first", "last"])

    chosen = texts.filter("chosen").select("text_key", "body")
    runs = materialize(chosen.mapInArrow(find_anchors, "text_key long, anchor long, at int, first int, last int"), "anchors")
    known = runs.filter("anchor is null").select("text_key", F.col("first").cast("long"), F.col("last").cast("long"))
    runs = runs.filter("anchor is not null")
    shared = materialize(runs.groupBy("anchor").count().filter("count > 1"), "shared-strings")
    common = F.col("count") >= max(COMMON_PLACES, COMMON * runs.count())
    marked = runs.join(F.broadcast(shared.filter(common)), "anchor", "left")
    rarer = marked.filter("count is null").drop("count").join(shared.filter(~common), "anchor")
    wanted = (
        marked.filter("count is not null").unionByName(rarer).groupBy("text_key")
        .agg(F.collect_list(F.struct("anchor", "at", "first", "last", F.ceil(F.col("count") / TOGETHER).cast("int").alias("slices"))).alias("runs"))
    )
    wanted = materialize(wanted, "shared-anchors")

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple[int, int, int] | None] = {}  # the place of each stretch, until it is known to be repeated
        for batch in batches:
            keys, bodies = batch.column("text_key").to_pylist(), batch.column("body").cast(pa.binary())
            for key, body, runs in zip(keys, bodies, batch.column("runs"), strict=True):
                body, rows = body.as_py(), []
                for run in runs.as_py():
                    # Equal suffixes begin equally far before their anchor.
                    step = -(-(length - GRAM + 1) // min(run["slices"], length - GRAM + 1))
                    for part in range((run["at"] - run["last"]) // step, (run["at"] - run["first"]) // step + 1):
                        first = max(run["first"], run["at"] - (part + 1) * step + 1)
                        last = min(run["last"], run["at"] - part * step)
                        context = body[first : last + length]
                        stretch = hashlib.blake2b(context, digest_size=16).digest()
                        if stretch not in sent:
                            if len(sent) >= REMEMBERED:
                                sent.clear()
                            sent[stretch] = key, first, last
                            rows.append((run["anchor"], part, key, first, last, context))
                            continue
                        # Rows without a context are known repeats; any task may pass them on.
                        if sent[stretch]:
                            rows.append((key, 0, *sent[stretch], None))
                            sent[stretch] = None
                        rows.append((key, 0, key, first, last, None))
                for i in range(0, len(rows), 5000):
                    anchor, part, own, first, last, context = zip(*rows[i : i + 5000], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(part, pa.int32()), pa.array(own), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                         pa.array(context, pa.binary())],
                        ["anchor", "part", "text_key", "first", "last", "context"],
                    )

    contexts = chosen.join(wanted, "text_key").select("text_key", "body", "runs").mapInArrow(
        cut_contexts, "anchor long, part int, text_key long, first int, last int, context binary"
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, own, places = IndexFamily(), [], []
        for batch in batches:
            repeats = batch.filter(batch.column("context").is_null())
            yield pa.RecordBatch.from_arrays(
                [repeats.column("text_key"), *(repeats.column(c).cast(pa.int64()) for c in ("first", "last"))], ["text_key", "first", "last"]
            )
            batch = batch.filter(batch.column("context").is_valid())
            if not batch.num_rows:
                continue
            raw = np.frombuffer(b"".join(batch.column("context").to_pylist()), np.uint8)
            sizes = np.array([len(c) for c in batch.column("context").to_pylist()], dtype=np.int64)
            n = sizes - length + 1
            starts = np.repeat(np.cumsum(sizes) - sizes, n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            family.add(fingerprints(raw, length)[starts + within])
            own.append(np.repeat(batch.column("text_key").to_numpy(), n))
            places.append(np.repeat(batch.column("first").to_numpy(), n) + within)
        if not own:
            return
        own, places = np.concatenate(own)[family.repeated], np.concatenate(places)[family.repeated]
        starts = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (places[1:] != places[:-1] + 1)))) if len(own) else np.empty(0, int)
        ends = np.append(starts[1:], len(own)) - 1 if len(own) else starts
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[starts]), pa.array(places[starts].astype(np.int64)), pa.array(places[ends].astype(np.int64))], ["text_key", "first", "last"]
        )

    return contexts.repartition("anchor", "part").mapInArrow(match, "text_key long, first long, last long").unionByName(known)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Columns of ``docs`` (doc_id, text and any others) with ``spans``, the
    removed byte ranges (start, end), and ``kept``, the bytes left.

    A byte goes if a ``length``-byte string that covers it also starts
    anywhere else in the corpus, in the same text or another; both places
    go. Texts are judged as they come in, as UTF-8 bytes, and matches never
    cross texts. Null texts are empty. Repeated rows are copies like any
    others: they go as a whole if they are long enough. No rows give no rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    own = [c for c in docs.columns if c not in ("text", "spans", "kept")]
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in own]).alias("row"), F.xxhash64(text).alias("text_key"), text.alias("body"))
    copies = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("row.doc_id").alias("example")).filter("copies > 1")
    copies = materialize(copies, "copied-texts")
    keyed = keyed.join(broadcast_if_small(copies), "text_key", "left")
    chosen = F.col("copies").isNull() | F.col("row.doc_id").eqNullSafe(F.col("example"))
    spans = repeated_spans(keyed.select("text_key", "body", chosen.alias("chosen")), length)
    spans = materialize(spans.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("found")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("body"))
            spans, kept = [], []
            for a, b, copies, found in zip(at[:-1], at[1:], batch.column("copies").to_pylist(), batch.column("found").to_pylist(), strict=True):
                edges = np.zeros(b - a + 1, dtype=np.int32)
                if copies and b - a >= length:
                    found = [{"first": 0, "last": b - a - length}]
                for span in found or ():
                    edges[span["first"]] += 1
                    edges[span["last"] + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).view(np.int8)))
                spans.append(turns.reshape(-1, 2).tolist())
                kept.append(raw[a:b][~gone].tobytes() if len(turns) else raw[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())], ["row", "spans", "kept"]
            )

    joined = keyed.join(spans, "text_key", "left").select("row", "body", "copies", "found")
    schema = StructType([joined.schema["row"], StructField("spans", ArrayType(ArrayType(LongType()))), StructField("kept", BinaryType())])
    return joined.mapInArrow(cut, schema).select("row.*", "spans", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes or more
    that occur elsewhere."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return remove_repeats(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
