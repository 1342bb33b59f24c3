"""Pack documents into training sequences with next to no padding.

Each document is tokenized once and cut into full windows and one rest. A
window's filling depends on the rests' lengths alone, and there are fewer
lengths than the window has tokens. So the driver plans on the count of each
length: the longest rest left opens a window, a subset sum over a bit set
finds the multiset of lengths that leaves the least slack, and the same
filling is repeated while its lengths last. Slack that no multiset can fill
is filled by cutting a rest of the commonest length. The plan is a few
thousand rows however many documents there are; each rest finds its place
from its length and its number among rests of that length.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: The pre-tokenization pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of one length that are numbered in one task.
NUMBERED_TOGETHER = 200_000


def load_encoding(path: str):
    """A byte-level BPE ``tokenizer.json`` as a tiktoken encoding, which
    gives the same ids several times faster. Merges are in id order there."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    # Byte-level vocabularies write the bytes that do not print as the
    # characters from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoding, tokenizer: str) -> np.ndarray:
    """A text's ids. The fast encoder gives up on white space of hundreds of
    thousands of characters; the slower one takes such texts."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenized_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Full windows and the rest of every document: doc_id, start, length,
    ids_crc32 and doc_tokens, with the ids of a rest as little-endian uint32."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            # Small steps: an Arrow batch may hold many very long texts.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, start, length, crc, total, rest = [], [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(token_ids(text or "", encoding, tokenizer), end_id).astype("<u4")
                    for s in range(0, len(ids), window):
                        piece = ids[s : s + window].tobytes()
                        row.append(i)
                        start.append(s)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids))
                        rest.append(piece if len(piece) < 4 * window else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int32())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total)), pa.array(rest, pa.binary())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rest_ids"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, rest_ids binary"
    )


def fullest_subset(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest
    to ``room`` from below. Bit n of the set says that n can be reached; the
    sets before each length tell, backwards, how many of it were used."""
    reach, seen = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if counts[x] and x <= room), reverse=True):
        seen.append((length, reach))
        left, step = min(counts[length], room // length), 1
        while left > 0:
            step = min(step, left)
            reach |= (reach << (length * step)) & within
            left -= step
            step *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(seen):
        n = 0
        while not before >> total & 1:
            total -= length
            n += 1
        if n:
            used[length] = n
    return used


@dataclass
class Plan:
    """Where the k-th rest of each length goes.

    ``runs`` has, per length, (first k, kind, ...) in order of k:
    ("place", sequence, per sequence, offset) puts rests side by side;
    ("cut", sequence, offset, kept, first k of what remains) puts the first
    ``kept`` tokens in a sequence and makes the remainder a rest of its own.
    """

    runs: dict[int, list[tuple]] = field(default_factory=dict)

    def places(self, length: int, k: int) -> Iterator[tuple[int, int, int, int]]:
        """(start within the rest, length, sequence, offset) of each piece."""
        start = 0
        while True:
            runs = self.runs[length]
            first, kind, sequence, *more = runs[bisect.bisect_right(runs, k, key=lambda r: r[0]) - 1]
            k -= first
            if kind == "place":
                together, offset = more
                yield start, length, sequence + k // together, offset + k % together * length
                return
            offset, kept, remainder = more
            yield start, kept, sequence + k, offset
            start, length, k = start + kept, length - kept, remainder + k


def plan_windows(counts: dict[int, int], window: int, first_sequence: int = 0) -> Plan:
    """Fill windows with rests, ``counts[length]`` of each length, leaving
    the least slack each time. Only the last window may stay short."""
    left = {x: n for x, n in counts.items() if n}
    taken = dict.fromkeys(range(window + 1), 0)
    made = {x: left.get(x, 0) for x in range(window + 1)}
    plan, sequence = Plan(), first_sequence
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        used = fullest_subset(others, window - longest)
        used[longest] = used.get(longest, 0) + 1
        slack = window - sum(x * n for x, n in used.items())
        spare = {x: n - used.get(x, 0) for x, n in left.items()}
        cut = max((x for x in spare if x > slack and spare[x] > 0), key=lambda x: (spare[x], x), default=None) if slack else None
        need = dict(used)
        if cut:
            need[cut] = need.get(cut, 0) + 1
        times = min(left[x] // n for x, n in need.items())
        offset = 0
        for length, n in used.items():
            plan.runs.setdefault(length, []).append((taken[length], "place", sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        if cut:
            plan.runs.setdefault(cut, []).append((taken[cut], "cut", sequence, offset, slack, made[cut - slack]))
            taken[cut] += times
            made[cut - slack] += times
            left[cut - slack] = left.get(cut - slack, 0) + times
        for length, n in need.items():
            left[length] -= n * times
        left = {x: n for x, n in left.items() if n}
        sequence += times
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and pack them into sequences
    of at most ``window`` tokens.

    Returns a row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of its ids as little-endian uint32), doc_tokens
    (``end_id`` after the text included), sequence_id and offset there.
    Every id lies in one piece, and a document shorter than a window is cut
    only where its length is so common that nothing else fits beside it. A
    null text counts as empty and gives the end id alone; repeated rows are
    packed as often as they occur; no rows give no rows. ``tokenizer`` is
    the path of a byte-level BPE ``tokenizer.json`` on every node.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer, window, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `window` rows at most
    plan = plan_windows({x: n for x, n in counts.items() if x < window}, window, counts.get(window, 0))
    plan.runs[window] = [(0, "place", 0, 1, 0)]

    groups = max(1, max(counts.values(), default=0) // NUMBERED_TOGETHER)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    numbered = (
        grouped.withColumn("number", F.row_number().over(within) - 1)
        .join(before, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, columns = [], [[] for _ in range(5)]
            values = [batch.column(c).to_pylist() for c in ("start", "length", "ids_crc32", "rest_ids", "number")]
            for i, (start, length, crc, ids, number) in enumerate(zip(*values, strict=True)):
                for s, n, sequence, offset in plan.places(length, number):
                    row.append(i)
                    own = crc if n == length else zlib.crc32(ids[4 * s : 4 * (s + n)])
                    for column, value in zip(columns, (start + s, n, own, sequence, offset), strict=True):
                        column.append(value)
            at = pa.array(row, pa.int32())
            start, length, crc, sequence, offset = (pa.array(c, pa.int64()) for c in columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), start, length, crc, batch.column("doc_tokens").take(at), sequence, offset],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rest_ids", "number").mapInArrow(
        place,
        f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens. The tokenizer
    defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(scan_table(spark, folder, "documents"), tokenizer)
