"""Score texts with a probabilistic suffix tree over characters.

A tree's states are strings of up to DEPTH bytes. A longer context becomes a
state only if it predicts the next byte clearly better than its own suffix
does (a divergence test), so the tree grows with the corpus. Each state's
distribution is smoothed with its suffix's, and a text is scored from the
longest state at every byte. A plain word-frequency score is given beside it.

States that end in the same TAIL bytes never need others but the shortest, so
the tree is grown in parts, and no machine holds it whole.

Texts are compared as their words in lower case with one blank between, and
an end after the last. Both models count over the whole corpus in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from panelkit.llm.words import word_fingerprints
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: The most for which a context and the byte after it fit a 64-bit number.
DEPTH = 7
END = b"\n"

#: Contexts of fewer bytes than this go to every task.
TAIL = 3

#: Of the most frequent byte runs, so many scores at most go to every task;
#: the others' are joined.
CORE = 1 << 21

#: Different byte runs that a task counts before it passes them on.
COUNTED = 1 << 20

#: Words with at least this share of all words go to every task, 1 / COMMON
#: at most; the others' counts are joined.
COMMON = 1e-6


def normal_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Each text's words in lower case, one blank apart; only A-Z change."""
    return [b" ".join((t or b"").lower().split()) for t in batch.column("text").cast(pa.binary()).to_pylist()]


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their ends, the number made of the
    DEPTH bytes before it and itself; and each text's first place. Before a
    text there are ends only."""
    raw = np.frombuffer(b"".join(END * DEPTH + t + END for t in texts), dtype=np.uint8)
    codes = np.zeros(len(raw) - DEPTH, dtype=np.uint64)
    for i in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | raw[i : i + len(codes)]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.concatenate(([0], np.cumsum(sizes + DEPTH)[:-1]))
    keep = np.ones(len(codes), dtype=bool)
    for i in range(DEPTH):  # where a text's padding ends up after the text before
        keep[(starts[1:] - DEPTH + i)] = False
    return codes[keep], np.concatenate(([0], np.cumsum(sizes)[:-1]))


def add_counts(total: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the number of times each of ``keys`` occurs to sorted counts."""
    new, times = np.unique(keys, return_counts=True)
    both = np.concatenate((total[0], new))
    order = np.argsort(both, kind="stable")
    both, counts = both[order], np.concatenate((total[1], times))[order]
    first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
    return both[first], np.add.reduceat(counts, first)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word (kind "word") and each run of DEPTH + 1 bytes
    (kind "gram") occurs in ``text``: kind, key, n (in rows that are
    ``learnt``) and uses (in all rows; of words, only learnt ones count).
    Tasks count before they shuffle."""

    def rows(kind: str, learnt: bool, counts: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, uses = counts
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            n = uses[part] if learnt else np.zeros_like(uses[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(n)), pa.array(keys[part].view(np.int64)), pa.array(n), pa.array(uses[part])], ["kind", "key", "n", "uses"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.uint64), np.empty(0, np.int64)
        totals = {("word", True): nothing, ("gram", True): nothing, ("gram", False): nothing}
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for learnt in (True, False):
                    texts = normal_texts(part.filter(pa.array([x == learnt for x in part.column("learnt").to_pylist()], pa.bool_())))
                    if not texts:
                        continue
                    new = {"gram": grams(texts)[0]}
                    if learnt:
                        new["word"] = word_fingerprints(np.frombuffer(b" ".join(texts), np.uint8))
                    for kind, keys in new.items():
                        totals[kind, learnt] = add_counts(totals[kind, learnt], keys)
                        if len(totals[kind, learnt][0]) > COUNTED:
                            yield from rows(kind, learnt, totals[kind, learnt])
                            totals[kind, learnt] = nothing
        for (kind, learnt), counts in totals.items():
            yield from rows(kind, learnt, counts)

    counted = docs.select("text", "learnt").mapInArrow(count, "kind string, key long, n long, uses long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def kept_states(
    keys: np.ndarray, n: np.ndarray, depths: range, shorter: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Next-byte counts of the states of some ``depths`` (depth, context,
    symbol, n), from counts of byte runs; and the share of each next byte
    after every context of the last depth, which the next depth needs as
    ``shorter``.

    Every context is held against its suffix; the bits that its own
    distribution saves must exceed what it costs to write that distribution
    down.
    """
    found = []
    for d in depths:
        codes, of = np.unique(keys & np.uint64(256 ** (d + 1) - 1), return_inverse=True)
        count = np.bincount(of, n, len(codes))
        _, of, kinds = np.unique(codes >> np.uint64(8), return_inverse=True, return_counts=True)
        total = np.bincount(of, count, len(kinds))
        share = count / total[of]
        kept = np.ones(len(codes), dtype=bool)
        if d:
            suffix_share = shorter[1][np.searchsorted(shorter[0], codes & np.uint64(256**d - 1))]
            bits = np.bincount(of, count * np.log2(share / suffix_share), len(kinds))
            kept = (bits >= 0.5 * kinds * np.log2(total + 1))[of]
        found.append((np.full(kept.sum(), d), codes[kept] >> np.uint64(8), codes[kept] & np.uint64(255), count[kept]))
        shorter = codes, share
    return [np.concatenate(c) for c in zip(*found, strict=True)], shorter


def gram_scores(gram_counts: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each run after those before it:
    key, uses, log_p. The tree learns from ``n``; runs with none are scored."""
    start = F.col("key").bitwiseAND(F.lit(256**TAIL - 1))
    short = gram_counts.filter("n > 0").groupBy(start.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    shared = gram_counts.sparkSession.sparkContext.broadcast(
        kept_states(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy(), range(TAIL))
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(c).to_numpy() for c in ("key", "n", "uses")] for batch in batches if batch.num_rows]
        if not parts:
            return
        keys, n, uses = (np.concatenate(c) for c in zip(*parts, strict=True))
        codes, (short_states, shares) = keys.view(np.uint64), shared.value
        long_states, _ = kept_states(codes[n > 0], n[n > 0], range(TAIL, DEPTH + 1), shares)
        tree = SuffixTree.smoothed(*(np.concatenate(c) for c in zip(short_states, long_states, strict=True)))
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(uses[part]), pa.array(tree.score(codes[part]))], ["key", "uses", "log_p"])

    tail = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(256**TAIL - 1))
    return gram_counts.select("key", "n", "uses").repartition(tail).mapInArrow(rate, "key long, uses long, log_p double")


def most_used(scores: DataFrame) -> DataFrame:
    """The scores of the most frequent runs, CORE at most."""
    frequency = F.floor(4 * F.log2("uses"))
    least, together = None, 0
    for row in scores.groupBy(frequency.alias("frequency")).count().orderBy(F.desc("frequency")).collect():
        together += row["count"]
        if together > CORE:
            break
        least = row["frequency"]
    return scores.filter(F.lit(False) if least is None else frequency >= least).select("key", "log_p")


@dataclass
class SuffixTree:
    """Per depth: the states, sorted; the log10 share each leaves to its
    suffix; and the log10 probabilities of the bytes seen after it."""

    states: list[np.ndarray]
    left_over: list[np.ndarray]
    seen: list[np.ndarray]
    log_p: list[np.ndarray]

    @classmethod
    def smoothed(cls, depth: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> SuffixTree:
        """Each state gives as much weight to its suffix as it has seen
        different bytes; before the shortest, all 256 bytes are alike."""
        tree = cls([], [], [], [])
        for d in range(DEPTH + 1):
            at = depth == d
            keys = (context[at].astype(np.uint64) << np.uint64(8)) | symbol[at].astype(np.uint64)
            order = np.argsort(keys)
            keys, own = keys[order], n[at][order].astype(float)
            states, of, kinds = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
            total = np.bincount(of, own, len(states)) + kinds
            shorter = 10 ** tree.score(keys, d - 1) if d else np.full(len(keys), 1 / 256)
            tree.states.append(states)
            tree.left_over.append(np.log10(kinds / total))
            tree.seen.append(keys)
            tree.log_p.append(np.log10((own + kinds[of] * shorter) / total[of]))
        return tree

    def score(self, codes: np.ndarray, longest: int = DEPTH) -> np.ndarray:
        """log10 probability of each code's last byte after the bytes before
        it, from the longest state of at most ``longest`` bytes."""
        result = np.zeros(len(codes))
        todo = np.arange(len(codes))
        for d in range(longest, -1, -1):
            keys = codes[todo] & np.uint64(256 ** (d + 1) - 1)
            if not len(self.states[d]) or not len(todo):
                continue
            at = np.minimum(np.searchsorted(self.seen[d], keys), len(self.seen[d]) - 1)
            found = self.seen[d][at] == keys
            result[todo[found]] += self.log_p[d][at[found]]
            todo, keys = todo[~found], keys[~found] >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.states[d], keys), len(self.states[d]) - 1)
            result[todo] += np.where(self.states[d][at] == keys, self.left_over[d][at], 0)
        result[todo] += np.log10(1 / 256)
        return result


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Columns of ``docs`` (text and any others but the names added here)
    but the text, with two scores of each whole text.

    Learns from the rows for which ``learn_from`` is true. Adds n_tokens
    (words and the end), n_known (those seen in training), train_tokens,
    ``base_score`` (log10 probability by token frequency, add-half smoothed)
    and ``score`` (log10 probability by the suffix tree). A null text is an
    empty one: an end alone. Repeated rows score alike, and count as often
    as they occur. With nothing to learn from, all tokens are unknown and
    all bytes alike; no rows give no rows.
    """
    counts = materialize(corpus_counts(docs.select("text", F.coalesce(learn_from, F.lit(False)).alias("learnt"))), "corpus-counts")
    ends = docs.filter(learn_from).count()
    words = counts.filter("kind = 'word'")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = size[0] + ends, size[1] + (ends > 0)
    run_scores = materialize(gram_scores(counts.filter("kind = 'gram'")), "gram-scores")

    # Both are bounded, however large the corpus.
    core = most_used(run_scores).toArrow().sort_by("key")
    common = words.filter(F.col("n") >= max(2, COMMON * tokens)).select("key", "n").toPandas().sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        (core["key"].to_numpy(), core["log_p"].to_numpy(), common["key"].to_numpy(), common["n"].to_numpy())
    )
    norm = np.log10(tokens + 0.5 * (distinct + 1))
    end_score = float(np.log10(ends + 0.5) - norm)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core_keys, core_log_p, common_keys, common_n = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = normal_texts(part)
                codes, starts = grams(texts)
                codes = codes.view(np.int64)
                kinds = np.unique(codes)
                at = np.minimum(np.searchsorted(core_keys, kinds), max(len(core_keys) - 1, 0))
                found = core_keys[at] == kinds if len(core_keys) else np.zeros(len(kinds), bool)
                log_p = np.full(len(kinds), np.nan)
                log_p[found] = core_log_p[at[found]]
                log_p = log_p[np.searchsorted(kinds, codes)]
                unscored = np.isnan(log_p)
                scores = np.add.reduceat(np.where(unscored, 0, log_p), starts)
                ends_at = np.cumsum(np.add.reduceat(unscored.astype(np.int64), starts))
                rare_runs = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends_at)), pa.int32()), pa.array(codes[unscored]))
                n_tokens, n_known, base, rare = [], [], [], []
                for text in texts:
                    keys = word_fingerprints(np.frombuffer(text, np.uint8)).view(np.int64)
                    at = np.minimum(np.searchsorted(common_keys, keys), max(len(common_keys) - 1, 0))
                    found = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
                    n_tokens.append(len(keys) + 1)
                    n_known.append(int(found.sum()) + (ends > 0))
                    base.append(float((np.log10(common_n[at[found]] + 0.5) - norm).sum()) + end_score)
                    rare.append(keys[~found])
                columns = [pa.array(n_tokens), pa.array(n_known), pa.array(base), pa.array(scores), pa.array(rare, pa.list_(pa.int64())), rare_runs]
                own = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), *columns], [*own, *(f.name for f in added)])

    added = [
        StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()),
        StructField("score", DoubleType()), StructField("rare", ArrayType(LongType())),
        StructField("rare_runs", ArrayType(LongType())),
    ]
    own = docs.drop("text").schema.fields
    scored = docs.mapInArrow(score, StructType([*own, *added])).withColumn("row_number", F.monotonically_increasing_id())
    scored = materialize(scored, "scored-texts")
    rare_words = scored.select("row_number", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left").select(
        "row_number", F.col("n").isNotNull().cast("long").alias("known"),
        (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(norm)).alias("word_score"), F.lit(0.0).alias("run_score"),
    )
    rare_runs = scored.select("row_number", F.explode("rare_runs").alias("key")).join(run_scores, "key").select(
        "row_number", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("word_score"), F.col("log_p").alias("run_score")
    )
    rare_scores = rare_words.unionByName(rare_runs).groupBy("row_number").agg(
        F.sum("known").alias("rare_known"), F.sum("word_score").alias("rare_score"), F.sum("run_score").alias("rare_run_score")
    )
    return scored.join(rare_scores, "row_number", "left").select(
        *[f"`{f.name}`" for f in own], "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_run_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every document, learnt from four fifths of them."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
