"""Quality classifier learnt from positive examples and unlabelled text.

Only trusted good documents are needed. The share of good ones among all
text (the class prior) is estimated first, from how the scores of a plain
positives-against-everything model spread. The classifier then minimises the
non-negative unbiased risk: errors on positives weighted by the prior, plus
the errors of calling unlabelled text good, less what the positives among it
account for, and never less than zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelkit.llm.words import shingles, text_bytes, word_fingerprints
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table


def text_features(raw: np.ndarray) -> np.ndarray:
    """Numbers that describe one whole text (UTF-8 bytes): how often each
    ASCII character occurs, kinds of characters, word and sentence lengths,
    and how much repeats."""
    size = max(len(raw), 1)
    rates = np.bincount(raw, minlength=256) / size
    words = word_fingerprints(raw)
    n = max(len(words), 1)
    return np.concatenate((
        np.sqrt(rates[:128]),
        [
            np.sqrt(rates[128:].sum()), rates[65:91].sum(), rates[97:123].sum(), rates[48:58].sum(),
            np.log1p(len(words)), np.log1p(size / n), len(np.unique(words)) / n, len(shingles(words, 3)) / n,
            np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0,
            min(n * rates[10] / max(rates[46], 1 / size), 50.0) / 50.0,
        ],
    )).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """One hidden layer; its output is the log odds of a good text."""

    def __init__(self, rows: np.ndarray, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = rows.mean(0), rows.std(0) + 1e-2
        self.weights = [
            (rng.normal(size=(rows.shape[1], hidden)) / np.sqrt(rows.shape[1])).astype(np.float32), np.zeros(hidden, np.float32),
            (rng.normal(size=hidden) / np.sqrt(hidden)).astype(np.float32), np.zeros(1, np.float32),
        ]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        self.steps = 0

    def scale(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8).astype(np.float32)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(self.scale(rows) @ a + b) @ c + d

    def step(self, rows: np.ndarray, slope: np.ndarray, rate: float = 3e-3, decay: float = 1e-4) -> None:
        """One Adam step, given the loss's slope by each row's log odds."""
        a, b, c, _ = self.weights
        x = self.scale(rows)
        h = np.tanh(x @ a + b)
        back = slope[:, None] * c * (1 - h * h)
        self.steps += 1
        for w, (m, v), g in zip(self.weights, self.moments, (x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)), strict=True):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)).astype(np.float32)


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, epochs: int, hidden: int = 24, seed: int = 5) -> Network:
    """Minimise the non-negative risk for ``prior``, or, if it is None, tell
    positives from unlabelled rows. The loss is logistic; where its
    unlabelled part turns negative, only that part is stepped back, as the
    estimator asks."""
    rng = np.random.default_rng(seed)
    net = Network(unlabelled, hidden, seed)
    batches = max(1, len(unlabelled) // 512)
    for _ in range(epochs):
        for p, u in zip(np.array_split(rng.permutation(len(positive)), batches), np.array_split(rng.permutation(len(unlabelled)), batches), strict=True):
            if not len(p):
                p = rng.integers(len(positive), size=64)
            rows = np.concatenate((positive[p], unlabelled[u]))
            odds = net.log_odds(rows)
            chance, is_p = sigmoid(odds), np.arange(len(rows)) < len(p)
            as_good = np.where(is_p, (chance - 1) / len(p), 0)  # slope of the positives' loss if called good
            as_bad = np.where(is_p, -chance / len(p), chance / len(u))  # slope of unlabelled less positives, if called bad
            if prior is None:
                slope = as_good + np.where(is_p, 0, chance / len(u))
            else:
                loss = np.logaddexp(0, odds)
                as_bad = np.where(is_p, prior * as_bad, as_bad)
                negative_risk = loss[~is_p].mean() - prior * loss[is_p].mean()
                slope = prior * as_good + as_bad if negative_risk >= 0 else -as_bad
            net.step(rows, slope.astype(np.float32))
    return net


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows: the least ratio, over
    all thresholds, of the shares of both that score above it. Scores come
    from a model that has seen the other half of the rows."""
    net = train(positive[::2], unlabelled[::2], None, epochs=15)
    p, u = np.sort(net.log_odds(positive[1::2])), np.sort(net.log_odds(unlabelled[1::2]))
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    doubt = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(u)) + 1 / np.sqrt(len(p)))
    best = np.argmin((above_u + doubt) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def score_quality(
    docs: DataFrame, trusted: DataFrame, learn_from: Column, most_positive: int = 10_000, most_unlabelled: int = 20_000
) -> DataFrame:
    """Columns of ``docs`` (doc_id, text and any others) and ``score``, from
    0 to 1, higher for texts more like those of ``trusted`` (doc_id).

    The model is fitted on at most ``most_positive`` trusted documents and
    ``most_unlabelled`` of all documents for which ``learn_from``, a
    condition on doc_id, holds; both are drawn by hash. Scores use the whole
    text and nothing else. Null texts score as empty ones; a null doc_id is
    never learnt from; repeated rows score alike; without trusted documents
    every score is 0.5; no rows give no rows.
    """
    drawn = F.xxhash64(F.lit(11), "doc_id"), "doc_id"
    chosen = (
        trusted.select("doc_id").filter(learn_from).distinct().orderBy(*drawn).limit(most_positive).withColumn("trusted", F.lit(True))
        .unionByName(docs.select("doc_id").filter(learn_from).distinct().orderBy(*drawn).limit(most_unlabelled).withColumn("trusted", F.lit(False)))
    )
    chosen = materialize(chosen, "training-rows")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("text"))
            rows = [text_features(raw[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("trusted"), pa.array(rows, pa.binary())], ["trusted", "features"])

    # At most most_positive + most_unlabelled ids, so this side can be broadcast.
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("trusted", "text")
    rows = training.mapInArrow(features, "trusted boolean, features binary").toPandas()
    # In a fixed order, so that a rerun learns the same model.
    positive, unlabelled = (
        np.array([np.frombuffer(x, np.float32) for x in sorted(rows["features"][rows["trusted"] == kind])]) for kind in (True, False)
    )
    net = None
    if len(positive) and len(unlabelled):
        rng = np.random.default_rng(1)
        positive, unlabelled = rng.permutation(positive), rng.permutation(unlabelled)
        net = train(positive, unlabelled, estimate_prior(positive, unlabelled), epochs=40)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("text"))
            scores = np.full(batch.num_rows, 0.5)
            if net and batch.num_rows:
                scores = sigmoid(net.log_odds(np.array([text_features(raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)])).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    own = docs.drop("score")
    return own.mapInArrow(score, StructType([*own.schema.fields, StructField("score", DoubleType())]))


def fold(modulus: int) -> Column:
    """A document's fold: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    good = scan_table(spark, folder, "labels").filter("quality = 1")
    return score_quality(docs, good, fold(5) != 0).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
