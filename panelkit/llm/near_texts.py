"""Join texts by the Jaccard similarity of their word n-grams.

A global token order is a random ranking of all n-grams. Two texts whose
n-grams agree to a share s begin with the same n-gram in an order with
probability s. Orders are used in groups: texts are candidates if they share
their first n-gram under every order of some group, which keeps apart texts
that only have a passage in common. Candidates form families of texts that
look alike under all orders together, and every pair of a family is then
compared exactly on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.components import Forest, connected_components
from panelkit.llm.words import mix, shingles, text_bytes, word_fingerprints
from panelkit.operators.joins import broadcast_if_small
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: At a similarity of 0.75 a pair shares all first n-grams of one of GROUPS
#: groups of ORDERS orders but for a chance of (1 - 0.75^4)^64 = 3e-11.
ORDERS, GROUPS = 4, 64
#: Texts of one family agree on the first n-gram of this share of all
#: orders. Texts that only share a passage stay far below it.
FAMILY = 0.3
#: Texts compared in one task, with as many others.
BLOCK = 1000

_RANKINGS = np.random.default_rng(77).integers(0, 2**63, ORDERS * GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def first_tokens(tokens: np.ndarray) -> np.ndarray:
    """The first token under each order: a token's rank is its fingerprint
    times the order's own odd number."""
    first = np.full(len(_RANKINGS), np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), 2000):
        np.minimum(first, (tokens[at : at + 2000, None] * _RANKINGS).min(0), out=first)
    return first


def text_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (null for an empty set), keys
    (one for each group of orders) and marks (a byte for each order)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = text_bytes(batch.column("text"))
            sizes, own, keys, marks = [], [], [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                tokens = shingles(word_fingerprints(raw[a:b]), width)
                sizes.append(len(tokens))
                if not len(tokens):
                    own.append(None), keys.append(None), marks.append(None)
                    continue
                first = first_tokens(tokens)
                own.append(int((mix(tokens).sum() + np.uint64(len(tokens))).view(np.int64)))
                group = mix(first).reshape(GROUPS, ORDERS)
                keys.append(mix((group * np.arange(1, 2 * ORDERS, 2, dtype=np.uint64)).sum(1) + np.arange(GROUPS, dtype=np.uint64)).view(np.int64))
                marks.append((mix(first) & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(own, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "keys", "marks"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key long, keys array<long>, marks binary"
    )


def pick_leaders(rows: DataFrame) -> DataFrame:
    """``rows`` (group, part, text, marks) with the leader of each text.

    In each part of a group, the first text leads all that look like it; the
    first of the others leads next. Rows stream by, only leaders are kept.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaders, seen = None, [], np.empty((0, len(_RANKINGS)), np.uint8)
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, len(_RANKINGS))
            found = []
            for group, part, text, own in zip(*(batch.column(c).to_pylist() for c in ("group", "part", "text")), marks, strict=True):
                if (group, part) != current:
                    current, leaders, seen = (group, part), [], seen[:0]
                alike = np.flatnonzero((seen == own).mean(1) >= FAMILY) if leaders else ()
                if not len(alike):
                    leaders.append(text)
                    seen = np.concatenate((seen, own[None]))
                found.append(leaders[alike[0]] if len(alike) else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "leader"])

    dealt = rows.repartition("group", "part").sortWithinPartitions("group", "part", "text")
    return dealt.mapInArrow(lead, "group long, part long, text long, marks binary, leader long")


def families(sets: DataFrame, part_size: int = 20_000) -> DataFrame:
    """``text`` and ``family`` of the texts (text, keys, marks) that may have
    a similar one."""
    keyed = sets.select("text", F.explode("keys").alias("group"))
    shared = keyed.groupBy("group").count().filter("count > 1")
    rows = (
        keyed.join(shared, "group").join(sets.select("text", "marks"), "text")
        .select("group", F.pmod(F.xxhash64("text"), F.ceil(F.col("count") / part_size)).alias("part"), "text", "marks")
    )
    led = materialize(pick_leaders(rows), "led-texts")
    # Leaders of different parts of a large group meet once more.
    met = pick_leaders(led.filter("text = leader and part >= 0").select("group", F.lit(0).cast("long").alias("part"), "text", "marks"))
    pairs = led.select("text", "leader").unionByName(met.select("text", "leader")).filter("text <> leader").distinct()
    return connected_components(pairs.toDF("a", "b")).toDF("text", "family")


def similar_pairs(tokens: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``left`` the ``right`` texts with 100 * intersection >=
    percent * union, counted through the lists of texts that hold a token."""
    sizes = np.array([len(t) for t in tokens])
    held = np.concatenate([tokens[j] for j in right])
    order = np.argsort(held, kind="stable")
    held, holder = held[order], np.repeat(np.arange(len(right)), sizes[right])[order]
    for i in left:
        first, last = np.searchsorted(held, tokens[i]), np.searchsorted(held, tokens[i], side="right")
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        common = np.bincount(holder[at], minlength=len(right))
        near = right[100 * common >= percent * (sizes[i] + sizes[right] - common)]
        yield np.full(len(near), i), near


def link_texts(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Columns of ``docs`` (doc_id, text and any others but the names added
    here) but the text, with ``n_shingles``, the number of distinct runs of
    ``width`` lower-cased words, and ``component_id``, the smallest doc_id
    reachable by links. Two documents link if at least ``percent`` percent
    of their joint n-grams are common to both.

    A text with fewer words is one n-gram; a text without words, or null,
    has none and no links. Equal sets are compared once and linked with each
    other. A null doc_id takes part and gets the component of its text.
    ``percent`` must be 75 or more, for which the orders are laid out.
    """
    if percent < 75:
        raise ValueError("percent must be 75 or more")
    own = docs.drop("text").columns
    every = materialize(text_sets(docs, width), "text-sets")
    sets = every.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("text"), F.first("keys").alias("keys"), F.first("marks").alias("marks")
    )
    sets = materialize(sets.filter("text is not null"), "distinct-sets")
    family = materialize(families(sets), "families")

    by_family = Window.partitionBy("family")
    blocks = family.withColumn("blocks", F.ceil(F.count(F.lit(1)).over(by_family) / BLOCK))
    members = sets.select("text", "set_key").join(blocks, "text")
    dealt = (
        docs.select(F.col("doc_id").cast("long").alias("text"), F.col("text").alias("body")).join(broadcast_if_small(members, 1_000_000), "text")
        .withColumn("own", F.pmod(F.xxhash64("text"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "text", "set_key", "body")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # A repeated doc_id may have several texts: only the set's own counts.
        tokens = [shingles(word_fingerprints(np.frombuffer(t.encode("utf-8"), np.uint8)), width) for t in rows["body"]]
        true = np.array([int((mix(t).sum() + np.uint64(len(t))).view(np.int64)) for t in tokens]) == rows["set_key"].to_numpy()
        left = np.flatnonzero(true & (rows["own"] == rows["low"]).to_numpy())
        right = np.flatnonzero(true & (rows["own"] == rows["high"]).to_numpy())
        forest = Forest(len(rows))
        if len(left) and len(right):
            for a, b in similar_pairs(tokens, left, right, percent):
                forest.link(a, b)
        ids, roots = rows["text"].to_numpy(), forest.roots()
        linked = roots != np.arange(len(rows))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    links = materialize(dealt.groupBy("family", "low", "high").applyInPandas(compare, "a long, b long"), "text-links")
    # Documents with several texts tie those texts' classes together.
    several = every.join(sets.select("set_key", "text"), "set_key").filter("doc_id <> text").select(F.col("doc_id").alias("a"), F.col("text").alias("b"))
    repeated = several.join(sets.select(F.col("text").alias("a")).distinct(), "a", "left_semi")
    component = connected_components(links.unionByName(repeated)).toDF("text", "component")
    component = sets.select("set_key", "text").join(component, "text", "left").select("set_key", F.coalesce("component", "text").alias("component"))
    result = every.join(component, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    if own == ["doc_id"]:
        return result
    return docs.select(*[f"`{c}`" for c in own]).join(result.dropDuplicates(["doc_id"]), "doc_id", "left")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word shingles and component of every document."""
    return link_texts(scan_table(spark, folder, "documents").select("doc_id", "text"))
