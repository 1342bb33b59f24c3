"""Near-duplicate embeddings by navigable small-world graphs.

Vectors of one label are dealt to shards. Every pair of shards meets in one
task, which builds a hierarchical small-world graph over one shard and
searches it with the vectors of the other, many at a time. A search that
reaches a near vector goes on through its neighbours until no near one is
left, so a vector may have any number of links. Each task holds a few
searches against brute force and widens its beam until the recall is right.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import Forest, connected_components
from panelkit.sources.store import materialize
from panelkit.sources.tables import scan_table

#: Vectors in a shard, links of a vector in each layer, searches at a time.
SHARD, LINKS, TOGETHER = 20_000, 16, 512

#: Numbers from here on stand for vectors without an id.
UNNAMED = (1 << 63) - (1 << 48)


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    Vectors come in random order, and each layer holds the first sixteenth
    of the one below. They are inserted in growing batches: a batch searches
    the graph so far, and its members see each other too.
    """

    def __init__(self, vectors: np.ndarray, beam: int = 48):
        self.x = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // 16 + 1)
        self.layers = [np.full((n, 2 * LINKS), -1, dtype=np.int32) for n in sizes]
        done = 0
        while done < len(vectors):
            upto = min(len(vectors), done + max(LINKS, min(done, TOGETHER)))
            self.insert(np.arange(done, upto), beam)
            done = upto
        # Who links to each vector: a link kept by one end only leads both ways.
        source, place = np.nonzero(self.layers[0] >= 0)
        target = self.layers[0][source, place]
        self.linked_from = source[np.argsort(target, kind="stable")]
        self.linked_at = np.concatenate(([0], np.cumsum(np.bincount(target, minlength=len(vectors)))))

    def insert(self, new: np.ndarray, beam: int) -> None:
        start = np.zeros((len(new), 1), dtype=np.int64)
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -2)
        for layer in reversed(self.layers):
            inside = new < len(layer)
            if new[0]:
                start, near = self.search(self.x[new], layer, start, beam, new[0])
            else:
                start, near = np.zeros((len(new), 0), dtype=np.int64), np.zeros((len(new), 0), dtype=np.float32)
            if inside.any():
                own, mates = new[inside], among[np.ix_(inside, inside)]
                ids = np.concatenate((start[inside], np.broadcast_to(own, mates.shape)), axis=1)
                sims = np.concatenate((near[inside], mates), axis=1)
                self.connect(layer, own, *best(ids, sims, beam))
            if not new[0]:
                start = np.zeros((len(new), 1), dtype=np.int64)

    def connect(self, layer: np.ndarray, own: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link new vectors to diverse near ones, and those back to them."""
        chosen = self.diverse(ids, sims, LINKS)
        layer[own, :LINKS] = chosen
        back, source = chosen[chosen >= 0], np.repeat(own, (chosen >= 0).sum(1))
        order = np.lexsort((-np.einsum("ij,ij->i", self.x[back], self.x[source]), back))
        back, source = back[order], source[order]
        targets, first = np.unique(back, return_index=True)
        place = np.arange(len(back)) - np.repeat(first, np.diff(np.append(first, len(back))))
        fresh = np.full((len(targets), 2 * LINKS), -1)
        few = place < 2 * LINKS
        fresh[np.searchsorted(targets, back[few]), place[few]] = source[few]
        for at in range(0, len(targets), TOGETHER):
            part = targets[at : at + TOGETHER]
            ids = np.concatenate((layer[part], fresh[at : at + TOGETHER]), axis=1)
            sims = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.x[ids], self.x[part]), -2)
            layer[part] = self.diverse(*best(ids, sims, ids.shape[1]), 2 * LINKS)

    def diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Of the near vectors ``ids`` (nearest first), those that are nearer
        to the vector itself than to one chosen before; then the nearest."""
        real = sims > -2
        between = np.einsum("ijk,ilk->ijl", self.x[ids], self.x[ids])
        chosen = np.zeros(ids.shape, dtype=bool)
        for j in range(ids.shape[1]):
            hidden = (chosen[:, :j] & (between[:, j, :j] > sims[:, j : j + 1])).any(1)
            chosen[:, j] = real[:, j] & ~hidden & (chosen[:, :j].sum(1) < most)
        rank = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :most]
        found = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return np.pad(found, ((0, 0), (0, most - found.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, layer: np.ndarray, start: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found from ``start``, nearest first,
        among the first ``size`` of a layer; -2 marks empty places."""
        size = min(size, len(layer))
        rows = np.arange(len(queries))[:, None]
        start = np.minimum(start, size - 1)
        visited = np.zeros((len(queries), size + 1), dtype=bool)
        visited[:, size] = True  # stands for "no neighbour"
        ids, sims = self.unseen(queries, start, visited)
        ids, sims = best(ids, sims, beam)
        opened = sims <= -2
        while not opened.all():
            nearest = np.argsort(opened, axis=1, kind="stable")[:, :4]
            shut = np.take_along_axis(opened, nearest, 1)
            np.put_along_axis(opened, nearest, True, 1)
            around = np.where(shut[:, :, None], size, layer[np.take_along_axis(ids, nearest, 1)]).reshape(len(queries), -1)
            more, near = self.unseen(queries, np.where((around < 0) | (around >= size), size, around), visited)
            ids, sims, opened = (np.concatenate(pair, axis=1) for pair in ((ids, more), (sims, near), (opened, near <= -2)))
            keep = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
            ids, sims, opened = ids[rows, keep], sims[rows, keep], opened[rows, keep]
        return ids, sims

    def unseen(self, queries: np.ndarray, ids: np.ndarray, visited: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Similarities to ``ids``; -2 for those seen before or twice."""
        rows = np.arange(len(queries))[:, None]
        ids = np.sort(ids, axis=1)
        old = visited[rows, ids]
        old[:, 1:] |= ids[:, 1:] == ids[:, :-1]
        visited[rows, ids] = True
        ids = np.where(old, 0, ids)
        return ids, np.where(old, np.float32(-2), np.einsum("ijk,ik->ij", self.x[ids], queries))

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least similarity ``least``."""
        start = np.zeros((len(queries), 1), dtype=np.int64)
        for layer in reversed(self.layers[1:]):
            start = self.search(queries, layer, start, LINKS, len(layer))[0]
        ids, sims = self.search(queries, self.layers[0], start, beam, len(self.x))
        query, place = np.nonzero(sims >= least)
        found = query * len(self.x) + ids[query, place]
        frontier = found
        while len(frontier):  # on through the near ones' neighbours
            query, vector = np.divmod(frontier, len(self.x))
            around = self.layers[0][vector]
            onward = (query[:, None] * len(self.x) + around)[around >= 0]
            n = self.linked_at[vector + 1] - self.linked_at[vector]
            place = np.arange(n.sum()) + np.repeat(self.linked_at[vector] - np.cumsum(n) + n, n)
            more = np.unique(np.concatenate((onward, np.repeat(query, n) * len(self.x) + self.linked_from[place])))
            more = more[~np.isin(more, found)]
            query, vector = np.divmod(more, len(self.x))
            near = np.concatenate([
                np.einsum("ij,ij->i", queries[query[i : i + 100_000]], self.x[vector[i : i + 100_000]]) >= least
                for i in range(0, len(more), 100_000)
            ] or [np.empty(0, dtype=bool)])
            frontier = more[near]
            found = np.concatenate((found, frontier))
        return np.divmod(found, len(self.x))


def best(ids: np.ndarray, sims: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most similar of each row, in order."""
    order = np.argsort(-sims, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float, recall: float, links: int = 200) -> int:
    """The beam with which searches find ``recall`` of the links that brute
    force finds. Queries are compared with all vectors until ``links`` links
    are known, or all of them are; a vector's link with itself is none. A beam
    as wide as the graph finds everything."""
    spread = np.argsort(np.arange(len(queries)) * 0.6180339887498949 % 1)  # any first ones lie evenly
    truth, used = 0, 0
    while used < len(queries) and truth < links:
        part = queries[spread[used : used + 128]]
        near = np.argwhere(part @ graph.x.T >= least)
        truth += int((part[near[:, 0]] != graph.x[near[:, 1]]).any(axis=1).sum())
        used += len(part)
    sample, beam = queries[spread[:used]], 32
    while beam < len(graph.x):
        found = 0
        for at in range(0, used, TOGETHER // 2):
            part = sample[at : at + TOGETHER // 2]
            query, vector = graph.within(part, least, beam)
            found += int((part[query] != graph.x[vector]).any(axis=1).sum())
        if found >= recall * truth:
            break
        beam *= 2
    return min(beam, max(len(graph.x), 1))


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.99) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) with n_links, the number of
    other vectors of the same label with a cosine of ``least`` or more, and
    component_id, the smallest vec_id reachable by such links.

    Cosines are verified in double precision. A null label, or a vector that
    is null, empty, zero or holds a null or a number that is not finite, has
    no links. Equal vectors are searched once and linked with each other;
    repeated rows count as one vector and get equal results, and so do rows
    without a vec_id that hold equal vectors. Vectors of
    unequal length never link. No rows give no rows.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    usable = F.col("label").isNotNull() & squares.between(np.finfo(float).tiny, np.finfo(float).max)
    keyed = vectors.withColumn("vector_key", F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding")))
    distinct = (
        keyed.filter("vector_key is not null").groupBy("vector_key").agg(
            # Vectors without any id get one above all others, for as long as links are counted.
            F.coalesce(F.min("vec_id"), F.lit(UNNAMED) + F.shiftrightunsigned("vector_key", 16)).alias("vec_id"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
            (F.count_distinct("vec_id") + F.max(F.col("vec_id").isNull().cast("int"))).alias("copies"),
        )
    )
    distinct = materialize(distinct.withColumn("kind", F.xxhash64("label", F.size("embedding"))), "vectors")
    shards = distinct.groupBy("kind").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    own, other = F.pmod(F.xxhash64("vector_key", F.lit(1)), "shards"), F.explode(F.expr("sequence(0, shards - 1)"))
    dealt = (
        distinct.join(shards, "kind").withColumn("own", own).withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vector_key")  # random, and the same in a rerun
        x = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
        copies = rows["copies"].to_numpy()
        built = np.flatnonzero((rows["own"] == rows["high"]).to_numpy())
        asked = np.flatnonzero((rows["own"] == rows["low"]).to_numpy())
        links, forest = np.zeros(len(rows), dtype=np.int64), Forest(len(rows))
        if len(built) and len(asked):
            single, slack = x.astype(np.float32), least - 1e-5
            graph = SmallWorld(single[built])
            beam = audited_beam(graph, single[asked], slack, recall)
            for at in range(0, len(asked), TOGETHER // 2):
                part = asked[at : at + TOGETHER // 2]
                query, vector = graph.within(single[part], slack, beam)
                query, vector = part[query], built[vector]
                sure = np.concatenate([
                    np.einsum("ij,ij->i", x[query[i : i + 100_000]], x[vector[i : i + 100_000]]) >= least for i in range(0, len(query), 100_000)
                ] or [np.empty(0, dtype=bool)]) & (query != vector)
                query, vector = query[sure], vector[sure]
                np.add.at(links, query, copies[vector])
                if rows["low"].iloc[0] != rows["high"].iloc[0]:
                    np.add.at(links, vector, copies[query])
                forest.link(query, vector)
        found = links > 0
        ids = rows["vec_id"].to_numpy()
        return pd.DataFrame({"a": ids[found], "b": ids[forest.roots()][found], "links": links[found]})

    found = materialize(dealt.groupBy("kind", "low", "high").applyInPandas(search, "a long, b long, links long"), "vector-links")
    linked = (
        distinct.select("vector_key", "vec_id", "copies")
        .join(found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(connected_components(found).withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
        .withColumn("component", F.when(F.col("component") < UNNAMED, F.col("component")))
    )
    return keyed.join(linked, "vector_key", "left").select(
        *[vectors[f"`{c}`"] for c in vectors.columns],
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and whether to keep it, for every embedding."""
    linked = link_vectors(scan_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
