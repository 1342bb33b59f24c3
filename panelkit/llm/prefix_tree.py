"""The tree of conversation beginnings: which turns many conversations share,
and how much is saved by processing a shared beginning once.

A node is a sequence of turns with which at least one conversation starts. It
is known by its depth and its smallest conversation. Totals over subtrees are
added up by centroid decomposition: every component is cut at its centroid,
whose removal leaves parts of at most half the mass; the centroid's total is
added to all nodes between it and the component's top; and the parts go on by
themselves. Chains of thousands of turns and turns with millions of answers
thus take a logarithmic number of steps. Spark cuts large components, all at
once; those that have become small are finished side by side in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.mixing import word_count
from panelkit.operators.joins import broadcast_if_small
from panelkit.sources.store import materialize

#: Turns in a component that one task finishes, shared ones counted for every
#: conversation.
SMALL = 1 << 14

NODE = ["conv_id", "depth"]
TOP = ["top_id", "top_depth"]


def beginnings(turns: DataFrame) -> DataFrame:
    """A row for each conversation and turn: its depth from 1 on, a 128-bit
    fingerprint (a, b) of all turns up to it, its words, and the number of
    turns in the conversation."""
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumn("depth", F.row_number().over(in_order).cast("long"))
    # The place goes into each turn's hash, so their order tells in the sum.
    return numbered.select(
        *NODE, F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "depth", F.lit(1))).over(so_far).alias("b"),
        word_count(F.col("text")).alias("words"), F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("turns"),
    )


def cut_at_centroids(part: DataFrame, paths: DataFrame, sums: list[str]) -> DataFrame:
    """Cut every component of ``part`` at its centroid.

    ``part`` has a row for each node: conv_id, depth, its component's top
    (top_id, top_depth), total (the component's mass), mass (that of the
    node's subtree in it), own ``sums``, and ``more_``, what was added to
    each so far. The centroid becomes a component by itself that already has
    its total.
    """
    # Subtrees of half the mass or more lie on one path; the centroid ends it.
    on_path = F.col("mass") * 2 >= F.col("total")
    cuts = part.filter(on_path).groupBy(*TOP).agg(F.min(F.struct("mass", "depth", "conv_id")).alias("cut"))
    way = paths.select(F.col("conv_id").alias("way_id"), F.col("depth").alias("way_depth"), F.col("node_id").alias("way_node"), F.col("parent_id").alias("way_parent"))
    placed = part.join(broadcast_if_small(cuts), TOP).join(
        way, (F.col("conv_id") == F.col("way_id")) & (F.col("way_depth") == F.col("cut.depth") + 1), "left"
    )
    is_cut = (F.col("conv_id") == F.col("cut.conv_id")) & (F.col("depth") == F.col("cut.depth"))
    below = (F.col("depth") > F.col("cut.depth")) & F.coalesce(F.col("way_parent") == F.col("cut.conv_id"), F.lit(False))
    placed = materialize(placed.withColumns({"is_cut": is_cut, "below": below, "on_path": on_path & ~is_cut}), "cut-tree")
    totals = placed.filter("is_cut or below").groupBy(*TOP).agg(*[F.sum(s).alias(f"cut_{s}") for s in sums])
    joined = placed.join(broadcast_if_small(totals), TOP)
    above = F.col("on_path").cast("int")
    return joined.select(
        *NODE, "parent_id",
        F.when(F.col("is_cut"), F.col("conv_id")).when(F.col("below"), F.col("way_node")).otherwise(F.col("top_id")).alias("top_id"),
        F.when(F.col("is_cut"), F.col("depth")).when(F.col("below"), F.col("way_depth")).otherwise(F.col("top_depth")).alias("top_depth"),
        F.when(F.col("is_cut"), F.lit(1)).otherwise(F.col("mass") - above * F.col("cut.mass")).cast("long").alias("mass"),
        *[F.when(F.col("is_cut"), F.col(f"cut_{s}")).otherwise(F.col(s)).alias(s) for s in sums],
        *[(F.col(f"more_{s}") + above * F.col(f"cut_{s}")).alias(f"more_{s}") for s in sums],
    )


def tops(up: np.ndarray) -> np.ndarray:
    """The top of each node's component; a top is its own parent in ``up``."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return further
        up = further


def subtree_sums(up: np.ndarray, mass: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sum the rows of ``own`` over every node's subtree, by cutting all
    components at their centroids until none is left. ``mass`` falls strictly
    from a node to its children and is a subtree's sum of positive numbers."""
    up, mass, found = up.copy(), mass.copy(), np.zeros_like(own)
    parent, left = up.copy(), np.arange(len(up))
    while len(left):
        top = tops(up)
        path = left[2 * mass[left] >= mass[top[left]]]
        path = path[np.lexsort((mass[path], top[path]))]
        cuts = path[np.unique(top[path], return_index=True)[1]]
        cut_of = np.zeros(len(up), dtype=np.int64)
        cut_of[top[cuts]] = cuts
        up[cuts] = cuts
        below = left[tops(up)[left] == cut_of[top[left]]]
        sums = np.zeros_like(own)
        np.add.at(sums, cut_of[top[below]], own[below])
        cut = np.zeros(len(up), dtype=bool)
        cut[cuts] = True
        found[cuts] += sums[cuts]
        path = path[~cut[path]]
        found[path] += sums[cut_of[top[path]]]
        mass[path] -= mass[cut_of[top[path]]]
        left = left[~cut[left]]
        freed = left[cut[parent[left]]]
        up[freed] = freed
    return found


def finish(parts: DataFrame, sums: list[str]) -> DataFrame:
    """Subtree sums of small components, each within a task: conv_id, depth
    and ``sums``. A task holds a few components at a time."""
    columns = [*TOP, *NODE, "parent_id", "mass", *sums, *[f"more_{s}" for s in sums]]

    def add_up(table: pa.Table) -> pa.RecordBatch:
        c = {name: table[name].to_numpy() for name in columns if name != "parent_id"}
        nodes = list(zip(c["conv_id"].tolist(), c["depth"].tolist(), strict=True))
        place = {node: i for i, node in enumerate(nodes)}
        is_top = (c["top_id"] == c["conv_id"]) & (c["top_depth"] == c["depth"])
        parents = zip(table["parent_id"].to_pylist(), c["depth"].tolist(), is_top.tolist(), strict=True)
        up = np.array([i if top else place[parent, depth - 1] for i, (parent, depth, top) in enumerate(parents)], dtype=np.int64)
        found = subtree_sums(up, c["mass"], np.stack([c[s] for s in sums], axis=1)) + np.stack([c[f"more_{s}"] for s in sums], axis=1)
        return pa.RecordBatch.from_arrays([table["conv_id"].combine_chunks(), table["depth"].combine_chunks(), *map(pa.array, found.T)], [*NODE, *sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            if waiting.num_rows > SMALL:
                a, b = waiting["top_id"].to_numpy(), waiting["top_depth"].to_numpy()
                last = np.flatnonzero((a != a[-1]) | (b != b[-1]))
                if len(last):
                    yield add_up(waiting.slice(0, last[-1] + 1))
                    waiting = waiting.slice(last[-1] + 1)
        if waiting is not None and waiting.num_rows:
            yield add_up(waiting)

    together = parts.select(*columns).repartition(*TOP).sortWithinPartitions(*TOP)
    return together.mapInArrow(run, ", ".join(f"{c} long" for c in [*NODE, *sums]))


def subtree_totals(nodes: DataFrame, paths: DataFrame, sums: list[str], small: int = SMALL) -> DataFrame:
    """Sum ``sums`` over the subtree of every node: conv_id, depth and sums.

    ``nodes`` has conv_id, depth, parent_id, its tree's top (top_id,
    top_depth) and mass, which is a sum of positive numbers over the subtree;
    ``paths`` the node (node_id) and its parent (parent_id) by conversation
    and depth.
    """
    part = nodes.select(*NODE, "parent_id", *TOP, "mass", *sums, *[F.lit(0).cast("long").alias(f"more_{s}") for s in sums])
    done = []
    while True:
        large = materialize(part.groupBy(*TOP).agg(F.max("mass").alias("total")).filter(F.col("total") > small), "large-components")
        if large.isEmpty():
            break
        large = broadcast_if_small(large)
        done.append(part.join(large, TOP, "left_anti"))
        part = cut_at_centroids(part.join(large, TOP), paths, sums)
    return finish(reduce(DataFrame.unionByName, [*done, part]), sums)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> tuple[DataFrame, DataFrame]:
    """The tree of the beginnings of all conversations, and where each ends.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number,
    null first; of equal numbers by role and text. A null role or text is an
    empty one. ``conversations`` (conv_id) may name conversations without any
    turn. Rows without a conv_id belong to no conversation and don't count.
    Other columns are ignored. Repeated rows are turns of their own.

    Returns the nodes: conv_id (the smallest conversation that starts with
    this sequence), depth (its turns; the root has none), parent_conv_id,
    n_convs (conversations that start so), n_children, n_leaves (childless
    nodes in its subtree) and saved_tokens (words in its subtree that need
    not be processed again for a second conversation). And the ends: for each
    conversation (conv_id), the node (node_id, depth) of all its turns. No
    conversations give no rows.
    """
    every = materialize(beginnings(turns), "beginnings")
    own = every.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("node_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("mass"), F.sum((F.col("turns") == F.col("depth")).cast("long")).alias("n_ends"),
    )
    own = materialize(own, "tree-nodes")

    ids = every.filter("depth = 1").select("conv_id")
    silent = None
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select("conv_id").distinct().join(ids, "conv_id", "left_anti")
        ids = ids.unionByName(silent)
    root_id, n_convs = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()

    # One conversation for each different one is enough to find the way.
    first = own.select(F.col("node_id").alias("conv_id")).distinct()
    along = Window.partitionBy("conv_id").orderBy("depth")
    paths = every.select(*NODE, "a", "b").join(first, "conv_id", "left_semi").join(own, ["depth", "a", "b"]).drop("a", "b")
    paths = materialize(paths.withColumns({
        "parent_id": F.coalesce(F.lag("node_id").over(along), F.lit(root_id)), "top_id": F.first("node_id").over(along), "top_depth": F.lit(1).cast("long"),
    }), "tree-paths")

    nodes = paths.filter("conv_id = node_id").withColumns({
        "n_leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    })
    totals = materialize(subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], small), "subtree-totals")
    children = nodes.groupBy(F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = nodes.select(*NODE, F.col("parent_id").alias("parent_conv_id"), "n_convs").join(children, NODE, "left").join(totals, NODE)
    tree = tree.withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    trees = totals.filter("depth = 1").agg(
        F.count(F.lit(1)).alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")
    )
    root = trees.filter(F.lit(n_convs > 0)).select(
        F.lit(root_id).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(n_convs).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
    )
    ends = every.filter("turns = depth").join(own, ["depth", "a", "b"]).select("conv_id", "node_id", "depth")
    if silent is not None:
        ends = ends.unionByName(silent.select("conv_id", F.lit(root_id).cast("long").alias("node_id"), F.lit(0).cast("long").alias("depth")))
    return tree.unionByName(root), ends
