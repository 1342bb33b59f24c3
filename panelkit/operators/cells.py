"""Indicator cells and their deliveries.

A cell is one (series, economy, time) text triple. The feed re-delivers a
cell whenever it is revised, so a cell appears at several ``fetched_at``;
records of one delivery are identical copies. The *current* value of a cell
is the value of its latest delivery (NULL included, NaN read as NULL).

All reductions deal the records out once, by series and economy
(:func:`by_series_and_economy`): a hot economy or series is spread over many
tasks, and no later step per cell needs another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import try_year_from_prefixed, utc_timestamp

CELL_KEYS = ("series", "economy", "time")
#: So many records are sorted or hashed in some 500 MB of memory.
TASK_RECORDS = 1_000_000


def by_series_and_economy(obs: DataFrame) -> DataFrame:
    """Deal records out so that all of a cell meet in one task.

    Feeds list an economy's times one after another. They stay together, so
    they take a fraction of the bytes that single cells take in a shuffle or
    file, and no task has to hold the cells of a whole input file beforehand.
    """
    return dealt_by(obs, "series", "economy")


def dealt_by(obs: DataFrame, *keys: str) -> DataFrame:
    """Deal records out by ``keys``, TASK_RECORDS to a task on average. They
    take few bytes on the way and many in memory, so their number counts."""
    tasks = max(obs.sparkSession.sparkContext.defaultParallelism, -(-obs.count() // TASK_RECORDS))
    return obs.repartition(tasks, *keys)


def current_cells(obs: DataFrame, as_of=None, with_history: bool = False) -> DataFrame:
    """One row per cell with its current ``value`` and ``fetched_at``.

    ``obs`` must already have NaN turned into NULL (see
    :func:`panelkit.sources.tables.scan_observations`). With ``as_of`` only
    deliveries at or before that moment count. ``with_history`` adds
    ``first_fetched_at`` and ``n_deliveries`` (distinct delivery times).
    """
    obs = by_series_and_economy(obs)
    if as_of is not None:
        obs = obs.filter(F.col("fetched_at") <= utc_timestamp(as_of))
    aggs = [
        F.max_by("value", "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    ]
    if not with_history:
        return obs.groupBy(*CELL_KEYS).agg(*aggs)
    # Copies of one delivery are collapsed first, so counting deliveries is a
    # plain count afterwards.
    return obs.groupBy(*CELL_KEYS, "fetched_at").agg(F.max("value").alias("value")).groupBy(*CELL_KEYS).agg(
        *aggs,
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def yearly_cells(cells: DataFrame) -> DataFrame:
    """Keep cells whose time is 'YR' plus four digits and add ``year``."""
    return cells.withColumn("year", try_year_from_prefixed("time")).filter(F.col("year").isNotNull())


def deliveries(obs: DataFrame) -> DataFrame:
    """Distinct deliveries of every cell: (series, economy, time, fetched_at, value)."""
    return by_series_and_economy(obs).groupBy(*CELL_KEYS, "fetched_at").agg(F.max("value").alias("value"))


def delivery_pairs(obs: DataFrame) -> DataFrame:
    """Every delivery of every cell beside the previous one (NULL for the
    cell's first delivery), with the revision ``kind`` and ``change``.

    kind: 'added' (NULL to value), 'removed' (value to NULL), 'changed'
    (values differ), 'unchanged', or NULL for a first delivery; change =
    new - old when both exist. Copies are collapsed first; the window is per
    cell, and a cell has at most one row per delivery, so no window partition
    grows with the data volume.
    """
    d = deliveries(obs)
    w = Window.partitionBy(*CELL_KEYS).orderBy("fetched_at")
    out = d.select(
        *CELL_KEYS,
        "fetched_at",
        F.lag("fetched_at").over(w).alias("previous_fetched_at"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    o, n = F.col("old_value"), F.col("new_value")
    kind = (
        F.when(F.col("previous_fetched_at").isNull(), F.lit(None).cast("string"))
        .when(o.isNull() & n.isNotNull(), "added")
        .when(o.isNotNull() & n.isNull(), "removed")
        .when(o.isNotNull() & n.isNotNull() & (o != n), "changed")
        .otherwise("unchanged")
    )
    return out.withColumn("kind", kind).withColumn("change", n - o)


def revision_deltas(obs: DataFrame) -> DataFrame:
    """Every delivery after a cell's first, beside the previous one."""
    return delivery_pairs(obs).filter(F.col("previous_fetched_at").isNotNull())
