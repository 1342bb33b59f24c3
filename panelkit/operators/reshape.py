"""Reshaping: long to wide pivots, the fan-out collapse, unions and counts.

Pivots are written as conditional aggregates over an explicit value list:
one shuffle, map-side combining, and a fixed output schema (a configured
column that never receives a value is still emitted, all NULL).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def pivot_strict(df: DataFrame, keys: list[str], on: str, value: str, values: list[tuple[str, str]]) -> DataFrame:
    """Long -> wide without aggregation: ``values`` is [(pivot value, column)].

    Rows whose every configured cell is NULL are kept. Two rows for the same
    (keys, pivot value) fail the job; the guard is a filter on the
    aggregate, so it cannot be pruned away by later projections or counts.
    """
    aggs = []
    counts = []
    for v, name in values:
        hit = F.col(on) == F.lit(v)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
        counts.append(F.count(F.when(hit, F.lit(1))).alias(f"__n_{name}"))
    wide = df.filter(F.col(on).isin([v for v, _ in values])).groupBy(*keys).agg(*aggs, *counts)
    dup = reduce(lambda a, b: a | b, [F.col(f"__n_{n}") > 1 for _, n in values])
    guarded = wide.filter(
        F.when(dup, F.raise_error(F.lit(f"pivot_strict: duplicate cell for {on}"))).otherwise(F.lit(True))
    )
    return guarded.select(*keys, *[n for _, n in values])


def pivot_latest(
    df: DataFrame, keys: list[str], on: str, value: str, order: str, values: list[tuple[str, str]]
) -> DataFrame:
    """Long -> wide taking, per cell, the value at the greatest ``order``
    (NULL values count). Used to reduce deliveries and pivot in one shuffle."""
    aggs = []
    for v, name in values:
        hit = F.col(on) == F.lit(v)
        aggs.append(F.max_by(F.when(hit, F.col(value)), F.when(hit, F.col(order))).alias(name))
    return df.filter(F.col(on).isin([v for v, _ in values])).groupBy(*keys).agg(*aggs)


def pivot_first(
    df: DataFrame, keys: list[str], on: str, value: str, order: Column, values: list[tuple[str, str]]
) -> DataFrame:
    """Long -> wide keeping the first non-NULL value in ``order``.

    Rows with NULL keys or NULL values are dropped first, so a key with no
    value at all gives no row; every configured column is emitted.
    """
    present = df.filter(F.col(value).isNotNull())
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    present = present.withColumn("__order", order)
    aggs = []
    for v, name in values:
        hit = F.col(on) == F.lit(v)
        aggs.append(F.min_by(F.when(hit, F.col(value)), F.when(hit, F.col("__order"))).alias(name))
    return present.filter(F.col(on).isin([v for v, _ in values])).groupBy(*keys).agg(*aggs)


def pivot_benchmarks(df: DataFrame, entity: str, time: str, metric: str, codes: list[tuple[str, str]]) -> DataFrame:
    """Benchmark economies -> one column per benchmark, one row per ``time``."""
    return pivot_strict(df, [time], entity, metric, codes)


def collapse_max(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Independent null-skipping maximum of each column per key."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def union_batches(dfs: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name_col: str, value_col: str) -> DataFrame:
    """Wide -> long: one row per (ids, column) of ``cols``."""
    return df.unpivot(ids, cols, name_col, value_col)


def sort_by_period(df: DataFrame, time: str = "year") -> DataFrame:
    """Sort ascending by period. Inside pipelines a window's own ordering
    replaces this; use it only for presenting results."""
    return df.orderBy(F.col(time).asc())


def count_rows(df: DataFrame, stage: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when ``df`` is next computed."""
    obs = Observation(f"count_{stage}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
