"""Group statistics that stay distributed when one group is huge.

A window over a group's rows, or an exact percentile aggregate, holds a
whole group in one task. These operators bound the per-task work instead:

* :func:`exact_median` narrows each group to a bracket around the middle
  ranks with an approximate quantile sketch, counts the rows below the
  bracket, and sorts only the bracket's distinct values.
* :func:`rank_desc` counts the rows of each distinct value before the
  shuffle and adds the counts up in order of value.
* :func:`top_k` is a plain ``row_number() <= k`` window: Spark inserts a
  partial group limit before the shuffle, so each map task forwards at most
  k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import broadcast_if_small
from panelkit.sources.store import materialize


def exact_median(df: DataFrame, group: list[str], value: str, accuracy: int = 100_000, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (NULLs ignored; an even count
    averages the two middle values). Returns group columns, ``n`` and ``out``.
    """
    x = F.col(value)
    vals = df.select(*group, x.alias("__x")).filter(F.col("__x").isNotNull())
    delta = 3.0 / accuracy
    qs = [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)]
    sketch = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__x", qs, accuracy).alias("__q"),
        F.min("__x").alias("__min"),
        F.max("__x").alias("__max"),
    )
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.ceil((F.col("n") + 1) / 2)
    sketch = sketch.select(
        *group, "n", k1.alias("__k1"), k2.alias("__k2"),
        F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"), "__min", "__max",
    )
    # One row per group, sent to the values: a join by group would gather a
    # huge group's values in one task.
    sketch = broadcast_if_small(materialize(sketch, "median-sketch"))
    joined = vals.join(sketch, group, "inner")
    lo, hi = F.col("__lo"), F.col("__hi")
    # Verify the bracket holds both middle ranks; a group whose sketch
    # missed (never expected) falls back to its full range, staying exact.
    check = joined.groupBy(*group).agg(
        F.sum(F.when(F.col("__x") < lo, 1).otherwise(0)).alias("__below"),
        F.sum(F.when(F.col("__x") <= hi, 1).otherwise(0)).alias("__upto"),
    )
    sk = sketch.join(check, group, "inner")
    ok = (F.col("__below") < F.col("__k1")) & (F.col("__upto") >= F.col("__k2"))
    sk = sk.select(
        *group, "n", "__k1", "__k2",
        F.when(ok, F.col("__lo")).otherwise(F.col("__min")).alias("__lo"),
        F.when(ok, F.col("__hi")).otherwise(F.col("__max")).alias("__hi"),
        F.when(ok, F.col("__below")).otherwise(F.lit(0)).alias("__below"),
    )
    sk = broadcast_if_small(materialize(sk, "median-bracket"))
    inside = (
        vals.join(sk.select(*group, "__lo", "__hi"), group, "inner")
        .filter((F.col("__x") >= F.col("__lo")) & (F.col("__x") <= F.col("__hi")))
        .groupBy(*group, "__x").agg(F.count(F.lit(1)).alias("__c"))
    )
    w = Window.partitionBy(*group).orderBy("__x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("__cum", F.sum("__c").over(w)).join(sk, group, "inner")
    first = F.col("__below") + F.col("__cum") - F.col("__c") + 1
    last = F.col("__below") + F.col("__cum")
    at_k1 = F.when((first <= F.col("__k1")) & (F.col("__k1") <= last), F.col("__x"))
    at_k2 = F.when((first <= F.col("__k2")) & (F.col("__k2") <= last), F.col("__x"))
    return ranked.groupBy(*group, "n").agg(((F.max(at_k1) + F.max(at_k2)) / 2.0).alias(out))


def rank_desc(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``rank`` (1 + rows of the group with a strictly greater value;
    ties share a rank) and ``n_in_group`` to every row with a non-NULL value.

    A task orders one group's distinct values, not its rows, so this suits
    rounded values. Rows with a NULL group column are left out.
    """
    rows = df.filter(F.col(value).isNotNull())
    whole = Window.partitionBy(*group)
    higher = whole.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c")).select(
        *group, value,
        (F.coalesce(F.sum("__c").over(higher), F.lit(0)) + 1).alias("rank"),
        F.sum("__c").over(whole).alias("n_in_group"),
    )
    return rows.join(ranks, [*group, value], "inner")


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group in ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
