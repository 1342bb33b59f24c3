"""Which indicators move together, over all economies and years.

Every task adds up moments for all pairs of series at once, as matrices of
series by series, over the economy-years that it holds; Spark then merges the
tasks' moments. No pair of values ever becomes a row, and all moments are taken
about the pair's own means, so large numbers with little variation count right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import is_yearly_time
from panelkit.operators.cells import current_cells
from panelkit.sources.store import materialize
from panelkit.sources.tables import Feeds

#: Economy-years whose values stand in one matrix at a time.
TOGETHER = 4096

MOMENTS = ["n", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "low_b", "high_a", "high_b"]


class PairMoments:
    """Moments of series i where series j has a value too, for all i and j:
    count, mean, sum of squares about it, least and greatest value; and the
    sum of products of i and j, each about its mean."""

    def __init__(self, series: int):
        shape = series, series
        self.n, self.mean, self.squares, self.products = (np.zeros(shape) for _ in range(4))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def add(self, values: np.ndarray, present: np.ndarray) -> None:
        """Take in rows of values, a column for each series; absent ones are 0."""
        new = PairMoments(values.shape[1])
        for j in np.flatnonzero(present.any(axis=0)):
            rows = present[:, j]
            x, here = values[rows], present[rows]
            n = here.sum(axis=0)
            own = np.where(here, x[:, [j]], 0)
            off, own_mean = np.divide(x.sum(axis=0), n, where=n > 0, out=np.zeros(len(n))), np.divide(own.sum(axis=0), n, where=n > 0, out=np.zeros(len(n)))
            apart = np.where(here, x - off, 0)
            new.n[:, j], new.mean[:, j] = n, off
            new.squares[:, j] = (apart**2).sum(axis=0)
            new.products[:, j] = (apart * np.where(here, own - own_mean, 0)).sum(axis=0)
            new.low[:, j], new.high[:, j] = np.where(here, x, np.inf).min(axis=0), np.where(here, x, -np.inf).max(axis=0)
        n = np.maximum(self.n + new.n, 1)
        apart = new.mean - self.mean
        both = self.n * new.n / n
        self.squares += new.squares + apart**2 * both
        self.products += new.products + apart * apart.T * both
        self.mean += apart * new.n / n
        self.n += new.n
        self.low, self.high = np.minimum(self.low, new.low), np.maximum(self.high, new.high)

    def pairs(self) -> pa.RecordBatch:
        """A row for each pair of series that met."""
        a, b = np.nonzero(np.triu(self.n, 1))
        sides = [x for m in (self.mean, self.squares) for x in (m[a, b], m[b, a])]
        bounds = [x for m in (self.low, self.high) for x in (m[a, b], m[b, a])]
        columns = [a, b, self.n[a, b], *sides, self.products[a, b], *bounds]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", *MOMENTS])


def pair_correlations(cells: DataFrame, series: list[str], least: int = 3) -> DataFrame:
    """Pearson correlation of every two of ``series`` that have values in at
    least ``least`` common economy-years: series_a, series_b (in the order of
    ``series``), n and pearson, NULL if either has only one value there.

    ``cells`` has series, economy, time and value, each cell once. Its
    economy-years hold at most one value a series, so none outgrows a task.
    """
    places = F.create_map(*[F.lit(x) for i, s in enumerate(series) for x in (s, i)]) if series else F.lit(None).cast("map<string,int>")
    years = cells.filter("value is not null").withColumn("place", F.try_element_at(places, "series")).filter("place is not null")
    years = years.groupBy("economy", "time").agg(F.collect_list("place").alias("places"), F.collect_list("value").alias("numbers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = PairMoments(len(series))
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                row = np.repeat(np.arange(part.num_rows), part.column("places").value_lengths().to_numpy())
                column = part.column("places").flatten().to_numpy()
                values, present = np.zeros((part.num_rows, len(series))), np.zeros((part.num_rows, len(series)), dtype=bool)
                values[row, column], present[row, column] = part.column("numbers").flatten().to_numpy(), True
                moments.add(values, present)
        yield moments.pairs()

    kinds = ", ".join(f"{m} double" for m in MOMENTS)
    parts = materialize(years.select("places", "numbers").mapInArrow(add_up, f"a long, b long, {kinds}"), "pair-moments")
    means = parts.groupBy("a", "b").agg(*[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"all_{m}") for m in ("mean_a", "mean_b")])
    off_a, off_b = F.col("mean_a") - F.col("all_mean_a"), F.col("mean_b") - F.col("all_mean_b")
    merged = parts.join(means, ["a", "b"]).groupBy("a", "b").agg(
        F.sum("n").cast("long").alias("n"), F.sum(F.col("aa") + F.col("n") * off_a * off_a).alias("aa"),
        F.sum(F.col("bb") + F.col("n") * off_b * off_b).alias("bb"), F.sum(F.col("ab") + F.col("n") * off_a * off_b).alias("ab"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varied"),
    )
    name = F.array(*map(F.lit, series)) if series else F.array(F.lit(""))
    pearson = F.when(F.col("varied"), F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb")))
    return merged.filter(F.col("n") >= least).select(
        F.get(name, F.col("a").cast("int")).alias("series_a"), F.get(name, F.col("b").cast("int")).alias("series_b"), "n", pearson.alias("pearson")
    )


def indicator_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of all catalogued series over the current yearly values."""
    feeds = Feeds(spark, folder)
    series = sorted((r["series_id"] for r in feeds.catalogue.select("series_id").distinct().collect()), key=str.encode)  # a code list
    return pair_correlations(current_cells(feeds.observations.filter(is_yearly_time("time"))), series)


INDICATOR_CORRELATIONS_SQL = """
WITH cells AS (
  SELECT series, economy, time, arg_max({'v': CASE WHEN isnan(value) THEN NULL ELSE value END}, fetched_at).v AS value
  FROM indicator_obs WHERE regexp_full_match(time, 'YR[0-9]{4}') AND series IN (SELECT series_id FROM series_catalogue)
  GROUP BY ALL
),
v AS (SELECT * FROM cells WHERE value IS NOT NULL)
SELECT a.series AS series_a, b.series AS series_b, count(*) AS n,
  CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS pearson
FROM v a JOIN v b ON a.economy = b.economy AND a.time = b.time AND a.series < b.series
GROUP BY ALL HAVING count(*) >= 3
"""
