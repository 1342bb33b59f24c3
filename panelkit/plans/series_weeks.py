"""What each series delivered in any span of weeks, from stored summaries.

Every load of new files adds a summary for each series and week that they
hold; nothing stored before is read or written again. Counts add up, and
sketches of distinct economies and of values merge, so a span of any length is
answered from the summaries alone, with the same error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import nan_to_null, utc_date, week_monday
from panelkit.sources.parts import PartitionedTable
from panelkit.sources.store import TableStore
from panelkit.sources.tables import landed_files

SUMMARIES = "series_weeks"
FILES = "series_weeks_files"

#: Sketch sizes: the distinct count's standard error is 0.8%, and a quantile's
#: place is off by 0.4% of the values.
DISTINCT_BITS, QUANTILE_SIZE = 14, 800


def weekly_summaries(obs: DataFrame) -> DataFrame:
    """One row per series and week (its Monday) of delivery."""
    value = nan_to_null("value")
    return obs.groupBy("series", week_monday(utc_date("fetched_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(value).alias("n_values"),
        F.hll_sketch_agg("economy", DISTINCT_BITS).alias("economies"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantiles"),
    )


def add_new_deliveries(spark: SparkSession, folder: str, store: TableStore) -> PartitionedTable:
    """Summarise the files that have landed since the last call."""
    summaries = PartitionedTable(store, SUMMARIES, "load")
    known = store.read(FILES) if store.exists(FILES) else None
    new = landed_files(spark, folder, ["indicator_obs"], known=known)
    paths = [r["path"] for r in new.collect()]  # names of new files only
    if paths:
        files = store.write(new if known is None else new.unionByName(known), FILES, commit=False)
        summaries.replace(weekly_summaries(spark.read.parquet(*paths)).withColumn("load", F.lit(uuid.uuid4().hex)), along=files)
    return summaries


def span_statistics(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Merge the summaries of the weeks from ``start`` to before ``end``, both
    Mondays. Quantiles are NULL for a series without values."""
    weeks = summaries.filter((F.col("week") >= F.lit(start).cast("date")) & (F.col("week") < F.lit(end).cast("date")))
    merged = weeks.groupBy("series").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("economies")).alias("n_economies_approx"),
        F.kll_merge_agg_double(F.when(F.col("n_values") > 0, F.col("quantiles"))).alias("all"),
    )
    quantiles = [F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("all", F.lit(q / 100))).alias(f"p{q}") for q in (10, 50, 90)]
    return merged.select("series", "n_records", "n_values", "n_economies_approx", *quantiles)


def series_statistics_for_span(spark: SparkSession, folder: str, start: str = "2024-01-01", end: str = "2024-12-30") -> DataFrame:
    """Records, values, economies and value quantiles of each series over a
    span of weeks, after summarising what has landed since."""
    from panelkit.plans.refresh import Refresh

    return span_statistics(add_new_deliveries(spark, folder, Refresh(spark, folder).store).read(), start, end)
