"""Laws of the queries whose results are estimates or models: error bounds
of the approximate summaries, the held-out quality of the poverty
imputation, determinism, and the shape of the nowcast and clusters."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import analytics, indicators


def test_approx_distinct_error_bound(spark, data_dir):
    got = analytics.approx_distinct_economies_per_series(spark, data_dir)
    exact = spark.read.parquet(f"{data_dir}/indicator_obs.parquet").groupBy("series").agg(
        F.count_distinct("economy").alias("exact")
    )
    rows = got.join(exact, "series").collect()
    assert len(rows) == exact.count()
    for r in rows:
        allowed = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.n_economies_approx - r.exact) <= allowed, r


def test_approx_quantile_rank_bound(spark, data_dir):
    got = analytics.approx_indicator_quantiles(spark, data_dir).toPandas()
    cells = indicators.indicator_long_table(spark, data_dir)
    ids = spark.read.parquet(f"{data_dir}/series_catalogue.parquet").select(F.col("metric_name").alias("indicator"), F.col("series_id").alias("series"))
    values = cells.join(ids, "indicator").filter(F.col("value").isNotNull()).select("series", "year", "value").toPandas()
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in values.groupby(["series", "year"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        v = groups[(r.series, r.year)]
        n = len(v)
        assert r.n == n
        tol = max(1.0, 0.01 * n)
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(v, p, side="left") + 1
            hi = np.searchsorted(v, p, side="right")
            assert hi >= lo, "value not present"
            target = math.ceil(q * n)
            assert lo - tol <= target <= hi + tol, (r.series, r.year, q)


@pytest.fixture(scope="module")
def wide(spark, data_dir):
    return indicators.indicator_wide_table(spark, data_dir).filter(F.col("year").between(2010, 2024)).cache()
