"""Laws of the fills and the panel, checked on the landed sf0.01 tables and
on the small table copy with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG
from panelkit.operators.fill import fill_forward
from panelkit.plans import indicators
from panelkit.plans.panel import lazy_panel


@pytest.fixture(scope="module")
def filled(spark, data_dir):
    return indicators.fill_forward_metrics(spark, data_dir).cache()


def test_fill_is_idempotent(filled):
    again = fill_forward(filled, DEFAULT_CONFIG.metric_names, ["country_code"])
    assert again.exceptAll(filled).count() == 0 and filled.exceptAll(again).count() == 0


def test_fill_never_changes_an_observed_value(spark, data_dir, filled):
    wide = indicators.indicator_wide_table(spark, data_dir)
    joined = wide.alias("w").join(filled.alias("f"), ["country_code", "year"])
    changed = F.lit(False)
    for m in DEFAULT_CONFIG.metric_names:
        changed = changed | (F.col(f"w.{m}").isNotNull() & ~F.col(f"w.{m}").eqNullSafe(F.col(f"f.{m}")))
    assert joined.filter(changed).count() == 0


def test_data_year_never_exceeds_year(spark, data_dir):
    d = indicators.metric_data_years(spark, data_dir)
    assert d.filter(F.col("data_year") > F.col("year")).count() == 0
    assert d.filter(F.col("age_years") < 0).count() == 0


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_panel_has_exactly_the_spine_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    panel = lazy_panel(spark, folder)
    spine = indicators.indicator_table(spark, folder).select("country_code", "year")
    keys = panel.select("country_code", "year")
    assert keys.count() == keys.distinct().count()
    assert keys.exceptAll(spine).count() == 0 and spine.exceptAll(keys).count() == 0


def test_panel_does_not_depend_on_partitioning(spark, data_dir):
    base = lazy_panel(spark, data_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = lazy_panel(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, other), key=str)


def test_year_filter_keeps_fills(spark, data_dir):
    from panelkit.plans.analytics import panel_for_year

    full = lazy_panel(spark, data_dir).filter(F.col("year") == 2020)
    only = panel_for_year(spark, data_dir, 2020)
    assert full.exceptAll(only).count() == 0 and only.exceptAll(full).count() == 0


def test_as_of_after_last_delivery_is_current(spark, data_dir):
    from panelkit.plans.analytics import panel_as_of

    now = lazy_panel(spark, data_dir)
    later = panel_as_of(spark, data_dir, "2100-01-01 00:00:00")
    assert now.exceptAll(later).count() == 0 and later.exceptAll(now).count() == 0
