"""Plan shape: the panel fuses and fills on one shuffle, scans are pruned,
and no query falls back to Python rows or nested-loop joins."""

import re

from panelkit.plans import analytics, indicators
from panelkit.plans.food import area_labels, food_frame
from panelkit.plans.panel import lazy_panel, panel_frame
from panelkit.plans.survey import survey_frame
from panelkit.sources.tables import Feeds, economy_directory


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small_copy(spark, df, n=50):
    """A small in-memory copy standing in for a staged table."""
    return spark.createDataFrame(df.limit(n).collect(), df.schema)


def test_panel_fuse_and_fill_share_one_exchange(spark, data_dir):
    f = Feeds(spark, data_dir)
    spine = small_copy(spark, indicators.indicator_table(spark, data_dir))
    food = small_copy(spark, food_frame(f.food_rows, area_labels(f.countries, f.areas)))
    surveys = small_copy(spark, survey_frame(f.survey_responses))
    panel = panel_frame(spine, food, surveys, economy_directory(f.countries, f.areas))
    text = plan_text(panel)
    by_code = re.findall(r"Exchange hashpartitioning\(country_code#\d+, \d+\)", text)
    assert len(by_code) == 1, text
    assert "Window" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_no_python_or_nested_loops_in_queries(spark, data_dir):
    for job in (analytics.top_poverty_per_year, analytics.ancestor_fallback_fill, indicators.latest_poverty_with_year):
        text = plan_text(job(spark, data_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    text = plan_text(indicators.latest_poverty_with_year(spark, data_dir))
    assert "EqualTo(series,SI.POV.DDAY)" in text
    assert "ReadSchema: struct<series:string,economy:string,time:string,value:double,fetched_at:timestamp>" in text


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    text = plan_text(analytics.top_poverty_per_year(spark, data_dir))
    assert "WindowGroupLimit" in text


def test_panel_carries_each_label_once(spark, small_dir):
    plan = lazy_panel(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"last({label}#") for label in ("region", "name_c", "name_a")] == [1, 1, 1]
