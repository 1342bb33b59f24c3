"""The refresh job: stages in order, versions that survive failures, and
reruns that publish the same panel. The broken input below (a malformed
year on a mapped food row) is made up for the test."""

import os
import shutil
import tempfile
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from panelkit.plans.panel import lazy_panel
from panelkit.plans.refresh import FOOD_TABLE, INDICATOR_TABLE, PANEL_TABLE, SURVEY_TABLE, Refresh, current_panel
from panelkit.sources import store
from panelkit.sources.tables import TABLE_NAMES


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def broken_dir(spark, small_dir):
    """A copy of the small tables where one mapped food row carries a
    malformed year."""
    out = tempfile.mkdtemp(prefix="panelkit-broken-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "food_rows":
            labels = spark.read.parquet(os.path.join(small_dir, "countries.parquet")).filter("NOT is_aggregate AND fao_area IS NOT NULL")
            area = labels.first()["fao_area"]
            item = "Prevalence of undernourishment (percent) (3-year average)"
            bad = df.limit(1).withColumn("area", F.lit(area)).withColumn("item", F.lit(item)).withColumn("year", F.lit("20x1")).withColumn("line_no", F.lit(10**9))
            df = df.unionByName(bad)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_refresh_publishes_the_panel_and_reruns_identically(spark, small_dir, store_root):
    first = Refresh(spark, small_dir, root=store_root).run()
    assert same(first, lazy_panel(spark, small_dir))
    r = Refresh(spark, small_dir, root=store_root)
    again = r.run()
    assert same(first, again)
    assert same(spark.table(r.view), again)
    stages = [x.stage for x in r.results]
    assert stages == ["indicator", "food", "survey"]
    assert all(x.rows_written > 0 for x in r.results)


def test_failed_stage_leaves_previous_versions_readable(spark, small_dir, broken_dir, store_root):
    good = Refresh(spark, small_dir, root=store_root)
    panel = good.run()
    before = {t: good.store.current(t).version for t in (INDICATOR_TABLE, FOOD_TABLE, SURVEY_TABLE, PANEL_TABLE)}
    bad = Refresh(spark, broken_dir, root=store_root)
    with pytest.raises(Exception):
        bad.run()
    assert bad.store.current(FOOD_TABLE).version == before[FOOD_TABLE]
    assert bad.store.current(PANEL_TABLE).version == before[PANEL_TABLE]
    assert same(bad.store.read(PANEL_TABLE), panel)


def test_survey_stage_keeps_previous_table_when_nothing_arrives(spark, small_dir, store_root):
    r = Refresh(spark, small_dir, root=store_root)
    r.stage_survey()
    kept = r.store.current(SURVEY_TABLE)
    empty_dir = tempfile.mkdtemp(prefix="panelkit-empty-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "survey_responses":
            df = df.filter(F.lit(False))
        df.write.parquet(os.path.join(empty_dir, f"{name}.parquet"))
    r2 = Refresh(spark, empty_dir, root=store_root)
    res = r2.stage_survey()
    assert res.rows_written == 0
    assert r2.store.current(SURVEY_TABLE).version == kept.version
    assert res.frame.count() == kept.rows_written


def test_published_panel_is_found_again(spark, small_dir, store_root):
    from panelkit.plans.refresh import panel_view, published_panel

    panel = Refresh(spark, small_dir, root=store_root).run()
    view, other = panel_view(spark, small_dir, store_root), spark.newSession()
    assert view != panel_view(spark, small_dir)
    assert other.table(view).count() == panel.count() > 0
    spark.sql(f"drop view {view}")
    assert same(published_panel(spark, small_dir, store_root), panel)
    assert same(spark.table(view), panel)


def test_survey_field_missing_from_every_record_fails_before_commit(spark, small_dir, store_root):
    import json

    r = Refresh(spark, small_dir, root=store_root)
    r.stage_survey()
    kept = r.store.current(SURVEY_TABLE).version
    # Made-up responses whose records all lack the mpi field.
    body = json.dumps({"data": [{"location_code": "BGD", "headcount_ratio": 1.0, "intensity_of_deprivation": 2.0, "reference_period_start": "2011"}]})
    folder = tempfile.mkdtemp(prefix="panelkit-nompi-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "survey_responses":
            df = df.limit(3).withColumn("status", F.lit(200)).withColumn("body", F.lit(body))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(ValueError):
        Refresh(spark, folder, root=store_root).stage_survey()
    assert r.store.current(SURVEY_TABLE).version == kept


def test_stage_row_counts_match_direct_counts(spark, small_dir, store_root):
    from panelkit.plans.food import food_table
    from panelkit.plans.indicators import indicator_table
    from panelkit.plans.survey import rejected_responses, survey_frame
    from panelkit.sources.tables import Feeds

    r = Refresh(spark, small_dir, root=store_root)
    r.stage_indicators()
    r.stage_food()
    r.stage_survey()
    got = {row.stage: (row.rows_read, row.rows_written, row.rows_rejected) for row in r.counts().collect()}
    f = Feeds(spark, small_dir)
    assert got["indicator"] == (f.table("indicator_obs").count(), indicator_table(spark, small_dir).count(), 0)
    assert got["food"] == (f.food_rows.count(), food_table(spark, small_dir).count(), 0)
    assert got["survey"] == (
        f.survey_responses.count(),
        survey_frame(f.survey_responses).count(),
        rejected_responses(f.survey_responses).count(),
    )


def test_readers_refresh_the_panel_only_when_files_changed(spark, small_dir, tmp_path):
    folder = str(tmp_path / "landed")
    os.makedirs(folder)
    for name in os.listdir(small_dir):  # contents only: the data may be read-only
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    store = Refresh(spark, folder).store
    for _ in range(2):
        assert same(current_panel(spark, folder), lazy_panel(spark, folder))
    assert store.versions("panel").count() == 1
    # Made up for the test: every poverty value is revised upwards.
    obs = spark.read.parquet(f"{folder}/indicator_obs.parquet").filter("series = 'SI.POV.DDAY' and economy <> 'WLD'")
    later = F.col("fetched_at") + F.expr("interval 9 years")
    obs.withColumns({"fetched_at": later, "value": F.col("value") + 1}).write.parquet(f"{folder}/indicator_obs-2.parquet")
    assert same(current_panel(spark, folder), lazy_panel(spark, folder))
    assert store.versions("panel").count() == 2


def test_tables_are_written_in_methods_short_enough_to_compile(spark, store_root, monkeypatch):
    key = "spark.sql.codegen.hugeMethodLimit"
    seen, short_methods = [], store.short_methods

    @contextmanager
    def watched(session):
        with short_methods(session):
            yield
            seen.append(session.conf.get(key))

    monkeypatch.setattr(store, "short_methods", watched)
    before = spark.conf.get(key)
    store.TableStore(spark, store_root).write(spark.range(3), "numbers")
    store.materialize(spark.range(3))
    assert seen == ["8000", "8000"]
    assert spark.conf.get(key) == before
