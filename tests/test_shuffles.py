"""How often and by what jobs over the whole feed deal its records out. The
records are made up for these tests."""

import datetime as dt

import pytest

from panelkit.config import PanelConfig
from panelkit.operators import cells
from panelkit.plans import indicators
from panelkit.sources.tables import scan_observations


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [
        (f"S{s}", f"E{e}", f"YR{2000 + y}", float(s + e * y + (d and (e + y) % 5)) + 1, dt.datetime(2024, 1, 1 + d))
        for s in range(2) for e in range(20) for y in range(5) for d in range(2)
    ]
    schema = "series string, economy string, time string, value double, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/indicator_obs.parquet")
    return folder


def shuffles(df):
    """Keys of each shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def keys(found):
    return [[k.split("#")[0].strip() for k in one.split(",")][:-1] for one in found]


def test_more_records_make_more_tasks(spark, landed, monkeypatch):
    monkeypatch.setattr(cells, "TASK_RECORDS", 10)
    assert shuffles(cells.current_cells(scan_observations(spark, landed)))[0].endswith(" 40")


def test_wide_rows_are_dealt_out_by_economy_before_the_pivot(spark, landed):
    wide = indicators.wide_cells(scan_observations(spark, landed), [("S0", "a"), ("S1", "b")])
    assert keys(shuffles(wide)) == [["economy"]]


def test_more_records_make_more_tasks_for_wide_rows(spark, landed, monkeypatch):
    monkeypatch.setattr(cells, "TASK_RECORDS", 10)
    wide = indicators.wide_cells(scan_observations(spark, landed), [("S0", "a"), ("S1", "b")])
    assert shuffles(wide)[0].endswith(" 40")


def test_more_records_make_more_tasks_for_data_years(spark, landed, monkeypatch):
    monkeypatch.setattr(cells, "TASK_RECORDS", 10)
    years = indicators.metric_data_years(spark, landed, PanelConfig(series=(("S0", "a"), ("S1", "b"))))
    assert shuffles(years)[0].endswith(" 40")
