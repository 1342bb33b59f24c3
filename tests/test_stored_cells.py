"""Stored tables that change in parts, and summaries that grow with each
delivery, on rows worked out by hand. All rows are made up for these tests."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from panelkit.plans import level_shifts, series_weeks
from panelkit.sources.store import TableStore

CELLS = "series string, economy string, time string, value double, country_code string, part string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def cell(time, value, country="A", part=None):
    return ("S", country, time, value, country, part or country)


def test_new_files_are_added_to_stored_summaries(spark, tmp_path, store_root):
    def land(name, days, value=1.0):
        observed = [("S", f"E{i % 30}", "YR2001", value if i % 2 else None, dt.datetime(2024, 1, d)) for d in days for i in range(100)]
        spark.createDataFrame(observed, "series string, economy string, time string, value double, fetched_at timestamp").write.parquet(f"{tmp_path}/{name}.parquet")

    store = TableStore(spark, store_root)
    land("indicator_obs", [1, 7, 8])
    first = series_weeks.add_new_deliveries(spark, str(tmp_path), store)
    before = set(first.parts())
    assert rows(series_weeks.span_statistics(first.read(), "2024-01-01", "2024-01-08")) == [("S", 200, 100, 30, 1.0, 1.0, 1.0)]
    land("indicator_obs-2", [2], float("nan"))
    for _ in range(2):
        both = series_weeks.add_new_deliveries(spark, str(tmp_path), store)
        assert before < set(both.parts()) and len(both.parts()) == 2
        assert rows(series_weeks.span_statistics(both.read(), "2024-01-01", "2024-01-08")) == [("S", 300, 100, 30, 1.0, 1.0, 1.0)]
        assert rows(series_weeks.span_statistics(both.read(), "2024-02-05", "2024-02-12")) == []


@pytest.mark.parametrize(("values", "expected"), [
    ([2.0 * i for i in range(12)], []),
    ([1.0, 1.1, 0.9, 1.0] * 3 + [5.0, 5.1, 4.9, 5.0] * 3, [2012]),
    ([0.0, 0.1, 0.0, 0.1, 9.0, 8.0, 7.1, 6.0, 5.1, 4.0], [2004]),
    ([1.0, 2.0, 9.0, 9.0, 1.0], []),
    ([7.0] * 9, []),
], ids=["steady trend", "new level", "new level and trend", "too short", "constant"])
def test_level_shifts(values, expected):
    years = np.arange(2000, 2000 + len(values))
    found = level_shifts.level_shifts(years, np.array(values))
    assert [year for year, _ in found] == expected
    if expected == [2012]:
        assert found[0][1] == pytest.approx(4.0, abs=0.1)


def test_series_of_one_length_are_cut_together(monkeypatch):
    rng = np.random.default_rng(3)
    series = [
        (np.sort(rng.choice(np.arange(1960, 2025), n, replace=False)), 0.1 * rng.normal(size=n) + 9.0 * (np.arange(n) >= n // 2))
        for n in (12, 7, 12, 30, 3, 12)
    ]
    points = pa.array([[{"year": y, "value": v} for y, v in zip(*own, strict=True)] for own in series])
    calls, together = [], level_shifts.shifts_together
    monkeypatch.setattr(level_shifts, "shifts_together", lambda years, values: calls.append(years.shape) or together(years, values))
    found = level_shifts.shifts_of(points).to_pylist()
    assert calls == [(1, 3), (1, 7), (3, 12), (1, 30)]
    assert [[(s["year"], s["jump"]) for s in own] for own in found] == [level_shifts.level_shifts(*own) for own in series]
    assert found[3] and found[5]
