"""Jobs that load, fuse, compare and release feeds, on rows worked out by
hand. All rows are made up for these tests."""

import datetime as dt
import json
import math
import os
import shutil

import pytest

from panelkit.plans import correlations, food, long_feeds, source_checks
from panelkit.plans.refresh import PANEL_TABLE, Refresh
from panelkit.plans.release import lost_cells, release_panel
from panelkit.sources.store import TableStore

OBSERVATION = "series string, economy string, time string, value double, fetched_at timestamp"


def day(n, month=1):
    return dt.datetime(2025, month, n)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_food_csv_load_replaces_its_table_only_when_whole(spark, tmp_path, store_root):
    store = TableStore(spark, store_root)
    header = "Source_File,Line_No,Area,Item,Year,Value,Note\n"
    (tmp_path / "1.csv").write_text(header + 'f,1,"A, B",N/A,2011,<2.5,x\n', encoding="latin-1")
    (tmp_path / "2.csv").write_text('value,year,item,area,line_no,source_file\n null,null,"two\nlines",Ürü,2,f\n', encoding="latin-1")
    expected = [("f", 1, "A, B", None, "2011", "<2.5"), ("f", 2, "Ürü", "two\nlines", None, " null")]
    assert rows(food.load_food_csv(spark, str(tmp_path), store)) == expected
    (tmp_path / "3.csv").write_text(header + "f,three,A,B,2011,1,x\n")
    with pytest.raises(Exception, match="three"):
        food.load_food_csv(spark, str(tmp_path), store)
    (tmp_path / "3.csv").write_text("source_file,line_no,area,item,year\n")
    with pytest.raises(ValueError, match="value"):
        food.load_food_csv(spark, str(tmp_path), store)
    assert rows(store.read("food_csv_rows")) == expected


def test_lost_cells_are_those_that_had_a_value(spark):
    schema = "country_code string, country_name string, year long, a double, b double"
    old = spark.createDataFrame([("X", "x", 1, 1.0, None), ("X", "x", 2, 2.0, 5.0), ("Y", "y", 1, 3.0, None)], schema)
    new = spark.createDataFrame([("X", None, 1, 9.0, 1.0), ("X", None, 2, None, 5.0), ("Z", None, 1, 3.0, None)], schema)
    assert lost_cells(old, new) == [("year", 3, 3, 1), ("a", 3, 2, 2), ("b", 1, 2, 0)]


def test_a_lossy_panel_stays_unpublished(spark, small_dir, tmp_path, store_root):
    first = Refresh(spark, small_dir, root=store_root)
    assert all(r.passed and r.n_old == 0 for r in release_panel(first).collect())
    released = first.store.current(PANEL_TABLE).version

    folder = str(tmp_path / "partial")  # a fetch that lost most poverty values
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    os.remove(f"{folder}/indicator_obs.parquet")
    obs = spark.read.parquet(f"{small_dir}/indicator_obs.parquet")
    obs.filter("series <> 'SI.POV.DDAY' or economy < 'C'").write.parquet(f"{folder}/indicator_obs.parquet")
    lossy = Refresh(spark, folder, root=store_root)
    checks = {r.column_name: r for r in release_panel(lossy).collect()}
    assert len(checks) == 24 and checks["year"].passed and not all(r.passed for r in checks.values())
    assert lossy.store.current(PANEL_TABLE).version == released
    assert spark.newSession().table(first.view).exceptAll(first.store.read(PANEL_TABLE)).isEmpty()

    assert all(r.passed and r.n_lost == 0 for r in release_panel(Refresh(spark, small_dir, root=store_root)).collect())
    assert first.store.current(PANEL_TABLE).version > released


@pytest.fixture()
def feeds(spark, tmp_path):
    land(spark, tmp_path, "countries", [("AAA", "Aland", "R", False, "Aland"), ("RRR", "Region", None, True, "Region")],
         "code string, name string, region string, is_aggregate boolean, fao_area string")
    land(spark, tmp_path, "areas", [("AAA_1", "North", "AAA", "North")], "area_code string, area_name string, country_code string, fao_area string")
    land(spark, tmp_path, "series_catalogue", [("S.1", "first"), ("S.2", "second"), ("S.3", "third")], "series_id string, metric_name string")
    return str(tmp_path)


def test_long_table_takes_its_names_from_the_feeds(spark, feeds):
    land(spark, feeds, "indicator_obs", [
        ("S.1", "AAA", "YR2001", 1.0, day(1)), ("S.1", "AAA", "YR2001", 2.0, day(2)), ("S.1", "aaa", "YR2001", 3.0, day(2)),
        ("S.2", "RRR", "YR2002", 4.0, day(2)), ("S.2", "AAA", "2002Q1", 4.0, day(2)), ("X", "AAA", "YR2002", 4.0, day(2)),
    ], OBSERVATION)
    item = "New item (3-year average)"
    food_rows = [("f", 1, "Aland", item, "2009-2011", "NA"), ("f", 2, "Aland", item, "2011", "<2.5"), ("f", 3, "Aland", item, "2011", "7"),
                 ("f", 4, "Region", item, "?", "7"), ("f", 5, "North", "Other", "2012", "8.5")]
    schema = "source_file string, line_no long, area string, item string, year string, value string"
    land(spark, feeds, "food_rows", food_rows, schema)
    record = {"location_code": "AAA_1", "mpi": 0.5, "headcount_ratio": None, "intensity_of_deprivation": 40, "reference_period_start": "2015-01-01"}
    body = json.dumps({"data": [record, record | {"mpi": 0.25}, record | {"reference_period_start": "n/a"}]})
    land(spark, feeds, "survey_responses", [("AAA_1", 200, day(1), body), ("AAA_1", 200, day(2), body + "]")],
         "request_key string, status int, fetched_at timestamp, body string")
    assert rows(long_feeds.fuse_feeds_long(spark, feeds)) == sorted([
        ("indicator", "AAA", 2001, "first", 2.0, None), ("indicator", "RRR", 2002, "second", 4.0, None),
        ("food", "AAA", 2011, "new_item_3_year_average", None, "<2.5"), ("food", "AAA_1", 2012, "other", 8.5, "8.5"),
        ("survey", "AAA_1", 2015, "mpi_score", 0.5, None), ("survey", "AAA_1", 2015, "deprivation_intensity", 40.0, None),
    ], key=str)
    land(spark, feeds, "food_rows-2", [("g", 1, "Region", "new ITEM 3 year average", "2011", "7")], schema)
    with pytest.raises(ValueError, match="would all be named 'new_item_3_year_average'"):
        long_feeds.fuse_feeds_long(spark, feeds)


def test_correlations_need_three_meetings_and_two_values(spark, feeds):
    values = {"S.1": [1.0, 2.0, 3.0, 4.0, None], "S.2": [1e9 + 2, 1e9 + 4, 1e9 + 7, None, 5.0], "S.3": [5.0, 5.0, 5.0, 6.0, float("nan")]}
    land(spark, feeds, "indicator_obs", [
        (s, "big", f"YR200{i}", v, day(1)) for s, own in values.items() for i, v in enumerate(own)
    ] + [("S.4", "big", "YR2001", 1.0, day(1)), ("S.1", "big", "2001", 9.0, day(1))], OBSERVATION)
    r = 5 / math.sqrt(2 * 38 / 3)
    got = rows(correlations.indicator_correlations(spark, feeds))
    assert [g[:3] for g in got] == [("S.1", "S.2", 3), ("S.1", "S.3", 4), ("S.2", "S.3", 3)]
    assert got[0][3] == pytest.approx(r) and got[1][3] == pytest.approx(math.sqrt(0.6)) and got[2][3] is None


def test_correlations_do_not_depend_on_how_rows_are_dealt(spark, odd_dir):
    whole, dealt = ({r[:2]: r[2:] for r in rows(correlations.pair_correlations(cells, ["a", "b", "c"]))} for cells in (
        spark.range(0, 3000, 1, n).selectExpr("explode(array('a', 'b', 'c')) series", "string(id) economy", "'t' time", "id")
        .selectExpr("series", "economy", "time", "1e6 + pmod(hash(id, series), 100) + id % 7 value") for n in (1, 13)
    ))
    assert whole.keys() == dealt.keys() and all(whole[k] == pytest.approx(dealt[k]) for k in whole)


def test_poverty_known_at_a_moment_needs_no_hindsight(spark, feeds):
    poverty = "SI.POV.DDAY"
    land(spark, feeds, "indicator_obs", [
        (poverty, "AAA", "YR2001", 10.0, day(1)), (poverty, "AAA", "YR2002", 20.0, day(5)), (poverty, "AAA", "YR2002", 20.0, day(5)),
        (poverty, "AAA", "YR2002", None, day(10)), (poverty, "AAA", "YR2002", 25.0, day(1, 12)), (poverty, "AAA", "YR2001", 11.0, day(7)),
    ], OBSERVATION)
    moments = [day(31, 1), day(5), day(4), day(6), day(10), day(2, 12), dt.datetime(2024, 12, 31)]
    answers = [("AAA", 200, m, '{"data": []}') for m in moments] + [("AAA", 200, day(5), "{}"), ("BBB", 200, day(5), "{}"), ("AAA", 500, day(9), "{}")]
    land(spark, feeds, "survey_responses", answers, "request_key string, status int, fetched_at timestamp, body string")
    nothing = (None, None, None, None)
    assert rows(source_checks.poverty_known_at_survey(spark, feeds)) == sorted([
        ("AAA", day(31, 1), 2001, 11.0, day(7), 11.0), ("AAA", day(5), 2002, 20.0, day(5), 25.0), ("AAA", day(4), 2001, 10.0, day(1), 11.0),
        ("AAA", day(6), 2002, 20.0, day(5), 25.0), ("AAA", day(10), 2001, 11.0, day(7), 11.0), ("AAA", day(2, 12), 2002, 25.0, day(1, 12), 25.0),
        ("AAA", dt.datetime(2024, 12, 31), *nothing), ("BBB", day(5), *nothing),
    ], key=str)
