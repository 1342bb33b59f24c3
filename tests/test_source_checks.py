"""Histories and comparisons of feeds, with expected rows worked out by hand.
All rows are made up for these tests."""

import datetime as dt
import json

import pytest

from panelkit.plans import food, source_checks, survey

OBSERVATION = "series string, economy string, time string, value double, fetched_at timestamp"
ITEM = "Prevalence of undernourishment (percent) (3-year average)"


def day(n):
    return dt.datetime(2025, 1, n)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def economies(spark, tmp_path):
    land(spark, tmp_path, "countries", [("AAA", "Aland", "R", False, "Aland"), ("BBB", "Bland", "R", False, "Bland"), ("RRR", "Region", None, True, None)],
         "code string, name string, region string, is_aggregate boolean, fao_area string")
    land(spark, tmp_path, "areas", [("AAA_1", "North", "AAA", "Aland North")], "area_code string, area_name string, country_code string, fao_area string")
    return str(tmp_path)


def test_undernourishment_of_both_feeds(spark, economies):
    series = "SN.ITK.DEFC.ZS"
    land(spark, economies, "indicator_obs", [
        (series, "AAA", "YR2010", 9.0, day(1)), (series, "AAA", "YR2010", 8.0, day(2)), (series, "AAA", "YR2011", 7.0, day(1)),
        (series, "BBB", "YR2010", 2.0, day(1)), (series, "RRR", "YR2010", 5.0, day(1)), (series, "AAA", "2012", 5.0, day(1)),
        (series, "BBB", "YR2012", None, day(1)), ("OTHER", "BBB", "YR2012", 3.0, day(1)),
    ], OBSERVATION)
    land(spark, economies, "food_rows", [
        ("f", 1, "Aland", ITEM, "2008-2010", "NA"), ("f", 2, "Aland", ITEM, "2008-2010", "6.5"), ("f", 3, "Bland", ITEM, "2010", "<2.5"),
        ("f", 4, "Aland North", ITEM, "2013", "4"), ("f", 5, "Nowhere", ITEM, "2013", "4"),
    ], "source_file string, line_no long, area string, item string, year string, value string")
    assert rows(source_checks.undernourishment_source_check(spark, economies)) == [
        ("AAA", 2010, 8.0, "6.5", 1.5), ("AAA", 2011, 7.0, None, None), ("AAA_1", 2013, None, "4", None), ("BBB", 2010, 2.0, "<2.5", None),
    ]


def test_conflicts_skip_every_missing_value(spark, economies):
    land(spark, economies, "food_rows", [
        ("f", 1, "Aland", "I", "2008-2010", "N/A"), ("f", 2, "Aland", "I", "2010", "null"), ("f", 4, "Aland", "I", "2010", "3"),
        ("f", 3, "Aland", "I", "2008-2010", "4"), ("f", 5, "Aland", "I", "2011", "4"), ("f", 6, "Aland", "I", "soon", "4"),
    ], "source_file string, line_no long, area string, item string, year string, value string")
    assert rows(food.food_conflict_audit(spark, economies)) == [("Aland", "I", 2010, 4, 2, "4", "2008-2010")]


def record(code, start, headcount, level=0, **more):
    return {"location_code": code, "reference_period_start": start, "headcount_ratio": headcount, "admin_level": level} | more


@pytest.fixture()
def surveys(spark, economies):
    old = [record("AAA", "2020-01-01T00:00:00", 99.0, mpi=0.9)]
    new = [
        record("AAA", "2012-01-01T00:00:00", 30.0, mpi=0.1), record("AAA", "2012-07-01T00:00:00", 20.0, mpi=0.2),
        record("AAA", "2005-01-01T00:00:00", 50.0), record("AAA", "2012-01-01T00:00:00", 45.0, 1, admin1_code="N"),
        record("AAA", "n/a", 60.0), record("AAA", None, 61.0), record(None, "2012-01-01T00:00:00", 62.0),
    ]
    answers = [
        ("AAA", 200, day(6), json.dumps({"data": old})), ("AAA", 200, day(7), json.dumps({"data": new})), ("AAA", 500, day(8), "down"),
        ("BBB", 200, day(7), json.dumps({"data": [record("BBB", "2012-01-01", 5.0)]})), ("BBB", 200, day(14), "[]"), ("BBB", None, day(14), None),
        ("CCC", 200, day(14), '{"data": []}'),
    ]
    land(spark, economies, "survey_responses", answers, "request_key string, status int, fetched_at timestamp, body string")
    return economies


def test_income_poverty_nearest_to_each_survey(spark, surveys):
    land(spark, surveys, "indicator_obs", [
        ("SI.POV.DDAY", "AAA", time, value, day(1))
        for time, value in (("YR2011", 10.0), ("YR2013", 12.0), ("YR2012", None), ("YR2019", 14.0), ("2005", 1.0))
    ], OBSERVATION)
    assert rows(source_checks.income_vs_multidimensional_poverty(spark, surveys)) == [
        ("AAA", 2005, 50.0, 2011, 10.0, 40.0), ("AAA", 2012, 30.0, 2011, 10.0, 20.0), ("AAA", 2020, 99.0, 2019, 14.0, 85.0),
        ("BBB", 2012, 5.0, None, None, None),
    ]


def test_latest_figures_come_from_the_latest_answer(spark, surveys):
    assert rows(survey.mpi_latest_per_location(spark, surveys)) == [("AAA", 2012, 0.2, 62.0, None), ("BBB", 2012, None, 5.0, None)]


def test_national_figures_beside_the_worst_area(spark, surveys):
    got = rows(survey.survey_national_vs_subnational(spark, surveys))
    assert ("AAA", "2012", 30.0, 45.0, 1, True) in got and ("AAA", "n/a", 60.0, None, 0, False) in got and len(got) == 6


def test_unusable_periods(spark, surveys):
    assert rows(survey.survey_period_anomalies(spark, surveys)) == [
        ("AAA", day(7), "AAA", "n/a", "no_year"), ("AAA", day(7), "AAA", None, "missing"), ("BBB", day(7), "BBB", "2012-01-01", "format"),
    ]


def test_answers_by_week(spark, surveys):
    assert rows(survey.survey_fetch_status_summary(spark, surveys)) == [
        (dt.date(2025, 1, 13), 3, 0, 1, 1, 1), (dt.date(2025, 1, 6), 4, 3, 0, 0, 1),
    ]
