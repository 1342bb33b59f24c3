"""Golden run of the three staged loads and the panel on a hand-derived
12-row case. All values are made up for the test; the expected panel was
worked out by hand from the panel's rules."""

import csv
import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG
from panelkit.plans.food import area_labels, food_frame
from panelkit.plans.indicators import indicator_frame
from panelkit.plans.panel import PANEL_COLUMNS, panel_frame
from panelkit.plans.survey import rejected_responses, survey_frame
from panelkit.sources.tables import economy_directory, focus_economies

OBS_GRID = """economy,series,YR2010,YR2011,YR2012,YR2013
BGD,SI.POV.DDAY,18.2,,,13.5
BGD,SH.STA.STNT.ZS,,41.3,,
BGD,SP.POP.TOTL,148391139,150211005,,154030139
BGD,SP.POP.GROW,1.15,,-0.25,
GHA,SP.DYN.TFRT.IN,4.12496,,,
MEX,SI.POV.DDAY,,4.5,,
MEX,SH.STA.BRTW.ZS,,,10.2,
MEX,SL.AGR.EMPL.ZS,13.9,,,13.6
MEX,SP.RUR.TOTL.ZS,22.18,,,
WLD,SI.POV.DDAY,,14.1,,11.7
SSF,SI.POV.DDAY,42.1,41,39.7,38.8
SAS,SI.POV.DDAY,26,,21,
LCN,SI.POV.DDAY,,,,4.6
LIC,SI.POV.DDAY,,,,
LMC,SI.POV.DDAY,24,,,
"""

ITEMS = {
    "DES": "Average dietary energy supply adequacy (percent) (3-year average)",
    "FIES": "Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)",
    "POU": "Prevalence of undernourishment (percent) (3-year average)",
}

FOOD = """Area,Item,Year,Value
Bangladesh,POU,2008-2010,15.2
Bangladesh,POU,2009-2011,
Bangladesh,POU,2011,14.9
Bangladesh,POU,2009-2011,99
Bangladesh,POU,2010-2012,<2.5
Bangladesh,DES,2010-2012,109
Mexico,POU,2007-2009,4.1
Mexico,FIES,2011-2013,25.6
Ghana,DES,2009-2011,
Ghana,Some other item,not a year,7
Côte d'Ivoire,POU,2009-2011,12
"""

SURVEYS = [
    ("BGD", 0.237, 49.6, 47.8, "2011-01-01T00:00:00"),
    ("BGD", 0.25, 48, 52.1, "2011-07-01T00:00:00"),
    ("MEX", 0.02, 5, 40, "2009-01-01T00:00:00"),
    ("MEX", 0.0625, 6.1, 39, "2012-01-01T00:00:00"),
]

EXPECTED_FOOD = """country_code,year,DES,FIES,POU
BGD,2010,,,15.2
BGD,2011,,,14.9
BGD,2012,109,,<2.5
MEX,2009,,,4.1
MEX,2013,,25.6,
"""

EXPECTED_A = """country_code,year,country_name,total_population_millions,population_growth_pct,rural_population_pct,fertility_rate,regional_poverty_avg,world_poverty_avg,low_income_poverty_avg,lower_middle_income_poverty_avg
BGD,2010,Bangladesh,148.39,0.0115,,,0.26,0.141,,0.24
BGD,2011,Bangladesh,150.21,,,,0.26,0.141,,0.24
BGD,2012,Bangladesh,,-0.0025,,,0.21,0.141,,0.24
BGD,2013,Bangladesh,154.03,,,,0.21,0.117,,0.24
GHA,2010,Ghana,,,,4.13,0.421,0.141,,0.24
GHA,2011,Ghana,,,,,0.41,0.141,,0.24
GHA,2012,Ghana,,,,,0.397,0.141,,0.24
GHA,2013,Ghana,,,,,0.388,0.117,,0.24
MEX,2010,Mexico,,,0.2218,,0.046,0.141,,0.24
MEX,2011,Mexico,,,,,0.046,0.141,,0.24
MEX,2012,Mexico,,,,,0.046,0.141,,0.24
MEX,2013,Mexico,,,,,0.046,0.117,,0.24
"""

EXPECTED_B = """country_code,year,poverty_ratio,poverty_ratio_raw,poverty_data_year,child_stunting_pct,child_stunting_pct_raw,stunting_data_year,low_birthweight_pct,agri_employment_pct
BGD,2010,0.182,0.182,2010,,,,,
BGD,2011,0.182,,2010,0.413,0.413,2011,,
BGD,2012,0.182,,2010,0.413,,2011,,
BGD,2013,0.135,0.135,2013,0.413,,2011,,
GHA,2010,,,,,,,,
GHA,2011,,,,,,,,
GHA,2012,,,,,,,,
GHA,2013,,,,,,,,
MEX,2010,,,,,,,,0.139
MEX,2011,0.045,0.045,2011,,,,,0.139
MEX,2012,0.045,,2011,,,,0.102,0.139
MEX,2013,0.045,,2011,,,,0.102,0.136
"""

EXPECTED_C = """country_code,year,energy_adequacy,fao_undernourishment_pct,food_insecurity_pct,mpi_headcount_pct,mpi_intensity,mpi_score,mpi_score_raw
BGD,2010,,0.152,,,,,
BGD,2011,,0.149,,0.496,0.521,0.25,0.25
BGD,2012,1.09,0.149,,0.496,0.521,0.25,
BGD,2013,1.09,0.149,,0.496,0.521,0.25,
GHA,2010,,,,,,,
GHA,2011,,,,,,,
GHA,2012,,,,,,,
GHA,2013,,,,,,,
MEX,2010,,,,,,,
MEX,2011,,,,,,,
MEX,2012,,,,0.061,0.39,0.063,0.063
MEX,2013,,,0.256,0.061,0.39,0.063,
"""

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _obs(spark):
    rows = []
    reader = csv.DictReader(io.StringIO(OBS_GRID))
    for r in reader:
        for k, v in r.items():
            if k.startswith("YR"):
                rows.append((r["series"], r["economy"], k, float(v) if v else None, T0))
    return spark.createDataFrame(rows, "series string, economy string, time string, value double, fetched_at timestamp")


def _countries(spark):
    rows = [
        ("BGD", "Bangladesh", "Bangladesh", 1, "SAS", "LMC", False),
        ("GHA", "Ghana", "Ghana", 2, "SSF", "LMC", False),
        ("MEX", "Mexico", "Mexico", 3, "LCN", "UMC", False),
        ("IND", "India", "India", 4, "SAS", "LMC", False),
    ] + [(c, c, None, None, None, None, True) for c in ("WLD", "SSF", "SAS", "LCN", "LIC", "LMC")]
    return spark.createDataFrame(
        rows, "code string, name string, fao_area string, fao_code bigint, region string, income_group string, is_aggregate boolean"
    )


def _areas(spark):
    return spark.createDataFrame(
        [], "area_code string, area_name string, country_code string, admin_level int, fao_area string, fao_code bigint"
    )


def _food(spark):
    rows = []
    for i, r in enumerate(csv.DictReader(io.StringIO(FOOD)), start=1):
        item = ITEMS.get(r["Item"], r["Item"])
        rows.append(("a.zip:a.csv", i, r["Area"], item, r["Year"], r["Value"] or None))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, area string, item string, year string, value string")


def _responses(spark):
    def body(code):
        data = [
            {"location_code": c, "mpi": m, "headcount_ratio": h, "intensity_of_deprivation": i, "reference_period_start": p}
            for c, m, h, i, p in SURVEYS
            if c == code
        ]
        return json.dumps({"data": data, "meta": {}})

    rows = [
        ("BGD", 200, T0, body("BGD")),
        ("MEX", 200, T0, body("MEX")),
        ("GHA", 200, T0, json.dumps({"data": [], "meta": {}})),
        ("IND", 500, T0, "<html>error</html>"),
    ]
    return spark.createDataFrame(rows, "request_key string, status int, fetched_at timestamp, body string")


def _rows(csv_text):
    out = {}
    for r in csv.DictReader(io.StringIO(csv_text)):
        out[(r["country_code"], int(r["year"]))] = r
    return out


@pytest.fixture(scope="module")
def golden(spark):
    obs, countries, areas = _obs(spark), _countries(spark), _areas(spark)
    spine = indicator_frame(obs, focus_economies(countries, areas), DEFAULT_CONFIG)
    food = food_frame(_food(spark), area_labels(countries, areas), DEFAULT_CONFIG)
    surveys = survey_frame(_responses(spark), DEFAULT_CONFIG)
    panel = panel_frame(spine, food, surveys, economy_directory(countries, areas), DEFAULT_CONFIG)
    return {"spine": spine, "food": food, "surveys": surveys, "panel": panel, "responses": _responses(spark)}


def test_food_table(golden):
    names = dict(zip(["DES", "FIES", "POU"], DEFAULT_CONFIG.food_columns))
    got = {(r["country_code"], r["year"]): r for r in golden["food"].collect()}
    expected = _rows(EXPECTED_FOOD)
    assert set(got) == set(expected)
    for key, row in expected.items():
        for short, col in names.items():
            assert got[key][col] == (row[short] or None), (key, short)


def test_rejected_batches(golden):
    rej = rejected_responses(golden["responses"]).collect()
    assert [(r["request_key"], r["reason"]) for r in rej] == [("IND", "status")]


def test_panel_schema(golden):
    assert golden["panel"].columns == PANEL_COLUMNS
    types = dict(golden["panel"].dtypes)
    assert types["year"] == "bigint" and types["poverty_data_year"] == "bigint"
    assert types["country_name"] == "string" and types["poverty_ratio"] == "double"


@pytest.mark.parametrize("block", [EXPECTED_A, EXPECTED_B, EXPECTED_C])
def test_panel_cells(golden, block):
    got = {(r["country_code"], r["year"]): r.asDict() for r in golden["panel"].collect()}
    expected = _rows(block)
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col, text in row.items():
            if col in ("country_code", "year"):
                continue
            value = got[key][col]
            if text == "":
                assert value is None, (key, col, value)
            elif col == "country_name":
                assert value == text
            else:
                assert value == pytest.approx(float(text), abs=1e-12), (key, col, value, text)


def test_spine_keeps_empty_years(golden):
    keys = {(r["country_code"], r["year"]) for r in golden["spine"].select("country_code", "year").collect()}
    assert keys == {(c, y) for c in ("BGD", "GHA", "MEX") for y in range(2010, 2014)}


def test_staged_rounding_is_half_even(golden):
    gha = golden["spine"].filter((F.col("country_code") == "GHA") & (F.col("year") == 2010)).first()
    assert gha["fertility_rate_total"] == 4.125
