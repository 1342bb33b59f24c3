"""Feeds that land in several deliveries, and odd survey responses. All rows
are made up for these tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from panelkit.sources import responses
from panelkit.sources.store import TableStore

OBSERVATION = "series string, economy string, time string, value double, fetched_at timestamp"


def day(n):
    return dt.datetime(2025, 1, n)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, OBSERVATION).repartition(2).write.parquet(f"{folder}/{name}")


def cells(df):
    return sorted((r.economy, r.value, r.first_fetched_at.day, r.last_fetched_at.day, r.n_deliveries) for r in df.collect())


def test_a_body_must_be_one_json_object(spark):
    bodies = ["{} {}", '{"data": []} trailing', "{}", "{},{}", "[1]", None, '{"data": []}']
    df = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    assert [r[0] for r in df.select(responses.is_accepted()).collect()] == [False, False, True, False, False, False, True]


def test_text_fields_of_another_json_type_are_null(spark):
    body = '{"data": [{"location_code": 123, "location_name": "x", "admin1_code": true, "admin1_name": {"a": 1}, "mpi": 0.5}]}'
    row = responses.explode_records(spark.createDataFrame([(body,)], "body string"), []).select("record.*").first()
    assert (row.location_code, row.location_name, row.admin1_code, row.admin1_name, row.mpi) == (None, "x", None, None, 0.5)


def test_a_damaged_manifest_is_an_error(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.current("panel") is None
    (tmp_path / "_manifest").mkdir()
    (tmp_path / "_manifest" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception) as error:
        store.current("panel")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
