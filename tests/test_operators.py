"""Edge cases of the scalar functions and operators. Inputs are small rows
built here; the odd ones (malformed years, non-JSON bodies, duplicate
cells) are made up for the test."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from panelkit.functions import (
    round_half_away,
    round_half_even,
    safe_double,
    try_year_from_range_end,
    utc_date,
    week_monday,
    year_from_prefixed,
    year_text_key,
)
from panelkit.operators.columns import label, pick_peer_benchmark, recode, sanitize_columns
from panelkit.operators.fill import fill_backward, fill_forward, last_observed_period
from panelkit.operators.reshape import pivot_first, pivot_strict
from panelkit.operators.stats import exact_median, rank_desc, top_k
from panelkit.plans.survey import survey_frame
from panelkit.sources.responses import is_accepted, rejection_reason
from panelkit.sources.store import TableStore


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_year_from_prefixed(spark):
    assert one(spark, year_from_prefixed, "YR2015", "string") == 2015
    with pytest.raises(PySparkException):
        one(spark, year_from_prefixed, "YR20x1", "string")


def test_year_from_range_end(spark):
    assert one(spark, try_year_from_range_end, "2020-2022", "string") == 2022
    assert one(spark, try_year_from_range_end, "2011", "string") == 2011
    assert one(spark, try_year_from_range_end, "2020-22", "string") is None
    assert one(spark, try_year_from_range_end, "not a year", "string") is None


def test_safe_double(spark):
    for text in ["<2.5", "", "1,234"]:
        assert one(spark, safe_double, text, "string") is None
    assert one(spark, safe_double, "1e2", "string") == 100.0


@pytest.mark.parametrize("value,away,even", [(0.03125, 0.0313, 0.0312), (-0.03125, -0.0313, -0.0312), (4.12496, 4.125, 4.125)])
def test_rounding(spark, value, away, even):
    assert one(spark, lambda c: round_half_away(c, 4), value, "double") == away
    assert one(spark, lambda c: round_half_even(c, 4), value, "double") == even


def test_year_text_key(spark):
    assert one(spark, year_text_key, "2011-07-01T00:00:00", "string") == 2011
    for text in ["n/a", None, "+201-01", " 201"]:
        assert one(spark, year_text_key, text, "string") is None


def test_utc_calendar(spark):
    ts = dt.datetime(2025, 3, 2, 23, 30)  # a Sunday
    assert one(spark, utc_date, ts, "timestamp") == dt.date(2025, 3, 2)
    assert one(spark, lambda c: week_monday(utc_date(c)), ts, "timestamp") == dt.date(2025, 2, 24)


def test_recode_and_label(spark):
    df = spark.createDataFrame([("BGD",), ("XXX",)], "c string")
    got = df.select(recode("c", {"BGD": "Bangladesh"}).alias("r"), label("c", {"BGD": "Bangladesh"}).alias("l")).collect()
    assert [(r.r, r.l) for r in got] == [("Bangladesh", "Bangladesh"), (None, "XXX")]


def test_peer_benchmark_without_fallback(spark):
    df = spark.createDataFrame([("SAS", None, 5.0), ("SSF", 1.0, 5.0), ("EAS", 1.0, 6.0)], "region string, sas double, ssf double")
    got = [r.p for r in df.select(pick_peer_benchmark("region", [("SAS", "sas")], "ssf").alias("p")).collect()]
    assert got == [None, 5.0, 6.0]


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1,)], "`Prevalence of undernourishment (percent) (3-year average)` int")
    assert sanitize_columns(df).columns == ["prevalence_of_undernourishment_percent_3_year_average"]


def test_pivot_strict_rejects_duplicate_cells_even_when_counted(spark):
    df = spark.createDataFrame([("A", 2010, "p", None), ("A", 2010, "p", None)], "e string, y int, s string, v double")
    with pytest.raises(PySparkException):
        pivot_strict(df, ["e", "y"], "s", "v", [("p", "p")]).count()


def test_pivot_strict_keeps_all_null_rows(spark):
    df = spark.createDataFrame([("A", 2010, "p", None)], "e string, y int, s string, v double")
    assert pivot_strict(df, ["e", "y"], "s", "v", [("p", "p"), ("q", "q")]).collect() == [Row(e="A", y=2010, p=None, q=None)]


def test_pivot_first_emits_every_column(spark):
    df = spark.createDataFrame([("A", 1, "x", None, 1), ("A", 1, "x", "3", 2), ("A", 1, "x", "4", 3)], "k string, y int, i string, v string, o int")
    got = pivot_first(df, ["k", "y"], "i", "v", F.col("o"), [("x", "x"), ("z", "z")]).collect()
    assert got == [Row(k="A", y=1, x="3", z=None)]


def test_fills_and_provenance(spark):
    df = spark.createDataFrame(
        [("A", 2010, None), ("A", 2011, 1.0), ("A", 2012, None), ("A", 2013, 3.0), ("B", 2010, None)], "e string, year long, v double"
    )
    fwd = fill_forward(df, ["v"], ["e"]).orderBy("e", "year").collect()
    assert [r.v for r in fwd] == [None, 1.0, 1.0, 3.0, None]
    both = fill_backward(fill_forward(df, ["v"], ["e"]), ["v"], ["e"]).orderBy("e", "year").collect()
    assert [r.v for r in both] == [1.0, 1.0, 1.0, 3.0, None]
    years = df.select("e", "year", last_observed_period("v", ["e"]).alias("d")).orderBy("e", "year").collect()
    assert [r.d for r in years] == [None, 2011, 2011, 2013, None]


def test_provenance_uses_text_before_cast(spark):
    # A text value that does not parse advances the data year while the
    # displayed (cast) value stays the earlier one.
    df = spark.createDataFrame([("A", 2010, "10"), ("A", 2011, "n/a")], "e string, year long, t string")
    filled = fill_forward(df.withColumn("v", safe_double("t")), ["v"], ["e"]).withColumn(
        "d", last_observed_period("t", ["e"])
    ).orderBy("year").collect()
    assert [(r.v, r.d) for r in filled] == [(10.0, 2010), (10.0, 2011)]


def test_acceptance_and_rejection_reasons(spark):
    rows = [
        ("a", 200, "{}"),
        ("b", 200, '{"data": []}'),
        ("c", 200, "<html>bad gateway</html>"),
        ("d", None, '{"data": []}'),
        ("e", 503, '{"data": []}'),
        ("f", 200, None),
        ("g", 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "k string, status int, body string")
    got = {r.k: (r.ok, r.reason) for r in df.select("k", is_accepted().alias("ok"), rejection_reason().alias("reason")).collect()}
    assert got["a"][0] and got["b"][0]
    assert not got["c"][0] and got["c"][1] == "body"
    assert not got["d"][0] and got["d"][1] == "status"
    assert not got["e"][0] and got["e"][1] == "status"
    assert not got["f"][0] and not got["g"][0]


def test_survey_records_missing_fields_and_empty_arrays(spark):
    body = json.dumps({"data": [{"location_code": "X", "mpi": 0.1}, {"location_code": "Y", "reference_period_start": "2011"}]})
    rows = [("k", 200, body), ("k2", 200, "{}"), ("k3", 200, '{"data": []}')]
    df = spark.createDataFrame(rows, "request_key string, status int, body string")
    got = sorted(survey_frame(df).collect())
    assert got == [
        Row(country_code="X", mpi_score=0.1, poverty_headcount_pct=None, deprivation_intensity=None, report_year=None),
        Row(country_code="Y", mpi_score=None, poverty_headcount_pct=None, deprivation_intensity=None, report_year="2011"),
    ]


def test_store_keeps_previous_version_on_failure(spark, store_root):
    store = TableStore(spark, store_root)
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    bad = spark.createDataFrame([(0,)], "x int").select(F.when(F.col("x") == 0, F.raise_error(F.lit("boom"))).alias("x"))
    with pytest.raises(Exception):
        store.write(bad, "t")
    assert [r.x for r in store.read("t").collect()] == [1]
    res = store.write(spark.createDataFrame([(2, "new")], "x int, extra string"), "t")
    assert res.rows_written == 1 and store.read("t").columns == ["x", "extra"]
    assert store.versions("t").count() == 2


def test_store_skips_empty_writes(spark, store_root):
    store = TableStore(spark, store_root)
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    assert store.write(spark.createDataFrame([], "x int"), "t", skip_if_empty=True) is None
    assert [r.x for r in store.read("t").collect()] == [1]


def _zip(members):
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _brute_median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g, n in [("hot", 5000), ("small", 1), ("even", 4), ("ties", 300)]:
        for _ in range(n):
            rows.append((g, float(rnd.randint(0, 3)) if g == "ties" else rnd.gauss(0, 1)))
    rows.append(("hot", None))
    df = spark.createDataFrame(rows, "g string, x double")
    for accuracy in (1000, 100_000):
        got = {r.g: r.median for r in exact_median(df, ["g"], "x", accuracy=accuracy).collect()}
        for g in ("hot", "small", "even", "ties"):
            vals = [x for gg, x in rows if gg == g and x is not None]
            assert got[g] == pytest.approx(_brute_median(vals), abs=1e-12), (g, accuracy)


def test_median_and_rank_of_one_very_large_group(spark):
    n = 2_000_001
    df = spark.range(n).select(F.lit("hot").alias("g"), (F.col("id") * 7 % n).cast("double").alias("x"))
    assert exact_median(df, ["g"], "x").collect() == [Row(g="hot", n=n, median=1_000_000.0)]
    tens = df.withColumn("x", F.floor(F.col("x") / 1000).cast("double"))
    lowest = rank_desc(tens, ["g"], "x").filter("x = 0").agg(F.count("x"), F.min("rank"), F.max("rank"), F.max("n_in_group")).first()
    assert tuple(lowest) == (1000, n - 999, n - 999, n)


def test_rank_desc_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("r1" if i % 3 else "r2", 2020, f"e{i}", float(rnd.randint(0, 50))) for i in range(900)]
    df = spark.createDataFrame(rows, "region string, year int, code string, v double")
    got = {r.code: (r.rank, r.n_in_group) for r in rank_desc(df, ["region", "year"], "v").collect()}
    for region in ("r1", "r2"):
        group = [(c, v) for rg, _, c, v in rows if rg == region]
        for c, v in group:
            assert got[c] == (1 + sum(1 for _, w in group if w > v), len(group))


def test_top_k_is_total_and_bounded(spark):
    rows = [(2020, f"c{i:03d}", float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "year int, code string, v double")
    got = top_k(df, ["year"], [F.col("v").desc(), F.col("code").asc()], 5).orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (-r[2], r[1]))[:5]
    assert [(r.code, r.rank) for r in got] == [(c, i + 1) for i, (_, c, _) in enumerate(expected)]


def test_csv_columns_are_found_by_each_files_header(spark, tmp_path):
    from panelkit.sources.csv_files import scan_csv

    files = {
        "a": 'Area,Note,Value\n"Côte d\'Ivoire, Rep.",x,NA\n"say ""hi""",,3\nBénin,x,\n',
        "b": 'VALUE,area\r\n " <2.5",two  blanks \r\n"4","line\nbreak"\r\n',
        "c": "area,value\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.replace(' " <2.5"', '" <2.5"').encode("latin-1"))
    got = scan_csv(spark, str(tmp_path), ["Area", "Value"]).orderBy("file_order").collect()
    assert [(r.Area, r.Value) for r in got] == [
        ("Côte d'Ivoire, Rep.", None), ('say "hi"', "3"), ("Bénin", None), ("two  blanks ", " <2.5"), ("line\nbreak", "4"),
    ]
    (tmp_path / "d.csv").write_text("area,other\nx,1\n")
    with pytest.raises(ValueError, match="d.csv lacks columns"):
        scan_csv(spark, str(tmp_path), ["Area", "Value"])


def test_year_without_benchmark_row_gets_null_benchmarks(spark):
    from panelkit.operators.joins import attach_benchmarks

    panel = spark.createDataFrame([("A", 2010), ("A", 2011)], "country_code string, year long")
    bench = spark.createDataFrame([(2010, 5.0)], "year long, world double")
    got = {r.year: r.world for r in attach_benchmarks(panel, bench).collect()}
    assert got == {2010: 5.0, 2011: None}


def test_membership_selection_and_renames(spark):
    from panelkit.operators.columns import filter_members, rename_mapped, rename_positional, select_observations

    df = spark.createDataFrame(
        [("SI", "BGD", 2010), ("SI", "bgd", 2011), ("SP", "MEX", 2024)], "series string, economy string, year long"
    )
    assert filter_members(df, "economy", ["BGD"]).count() == 1
    codes = spark.createDataFrame([("BGD",), ("BGD",), ("MEX",)], "code string")
    assert filter_members(df, "economy", codes).count() == 2
    assert select_observations(df, series=["SI"], years=(2010, 2011)).count() == 1
    assert rename_mapped(df, {"economy": "country_code", "absent": "x"}).columns == ["series", "country_code", "year"]
    assert rename_positional(df, ["a", "b", "c"]).columns == ["a", "b", "c"]


def test_collapse_union_and_row_counter(spark):
    from panelkit.operators.reshape import collapse_max, count_rows, union_batches

    a = spark.createDataFrame([("A", 2011, 1.0, None)], "c string, y long, v double, w double")
    b = spark.createDataFrame([("A", 2011, None)], "c string, y long, w double")
    both = union_batches([a, b, a])
    assert both.count() == 3
    got = collapse_max(both, ["c", "y"], ["v", "w"]).collect()
    assert [(r.v, r.w) for r in got] == [(1.0, None)]
    counted, obs = count_rows(both, "test")
    counted.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 3


def test_period_year_join_matches_text_prefix(spark):
    from panelkit.operators.joins import join_on_period_year

    spine = spark.createDataFrame([("BGD", 2011), ("BGD", 2012)], "country_code string, year long")
    surveys = spark.createDataFrame(
        [("BGD", "2011-07-01T00:00:00", 1.0), ("BGD", "n/a", 2.0), ("BGD", None, 3.0), ("MEX", "2011", 4.0)],
        "country_code string, report_year string, v double",
    )
    got = sorted((r.year, r.v) for r in join_on_period_year(spine, surveys).collect())
    assert got == [(2011, 1.0), (2012, None)]


def test_split_failed_batches_is_complementary(spark):
    from panelkit.sources.responses import split_failed_batches

    rows = [("a", 200, '{"data": []}'), ("b", 500, "{}"), ("c", None, None), ("d", 200, "oops")]
    df = spark.createDataFrame(rows, "request_key string, status int, body string")
    ok, rejected = split_failed_batches(df)
    assert sorted(r.request_key for r in ok.collect()) == ["a"]
    assert sorted((r.request_key, r.reason) for r in rejected.collect()) == [("b", "status"), ("c", "status"), ("d", "body")]


def test_utc_timestamp_ignores_session_time_zone(spark):
    from panelkit.functions import utc_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        micros = spark.range(1).select(F.unix_micros(utc_timestamp("2025-07-07 00:00:00")).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2025, 7, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_a_survey_record_is_parsed_once_for_all_its_text_fields(spark):
    from panelkit.sources.responses import explode_records

    # Made up for this test.
    body = '{"data": [{"location_code": "ETH", "location_name": 7, "admin1_code": "A1", "mpi": 0.5}]}'
    records = explode_records(spark.createDataFrame([(body,)], "body string"), keep=[])
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    got = records.first()["record"]
    assert (got.location_code, got.location_name, got.admin1_code, got.mpi) == ("ETH", None, "A1", 0.5)
