"""Property tests: fills and rounding against plain-Python references on
generated inputs (each generated case runs as one small Spark job)."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.functions import round_half_away, round_half_even
from panelkit.operators.fill import fill_forward, last_observed_period

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

series = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=12)


@SETTINGS
@given(st.dictionaries(st.sampled_from(["A", "B", "C"]), series, min_size=1))
def test_fill_matches_a_running_last_value(spark, data):
    rows = [(e, 2000 + i, v) for e, vals in data.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "e string, year long, v double")
    filled = fill_forward(df, ["v"], ["e"])
    # The data year is computed on the unfilled column, so take it from df.
    years = df.select("e", "year", last_observed_period("v", ["e"]).alias("d"))
    got = {(r.e, r.year): r.v for r in filled.collect()}
    got_years = {(r.e, r.year): r.d for r in years.collect()}
    for e, vals in data.items():
        last, last_year = None, None
        for i, v in enumerate(vals):
            if v is not None:
                last, last_year = v, 2000 + i
            assert got[(e, 2000 + i)] == last
            assert got_years[(e, 2000 + i)] == last_year


def _away(x, d):
    """Half away from zero on the exact binary value of x * 10^d."""
    y = Decimal(x * 10.0**d)
    return float(y.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 10.0**d


def _even(x, d):
    return round(x * 10.0**d) / 10.0**d


@SETTINGS
@given(st.lists(st.one_of(st.floats(-1e5, 1e5, allow_nan=False), st.integers(-10**6, 10**6).map(lambda k: k / 2 / 10**4)), min_size=1, max_size=40))
def test_rounding_matches_binary_scaled_references(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.select("x", round_half_away("x", 4).alias("a"), round_half_even("x", 4).alias("e")).collect()
    for r in got:
        assert r.a == _away(r.x, 4), r
        assert r.e == _even(r.x, 4), r


def test_near_ties(spark):
    values = [0.49999999999999994 / 10**4, 0.00005, -0.00005, 0.00015, 1.00005, 4.12496]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_half_away("x", 4).alias("a"), round_half_even("x", 4).alias("e")).collect():
        assert r.a == _away(r.x, 4), r
        assert r.e == _even(r.x, 4), r
