"""Analyses built on current indicator cells and on the panel: trends,
rankings, regional and sub-national rollups, hierarchy fallbacks,
correlations, approximate summaries and point-in-time panel views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG, POPULATION_SERIES, POVERTY_SERIES, PanelConfig
from panelkit.functions import is_yearly_time, try_year_from_prefixed, year_prefix, year_text_key
from panelkit.operators.cells import current_cells, dealt_by, yearly_cells
from panelkit.operators.joins import LOOKUP_MAX_ROWS, broadcast_if_small
from panelkit.operators.reshape import pivot_latest
from panelkit.operators.stats import rank_desc, top_k
from panelkit.plans.panel import PANEL_MEASURES, lazy_panel
from panelkit.plans.refresh import current_panel
from panelkit.sources.store import materialize
from panelkit.sources.tables import Feeds, economy_directory

DEFAULT_T1 = "2025-01-06 00:00:00"
DEFAULT_T2 = "2026-01-05 00:00:00"
DEFAULT_PANEL_AS_OF = "2025-07-07 00:00:00"


def _yearly_values(obs: DataFrame, series: list[tuple[str, str]], years: tuple[int, int] | None = None) -> DataFrame:
    """Current values of a few series as (economy, year, <column per series>),
    ignoring times that are not yearly."""
    y = try_year_from_prefixed("time")
    sel = obs.filter(F.col("series").isin([s for s, _ in series])).withColumn("year", y).filter(F.col("year").isNotNull())
    if years is not None:
        sel = sel.filter(F.col("year").between(*years))
    return pivot_latest(dealt_by(sel, "economy"), ["economy", "year"], "series", "value", "fetched_at", series)


# ---------------------------------------------------------------------------
# Cell-level analyses
# ---------------------------------------------------------------------------


def yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each current value against the economy's previous observed
    year of the same catalogued series."""
    f = Feeds(spark, folder)
    ids = f.catalogue.select(F.col("series_id").alias("series"))
    obs = f.observations.filter(is_yearly_time("time")).join(broadcast_if_small(ids), "series", "left_semi")
    cells = yearly_cells(current_cells(obs)).filter(F.col("value").isNotNull())
    w = Window.partitionBy("series", "economy").orderBy("year")
    out = cells.select(
        "series", "economy", "year", "value",
        F.lag("year").over(w).alias("prev_year"), F.lag("value").over(w).alias("prev_value"),
    ).filter(F.col("prev_year").isNotNull())
    change = F.col("value") - F.col("prev_value")
    pct = F.when(F.col("prev_value") != 0, change / F.abs(F.col("prev_value")) * 100.0)
    return out.withColumn("change", change).withColumn("pct_change", pct)


def poverty_trend_slope(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares poverty trend per economy over the year range
    (percentage points per year, and the fitted 2010 value)."""
    obs = Feeds(spark, folder).observations
    v = _yearly_values(obs, [(POVERTY_SERIES, "v")], (config.first_year, config.last_year)).filter(F.col("v").isNotNull())
    x = (F.col("year") - F.lit(2010)).cast("double")
    out = v.groupBy("economy").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(F.col("v"), x).alias("slope"),
        F.regr_intercept(F.col("v"), x).alias("intercept_2010"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return out.filter(F.col("n_points") >= 2)


def region_weighted_poverty_frame(
    obs: DataFrame | None, countries: DataFrame, config: PanelConfig = DEFAULT_CONFIG, values: DataFrame | None = None
) -> DataFrame:
    """Population-weighted poverty per (region, year) from current poverty
    and population values (``values``: economy, year, pov, pop), or from the
    feed ``obs`` when not given."""
    if values is None:
        values = _yearly_values(obs, [(POVERTY_SERIES, "pov"), (POPULATION_SERIES, "pop")])
    vals = values.filter(F.col("year").between(config.first_year, config.last_year))
    vals = vals.filter(F.col("pov").isNotNull() & F.col("pop").isNotNull())
    members = countries.filter(~F.col("is_aggregate") & F.col("region").isNotNull()).select(
        F.col("code").alias("economy"), "region"
    )
    m = vals.join(broadcast_if_small(members), "economy", "inner")
    return m.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sum("pop").alias("population"),
        (F.sum(F.col("pov") * F.col("pop")) / F.sum("pop")).alias("weighted_poverty"),
    )


def region_weighted_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted poverty of each region's member countries per year."""
    f = Feeds(spark, folder)
    return region_weighted_poverty_frame(f.observations, f.countries)


def benchmark_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Published regional poverty benchmark beside the recomputed weighted average."""
    f = Feeds(spark, folder)
    # Members' and aggregates' values come from one reduction of the feed,
    # written once so the raw feed is scanned once.
    vals = materialize(_yearly_values(f.observations, [(POVERTY_SERIES, "pov"), (POPULATION_SERIES, "pop")]), "poverty-population")
    rw = region_weighted_poverty_frame(None, f.countries, values=vals)
    pub = vals.filter(F.col("pov").isNotNull()).select(F.col("economy").alias("region"), "year", F.col("pov").alias("published"))
    out = rw.join(pub, ["region", "year"], "left")
    return out.select(
        "region", "year", "published", "weighted_poverty",
        (F.col("published") - F.col("weighted_poverty")).alias("difference"),
    )


def subnational_poverty_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of current area poverty ratios within each country and year."""
    f = Feeds(spark, folder)
    v = _yearly_values(f.observations, [(POVERTY_SERIES, "v")]).filter(F.col("v").isNotNull())
    areas = f.areas.select(F.col("area_code").alias("economy"), "country_code")
    m = v.join(areas, "economy", "inner")
    out = m.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
        F.stddev_samp("v").alias("stddev"),
    )
    return out.filter(F.col("n_areas") >= 2)


def area_rollup_to_country(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted poverty of each country's areas beside the
    country's own figure."""
    f = Feeds(spark, folder)
    # Used for the areas and for the countries' own figures: written once.
    vals = materialize(_yearly_values(f.observations, [(POVERTY_SERIES, "pov"), (POPULATION_SERIES, "pop")]), "poverty-population")
    areas = f.areas.select(F.col("area_code").alias("economy"), "country_code")
    a = vals.filter(F.col("pov").isNotNull() & F.col("pop").isNotNull()).join(areas, "economy", "inner")
    roll = a.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum("pop").alias("area_population"),
        (F.sum(F.col("pov") * F.col("pop")) / F.sum("pop")).alias("rollup_poverty"),
    )
    own = vals.select(F.col("economy").alias("country_code"), "year", F.col("pov").alias("own_poverty"))
    return roll.join(own, ["country_code", "year"], "left")


def area_poverty_gap_to_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's current poverty ratio minus its country's own, per year,
    to find areas lagging behind their national figure."""
    f = Feeds(spark, folder)
    # Read twice (areas and their countries): written once.
    v = materialize(_yearly_values(f.observations, [(POVERTY_SERIES, "v")]).filter(F.col("v").isNotNull()), "poverty")
    areas = f.areas.select(F.col("area_code").alias("economy"), "country_code")
    a = v.join(areas, "economy", "inner").select(
        F.col("economy").alias("area_code"), "country_code", "year", F.col("v").alias("area_poverty")
    )
    # One row per country with areas and year: small enough to broadcast, so
    # a large country's areas need not meet in one task.
    countries = f.areas.select(F.col("country_code").alias("economy")).distinct()
    own = v.join(broadcast_if_small(countries), "economy", "left_semi").select(
        F.col("economy").alias("country_code"), "year", F.col("v").alias("country_poverty")
    )
    out = a.join(broadcast_if_small(own), ["country_code", "year"], "inner")
    return out.select(
        "area_code", "country_code", "year", "area_poverty", "country_poverty",
        (F.col("area_poverty") - F.col("country_poverty")).alias("gap"),
    )


def poverty_data_gaps(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per focus economy with a poverty cell in the year range: how many
    years have an observed value, how many do not, the longest run of
    consecutive years without one, and the first and last observed years.
    Shows how much of the panel's poverty column is carried forward."""
    from panelkit.sources.tables import focus_economies

    f = Feeds(spark, folder)
    v = _yearly_values(f.observations, [(POVERTY_SERIES, "v")], (config.first_year, config.last_year))
    focus = focus_economies(f.countries, f.areas).select(F.col("code").alias("economy")).distinct()
    v = materialize(v.join(focus, "economy", "left_semi"), "poverty-focus")
    years = F.explode(F.sequence(F.lit(config.first_year).cast("long"), F.lit(config.last_year).cast("long")))
    grid = v.select("economy").distinct().select("economy", years.alias("year"))
    grid = grid.join(v, ["economy", "year"], "left").withColumn("observed", F.col("v").isNotNull())
    # Consecutive missing years share year - (their rank among missing years).
    w = Window.partitionBy("economy", "observed").orderBy("year")
    runs = grid.withColumn("run", F.col("year") - F.row_number().over(w))
    gap_runs = runs.filter(~F.col("observed")).groupBy("economy", "run").agg(F.count(F.lit(1)).alias("len"))
    longest = gap_runs.groupBy("economy").agg(F.max("len").alias("longest_gap"))
    per = grid.groupBy("economy").agg(
        F.sum(F.col("observed").cast("long")).alias("n_observed"),
        F.sum((~F.col("observed")).cast("long")).alias("n_missing"),
        F.min(F.when(F.col("observed"), F.col("year"))).alias("first_observed_year"),
        F.max(F.when(F.col("observed"), F.col("year"))).alias("last_observed_year"),
    )
    out = per.join(longest, "economy", "left").withColumn("longest_gap", F.coalesce(F.col("longest_gap"), F.lit(0)).cast("long"))
    return out.select(
        F.col("economy").alias("country_code"), "n_observed", "n_missing", "longest_gap", "first_observed_year", "last_observed_year"
    )


def ancestor_fallback_fill(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Poverty per economy and year, falling back up the hierarchy
    (area -> country -> regional aggregate -> world) when missing.

    Ancestors are always entries of the countries list, so their values
    form a table bounded by countries x years, broadcast after a size check;
    the economies side grows with the data and joins its own values by key.
    """
    f = Feeds(spark, folder)
    v = _yearly_values(f.observations, [(POVERTY_SERIES, "v")], (config.first_year, config.last_year))
    # Read for the economies and for their ancestors: written once.
    v = materialize(v.filter(F.col("v").isNotNull()), "poverty")
    countries = f.countries.select("code", "region", "is_aggregate")

    def parent_of_country(code_col, region_col, agg_col):
        return (
            F.when(code_col == "WLD", F.lit(None).cast("string"))
            .when(agg_col, F.lit("WLD"))
            .otherwise(F.coalesce(region_col, F.lit("WLD")))
        )

    # Chain for countries: p1 = region or WLD, p2 = WLD (unless p1 is WLD).
    cinfo = countries.select(
        "code", parent_of_country(F.col("code"), F.col("region"), F.col("is_aggregate")).alias("p")
    )
    c_nonagg = f.countries.filter(~F.col("is_aggregate")).select(F.col("code").alias("economy"))
    area_rows = f.areas.select(F.col("area_code").alias("economy"), F.col("country_code").alias("p1"))
    country_rows = c_nonagg.join(broadcast_if_small(cinfo.select(F.col("code").alias("economy"), F.col("p").alias("p1"))), "economy", "left")
    econ = area_rows.unionByName(country_rows)
    # Walk up to three more levels through the fixed countries list.
    up = broadcast_if_small(cinfo.select(F.col("code").alias("__c"), F.col("p").alias("__p")))
    for i in (2, 3):
        econ = econ.join(up, F.col(f"p{i - 1}") == F.col("__c"), "left").drop("__c").withColumnRenamed("__p", f"p{i}")
    # A code missing from the countries list has no parent: the chain ends.
    years = F.explode(F.sequence(F.lit(config.first_year).cast("long"), F.lit(config.last_year).cast("long")))
    grid = econ.select("economy", "p1", "p2", "p3", years.alias("year"))
    grid = grid.join(v.select("economy", "year", F.col("v").alias("v0")), ["economy", "year"], "left")
    codes = countries.select(F.col("code").alias("economy"))
    anc = v.join(broadcast_if_small(codes), "economy", "left_semi")
    # The ancestors' values have at most one row per country and year: the
    # bound follows from the (counted) countries list, without computing them.
    n_years = config.last_year - config.first_year + 1
    if codes.limit(LOOKUP_MAX_ROWS + 1).count() * n_years <= LOOKUP_MAX_ROWS:
        anc = F.broadcast(anc)
    for i in (1, 2, 3):
        a = anc.select(F.col("economy").alias(f"p{i}"), "year", F.col("v").alias(f"v{i}"))
        grid = grid.join(a, [f"p{i}", "year"], "left")
    value = F.coalesce(F.col("v0"), F.col("v1"), F.col("v2"), F.col("v3"))
    source = (
        F.when(F.col("v0").isNotNull(), F.col("economy"))
        .when(F.col("v1").isNotNull(), F.col("p1"))
        .when(F.col("v2").isNotNull(), F.col("p2"))
        .when(F.col("v3").isNotNull(), F.col("p3"))
    )
    steps = (
        F.when(F.col("v0").isNotNull(), 0).when(F.col("v1").isNotNull(), 1)
        .when(F.col("v2").isNotNull(), 2).when(F.col("v3").isNotNull(), 3)
    )
    return grid.select("economy", "year", value.alias("value"), source.alias("source_code"), steps.cast("int").alias("steps"))


def approx_distinct_economies_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct economies per series (HyperLogLog, 1% target error)."""
    obs = Feeds(spark, folder).table("indicator_obs")
    return obs.groupBy("series").agg(F.approx_count_distinct("economy", 0.01).alias("n_economies_approx"))


def approx_indicator_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each catalogued
    indicator per year across economies (rank error well under 1%)."""
    f = Feeds(spark, folder)
    ids = f.catalogue.select(F.col("series_id").alias("series"))
    obs = f.observations.filter(is_yearly_time("time")).join(broadcast_if_small(ids), "series", "left_semi")
    cells = yearly_cells(current_cells(obs)).filter(F.col("value").isNotNull())
    out = cells.groupBy("series", "year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.1, 0.5, 0.9], 10000).alias("q")
    )
    return out.select("series", "year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


# ---------------------------------------------------------------------------
# Panel-level analyses
# ---------------------------------------------------------------------------


def top_poverty_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k economies with the highest filled poverty ratio each year."""
    p = current_panel(spark, folder).filter(F.col("poverty_ratio").isNotNull())
    ranked = top_k(p, ["year"], [F.col("poverty_ratio").desc(), F.col("country_code").asc()], k)
    return ranked.select("year", F.col("rank").cast("int"), "country_code", "poverty_ratio", "poverty_data_year")


def poverty_rank_within_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each economy's filled poverty ratio within its region and year."""
    f = Feeds(spark, folder)
    p = current_panel(spark, folder).select("country_code", "year", "poverty_ratio")
    regions = economy_directory(f.countries, f.areas).select(F.col("code").alias("country_code"), "region").distinct()
    p = p.join(regions, "country_code", "left").withColumn("region", F.coalesce(F.col("region"), F.lit("UNKNOWN")))
    r = rank_desc(p, ["region", "year"], "poverty_ratio")
    pct = F.when(F.col("n_in_group") == 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (F.col("n_in_group") - 1))
    return r.select("country_code", "year", "region", "rank", "n_in_group", pct.alias("pct_rank"))


def food_vs_poverty_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of undernourishment and poverty across economies per year."""
    p = current_panel(spark, folder).filter(
        F.col("fao_undernourishment_pct").isNotNull() & F.col("poverty_ratio").isNotNull()
    )
    out = p.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("fao_undernourishment_pct", "poverty_ratio").alias("r"),
        F.var_pop("fao_undernourishment_pct").alias("vx"),
        F.var_pop("poverty_ratio").alias("vy"),
    )
    pearson = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
    return out.filter(F.col("n_pairs") >= 3).select("year", "n_pairs", pearson.alias("pearson"))


def peer_poverty_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Filled poverty ratio minus the regional and the world benchmark."""
    p = current_panel(spark, folder)
    gr = F.col("poverty_ratio") - F.col("regional_poverty_avg")
    return p.select(
        "country_code", "year", gr.alias("gap_regional"),
        (F.col("poverty_ratio") - F.col("world_poverty_avg")).alias("gap_world"),
        (gr > 0).alias("above_regional"),
    )


def panel_completeness_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and panel column: rows, filled rows and their share."""
    counted = current_panel(spark, folder).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in PANEL_MEASURES]
    )
    long = counted.unpivot(["year", "n_rows"], PANEL_MEASURES, "column_name", "n_filled")
    return long.select("year", "column_name", "n_rows", "n_filled", (F.col("n_filled") / F.col("n_rows")).alias("share"))


def staleness_report(spark: SparkSession, folder: str, max_age: int = 5) -> DataFrame:
    """Age of the displayed poverty and stunting values in each economy's latest year."""
    p = current_panel(spark, folder)
    latest = p.groupBy("country_code").agg(
        F.max_by(F.struct("year", "poverty_data_year", "stunting_data_year"), "year").alias("r")
    )
    pa = F.col("r.year") - F.col("r.poverty_data_year")
    sa = F.col("r.year") - F.col("r.stunting_data_year")
    stale = pa.isNull() | sa.isNull() | (pa > max_age) | (sa > max_age)
    return latest.select(
        "country_code", F.col("r.year").alias("year"), pa.alias("poverty_age"), sa.alias("stunting_age"), stale.alias("stale")
    )


def panel_for_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Panel rows of one year; fills and data years use the full history."""
    return current_panel(spark, folder).filter(F.col("year") == year)


def panel_for_economies(spark: SparkSession, folder: str, codes: tuple[str, ...] = ("ETH",)) -> DataFrame:
    """Panel rows of the chosen countries and of their areas."""
    f = Feeds(spark, folder)
    wanted = f.areas.filter(F.col("country_code").isin(list(codes))).select(F.col("area_code").alias("country_code"))
    wanted = wanted.unionByName(spark.createDataFrame([(c,) for c in codes], "country_code string")).distinct()
    return current_panel(spark, folder).join(wanted, "country_code", "left_semi")


def panel_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_PANEL_AS_OF) -> DataFrame:
    """The panel as it would have been published at ``as_of``."""
    return lazy_panel(spark, folder, as_of=as_of)


def panel_diff_between_dates(spark: SparkSession, folder: str, t1: str = DEFAULT_T1, t2: str = DEFAULT_T2) -> DataFrame:
    """Panel cells that differ between the panels published at t1 and t2.
    Whole rows are joined, and only the cells that differ become rows."""
    key = ["country_code", "year"]
    old, new = (
        lazy_panel(spark, folder, as_of=t).select(*key, F.struct(*PANEL_MEASURES).alias(name)) for t, name in ((t1, "old"), (t2, "new"))
    )
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"old.{c}").cast("double").alias("old_value"),
            F.col(f"new.{c}").cast("double").alias("new_value"),
        )
        for c in PANEL_MEASURES
    ])
    differ = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return old.join(new, key, "full_outer").select(*key, F.inline(differ))


def rows_dropped_by_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Food and survey rows whose economy-year is not on the indicator spine."""
    from panelkit.plans.food import food_table
    from panelkit.plans.indicators import indicator_table
    from panelkit.plans.survey import survey_frame

    spine = indicator_table(spark, folder).select("country_code", "year")
    food = food_table(spark, folder).select("country_code", "year")
    fd = food.join(spine, ["country_code", "year"], "left_anti")
    fd = fd.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("year").alias("min_year"), F.max("year").alias("max_year")
    ).withColumn("source", F.lit("food"))
    s = survey_frame(Feeds(spark, folder).survey_responses).select(
        "country_code",
        year_text_key(F.col("report_year")).alias("year"),
        F.when(year_prefix("report_year").rlike(r"^[0-9]{4}$"), year_prefix("report_year").cast("long")).alias("y"),
    )
    sd = s.join(spine, ["country_code", "year"], "left_anti")
    sd = sd.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("y").alias("min_year"), F.max("y").alias("max_year")
    ).withColumn("source", F.lit("survey"))
    return fd.unionByName(sd).select("source", "country_code", "n_rows", "min_year", "max_year")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views by name).
# ---------------------------------------------------------------------------


def _sql_consts():
    from panelkit.plans.food import BUILD_FOOD_TABLE_SQL
    from panelkit.plans.indicators import BUILD_INDICATOR_TABLE_SQL, CURRENT_YEARLY_CELLS_SQL
    from panelkit.plans.survey import BUILD_SURVEY_TABLE_SQL

    return BUILD_FOOD_TABLE_SQL, BUILD_INDICATOR_TABLE_SQL, CURRENT_YEARLY_CELLS_SQL, BUILD_SURVEY_TABLE_SQL


(_FOOD_SQL, _INDICATOR_SQL, _CELLS_SQL, _SURVEY_SQL) = _sql_consts()

_REGIONS_SQL = """
SELECT code, region FROM countries
UNION ALL
SELECT a.area_code, c.region FROM areas a LEFT JOIN countries c ON c.code = a.country_code
"""

YOY_CHANGE_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
c AS (SELECT * FROM cells WHERE value IS NOT NULL AND series IN (SELECT series_id FROM series_catalogue)),
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value
      FROM c WINDOW w AS (PARTITION BY series, economy ORDER BY year))
SELECT series, economy, year, value, prev_year, prev_value, value - prev_value AS change,
  CASE WHEN prev_value <> 0 THEN (value - prev_value) / abs(prev_value) * 100.0 END AS pct_change
FROM l WHERE prev_year IS NOT NULL
"""

POVERTY_TREND_SLOPE_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
c AS (SELECT economy, year, value FROM cells
      WHERE series = 'SI.POV.DDAY' AND value IS NOT NULL AND year BETWEEN 2010 AND 2024)
SELECT economy, count(*) AS n_points,
  regr_slope(value, CAST(year - 2010 AS DOUBLE)) AS slope,
  regr_intercept(value, CAST(year - 2010 AS DOUBLE)) AS intercept_2010,
  min(year) AS first_year, max(year) AS last_year
FROM c GROUP BY economy HAVING count(*) >= 2
"""

REGION_WEIGHTED_POVERTY_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
v AS (
  SELECT economy, year,
    max(CASE WHEN series = 'SI.POV.DDAY' THEN value END) AS pov,
    max(CASE WHEN series = 'SP.POP.TOTL' THEN value END) AS pop
  FROM cells WHERE series IN ('SI.POV.DDAY', 'SP.POP.TOTL') AND year BETWEEN 2010 AND 2024
  GROUP BY economy, year
)
SELECT c.region, v.year, count(*) AS n_members, sum(pop) AS population, sum(pov * pop) / sum(pop) AS weighted_poverty
FROM v JOIN countries c ON c.code = v.economy
WHERE NOT c.is_aggregate AND c.region IS NOT NULL AND pov IS NOT NULL AND pop IS NOT NULL
GROUP BY c.region, v.year
"""

BENCHMARK_CONSISTENCY_SQL = f"""
WITH rw AS ({REGION_WEIGHTED_POVERTY_SQL}),
cells AS ({_CELLS_SQL}),
pub AS (SELECT economy AS region, year, value AS published FROM cells WHERE series = 'SI.POV.DDAY' AND value IS NOT NULL)
SELECT rw.region, rw.year, pub.published, rw.weighted_poverty, pub.published - rw.weighted_poverty AS difference
FROM rw LEFT JOIN pub ON pub.region = rw.region AND pub.year = rw.year
"""

SUBNATIONAL_POVERTY_SPREAD_SQL = f"""
WITH cells AS ({_CELLS_SQL})
SELECT a.country_code, c.year, count(*) AS n_areas, min(c.value) AS min_value, max(c.value) AS max_value,
  avg(c.value) AS mean_value, stddev_samp(c.value) AS stddev
FROM cells c JOIN areas a ON a.area_code = c.economy
WHERE c.series = 'SI.POV.DDAY' AND c.value IS NOT NULL
GROUP BY a.country_code, c.year HAVING count(*) >= 2
"""

AREA_ROLLUP_TO_COUNTRY_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
v AS (
  SELECT economy, year,
    max(CASE WHEN series = 'SI.POV.DDAY' THEN value END) AS pov,
    max(CASE WHEN series = 'SP.POP.TOTL' THEN value END) AS pop
  FROM cells WHERE series IN ('SI.POV.DDAY', 'SP.POP.TOTL') GROUP BY economy, year
),
r AS (
  SELECT a.country_code, v.year, count(*) AS n_areas, sum(pop) AS area_population,
    sum(pov * pop) / sum(pop) AS rollup_poverty
  FROM v JOIN areas a ON a.area_code = v.economy
  WHERE pov IS NOT NULL AND pop IS NOT NULL GROUP BY a.country_code, v.year
)
SELECT r.*, v.pov AS own_poverty FROM r LEFT JOIN v ON v.economy = r.country_code AND v.year = r.year
"""

POVERTY_DATA_GAPS_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
focus AS (SELECT code FROM countries WHERE NOT is_aggregate UNION SELECT area_code FROM areas),
v AS (
  SELECT economy, year, value FROM cells
  WHERE series = 'SI.POV.DDAY' AND year BETWEEN 2010 AND 2024 AND economy IN (SELECT code FROM focus)
),
grid AS (
  SELECT e.economy, CAST(y.year AS BIGINT) AS year, v.value IS NOT NULL AS observed
  FROM (SELECT DISTINCT economy FROM v) e
  CROSS JOIN (SELECT unnest(range(2010, 2025)) AS year) y
  LEFT JOIN v ON v.economy = e.economy AND v.year = y.year
),
runs AS (
  SELECT economy, year - row_number() OVER (PARTITION BY economy, observed ORDER BY year) AS run, observed FROM grid
),
longest AS (
  SELECT economy, max(n) AS longest_gap FROM (
    SELECT economy, run, count(*) AS n FROM runs WHERE NOT observed GROUP BY economy, run
  ) GROUP BY economy
)
SELECT g.economy AS country_code,
  CAST(sum(CASE WHEN observed THEN 1 ELSE 0 END) AS BIGINT) AS n_observed,
  CAST(sum(CASE WHEN observed THEN 0 ELSE 1 END) AS BIGINT) AS n_missing,
  CAST(coalesce(any_value(l.longest_gap), 0) AS BIGINT) AS longest_gap,
  min(CASE WHEN observed THEN year END) AS first_observed_year,
  max(CASE WHEN observed THEN year END) AS last_observed_year
FROM grid g LEFT JOIN longest l ON l.economy = g.economy
GROUP BY g.economy
"""

AREA_POVERTY_GAP_TO_COUNTRY_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
v AS (SELECT economy, year, value FROM cells WHERE series = 'SI.POV.DDAY' AND value IS NOT NULL)
SELECT a.area_code, a.country_code, va.year, va.value AS area_poverty, vc.value AS country_poverty,
  va.value - vc.value AS gap
FROM areas a
JOIN v va ON va.economy = a.area_code
JOIN v vc ON vc.economy = a.country_code AND vc.year = va.year
"""

ANCESTOR_FALLBACK_FILL_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
v AS (SELECT economy, year, value FROM cells WHERE series = 'SI.POV.DDAY' AND value IS NOT NULL AND year BETWEEN 2010 AND 2024),
parent AS (
  SELECT code, CASE WHEN code = 'WLD' THEN NULL WHEN is_aggregate THEN 'WLD' ELSE coalesce(region, 'WLD') END AS p
  FROM countries
),
econ AS (
  SELECT area_code AS economy, country_code AS p1 FROM areas
  UNION ALL
  SELECT c.code, p.p FROM countries c JOIN parent p ON p.code = c.code WHERE NOT c.is_aggregate
),
chain AS (
  SELECT e.economy, e.p1, p2.p AS p2, p3.p AS p3
  FROM econ e LEFT JOIN parent p2 ON p2.code = e.p1 LEFT JOIN parent p3 ON p3.code = p2.p
),
grid AS (SELECT chain.*, y.year FROM chain, (SELECT unnest(range(2010, 2025)) AS year) y),
j AS (
  SELECT g.economy, g.year, g.p1, g.p2, g.p3, v0.value AS v0, v1.value AS v1, v2.value AS v2, v3.value AS v3
  FROM grid g
  LEFT JOIN v v0 ON v0.economy = g.economy AND v0.year = g.year
  LEFT JOIN v v1 ON v1.economy = g.p1 AND v1.year = g.year AND g.p1 IN (SELECT code FROM countries)
  LEFT JOIN v v2 ON v2.economy = g.p2 AND v2.year = g.year AND g.p2 IN (SELECT code FROM countries)
  LEFT JOIN v v3 ON v3.economy = g.p3 AND v3.year = g.year AND g.p3 IN (SELECT code FROM countries)
)
SELECT economy, CAST(year AS BIGINT) AS year, coalesce(v0, v1, v2, v3) AS value,
  CASE WHEN v0 IS NOT NULL THEN economy WHEN v1 IS NOT NULL THEN p1 WHEN v2 IS NOT NULL THEN p2 WHEN v3 IS NOT NULL THEN p3 END AS source_code,
  CAST(CASE WHEN v0 IS NOT NULL THEN 0 WHEN v1 IS NOT NULL THEN 1 WHEN v2 IS NOT NULL THEN 2 WHEN v3 IS NOT NULL THEN 3 END AS INTEGER) AS steps
FROM j
"""

ROWS_DROPPED_BY_SPINE_SQL = f"""
WITH spine AS (SELECT country_code, year FROM ({_INDICATOR_SQL})),
food AS ({_FOOD_SQL}),
sv AS ({_SURVEY_SQL}),
fd AS (SELECT f.country_code, f.year FROM food f ANTI JOIN spine s ON s.country_code = f.country_code AND s.year = f.year),
sd AS (
  SELECT v.country_code,
    CASE WHEN regexp_full_match(left(v.report_year, 4), '[0-9]{{4}}') THEN CAST(left(v.report_year, 4) AS BIGINT) END AS y
  FROM sv v
  WHERE NOT EXISTS (SELECT 1 FROM spine s WHERE s.country_code = v.country_code AND CAST(s.year AS VARCHAR) = left(v.report_year, 4))
)
SELECT 'food' AS source, country_code, count(*) AS n_rows, min(year) AS min_year, max(year) AS max_year FROM fd GROUP BY country_code
UNION ALL
SELECT 'survey', country_code, count(*), min(y), max(y) FROM sd GROUP BY country_code
"""
