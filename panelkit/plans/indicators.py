"""Indicator load and the indicator-level views.

The staged indicator table is the panel's spine: one row per focus economy
and year with a current cell of a default series, fifteen metric columns
and six poverty benchmarks filled across years.

Plan shape: the raw feed is reduced to wide (economy, year) rows in one
aggregation that dedupes deliveries and pivots at once (map-side partial
aggregation, shuffle on the full key). The focus join happens after that
reduction, on data bounded by economies x years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG, POVERTY_SERIES, PanelConfig
from panelkit.functions import (
    round_half_away,
    round_half_even,
    try_year_from_prefixed,
)
from panelkit.operators.cells import by_series_and_economy, dealt_by
from panelkit.operators.fill import carried, fill_backward, fill_forward, last_observed_period
from panelkit.operators.joins import attach_benchmarks, broadcast_if_small
from panelkit.operators.reshape import pivot_latest
from panelkit.sources.store import materialize
from panelkit.sources.tables import Feeds, focus_economies


def _strict_year_check(df: DataFrame, guard: str | None, what: str) -> DataFrame:
    """Fail the job when a selected row has a NULL ``year`` (malformed time).

    When ``guard`` names a column from the right side of a join, the check
    cannot be pushed below the join onto rows the join discards.
    """
    bad = F.col("year").isNull()
    if guard is not None:
        bad = bad & F.col(guard).isNotNull()
    return df.filter(F.when(bad, F.raise_error(F.lit(f"malformed time among selected {what} records"))).otherwise(F.lit(True)))


def _selected_years(obs: DataFrame, config: PanelConfig, keep_malformed: bool = True) -> DataFrame:
    y = try_year_from_prefixed("time")
    in_range = y.between(config.first_year, config.last_year)
    cond = (y.isNull() | in_range) if keep_malformed else in_range
    return obs.withColumn("year", y).filter(cond)


def wide_cells(obs: DataFrame, series: list[tuple[str, str]], years: tuple[int, int] | None = None, strict: bool = True) -> DataFrame:
    """Current cells of ``series`` as one row per (country_code, year).

    ``series`` is [(series id, column)]. Malformed times among the selected
    series fail the job when ``strict``; otherwise they are ignored.
    """
    y = try_year_from_prefixed("time")
    sel = obs.filter(F.col("series").isin([s for s, _ in series])).withColumn("year", y)
    if years is not None:
        sel = sel.filter(F.col("year").isNull() | F.col("year").between(*years))
    if not strict:
        sel = sel.filter(F.col("year").isNotNull())
    # An economy's records meet before they are pivoted: wide rows that are
    # still partial would take far more memory and shuffle space.
    wide = pivot_latest(dealt_by(sel, "economy"), ["economy", "year"], "series", "value", "fetched_at", series)
    if strict:
        wide = _strict_year_check(wide, None, "indicator")
    return wide.withColumnRenamed("economy", "country_code")


def _bench_from_wide(wide: DataFrame, config: PanelConfig, rounded: bool = True) -> DataFrame:
    """Per-year benchmark table from wide (economy, year) rows that carry the
    ``__bench`` and ``__has_pov`` flags."""
    rows = wide.filter(F.col("__bench") & F.col("__has_pov")).select("economy", "year", F.col("poverty_ratio").alias("v"))
    bench = rows.groupBy("year").agg(
        *[F.max(F.when(F.col("economy") == code, F.col("v"))).alias(col) for code, col in config.benchmarks]
    )
    bench = _strict_year_check(bench, None, "benchmark")
    cols = config.benchmark_columns
    # One row per year of a bounded range: the un-partitioned fill window
    # runs on a tiny input.
    bench = fill_backward(fill_forward(bench, cols, []), cols, [])
    if rounded:
        bench = bench.select("year", *[round_half_even(c, config.staged_digits).alias(c) for c in cols])
    return bench


def flagged_wide(obs: DataFrame, config: PanelConfig = DEFAULT_CONFIG, dated: bool = False) -> DataFrame:
    """Current default-series cells per (economy, year), for every economy,
    with two flags: the economy is a poverty benchmark, and the row holds a
    poverty cell (so the benchmark years are exactly those with a cell).
    With ``dated`` each cell is a struct of ``value`` and ``fetched_at``."""
    sel = obs.filter(F.col("series").isin(config.series_ids) & F.col("economy").isNotNull())
    sel = _selected_years(sel, config)
    cell = F.struct("value", "fetched_at") if dated else F.col("value")
    aggs = []
    for sid, name in config.series:
        hit = F.col("series") == F.lit(sid)
        aggs.append(F.max_by(F.when(hit, cell), F.when(hit, F.col("fetched_at"))).alias(name))
    return sel.groupBy("economy", "year").agg(
        *aggs,
        F.max(F.col("economy").isin(config.benchmark_codes)).alias("__bench"),
        F.max(F.col("series") == F.lit(config.benchmark_series)).alias("__has_pov"),
    )


def benchmark_frame(obs: DataFrame, config: PanelConfig = DEFAULT_CONFIG, rounded: bool = True) -> DataFrame:
    """Per-year poverty benchmark table, filled forward then backward.

    One row per year of the range holding a current benchmark cell (NULL
    values included); each column filled forward, then backward.
    """
    sel = obs.filter(
        (F.col("series") == config.benchmark_series) & F.col("economy").isin(config.benchmark_codes)
    )
    sel = _selected_years(sel, config)
    wide = sel.groupBy("economy", "year").agg(
        F.max_by("value", "fetched_at").alias("poverty_ratio"),
        F.lit(True).alias("__bench"),
        F.lit(True).alias("__has_pov"),
    )
    return _bench_from_wide(wide, config, rounded)


def indicator_frame(obs: DataFrame, focus: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged indicator table as a lazy plan (see module docstring).

    ``focus`` is a one-column frame ``code`` of focus economies.
    """
    # The spine and the benchmark table both come from this one reduction.
    # Spark would plan it twice (two full scans of the raw feed), so it is
    # written once to the shared folder; the reduced table is far smaller
    # than the feed it replaces.
    chosen = dealt_by(obs.filter(F.col("series").isin(config.series_ids)), "economy")
    wide = materialize(flagged_wide(chosen, config), "indicator-cells")
    return spine_from_wide(wide, focus, config)


def spine_from_wide(wide: DataFrame, focus: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged indicator table from the flagged (economy, year) reduction
    of the feed (see :func:`_flagged_wide`)."""
    # The guard must be a real column of the right side: a literal would be
    # constant-folded through the join and let the check run on rows the
    # join discards.
    f = focus.select(F.col("code").alias("economy"), F.col("code").alias("__focus")).distinct()
    spine = wide.join(f, "economy", "inner")
    spine = _strict_year_check(spine, "__focus", "indicator").drop("__focus")
    spine = spine.withColumnRenamed("economy", "country_code")
    spine = spine.select(
        "country_code", "year", *[round_half_even(m, config.staged_digits).alias(m) for m in config.metric_names]
    )
    out = attach_benchmarks(spine, _bench_from_wide(wide, config))
    return out.select("country_code", "year", *config.metric_names, *config.benchmark_columns)


# ---------------------------------------------------------------------------
# Registered queries: each takes (spark, folder holding the landed tables).
# ---------------------------------------------------------------------------


def indicator_table(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lazy staged indicator table for the default focus set."""
    feeds = Feeds(spark, folder)
    return indicator_frame(feeds.observations, focus_economies(feeds.countries, feeds.areas), config)


def build_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged indicator table and return the committed version."""
    from panelkit.plans.refresh import Refresh

    return Refresh(spark, folder).stage_indicators().frame


def latest_poverty_with_year(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per focus economy and year: the latest known poverty ratio (fraction)
    and the year it was observed in, beside the year's own value."""
    feeds = Feeds(spark, folder)
    sel = feeds.observations.filter(F.col("series") == POVERTY_SERIES)
    sel = _selected_years(sel, config, keep_malformed=False)
    cells = sel.groupBy("economy", "year").agg(F.max_by("value", "fetched_at").alias("v"))
    focus = focus_economies(feeds.countries, feeds.areas).select(F.col("code").alias("economy")).distinct()
    cells = cells.join(focus, "economy", "left_semi")
    by = ["economy"]
    return cells.select(
        F.col("economy").alias("country_code"),
        "year",
        round_half_away(carried("v", by) / F.lit(100.0), 4).alias("poverty_ratio"),
        last_observed_period("v", by).alias("poverty_data_year"),
        round_half_away(F.col("v") / F.lit(100.0), 4).alias("poverty_ratio_raw"),
    )


def normalize_observations(obs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current yearly cells of catalogued series as (country_code, year,
    indicator, value); the indicator is the series' metric name."""
    cat = catalogue.select(F.col("series_id").alias("series"), F.col("metric_name"))
    obs = by_series_and_economy(obs).filter(F.col("time").rlike(r"^YR[0-9]{4}$"))
    obs = obs.join(broadcast_if_small(cat), "series", "inner")
    cells = obs.groupBy("series", "economy", "time", "metric_name").agg(F.max_by("value", "fetched_at").alias("value"))
    return cells.select(
        F.col("economy").alias("country_code"),
        F.substring("time", 3, 4).cast("long").alias("year"),
        F.col("metric_name").alias("indicator"),
        "value",
    )


def indicator_long_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of catalogued series as (country_code, year, indicator, value)."""
    feeds = Feeds(spark, folder)
    return normalize_observations(feeds.observations, feeds.catalogue)


def indicator_wide_table(spark: SparkSession, folder: str, series: list[str] | None = None) -> DataFrame:
    """Current cells of a list of series ids pivoted strictly to one column
    per series, for every economy text and year. The catalogue names the
    columns."""
    feeds = Feeds(spark, folder)
    series = series or DEFAULT_CONFIG.series_ids
    listed = feeds.catalogue.filter(F.col("series_id").isin(series) & F.col("metric_name").isNotNull())
    names = dict(listed.select("series_id", "metric_name").distinct().collect())  # a row per chosen series
    if unknown := [s for s in series if s not in names]:
        raise ValueError(f"series without a name in the catalogue: {', '.join(unknown)}")
    return wide_cells(feeds.observations, [(s, names[s]) for s in series], None, strict=True)


def benchmark_table(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-year poverty benchmarks from aggregate economies, filled across years."""
    return benchmark_frame(Feeds(spark, folder).observations, config)


def fill_forward_metrics(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide table with each default metric carried forward within its economy."""
    wide = wide_cells(Feeds(spark, folder).observations, list(config.series))
    return fill_forward(wide, config.metric_names, ["country_code"])


def metric_data_years(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per economy, year and default metric: the year the carried-forward
    value was observed in, and its age in years."""
    wide = wide_cells(Feeds(spark, folder).observations, list(config.series))
    by = ["country_code"]
    years = wide.select(
        "country_code", "year", *[last_observed_period(m, by).alias(m) for m in config.metric_names]
    )
    long = years.unpivot(["country_code", "year"], config.metric_names, "metric", "data_year")
    return long.withColumn("age_years", F.col("year") - F.col("data_year"))


def benchmark_fill_provenance(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per benchmark and year: observed or filled, and from which year."""
    obs = Feeds(spark, folder).observations
    sel = obs.filter((F.col("series") == config.benchmark_series) & F.col("economy").isin(config.benchmark_codes))
    sel = _selected_years(sel, config, keep_malformed=False)
    bench = pivot_latest(sel, ["year"], "economy", "value", "fetched_at", [(c, c) for c in config.benchmark_codes])
    # One row per year; read twice below, so written once.
    long = materialize(bench.unpivot(["year"], config.benchmark_codes, "benchmark", "v"), "benchmark-values")
    fwd = carried(F.when(F.col("v").isNotNull(), F.col("year")), ["benchmark"])
    w_back = (
        Window.partitionBy("benchmark")
        .orderBy(F.col("year").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bwd = F.last(F.when(F.col("v").isNotNull(), F.col("year")), ignorenulls=True).over(w_back)
    marked = long.select("benchmark", "year", "v", fwd.alias("fwd_year"), bwd.alias("bwd_year"))
    kind = (
        F.when(F.col("v").isNotNull(), "observed")
        .when(F.col("fwd_year").isNotNull(), "forward")
        .when(F.col("bwd_year").isNotNull(), "backward")
        .otherwise("none")
    )
    source = F.coalesce(F.col("fwd_year"), F.col("bwd_year"))
    marked = marked.select("benchmark", "year", source.cast("long").alias("source_year"), kind.alias("kind"))
    values = long.select("benchmark", F.col("year").alias("source_year"), F.col("v").alias("value"))
    return marked.join(values, ["benchmark", "source_year"], "left").select(
        "benchmark", "year", "source_year", "kind", "value"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views by name).
# ---------------------------------------------------------------------------

# Current value of every yearly cell: the value at the latest delivery,
# NaN read as NULL.
CURRENT_YEARLY_CELLS_SQL = """
SELECT series, economy, TRY_CAST(substr(time, 3) AS BIGINT) AS year,
       arg_max({'v': CASE WHEN isnan(value) THEN NULL ELSE value END}, fetched_at).v AS value
FROM indicator_obs
WHERE regexp_full_match(time, 'YR[0-9]{4}')
GROUP BY series, economy, time
"""

LATEST_POVERTY_WITH_YEAR_SQL = f"""
WITH cells AS ({CURRENT_YEARLY_CELLS_SQL}),
focus AS (SELECT code FROM countries WHERE NOT is_aggregate UNION SELECT area_code FROM areas),
pov AS (
  SELECT economy, year, value AS v FROM cells
  WHERE series = 'SI.POV.DDAY' AND year BETWEEN 2010 AND 2024 AND economy IN (SELECT code FROM focus)
)
SELECT economy AS country_code, year,
  round(last_value(v IGNORE NULLS) OVER w / 100.0 * 10000.0) / 10000.0 AS poverty_ratio,
  last_value(CASE WHEN v IS NOT NULL THEN year END IGNORE NULLS) OVER w AS poverty_data_year,
  round(v / 100.0 * 10000.0) / 10000.0 AS poverty_ratio_raw
FROM pov
WINDOW w AS (PARTITION BY economy ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_SERIES_PIVOT = ",\n  ".join(
    f"max(CASE WHEN series = '{s}' THEN value END) AS {m}" for s, m in DEFAULT_CONFIG.series
)



def _wide_sql(extra_where: str = "") -> str:
    """Default series of current yearly cells pivoted per (economy, year)."""
    series = ", ".join(f"'{s}'" for s in DEFAULT_CONFIG.series_ids)
    return f"""
WITH cells AS ({CURRENT_YEARLY_CELLS_SQL})
SELECT economy AS country_code, year,
  {_SERIES_PIVOT}
FROM cells
WHERE series IN ({series}) {extra_where}
GROUP BY economy, year
"""


INDICATOR_WIDE_TABLE_SQL = _wide_sql()

INDICATOR_LONG_TABLE_SQL = f"""
WITH cells AS ({CURRENT_YEARLY_CELLS_SQL})
SELECT c.economy AS country_code, c.year, s.metric_name AS indicator, c.value
FROM cells c JOIN series_catalogue s ON s.series_id = c.series
"""

_BENCH_PIVOT = ",\n  ".join(
    f"max(CASE WHEN economy = '{c}' THEN value END) AS {n}" for c, n in DEFAULT_CONFIG.benchmarks
)
_BENCH_FILL = ",\n  ".join(
    f"round_even(coalesce(last_value({n} IGNORE NULLS) OVER fw, first_value({n} IGNORE NULLS) OVER bw) * 10000.0, 0) / 10000.0 AS {n}"
    for n in DEFAULT_CONFIG.benchmark_columns
)

BENCHMARK_TABLE_SQL = f"""
WITH cells AS ({CURRENT_YEARLY_CELLS_SQL}),
b AS (
  SELECT year, {_BENCH_PIVOT}
  FROM cells
  WHERE series = 'SI.POV.DDAY' AND year BETWEEN 2010 AND 2024
    AND economy IN ({", ".join(f"'{c}'" for c in DEFAULT_CONFIG.benchmark_codes)})
  GROUP BY year
)
SELECT year,
  {_BENCH_FILL}
FROM b
WINDOW fw AS (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bw AS (ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

_METRICS_EVEN = ",\n  ".join(
    f"round_even(w.{m} * 10000.0, 0) / 10000.0 AS {m}" for m in DEFAULT_CONFIG.metric_names
)

BUILD_INDICATOR_TABLE_SQL = f"""
WITH w AS ({_wide_sql("AND year BETWEEN 2010 AND 2024")}),
focus AS (SELECT code FROM countries WHERE NOT is_aggregate UNION SELECT area_code FROM areas),
bench AS ({BENCHMARK_TABLE_SQL})
SELECT w.country_code, w.year,
  {_METRICS_EVEN},
  {", ".join(f"bench.{n}" for n in DEFAULT_CONFIG.benchmark_columns)}
FROM w LEFT JOIN bench ON bench.year = w.year
WHERE w.country_code IN (SELECT code FROM focus)
"""

_FILL_METRICS = ",\n  ".join(
    f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in DEFAULT_CONFIG.metric_names
)

FILL_FORWARD_METRICS_SQL = f"""
WITH wide AS ({INDICATOR_WIDE_TABLE_SQL})
SELECT country_code, year,
  {_FILL_METRICS}
FROM wide
WINDOW w AS (PARTITION BY country_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_DATA_YEARS = ",\n  ".join(
    f"last_value(CASE WHEN {m} IS NOT NULL THEN year END IGNORE NULLS) OVER w AS {m}" for m in DEFAULT_CONFIG.metric_names
)

METRIC_DATA_YEARS_SQL = f"""
WITH wide AS ({INDICATOR_WIDE_TABLE_SQL}),
y AS (
  SELECT country_code, year,
  {_DATA_YEARS}
  FROM wide
  WINDOW w AS (PARTITION BY country_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
long AS (
  SELECT country_code, year,
    unnest([{", ".join(f"'{m}'" for m in DEFAULT_CONFIG.metric_names)}]) AS metric,
    unnest([{", ".join(DEFAULT_CONFIG.metric_names)}]) AS data_year
  FROM y
)
SELECT country_code, year, metric, CAST(data_year AS BIGINT) AS data_year, CAST(year - data_year AS BIGINT) AS age_years FROM long
"""

BENCHMARK_FILL_PROVENANCE_SQL = f"""
WITH cells AS ({CURRENT_YEARLY_CELLS_SQL}),
yrs AS (
  SELECT DISTINCT year FROM cells
  WHERE series = 'SI.POV.DDAY' AND year BETWEEN 2010 AND 2024
    AND economy IN ({", ".join(f"'{c}'" for c in DEFAULT_CONFIG.benchmark_codes)})
),
b AS (SELECT unnest([{", ".join(f"'{c}'" for c in DEFAULT_CONFIG.benchmark_codes)}]) AS benchmark),
g AS (
  SELECT b.benchmark, yrs.year, c.value
  FROM b CROSS JOIN yrs
  LEFT JOIN cells c ON c.series = 'SI.POV.DDAY' AND c.economy = b.benchmark AND c.year = yrs.year
),
s AS (
  SELECT benchmark, year, value,
    last_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS)
      OVER (PARTITION BY benchmark ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fwd,
    first_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS)
      OVER (PARTITION BY benchmark ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bwd
  FROM g
)
SELECT s.benchmark, s.year, coalesce(s.fwd, s.bwd) AS source_year,
  CASE WHEN s.value IS NOT NULL THEN 'observed' WHEN s.fwd IS NOT NULL THEN 'forward'
       WHEN s.bwd IS NOT NULL THEN 'backward' ELSE 'none' END AS kind,
  src.value
FROM s LEFT JOIN g src ON src.benchmark = s.benchmark AND src.year = coalesce(s.fwd, s.bwd)
"""
