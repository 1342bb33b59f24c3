"""All feeds of every economy in one long table, named by the data itself, so
that a new indicator or food item can be charted without new code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG
from panelkit.functions import safe_double, try_year_from_range_end
from panelkit.plans.food import area_labels, file_order, missing_to_null
from panelkit.plans.indicators import indicator_long_table
from panelkit.plans.survey import survey_country_year_max
from panelkit.sources.tables import Feeds, economy_codes

COLUMNS = ["source", "country_code", "year", "indicator", "value", "value_text"]


def item_name(label: Column) -> Column:
    """The column name of a printed item label, as
    :func:`panelkit.operators.columns.column_name` gives it."""
    return F.translate(F.lower(label), " -()", "__")


def check_names(labels: DataFrame) -> None:
    """Fail if two labels (label, name) give one name."""
    clashing = labels.distinct().groupBy("name").agg(F.sort_array(F.collect_list("label")).alias("labels")).filter(F.size("labels") > 1)
    if found := clashing.orderBy("name").first():
        raise ValueError(f"{found['labels']} would all be named {found['name']!r}")


def food_values(food_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per economy, end year and item, the first value text in file order. A
    malformed year on a row of a known area fails the job, as in the food
    load. Rows are reduced by area label before the label is looked up."""
    rows = food_rows.select(
        "area", "item", try_year_from_range_end("year").alias("year"), file_order().alias("place"),
        missing_to_null("value", DEFAULT_CONFIG.food_missing_tokens).alias("text"),
    )
    first = rows.groupBy("area", "item", "year").agg(F.min_by("text", F.when(F.col("text").isNotNull(), F.col("place"))).alias("value_text"))
    known = first.join(labels, "area")
    malformed = F.col("year").isNull() & F.col("country_code").isNotNull()
    known = known.filter(F.when(malformed, F.raise_error(F.lit("malformed year among the food rows of known areas"))).otherwise(F.lit(True)))
    return known.filter("value_text is not null").select(
        F.lit("food").alias("source"), "country_code", "year", item_name(F.col("item")).alias("indicator"), safe_double("value_text").alias("value"), "value_text"
    )


def long_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the three feeds: source, country_code, year, indicator,
    value, and for food the value's text, which may be no number."""
    feeds = Feeds(spark, folder)
    check_names(feeds.catalogue.select(F.col("series_id").alias("label"), F.col("metric_name").alias("name")))
    check_names(feeds.food_rows.select(F.col("item").alias("label"), item_name(F.col("item")).alias("name")))

    text = F.lit(None).cast("string").alias("value_text")
    indicators = indicator_long_table(spark, folder).filter("value is not null").select(F.lit("indicator").alias("source"), "country_code", "year", "indicator", "value", text)
    surveys = survey_country_year_max(spark, folder).filter(F.col("period_year").rlike("^[0-9]{4}$"))
    surveys = surveys.withColumn("year", F.col("period_year").cast("long")).unpivot(
        ["country_code", "year"], ["mpi_score", "poverty_headcount_pct", "deprivation_intensity"], "indicator", "value"
    ).filter("value is not null").select(F.lit("survey").alias("source"), "country_code", "year", "indicator", "value", text)
    codes = economy_codes(feeds.countries, feeds.areas).withColumnRenamed("code", "country_code")
    food = food_values(feeds.food_rows, area_labels(feeds.countries, feeds.areas))
    return indicators.unionByName(surveys).join(codes, "country_code", "left_semi").select(*COLUMNS).unionByName(food)


def fuse_feeds_long(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long table, a folder for each source, and return the
    committed version."""
    from panelkit.plans.refresh import Refresh

    written = Refresh(spark, folder).store.write(long_feeds(spark, folder), "feeds_long", partition_by=["source"])
    return spark.read.parquet(written.path).select(*COLUMNS)


FUSE_FEEDS_LONG_SQL = r"""
WITH economies AS (SELECT code FROM countries UNION SELECT area_code FROM areas),
cells AS (
  SELECT series, economy AS country_code, CAST(substr(time, 3) AS BIGINT) AS year,
    arg_max({'v': CASE WHEN isnan(value) THEN NULL ELSE value END}, fetched_at).v AS value
  FROM indicator_obs WHERE regexp_full_match(time, 'YR[0-9]{4}') GROUP BY ALL
),
labels AS (
  SELECT fao_area AS area, code FROM countries WHERE NOT is_aggregate AND fao_area IS NOT NULL
  UNION ALL SELECT fao_area, area_code FROM areas WHERE fao_area IS NOT NULL
),
food AS (
  SELECT l.code AS country_code, CAST(right(f.year, 4) AS BIGINT) AS year,
    regexp_replace(regexp_replace(lower(f.item), '[ -]', '_', 'g'), '[()]', '', 'g') AS indicator,
    arg_min(f.value, {'f': f.source_file, 'l': f.line_no}) AS value_text
  FROM food_rows f JOIN labels l USING (area)
  WHERE f.value NOT IN ('', 'NA', 'N/A', 'null') GROUP BY ALL
),
records AS (
  SELECT unnest(CAST(body::JSON->'data' AS JSON[])) AS r FROM survey_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
surveys AS (
  SELECT r->>'location_code' AS country_code, TRY_CAST(left(r->>'reference_period_start', 4) AS BIGINT) AS year,
    max(TRY_CAST(r->>'mpi' AS DOUBLE)) AS mpi_score, max(TRY_CAST(r->>'headcount_ratio' AS DOUBLE)) AS poverty_headcount_pct,
    max(TRY_CAST(r->>'intensity_of_deprivation' AS DOUBLE)) AS deprivation_intensity
  FROM records WHERE regexp_matches(r->>'reference_period_start', '^[0-9]{4}') GROUP BY ALL
),
long_surveys AS (UNPIVOT surveys ON mpi_score, poverty_headcount_pct, deprivation_intensity INTO NAME indicator VALUE value)
SELECT 'indicator' AS source, country_code, year, s.metric_name AS indicator, value, NULL AS value_text
FROM cells JOIN series_catalogue s ON s.series_id = series WHERE value IS NOT NULL AND country_code IN (SELECT code FROM economies)
UNION ALL
SELECT 'survey', country_code, year, indicator, value, NULL FROM long_surveys WHERE country_code IN (SELECT code FROM economies)
UNION ALL
SELECT 'food', country_code, year, indicator, TRY_CAST(value_text AS DOUBLE), value_text FROM food
"""
