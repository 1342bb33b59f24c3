"""One feed's figures beside another's, to find where they disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.config import POVERTY_SERIES
from panelkit.functions import is_yearly_time, nan_to_null, safe_double, try_year_from_prefixed
from panelkit.operators.cells import deliveries
from panelkit.plans.analytics import _yearly_values
from panelkit.plans.food import food_table
from panelkit.plans.survey import survey_national_vs_subnational
from panelkit.sources.responses import is_accepted
from panelkit.sources.tables import Feeds, focus_economies

UNDERNOURISHMENT_SERIES = "SN.ITK.DEFC.ZS"
UNDERNOURISHMENT_ITEM = "prevalence_of_undernourishment_percent_3_year_average"


def undernourishment_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Undernourishment by the indicator feed beside the food feed's figure
    for the same economy and year. Years with neither have no row."""
    f = Feeds(spark, folder)
    economies = focus_economies(f.countries, f.areas).select(F.col("code").alias("country_code"))
    indicator = (
        _yearly_values(f.observations, [(UNDERNOURISHMENT_SERIES, "indicator_value")])
        .filter("indicator_value is not null")
        .select(F.col("economy").alias("country_code"), F.col("year").cast("long").alias("year"), "indicator_value")
        .join(economies, "country_code", "left_semi")
    )
    food = food_table(spark, folder).select(
        "country_code", F.col("year").cast("long").alias("year"), F.col(UNDERNOURISHMENT_ITEM).alias("food_text")
    ).filter("food_text is not null")
    return indicator.join(food, ["country_code", "year"], "full").withColumn(
        "difference", F.col("indicator_value") - nan_to_null(safe_double("food_text"))
    )


def nearest_observations(events: DataFrame, observed: DataFrame) -> DataFrame:
    """``events`` (country_code, year and others) with ``nearest``, the year
    and value of the economy's observation (country_code, year, value)
    nearest in time; of two equally near, the earlier. Both hold one row per
    economy and year, so no window outgrows the number of years."""
    points = observed.select("country_code", "year", F.struct("year", "value").alias("point"))
    both = events.withColumn("is_event", F.lit(True)).join(points, ["country_code", "year"], "full")
    economy = Window.partitionBy("country_code")
    before = F.last("point", ignorenulls=True).over(economy.orderBy("year"))
    after = F.last("point", ignorenulls=True).over(economy.orderBy(F.desc("year")))
    placed = both.withColumn("before", before).withColumn("after", after).filter("is_event")
    earlier = F.expr("after is null or year - before.year <= after.year - year")
    return placed.withColumn("nearest", F.when(earlier, F.col("before")).otherwise(F.col("after"))).drop(
        "is_event", "point", "before", "after"
    )


def income_vs_multidimensional_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Each national survey's multidimensional poverty beside the income
    poverty observed nearest in time, both in percent."""
    surveys = (
        survey_national_vs_subnational(spark, folder)
        .filter(F.col("location_code").isNotNull() & F.col("national_headcount").isNotNull() & F.col("period_year").rlike("^[0-9]{4}$"))
        .select(F.col("location_code").alias("country_code"), F.col("period_year").cast("long").alias("year"),
                F.col("national_headcount").alias("mpi_headcount"))
    )
    observed = _yearly_values(Feeds(spark, folder).observations, [(POVERTY_SERIES, "value")]).filter("value is not null")
    observed = observed.select(F.col("economy").alias("country_code"), F.col("year").cast("long").alias("year"), "value")
    return nearest_observations(surveys, observed).select(
        "country_code", F.col("year").alias("survey_year"), "mpi_headcount",
        F.col("nearest.year").alias("poverty_year"), F.col("nearest.value").alias("poverty_ratio"),
        (F.col("mpi_headcount") - F.col("nearest.value")).alias("gap"),
    )


#: Length of the time spans by which moments meet the values valid then.
SPAN_SECONDS = 91 * 86_400


def latest_known(moments: DataFrame, observed: DataFrame) -> DataFrame:
    """``moments`` (economy, moment; distinct) with the latest year for which
    ``observed`` had a value at that moment: known_year, known_value,
    delivered_at, and current_value, what that year's value is by now.

    ``observed`` has economy, year, fetched_at and value, each delivery once;
    a delivery holds until the next one of its year. Moments and deliveries
    meet by economy and quarter, so an economy with very many of either is
    dealt over many tasks, and a moment meets only a few deliveries a year.
    """
    cell = Window.partitionBy("economy", "year").orderBy("fetched_at")
    last = F.timestamp_micros(F.lit(moments.agg(F.unix_micros(F.max("moment"))).first()[0]).cast("long"))

    def span(moment: Column) -> Column:
        return F.floor(F.unix_seconds(moment) / SPAN_SECONDS)

    valid = observed.select(
        F.col("economy").alias("of"), "year", "value", "fetched_at", F.lead("fetched_at").over(cell).alias("until"),
        F.last("value").over(cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("current_value"),
    ).filter(F.col("value").isNotNull() & (F.col("fetched_at") <= last))
    valid = valid.withColumn("span", F.explode(F.sequence(span(F.col("fetched_at")), span(F.least("until", last)))))
    asked = moments.withColumn("asked_span", span(F.col("moment")))
    then = (F.col("economy") == F.col("of")) & (F.col("asked_span") == F.col("span")) & (F.col("fetched_at") <= F.col("moment"))
    met = asked.join(valid, then & (F.col("until").isNull() | (F.col("moment") < F.col("until"))))
    best = met.groupBy("economy", "moment").agg(F.max(F.struct("year", "value", "fetched_at", "current_value")).alias("best"))
    return moments.join(best, ["economy", "moment"], "left").select(
        "economy", "moment", F.col("best.year").alias("known_year"), F.col("best.value").alias("known_value"),
        F.col("best.fetched_at").alias("delivered_at"), F.col("best.current_value").alias("current_value"),
    )


def poverty_known_at_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The income poverty figure that was known when each survey response was
    fetched, with its present value."""
    feeds = Feeds(spark, folder)
    responses = feeds.survey_responses.filter(is_accepted()).select(F.col("request_key").alias("economy"), F.col("fetched_at").alias("moment")).distinct()
    poverty = deliveries(feeds.observations.filter((F.col("series") == POVERTY_SERIES) & is_yearly_time("time")))
    known = latest_known(responses, poverty.select("economy", try_year_from_prefixed("time").alias("year"), "fetched_at", "value"))
    return known.toDF("request_key", "fetched_at", "poverty_year", "poverty_ratio", "delivered_at", "current_ratio")


POVERTY_KNOWN_AT_SURVEY_SQL = """
WITH responses AS (
  SELECT DISTINCT request_key, fetched_at FROM survey_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
poverty AS (
  SELECT DISTINCT economy, CAST(substr(time, 3) AS BIGINT) AS year, fetched_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_obs WHERE series = 'SI.POV.DDAY' AND regexp_full_match(time, 'YR[0-9]{4}')
),
known AS (
  SELECT r.request_key, r.fetched_at, p.year, arg_max({'v': p.value, 'f': p.fetched_at}, p.fetched_at) AS k
  FROM responses r JOIN poverty p ON p.economy = r.request_key AND p.fetched_at <= r.fetched_at GROUP BY ALL
),
best AS (SELECT request_key, fetched_at, max(year) AS year, arg_max(k, year) AS k FROM known WHERE k.v IS NOT NULL GROUP BY ALL),
now AS (SELECT economy, year, arg_max({'v': value}, fetched_at).v AS value FROM poverty GROUP BY ALL)
SELECT r.request_key, r.fetched_at, b.year AS poverty_year, b.k.v AS poverty_ratio, b.k.f AS delivered_at, n.value AS current_ratio
FROM responses r LEFT JOIN best b USING (request_key, fetched_at) LEFT JOIN now n ON n.economy = r.request_key AND n.year = b.year
"""
