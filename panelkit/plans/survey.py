"""Poverty-survey load and survey-level views.

Landed responses are validated (status 200 and a JSON-object body), and the
records of accepted bodies are flattened. Records carry national
(admin_level 0) and sub-national (admin_level 1) figures for a location and
reference period. No step groups an unbounded set of rows into one task:
per-location picks are aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG, PanelConfig
from panelkit.functions import utc_date, week_monday, year_prefix
from panelkit.sources.responses import (
    explode_records,
    is_accepted,
    rejection_reason,
    scan_json_envelopes,
)
from panelkit.sources.tables import Feeds


def survey_frame(responses: DataFrame, config: PanelConfig = DEFAULT_CONFIG, with_keys: bool = False) -> DataFrame:
    """The five-column staged survey table as a lazy plan: one row per record
    of every accepted response, repeats kept.

    With ``with_keys`` the frame also carries ``record_keys`` (the keys each
    record actually has) for the all-records field check of the load.
    """
    recs = explode_records(responses.filter(is_accepted()), keep=[])
    cols = [F.col("record").getField(src).alias(dst) for src, dst in config.survey_fields]
    if with_keys:
        cols.append(F.col("record_keys"))
    return recs.select(*cols)


def field_presence_metrics(config: PanelConfig = DEFAULT_CONFIG) -> list:
    """Aggregates counting, per required field, the records that carry it."""
    return [
        F.sum(F.when(F.array_contains(F.col("record_keys"), src), 1).otherwise(0)).alias(f"has_{src}")
        for src, _ in config.survey_fields
    ]


def check_field_presence(config: PanelConfig = DEFAULT_CONFIG):
    """Validator for the observed metrics: a field absent from every record fails."""

    def validate(values) -> None:
        rows = int(values["rows"])
        if rows == 0:
            return
        missing = [src for src, _ in config.survey_fields if int(values[f"has_{src}"] or 0) == 0]
        if missing:
            raise ValueError(f"survey records lack required fields in every record: {missing}")

    return validate


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses the survey load rejects, with reason 'status' or 'body'."""
    return responses.filter(~is_accepted()).select(
        "request_key", "status", "fetched_at", rejection_reason().alias("reason")
    )


def survey_records(responses: DataFrame) -> DataFrame:
    """Every field of every record of accepted responses."""
    return scan_json_envelopes(responses.filter(is_accepted()), keep=["request_key", "fetched_at"])


# ---------------------------------------------------------------------------
# Registered queries
# ---------------------------------------------------------------------------


def build_survey_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged survey table (unless nothing arrived) and return
    the current version."""
    from panelkit.plans.refresh import Refresh

    return Refresh(spark, folder).stage_survey().frame


def survey_rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Survey responses the load rejected, for retrying failed fetches."""
    return rejected_responses(Feeds(spark, folder).survey_responses)


def ingest_survey_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every record of accepted responses as a typed table."""
    from panelkit.plans.refresh import Refresh

    r = Refresh(spark, folder)
    res = r.store.write(survey_records(r.feeds.survey_responses), "survey_records")
    return spark.read.parquet(res.path)


def survey_country_year_max(spark: SparkSession, folder: str) -> DataFrame:
    """Survey records collapsed per location and period-year text, each
    measure's maximum taken separately."""
    s = survey_frame(Feeds(spark, folder).survey_responses)
    s = s.filter(F.col("report_year").isNotNull()).withColumn("period_year", year_prefix("report_year"))
    return s.groupBy("country_code", "period_year").agg(
        F.max("mpi_score").alias("mpi_score"),
        F.max("poverty_headcount_pct").alias("poverty_headcount_pct"),
        F.max("deprivation_intensity").alias("deprivation_intensity"),
        F.count(F.lit(1)).alias("n_records"),
    )


def _latest_accepted(responses: DataFrame, nonempty_only: bool) -> DataFrame:
    """Per request_key, its accepted response with the greatest fetched_at
    (copies of one response are identical, so any one stands for them).

    One partial aggregate reads the responses once; map-side combining keeps
    one body per key per task, so a key with many fetches stays cheap."""
    acc = responses.filter(is_accepted())
    if nonempty_only:
        data = F.from_json(F.col("body"), "data array<string>").getField("data")
        acc = acc.filter(F.coalesce(F.size(data), F.lit(0)) > 0)
    return acc.groupBy("request_key").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body")
    )


def upsert_records_frame(responses: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current survey record set per location key (latest usable response)."""
    latest = _latest_accepted(responses, nonempty_only=True)
    recs = explode_records(latest, keep=["request_key", "fetched_at"])
    cols = [F.col("record").getField(src).alias(dst) for src, dst in config.survey_fields]
    return recs.select("request_key", "fetched_at", *cols)


def merge_by_key(stored: DataFrame, incoming: DataFrame, key: str = "request_key", order: str = "fetched_at") -> DataFrame:
    """Per key keep the record set with the greatest ``order``; on a tie the
    incoming set replaces the stored one, so re-merging is idempotent."""
    both = stored.withColumn("__src", F.lit(0)).unionByName(incoming.withColumn("__src", F.lit(1)))
    pick = both.groupBy(key).agg(F.max(F.struct(F.col(order), F.col("__src"))).alias("__pick"))
    pick = pick.select(key, F.col("__pick").getField(order).alias(order), F.col("__pick").getField("__src").alias("__src"))
    return both.join(pick, [key, order, "__src"], "left_semi").drop("__src")


def upsert_survey_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest usable response of each location into the stored
    survey record table and return the merged table."""
    from panelkit.plans.refresh import Refresh

    r = Refresh(spark, folder)
    incoming = upsert_records_frame(r.feeds.survey_responses)
    name = "survey_current"
    merged = merge_by_key(r.store.read(name), incoming) if r.store.exists(name) else incoming
    res = r.store.write(merged, name)
    return spark.read.parquet(res.path)


def survey_national_vs_subnational(spark: SparkSession, folder: str) -> DataFrame:
    """National headcount beside the worst sub-national headcount per
    location and period year."""
    recs = survey_records(Feeds(spark, folder).survey_responses)
    recs = recs.filter(F.col("reference_period_start").isNotNull()).withColumn(
        "period_year", year_prefix("reference_period_start")
    )
    lvl = F.col("admin_level")
    out = recs.groupBy("location_code", "period_year").agg(
        F.max(F.when(lvl == 0, F.col("headcount_ratio"))).alias("national_headcount"),
        F.max(F.when(lvl == 1, F.col("headcount_ratio"))).alias("max_subnational_headcount"),
        F.count_distinct(F.when(lvl == 1, F.col("admin1_code"))).alias("n_subnational"),
    )
    n, s = F.col("national_headcount"), F.col("max_subnational_headcount")
    return out.withColumn("mixed", F.coalesce(n.isNotNull() & s.isNotNull() & (s > n), F.lit(False)))


def mpi_latest_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Latest national MPI figures per location key, from its most recent
    accepted response."""
    latest = _latest_accepted(Feeds(spark, folder).survey_responses, nonempty_only=False)
    recs = scan_json_envelopes(latest, keep=["request_key"])
    prefix = year_prefix("reference_period_start")
    recs = recs.filter((F.col("admin_level") == 0) & prefix.rlike(r"^[0-9]{4}$")).withColumn(
        "period_year", prefix.cast("long")
    )
    measures = ["mpi", "headcount_ratio", "intensity_of_deprivation"]
    yearly = recs.groupBy("request_key", "period_year").agg(*[F.max(m).alias(m) for m in measures])
    latest = yearly.groupBy("request_key").agg(F.max(F.struct("period_year", *measures)).alias("latest"))
    return latest.select("request_key", "latest.*")


def survey_period_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose period text the panel's year join cannot use or may misread."""
    recs = survey_records(Feeds(spark, folder).survey_responses)
    start = F.col("reference_period_start")
    issue = (
        F.when(start.isNull(), "missing")
        .when(~year_prefix(start).rlike(r"^[0-9]{4}$"), "no_year")
        .when(~start.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"), "format")
    )
    return recs.select(
        "request_key", "fetched_at", "location_code", "reference_period_start", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def survey_fetch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Survey fetch outcomes per week (Monday, UTC)."""
    r = Feeds(spark, folder).survey_responses
    acc = is_accepted()
    data = F.from_json(F.col("body"), "data array<string>").getField("data")
    has_records = F.coalesce(F.size(data), F.lit(0)) > 0
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    r = r.select(
        week_monday(utc_date("fetched_at")).alias("week_start"),
        acc.alias("acc"),
        F.when(acc, has_records).otherwise(F.lit(False)).alias("ok"),
        status_ok.alias("status_ok"),
    )
    return r.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_responses"),
        _count_true(F.col("ok")).alias("n_ok"),
        _count_true(F.col("acc") & ~F.col("ok")).alias("n_empty"),
        _count_true(F.col("status_ok") & ~F.col("acc")).alias("n_bad_body"),
        _count_true(~F.col("status_ok")).alias("n_error"),
    )


def _count_true(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views by name).
# ---------------------------------------------------------------------------

# Records of accepted responses (status 200, JSON-object body).
SURVEY_RECORDS_SQL = """
SELECT request_key, fetched_at, e
FROM (
  SELECT request_key, fetched_at,
    unnest(CASE WHEN json_type(body::JSON, '$.data') = 'ARRAY'
                THEN from_json(json_extract(body, '$.data'), '["json"]') END) AS e
  FROM survey_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT'
)
"""

BUILD_SURVEY_TABLE_SQL = f"""
SELECT e->>'$.location_code' AS country_code,
  TRY_CAST(e->>'$.mpi' AS DOUBLE) AS mpi_score,
  TRY_CAST(e->>'$.headcount_ratio' AS DOUBLE) AS poverty_headcount_pct,
  TRY_CAST(e->>'$.intensity_of_deprivation' AS DOUBLE) AS deprivation_intensity,
  e->>'$.reference_period_start' AS report_year
FROM ({SURVEY_RECORDS_SQL})
"""

SURVEY_REJECTED_BATCHES_SQL = """
SELECT request_key, status, fetched_at,
  CASE WHEN status IS NULL OR status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM survey_responses
WHERE NOT coalesce(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT', false)
"""

SURVEY_COUNTRY_YEAR_MAX_SQL = f"""
SELECT country_code, left(report_year, 4) AS period_year,
  max(mpi_score) AS mpi_score, max(poverty_headcount_pct) AS poverty_headcount_pct,
  max(deprivation_intensity) AS deprivation_intensity, count(*) AS n_records
FROM ({BUILD_SURVEY_TABLE_SQL})
WHERE report_year IS NOT NULL
GROUP BY country_code, left(report_year, 4)
"""

INGEST_SURVEY_RECORDS_SQL = f"""
SELECT request_key, fetched_at,
  CASE WHEN json_type(e, '$.location_code') = 'VARCHAR' THEN e->>'$.location_code' END AS location_code,
  CASE WHEN json_type(e, '$.location_name') = 'VARCHAR' THEN e->>'$.location_name' END AS location_name,
  CASE WHEN json_type(e, '$.admin_level') IN ('UBIGINT', 'BIGINT') THEN CAST(e->>'$.admin_level' AS BIGINT) END AS admin_level,
  CASE WHEN json_type(e, '$.admin1_code') = 'VARCHAR' THEN e->>'$.admin1_code' END AS admin1_code,
  CASE WHEN json_type(e, '$.admin1_name') = 'VARCHAR' THEN e->>'$.admin1_name' END AS admin1_name,
  CASE WHEN json_type(e, '$.mpi') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.mpi' AS DOUBLE) END AS mpi,
  CASE WHEN json_type(e, '$.headcount_ratio') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.headcount_ratio' AS DOUBLE) END AS headcount_ratio,
  CASE WHEN json_type(e, '$.intensity_of_deprivation') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.intensity_of_deprivation' AS DOUBLE) END AS intensity_of_deprivation,
  CASE WHEN json_type(e, '$.vulnerable_to_poverty') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.vulnerable_to_poverty' AS DOUBLE) END AS vulnerable_to_poverty,
  CASE WHEN json_type(e, '$.in_severe_poverty') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.in_severe_poverty' AS DOUBLE) END AS in_severe_poverty,
  CASE WHEN json_type(e, '$.reference_period_start') = 'VARCHAR' THEN e->>'$.reference_period_start' END AS reference_period_start,
  CASE WHEN json_type(e, '$.reference_period_end') = 'VARCHAR' THEN e->>'$.reference_period_end' END AS reference_period_end
FROM ({SURVEY_RECORDS_SQL})
"""

SURVEY_NATIONAL_VS_SUBNATIONAL_SQL = f"""
WITH r AS ({INGEST_SURVEY_RECORDS_SQL}),
g AS (
  SELECT location_code, left(reference_period_start, 4) AS period_year,
    max(CASE WHEN admin_level = 0 THEN headcount_ratio END) AS national_headcount,
    max(CASE WHEN admin_level = 1 THEN headcount_ratio END) AS max_subnational_headcount,
    count(DISTINCT CASE WHEN admin_level = 1 THEN admin1_code END) AS n_subnational
  FROM r WHERE reference_period_start IS NOT NULL
  GROUP BY location_code, left(reference_period_start, 4)
)
SELECT *, coalesce(national_headcount IS NOT NULL AND max_subnational_headcount IS NOT NULL
                   AND max_subnational_headcount > national_headcount, false) AS mixed
FROM g
"""

SURVEY_PERIOD_ANOMALIES_SQL = f"""
WITH r AS ({INGEST_SURVEY_RECORDS_SQL})
SELECT request_key, fetched_at, location_code, reference_period_start,
  CASE WHEN reference_period_start IS NULL THEN 'missing'
       WHEN NOT regexp_full_match(left(reference_period_start, 4), '[0-9]{{4}}') THEN 'no_year'
       ELSE 'format' END AS issue
FROM r
WHERE reference_period_start IS NULL
   OR NOT regexp_full_match(reference_period_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
"""

MPI_LATEST_PER_LOCATION_SQL = f"""
WITH acc AS (
  SELECT * FROM survey_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT'
),
latest AS (
  SELECT request_key, arg_max(body, fetched_at) AS body FROM acc GROUP BY request_key
),
r AS (
  SELECT request_key,
    unnest(CASE WHEN json_type(body::JSON, '$.data') = 'ARRAY' THEN from_json(json_extract(body, '$.data'), '["json"]') END) AS e
  FROM latest
),
t AS (
  SELECT request_key, CAST(left(e->>'$.reference_period_start', 4) AS BIGINT) AS period_year,
    TRY_CAST(e->>'$.mpi' AS DOUBLE) AS mpi, TRY_CAST(e->>'$.headcount_ratio' AS DOUBLE) AS headcount_ratio,
    TRY_CAST(e->>'$.intensity_of_deprivation' AS DOUBLE) AS intensity_of_deprivation
  FROM r
  WHERE TRY_CAST(e->>'$.admin_level' AS BIGINT) = 0
    AND regexp_full_match(left(e->>'$.reference_period_start', 4), '[0-9]{{4}}')
)
SELECT request_key, period_year, max(mpi) AS mpi, max(headcount_ratio) AS headcount_ratio,
  max(intensity_of_deprivation) AS intensity_of_deprivation
FROM t WHERE (request_key, period_year) IN (SELECT request_key, max(period_year) FROM t GROUP BY request_key)
GROUP BY request_key, period_year
"""

SURVEY_FETCH_STATUS_SUMMARY_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d, status,
    coalesce(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT', false) AS acc,
    body
  FROM survey_responses
),
k AS (
  SELECT d - CAST((dayofweek(d) + 6) % 7 AS INTEGER) AS week_start, status, acc,
    acc AND coalesce(CASE WHEN acc AND json_type(body::JSON, '$.data') = 'ARRAY' THEN json_array_length(body::JSON, '$.data') END, 0) > 0 AS ok
  FROM r
)
SELECT week_start, count(*) AS n_responses,
  CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS n_ok,
  CAST(sum(CASE WHEN acc AND NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
  CAST(sum(CASE WHEN coalesce(status = 200, false) AND NOT acc THEN 1 ELSE 0 END) AS BIGINT) AS n_bad_body,
  CAST(sum(CASE WHEN NOT coalesce(status = 200, false) THEN 1 ELSE 0 END) AS BIGINT) AS n_error
FROM k GROUP BY week_start
"""

UPSERT_SURVEY_RECORDS_SQL = """
WITH acc AS (
  SELECT * FROM survey_responses
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT'
    AND json_type(body::JSON, '$.data') = 'ARRAY' AND json_array_length(body::JSON, '$.data') > 0
),
latest AS (SELECT request_key, max(fetched_at) AS fetched_at FROM acc GROUP BY request_key),
one AS (
  SELECT a.request_key, a.fetched_at, any_value(a.body) AS body
  FROM acc a JOIN latest l USING (request_key, fetched_at) GROUP BY a.request_key, a.fetched_at
),
r AS (SELECT request_key, fetched_at, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS e FROM one)
SELECT request_key, fetched_at, e->>'$.location_code' AS country_code,
  TRY_CAST(e->>'$.mpi' AS DOUBLE) AS mpi_score,
  TRY_CAST(e->>'$.headcount_ratio' AS DOUBLE) AS poverty_headcount_pct,
  TRY_CAST(e->>'$.intensity_of_deprivation' AS DOUBLE) AS deprivation_intensity,
  e->>'$.reference_period_start' AS report_year
FROM r
"""
