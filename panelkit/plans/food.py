"""Food-security load and food-row audits.

The landed food rows are the decoded lines of bulk CSV archives, with their
file order (source_file, line_no). The staged food table has one row per
economy and end year, holding, per configured item, the first non-missing
value text in file order (a 3-year average is filed under its end year).

Plan shape: rows are reduced per (area label, end year) before the label
lookup. A label maps to at most one code, so reducing first is equivalent,
shrinks the join input, and keeps a hot area label from landing in a
single join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG, PanelConfig
from panelkit.functions import safe_double, try_year_from_range_end
from panelkit.sources.csv_files import scan_csv
from panelkit.sources.store import TableStore
from panelkit.sources.tables import Feeds


def area_labels(countries: DataFrame, areas: DataFrame) -> DataFrame:
    """Known food-file labels: (area, country_code) for non-aggregate
    countries and areas that carry a label."""
    c = countries.filter(~F.col("is_aggregate") & F.col("fao_area").isNotNull()).select(
        F.col("fao_area").alias("area"), F.col("code").alias("country_code")
    )
    a = areas.filter(F.col("fao_area").isNotNull()).select(
        F.col("fao_area").alias("area"), F.col("area_code").alias("country_code")
    )
    return c.unionByName(a)


def missing_to_null(c: Column | str, tokens) -> Column:
    """Value text with the missing-value tokens turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def file_order() -> Column:
    return F.struct(F.col("source_file"), F.col("line_no"))


def food_frame(food_rows: DataFrame, labels: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged food table as a lazy plan (the picks of
    :func:`food_groups`, mapped to codes).

    Columns: country_code, year, then one STRING column per configured item
    (every configured column is emitted, NULL when never observed). Keys
    whose items are all missing give no row. A malformed year on a row of a
    mapped area and configured item fails the job.
    """
    return food_from_groups(food_groups(food_rows, config), labels, config)


def food_groups(food_rows: DataFrame, config: PanelConfig = DEFAULT_CONFIG, placed: bool = False) -> DataFrame:
    """Per (area label, end year): the first non-missing value text of each
    configured item in file order (NULL end year kept for the year check).
    With ``placed`` each is a struct of the text ``v`` and its place ``ord``."""
    items = list(config.food_items)
    rows = food_rows.filter(F.col("item").isin([i for i, _ in items])).select(
        "area",
        "item",
        try_year_from_range_end("year").alias("end_year"),
        missing_to_null("value", config.food_missing_tokens).alias("v"),
        file_order().alias("ord"),
    )
    aggs = []
    for item, name in items:
        hit = (F.col("item") == item) & F.col("v").isNotNull()
        aggs.append(F.min_by(F.when(hit, F.struct("v", "ord") if placed else F.col("v")), F.when(hit, F.col("ord"))).alias(name))
    return rows.groupBy("area", "end_year").agg(*aggs)


def food_from_groups(grouped: DataFrame, labels: DataFrame, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged food table from the per (area label, end year) picks of
    :func:`food_groups`."""
    items = list(config.food_items)
    joined = grouped.join(labels.select("area", "country_code"), "area", "inner")
    # The guard references the right side's code column, so the check stays
    # above the join and never fires for unmapped areas.
    bad = F.col("end_year").isNull() & F.col("country_code").isNotNull()
    joined = joined.filter(
        F.when(bad, F.raise_error(F.lit("malformed year among selected food rows"))).otherwise(F.lit(True))
    )
    cols = [n for _, n in items]
    any_value = F.lit(False)
    for c in cols:
        any_value = any_value | F.col(c).isNotNull()
    return joined.filter(any_value).select("country_code", F.col("end_year").alias("year"), *cols)


def food_table(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    feeds = Feeds(spark, folder)
    return food_frame(feeds.food_rows, area_labels(feeds.countries, feeds.areas), config)


# ---------------------------------------------------------------------------
# Registered queries
# ---------------------------------------------------------------------------


def build_food_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged food table and return the committed version."""
    from panelkit.plans.refresh import Refresh

    return Refresh(spark, folder).stage_food().frame


def typed_food_rows(food_rows: DataFrame, labels: DataFrame, tokens=DEFAULT_CONFIG.food_missing_tokens) -> DataFrame:
    """One typed row per raw food row: missing tokens to NULL, numeric value,
    end year and code lookup, with file order kept."""
    value_text = missing_to_null("value", tokens)
    typed = food_rows.select(
        "source_file",
        "line_no",
        "area",
        "item",
        try_year_from_range_end("year").alias("end_year"),
        value_text.alias("value_text"),
        safe_double(value_text).alias("value_num"),
    )
    return typed.join(labels, "area", "left").select(
        "source_file", "line_no", "area", "country_code", "item", "end_year", "value_text", "value_num"
    )


def stage_food_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed food rows as a table and return the committed version."""
    from panelkit.plans.refresh import Refresh

    r = Refresh(spark, folder)
    feeds = r.feeds
    typed = typed_food_rows(feeds.food_rows, area_labels(feeds.countries, feeds.areas))
    res = r.store.write(typed, "food_rows_typed")
    return spark.read.parquet(res.path)


def load_food_csv(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Load food rows delivered as headed Latin-1 CSV files, in any column
    order, and return the committed table ``food_csv_rows``.

    Missing-value tokens become NULL in every column; other text comes in
    unchanged. A file without a needed column, or a line number that is no
    number, fails the load and leaves the table as it was.
    """
    columns = ["source_file", "line_no", "area", "item", "year", "value"]
    rows = scan_csv(spark, path, columns).select(*columns)
    return spark.read.parquet(store.write(rows.withColumn("line_no", F.col("line_no").cast("long")), "food_csv_rows").path)


def food_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Food cells where several rows compete for one (area, item, end year),
    with the value the food load keeps (first non-missing in file order)."""
    rows = Feeds(spark, folder).food_rows
    v = missing_to_null("value", DEFAULT_CONFIG.food_missing_tokens)
    rows = rows.select(
        "area", "item", "year", try_year_from_range_end("year").alias("end_year"), v.alias("v"), file_order().alias("ord")
    ).filter(F.col("end_year").isNotNull())
    present = F.col("v").isNotNull()
    out = rows.groupBy("area", "item", "end_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("v")).alias("n_distinct_values"),
        F.min_by(F.when(present, F.col("v")), F.when(present, F.col("ord"))).alias("kept_value"),
        F.min_by(F.when(present, F.col("year")), F.when(present, F.col("ord"))).alias("kept_year_text"),
    )
    return out.filter(F.col("n_rows") >= 2)


def food_item_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per item text: rows, mapped areas, values and end-year span, over rows
    of mapped areas with a parseable end year."""
    feeds = Feeds(spark, folder)
    rows = feeds.food_rows.select(
        "area", "item", try_year_from_range_end("year").alias("end_year"), missing_to_null("value", ("", "NA")).alias("v")
    ).filter(F.col("end_year").isNotNull())
    # Reduce per (area label, item) before the label lookup: a label maps to
    # at most one code, so the result is the same and the join input small.
    per_area = rows.groupBy("area", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("v").alias("nv"),
        F.min("end_year").alias("lo"),
        F.max("end_year").alias("hi"),
    )
    mapped = per_area.join(area_labels(feeds.countries, feeds.areas), "area", "inner")
    return mapped.groupBy("item").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count_distinct("country_code").alias("n_areas"),
        F.sum("nv").cast("long").alias("n_values"),
        F.min("lo").alias("min_end_year"),
        F.max("hi").alias("max_end_year"),
    )


def normalize_label(c: Column | str) -> Column:
    """Outer white space trimmed, inner runs of spaces collapsed, upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), " {2,}", " "))


def unmapped_food_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area labels of the food file that map to no economy, with the unique
    near match after trimming, space collapsing and upper-casing."""
    feeds = Feeds(spark, folder)
    labels = area_labels(feeds.countries, feeds.areas)
    counts = feeds.food_rows.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"))
    unmapped = counts.join(labels.select("area"), "area", "left_anti")
    near = (
        labels.select(normalize_label("area").alias("norm"), "country_code")
        .groupBy("norm")
        .agg(F.count_distinct("country_code").alias("n_codes"), F.max("country_code").alias("near_code"))
        .filter(F.col("n_codes") == 1)
        .drop("n_codes")
    )
    return (
        unmapped.withColumn("norm", normalize_label("area"))
        .join(near, "norm", "left")
        .select("area", "n_rows", "near_code")
    )


def food_values_lost_in_cast(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Food cells whose kept value text does not parse as a number, so the
    panel shows an older carried-forward value instead."""
    food = food_table(spark, folder, config)
    long = food.unpivot(["country_code", "year"], config.food_columns, "item", "value_text")
    return long.filter(F.col("value_text").isNotNull() & safe_double("value_text").isNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views by name).
# ---------------------------------------------------------------------------

AREA_LABELS_SQL = """
SELECT fao_area AS area, code AS country_code FROM countries WHERE NOT is_aggregate AND fao_area IS NOT NULL
UNION ALL
SELECT fao_area AS area, area_code AS country_code FROM areas WHERE fao_area IS NOT NULL
"""

_FOOD_PICKS = ",\n  ".join(
    f"arg_min(v, {{'f': source_file, 'l': line_no}}) FILTER (WHERE item = '{item}') AS {name}"
    for item, name in DEFAULT_CONFIG.food_items
)

BUILD_FOOD_TABLE_SQL = f"""
WITH labels AS ({AREA_LABELS_SQL}),
r AS (
  SELECT f.source_file, f.line_no, f.item, l.country_code,
    TRY_CAST(CASE WHEN contains(f.year, '-') THEN right(f.year, 4) ELSE f.year END AS BIGINT) AS end_year,
    CASE WHEN f.value IS NULL OR f.value IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE f.value END AS v
  FROM food_rows f JOIN labels l ON l.area = f.area
  WHERE f.item IN ({", ".join(f"'{i}'" for i, _ in DEFAULT_CONFIG.food_items)})
)
SELECT country_code, end_year AS year,
  {_FOOD_PICKS}
FROM r
WHERE v IS NOT NULL
GROUP BY country_code, end_year
"""

STAGE_FOOD_ROWS_SQL = f"""
WITH labels AS ({AREA_LABELS_SQL})
SELECT f.source_file, f.line_no, f.area, l.country_code, f.item,
  TRY_CAST(CASE WHEN contains(f.year, '-') THEN right(f.year, 4) ELSE f.year END AS BIGINT) AS end_year,
  CASE WHEN f.value IS NULL OR f.value IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE f.value END AS value_text,
  TRY_CAST(CASE WHEN f.value IS NULL OR f.value IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE f.value END AS DOUBLE) AS value_num
FROM food_rows f LEFT JOIN labels l ON l.area = f.area
"""

FOOD_CONFLICT_AUDIT_SQL = """
WITH r AS (
  SELECT area, item, year, source_file, line_no,
    TRY_CAST(CASE WHEN contains(year, '-') THEN right(year, 4) ELSE year END AS BIGINT) AS end_year,
    CASE WHEN value IS NULL OR value IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE value END AS v
  FROM food_rows
)
SELECT area, item, end_year, count(*) AS n_rows, count(DISTINCT v) AS n_distinct_values,
  arg_min(v, {'f': source_file, 'l': line_no}) FILTER (WHERE v IS NOT NULL) AS kept_value,
  arg_min(year, {'f': source_file, 'l': line_no}) FILTER (WHERE v IS NOT NULL) AS kept_year_text
FROM r WHERE end_year IS NOT NULL
GROUP BY area, item, end_year
HAVING count(*) >= 2
"""

FOOD_ITEM_COVERAGE_SQL = f"""
WITH labels AS ({AREA_LABELS_SQL}),
r AS (
  SELECT f.item, l.country_code,
    TRY_CAST(CASE WHEN contains(f.year, '-') THEN right(f.year, 4) ELSE f.year END AS BIGINT) AS end_year,
    CASE WHEN f.value IS NULL OR f.value IN ('', 'NA') THEN NULL ELSE f.value END AS v
  FROM food_rows f JOIN labels l ON l.area = f.area
)
SELECT item, count(*) AS n_rows, count(DISTINCT country_code) AS n_areas, count(v) AS n_values,
  min(end_year) AS min_end_year, max(end_year) AS max_end_year
FROM r WHERE end_year IS NOT NULL GROUP BY item
"""

UNMAPPED_FOOD_AREAS_SQL = rf"""
WITH labels AS ({AREA_LABELS_SQL}),
counts AS (SELECT area, count(*) AS n_rows FROM food_rows GROUP BY area),
near AS (
  SELECT upper(regexp_replace(regexp_replace(area, '^\s+|\s+$', '', 'g'), ' {{2,}}', ' ', 'g')) AS norm,
    CASE WHEN count(DISTINCT country_code) = 1 THEN max(country_code) END AS near_code
  FROM labels GROUP BY 1
)
SELECT c.area, c.n_rows, n.near_code
FROM counts c
LEFT JOIN near n ON n.norm = upper(regexp_replace(regexp_replace(c.area, '^\s+|\s+$', '', 'g'), ' {{2,}}', ' ', 'g'))
WHERE c.area NOT IN (SELECT area FROM labels)
"""

FOOD_VALUES_LOST_IN_CAST_SQL = f"""
WITH f AS ({BUILD_FOOD_TABLE_SQL}),
long AS (
  UNPIVOT f ON {", ".join(DEFAULT_CONFIG.food_columns)} INTO NAME item VALUE value_text
)
SELECT country_code, year, item, value_text FROM long
WHERE value_text IS NOT NULL AND TRY_CAST(value_text AS DOUBLE) IS NULL
"""
