"""Readers for the landed feeds and code lists.

Each landed table is one Parquet dataset in a folder. Readers only declare
the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import nan_to_null, utc_timestamp
from panelkit.operators.joins import broadcast_if_small

TABLE_NAMES = (
    "countries",
    "areas",
    "series_catalogue",
    "indicator_obs",
    "food_rows",
    "survey_responses",
)


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deliveries_path(folder: str, name: str) -> str:
    """Where a feed lands: ``<name>.parquet`` and later deliveries
    ``<name>-<suffix>.parquet``, each a file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"


def scan_deliveries(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read everything of a feed that has landed."""
    return spark.read.parquet(deliveries_path(folder, name))


def landed_files(spark: SparkSession, folder: str, names: list[str], known: DataFrame | None = None) -> DataFrame:
    """Path, length and modificationTime of every landed file of the feeds
    ``names``, without those that ``known`` lists alike. Contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([deliveries_path(folder, n) for n in names])
    files = files.filter(F.col("path").endswith(".parquet")).select("path", "length", "modificationTime")
    return files if known is None else files.join(known, files.columns, "left_anti")


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator records (series, economy, time, value, fetched_at) with NaN
    values turned into NULL, every record kept."""
    obs = scan_deliveries(spark, folder, "indicator_obs")
    return obs.withColumn("value", nan_to_null("value"))


@dataclass
class Feeds:
    """The landed tables of one data folder, read lazily."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return scan_deliveries(self.spark, self.folder, name)

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def areas(self) -> DataFrame:
        return self.table("areas")

    @property
    def catalogue(self) -> DataFrame:
        return self.table("series_catalogue")

    @property
    def observations(self) -> DataFrame:
        return scan_observations(self.spark, self.folder)

    @property
    def food_rows(self) -> DataFrame:
        return self.table("food_rows")

    @property
    def survey_responses(self) -> DataFrame:
        return self.table("survey_responses")

    def observations_as_of(self, as_of) -> DataFrame:
        """Indicator records delivered at or before ``as_of``."""
        return self.observations.filter(F.col("fetched_at") <= utc_timestamp(as_of))

    def survey_responses_as_of(self, as_of) -> DataFrame:
        return self.survey_responses.filter(F.col("fetched_at") <= utc_timestamp(as_of))


def economy_codes(countries: DataFrame, areas: DataFrame) -> DataFrame:
    """Every known economy code (countries, aggregates included, and areas)
    as one column ``code``."""
    return countries.select(F.col("code")).unionByName(areas.select(F.col("area_code").alias("code")))


def focus_economies(countries: DataFrame, areas: DataFrame) -> DataFrame:
    """Default focus set: every non-aggregate country and every area (``code``)."""
    return (
        countries.filter(~F.col("is_aggregate")).select("code")
        .unionByName(areas.select(F.col("area_code").alias("code")))
    )


def economy_directory(countries: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per economy code with its display names and region.

    Columns: code, country_name (countries.name), area_name, region (the
    country's region, or the region of an area's country), parent_country
    (an area's country), is_aggregate, is_area.
    The countries list is a code list, broadcast into the area lookup after
    a size check; the areas side grows with the data and is never broadcast.
    """
    c = countries.select(
        F.col("code"),
        F.col("name").alias("country_name"),
        F.lit(None).cast("string").alias("area_name"),
        F.col("region"),
        F.lit(None).cast("string").alias("parent_country"),
        F.col("is_aggregate"),
        F.lit(False).alias("is_area"),
    )
    parent = countries.select(F.col("code").alias("country_code"), F.col("region").alias("parent_region"))
    a = areas.join(broadcast_if_small(parent), "country_code", "left").select(
        F.col("area_code").alias("code"),
        F.lit(None).cast("string").alias("country_name"),
        F.col("area_name"),
        F.col("parent_region").alias("region"),
        F.col("country_code").alias("parent_country"),
        F.lit(False).alias("is_aggregate"),
        F.lit(True).alias("is_area"),
    )
    return c.unionByName(a)
