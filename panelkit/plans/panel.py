"""The gap-filled economy-by-year panel (26 columns) and its views.

Semantics: one row per spine row (staged indicator table). Food rows join
on (code, year); survey rows on code and year text = the first four
characters of report_year. Measures are cast to double (unparseable text:
NULL) and each takes its own maximum per (code, year). Ten measures are
carried forward within the economy; their provenance years come from the
rows where the value was present before the cast; food and survey rows of
years that are not on the spine are dropped before the fill.

Plan shape: instead of two joins, an aggregate and a window (four
exchanges), the three staged inputs and the economy directory are unioned
into one frame keyed by (country_code, year), hash-partitioned once on
country_code, collapsed with one aggregate and filled with one window, all
on that single partitioning. Every input is reduced per key beforehand
(survey records are pre-aggregated per code and year), so no economy holds
more than one row per year and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.config import DEFAULT_CONFIG, PanelConfig
from panelkit.functions import safe_double, year_text_key
from panelkit.operators.columns import MeasureSpec, pick_peer_benchmark, project_measures
from panelkit.operators.fill import carried
from panelkit.operators.reshape import union_batches

PANEL_COLUMNS = [
    "country_code",
    "country_name",
    "year",
    "total_population_millions",
    "population_growth_pct",
    "rural_population_pct",
    "fertility_rate",
    "regional_poverty_avg",
    "poverty_ratio",
    "child_stunting_pct",
    "low_birthweight_pct",
    "agri_employment_pct",
    "energy_adequacy",
    "fao_undernourishment_pct",
    "food_insecurity_pct",
    "mpi_headcount_pct",
    "mpi_intensity",
    "mpi_score",
    "poverty_ratio_raw",
    "child_stunting_pct_raw",
    "mpi_score_raw",
    "world_poverty_avg",
    "low_income_poverty_avg",
    "lower_middle_income_poverty_avg",
    "poverty_data_year",
    "stunting_data_year",
]

# The 23 measure and data-year columns (everything but the key and name).
PANEL_MEASURES = [c for c in PANEL_COLUMNS if c not in ("country_code", "country_name", "year")]

_SPINE_INPUTS = [
    "poverty_ratio",
    "child_stunting_pct",
    "low_birthweight_pct",
    "agri_employment_pct",
    "total_population",
    "population_growth_annual_pct",
    "rural_population_pct",
    "fertility_rate_total",
    "world_poverty_avg",
    "ssf_poverty_avg",
    "sas_poverty_avg",
    "lcn_poverty_avg",
    "poverty_ratio_LIC",
    "poverty_ratio_LMC",
]

# (staged food column, panel input name)
_FOOD_INPUTS = [
    ("average_dietary_energy_supply_adequacy_percent_3_year_average", "energy"),
    ("prevalence_of_undernourishment_percent_3_year_average", "hunger"),
    ("prevalence_of_moderate_or_severe_food_insecurity_in_the_total_population_percent_3_year_average", "insecurity"),
]

# (staged survey column, panel input name)
_SURVEY_INPUTS = [
    ("poverty_headcount_pct", "mpi_hc"),
    ("deprivation_intensity", "mpi_int"),
    ("mpi_score", "mpi_sc"),
]

_KEY = ["country_code", "year"]

# The panel's measures in output order: source column, carried forward
# within the economy or not, divisor and rounding digits (None: a year).
MEASURE_SPECS = [
    MeasureSpec("total_population_millions", "total_population", False, 1_000_000.0, 2),
    MeasureSpec("population_growth_pct", "population_growth_annual_pct", False, 100.0, 4),
    MeasureSpec("rural_population_pct", "rural_population_pct", False, 100.0, 4),
    MeasureSpec("fertility_rate", "fertility_rate_total", False, 1.0, 2),
    MeasureSpec("regional_poverty_avg", "__peer", False, 100.0, 4),
    MeasureSpec("poverty_ratio", "poverty_ratio", True, 100.0, 4),
    MeasureSpec("child_stunting_pct", "child_stunting_pct", True, 100.0, 4),
    MeasureSpec("low_birthweight_pct", "low_birthweight_pct", True, 100.0, 4),
    MeasureSpec("agri_employment_pct", "agri_employment_pct", True, 100.0, 4),
    MeasureSpec("energy_adequacy", "energy", True, 100.0, 4),
    MeasureSpec("fao_undernourishment_pct", "hunger", True, 100.0, 4),
    MeasureSpec("food_insecurity_pct", "insecurity", True, 100.0, 4),
    MeasureSpec("mpi_headcount_pct", "mpi_hc", True, 100.0, 4),
    MeasureSpec("mpi_intensity", "mpi_int", True, 100.0, 4),
    MeasureSpec("mpi_score", "mpi_sc", True, 1.0, 3),
    MeasureSpec("poverty_ratio_raw", "poverty_ratio", False, 100.0, 4),
    MeasureSpec("child_stunting_pct_raw", "child_stunting_pct", False, 100.0, 4),
    MeasureSpec("mpi_score_raw", "mpi_sc", False, 1.0, 3),
    MeasureSpec("world_poverty_avg", "world_poverty_avg", False, 100.0, 4),
    MeasureSpec("low_income_poverty_avg", "poverty_ratio_LIC", False, 100.0, 4),
    MeasureSpec("lower_middle_income_poverty_avg", "poverty_ratio_LMC", False, 100.0, 4),
    MeasureSpec("poverty_data_year", "pov_yr", True, 1.0, None),
    MeasureSpec("stunting_data_year", "stunt_yr", True, 1.0, None),
]


def _spine_rows(spine: DataFrame) -> DataFrame:
    return spine.select(
        *_KEY,
        F.lit(True).alias("__spine"),
        *[safe_double(c).alias(c) for c in _SPINE_INPUTS],
        F.when(F.col("poverty_ratio").isNotNull(), F.col("year")).alias("pov_yr"),
        F.when(F.col("child_stunting_pct").isNotNull(), F.col("year")).alias("stunt_yr"),
    )


def _food_rows(food: DataFrame) -> DataFrame:
    return food.select(*_KEY, *[safe_double(src).alias(dst) for src, dst in _FOOD_INPUTS])


def survey_groups(surveys: DataFrame) -> DataFrame:
    """Survey measures reduced per (code, year whose text starts the period):
    MAX is per column, so collapsing before the union is exact."""
    s = surveys.select(
        "country_code",
        year_text_key(F.col("report_year")).alias("year"),
        *[safe_double(src).alias(dst) for src, dst in _SURVEY_INPUTS],
    ).filter(F.col("year").isNotNull())
    return s.groupBy(*_KEY).agg(*[F.max(dst).alias(dst) for _, dst in _SURVEY_INPUTS])


def _name_rows(directory: DataFrame) -> DataFrame:
    """One row per code with a NULL year, carrying names and region. A NULL
    year sorts first, so the running window hands them to every year."""
    return directory.select(
        F.col("code").alias("country_code"),
        F.lit(None).cast("long").alias("year"),
        F.col("country_name").alias("name_c"),
        F.col("area_name").alias("name_a"),
        F.col("region"),
    )


def panel_frame(
    spine: DataFrame,
    food: DataFrame,
    surveys: DataFrame,
    directory: DataFrame,
    config: PanelConfig = DEFAULT_CONFIG,
    partitions: int | None = None,
    surveys_reduced: bool = False,
) -> DataFrame:
    """Fuse the staged tables into the 26-column panel (see module docstring).

    With ``surveys_reduced`` the survey input is already collapsed by
    :func:`survey_groups`."""
    survey_part = surveys if surveys_reduced else survey_groups(surveys)
    parts = [_spine_rows(spine), _food_rows(food), survey_part, _name_rows(directory)]
    unioned = union_batches(parts)
    unioned = unioned.repartition(partitions, "country_code") if partitions else unioned.repartition("country_code")
    value_cols = [c for c in unioned.columns if c not in _KEY]
    collapsed = unioned.groupBy(*_KEY).agg(*[F.max(c).alias(c) for c in value_cols])

    by = ["country_code"]
    on_spine = F.coalesce(F.col("__spine"), F.lit(False))

    # Columns of their own, so that each is carried once however often it is used.
    labelled = collapsed.withColumns({c: carried(c, by) for c in ("region", "name_c", "name_a")})
    peer = pick_peer_benchmark("region", list(config.peer_benchmarks), config.default_peer_benchmark)

    out = labelled.withColumn("__peer", peer).select(
        "country_code",
        F.coalesce("name_c", "name_a", "country_code").alias("country_name"),
        "year",
        on_spine.alias("__on_spine"),
        *project_measures(MEASURE_SPECS, by, keep=on_spine),
    )
    return out.filter(F.col("__on_spine")).select(*PANEL_COLUMNS)


def lazy_panel(spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG, as_of=None) -> DataFrame:
    """The panel computed straight from the landed tables, without staging.

    ``as_of`` restricts indicator deliveries and survey responses to those
    fetched at or before that moment (food rows and code lists are used in
    full), reproducing the panel as it would have been published then.
    """
    from panelkit.plans.food import area_labels, food_frame
    from panelkit.plans.indicators import indicator_frame
    from panelkit.plans.survey import survey_frame
    from panelkit.sources.tables import Feeds, economy_directory, focus_economies

    feeds = Feeds(spark, folder)
    obs = feeds.observations if as_of is None else feeds.observations_as_of(as_of)
    resp = feeds.survey_responses if as_of is None else feeds.survey_responses_as_of(as_of)
    spine = indicator_frame(obs, focus_economies(feeds.countries, feeds.areas), config)
    food = food_frame(feeds.food_rows, area_labels(feeds.countries, feeds.areas), config)
    surveys = survey_frame(resp, config)
    return panel_frame(spine, food, surveys, economy_directory(feeds.countries, feeds.areas), config)
