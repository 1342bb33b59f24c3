"""Default configuration of the development-indicator panel.

Every list here is a parameter of the operators and pipelines; the defaults
describe the standard panel: fifteen indicator series, six poverty
benchmarks, three food-security items and the 2010-2024 year range.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The fifteen default indicator series, as (series id, staged column name),
# in the column order of the staged indicator table.
DEFAULT_SERIES: tuple[tuple[str, str], ...] = (
    ("SI.POV.DDAY", "poverty_ratio"),
    ("SH.STA.STNT.ZS", "child_stunting_pct"),
    ("SH.STA.BRTW.ZS", "low_birthweight_pct"),
    ("SL.AGR.EMPL.ZS", "agri_employment_pct"),
    ("SP.POP.TOTL", "total_population"),
    ("SP.POP.GROW", "population_growth_annual_pct"),
    ("SP.RUR.TOTL.ZS", "rural_population_pct"),
    ("SP.DYN.TFRT.IN", "fertility_rate_total"),
    ("SG.GEN.LSWP.ZS", "women_parliament_pct"),
    ("SN.ITK.DEFC.ZS", "undernourishment_prev_pct"),
    ("AG.LND.AGRI.ZS", "agricultural_land_pct"),
    ("SH.H2O.BASW.ZS", "basic_water_access_pct"),
    ("SH.STA.BASS.ZS", "basic_sanitation_access_pct"),
    ("SE.PRM.CMPT.ZS", "primary_completion_rate"),
    ("SL.TLF.CACT.FE.ZS", "female_labor_participation"),
)

POVERTY_SERIES = "SI.POV.DDAY"
POPULATION_SERIES = "SP.POP.TOTL"
STUNTING_SERIES = "SH.STA.STNT.ZS"

# Poverty benchmarks: aggregate economy code -> staged benchmark column.
DEFAULT_BENCHMARKS: tuple[tuple[str, str], ...] = (
    ("WLD", "world_poverty_avg"),
    ("SSF", "ssf_poverty_avg"),
    ("SAS", "sas_poverty_avg"),
    ("LCN", "lcn_poverty_avg"),
    ("LIC", "poverty_ratio_LIC"),
    ("LMC", "poverty_ratio_LMC"),
)

# Food-security items read by the food load, with their staged column
# names (the item text lower-cased, spaces and hyphens to "_", parentheses
# removed), in the alphabetical column order of the staged food table.
DEFAULT_FOOD_ITEMS: tuple[tuple[str, str], ...] = (
    (
        "Average dietary energy supply adequacy (percent) (3-year average)",
        "average_dietary_energy_supply_adequacy_percent_3_year_average",
    ),
    (
        "Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)",
        "prevalence_of_moderate_or_severe_food_insecurity_in_the_total_population_percent_3_year_average",
    ),
    (
        "Prevalence of undernourishment (percent) (3-year average)",
        "prevalence_of_undernourishment_percent_3_year_average",
    ),
)

# Value texts the food load treats as missing.
FOOD_MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null")

# Survey record fields kept by the survey load, and their staged names.
SURVEY_FIELDS: tuple[tuple[str, str], ...] = (
    ("location_code", "country_code"),
    ("mpi", "mpi_score"),
    ("headcount_ratio", "poverty_headcount_pct"),
    ("intensity_of_deprivation", "deprivation_intensity"),
    ("reference_period_start", "report_year"),
)

# Peer groups for the regional benchmark: economies whose region is one of
# these use that benchmark column; everyone else uses the default group.
PEER_BENCHMARKS: tuple[tuple[str, str], ...] = (
    ("SAS", "sas_poverty_avg"),
    ("LCN", "lcn_poverty_avg"),
)
DEFAULT_PEER_BENCHMARK = "ssf_poverty_avg"


@dataclass(frozen=True)
class PanelConfig:
    """Parameters shared by the staged loads and the panel."""

    series: tuple[tuple[str, str], ...] = DEFAULT_SERIES
    benchmarks: tuple[tuple[str, str], ...] = DEFAULT_BENCHMARKS
    benchmark_series: str = POVERTY_SERIES
    first_year: int = 2010
    last_year: int = 2024
    food_items: tuple[tuple[str, str], ...] = DEFAULT_FOOD_ITEMS
    food_missing_tokens: tuple[str, ...] = FOOD_MISSING_TOKENS
    survey_fields: tuple[tuple[str, str], ...] = SURVEY_FIELDS
    peer_benchmarks: tuple[tuple[str, str], ...] = PEER_BENCHMARKS
    default_peer_benchmark: str = DEFAULT_PEER_BENCHMARK
    # Staged tables and the panel are rounded; these are the digits.
    staged_digits: int = 4
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def series_ids(self) -> list[str]:
        return [s for s, _ in self.series]

    @property
    def metric_names(self) -> list[str]:
        return [m for _, m in self.series]

    @property
    def benchmark_codes(self) -> list[str]:
        return [c for c, _ in self.benchmarks]

    @property
    def benchmark_columns(self) -> list[str]:
        return [c for _, c in self.benchmarks]

    @property
    def food_columns(self) -> list[str]:
        return [c for _, c in self.food_items]


DEFAULT_CONFIG = PanelConfig()
