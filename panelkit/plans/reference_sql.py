"""Reference SQL for the jobs whose result SQL can state exactly.

Every statement is a constant defined beside its job; this module only
lists them. They run on DuckDB with the landed tables registered as views
under their table names.
"""

from panelkit.plans import analytics, audits, correlations, food, indicators, long_feeds, revisions, source_checks, survey

# job name -> (job, reference SQL)
_PAIRS = {
    "latest_poverty_with_year": (indicators.latest_poverty_with_year, indicators.LATEST_POVERTY_WITH_YEAR_SQL),
    "indicator_wide_table": (indicators.indicator_wide_table, indicators.INDICATOR_WIDE_TABLE_SQL),
    "indicator_long_table": (indicators.indicator_long_table, indicators.INDICATOR_LONG_TABLE_SQL),
    "benchmark_table": (indicators.benchmark_table, indicators.BENCHMARK_TABLE_SQL),
    "build_indicator_table": (indicators.build_indicator_table, indicators.BUILD_INDICATOR_TABLE_SQL),
    "fill_forward_metrics": (indicators.fill_forward_metrics, indicators.FILL_FORWARD_METRICS_SQL),
    "metric_data_years": (indicators.metric_data_years, indicators.METRIC_DATA_YEARS_SQL),
    "benchmark_fill_provenance": (indicators.benchmark_fill_provenance, indicators.BENCHMARK_FILL_PROVENANCE_SQL),
    "build_food_table": (food.build_food_table, food.BUILD_FOOD_TABLE_SQL),
    "stage_food_rows": (food.stage_food_rows, food.STAGE_FOOD_ROWS_SQL),
    "food_conflict_audit": (food.food_conflict_audit, food.FOOD_CONFLICT_AUDIT_SQL),
    "food_item_coverage": (food.food_item_coverage, food.FOOD_ITEM_COVERAGE_SQL),
    "unmapped_food_areas": (food.unmapped_food_areas, food.UNMAPPED_FOOD_AREAS_SQL),
    "food_values_lost_in_cast": (food.food_values_lost_in_cast, food.FOOD_VALUES_LOST_IN_CAST_SQL),
    "build_survey_table": (survey.build_survey_table, survey.BUILD_SURVEY_TABLE_SQL),
    "survey_rejected_batches": (survey.survey_rejected_batches, survey.SURVEY_REJECTED_BATCHES_SQL),
    "survey_country_year_max": (survey.survey_country_year_max, survey.SURVEY_COUNTRY_YEAR_MAX_SQL),
    "ingest_survey_records": (survey.ingest_survey_records, survey.INGEST_SURVEY_RECORDS_SQL),
    "survey_national_vs_subnational": (survey.survey_national_vs_subnational, survey.SURVEY_NATIONAL_VS_SUBNATIONAL_SQL),
    "survey_period_anomalies": (survey.survey_period_anomalies, survey.SURVEY_PERIOD_ANOMALIES_SQL),
    "mpi_latest_per_location": (survey.mpi_latest_per_location, survey.MPI_LATEST_PER_LOCATION_SQL),
    "survey_fetch_status_summary": (survey.survey_fetch_status_summary, survey.SURVEY_FETCH_STATUS_SUMMARY_SQL),
    "upsert_survey_records": (survey.upsert_survey_records, survey.UPSERT_SURVEY_RECORDS_SQL),
    "current_indicator_snapshot": (revisions.current_indicator_snapshot, revisions.CURRENT_INDICATOR_SNAPSHOT_SQL),
    "indicator_snapshot_as_of": (revisions.indicator_snapshot_as_of, revisions.INDICATOR_SNAPSHOT_AS_OF_SQL),
    "revision_deltas": (revisions.revision_deltas, revisions.REVISION_DELTAS_SQL),
    "revision_summary_by_series": (revisions.revision_summary_by_series, revisions.REVISION_SUMMARY_BY_SERIES_SQL),
    "revision_outlier_flags": (revisions.revision_outlier_flags, revisions.REVISION_OUTLIER_FLAGS_SQL),
    "coverage_by_series_year": (audits.coverage_by_series_year, audits.COVERAGE_BY_SERIES_YEAR_SQL),
    "coverage_by_economy": (audits.coverage_by_economy, audits.COVERAGE_BY_ECONOMY_SQL),
    "unknown_series_report": (audits.unknown_series_report, audits.UNKNOWN_SERIES_REPORT_SQL),
    "economy_code_anomalies": (audits.economy_code_anomalies, audits.ECONOMY_CODE_ANOMALIES_SQL),
    "duplicate_delivery_audit": (audits.duplicate_delivery_audit, audits.DUPLICATE_DELIVERY_AUDIT_SQL),
    "late_deliveries": (audits.late_deliveries, audits.LATE_DELIVERIES_SQL),
    "feed_freshness": (audits.feed_freshness, audits.FEED_FRESHNESS_SQL),
    "ingest_indicator_observations": (audits.ingest_indicator_observations, audits.INGEST_INDICATOR_OBSERVATIONS_SQL),
    "yoy_change": (analytics.yoy_change, analytics.YOY_CHANGE_SQL),
    "poverty_trend_slope": (analytics.poverty_trend_slope, analytics.POVERTY_TREND_SLOPE_SQL),
    "region_weighted_poverty": (analytics.region_weighted_poverty, analytics.REGION_WEIGHTED_POVERTY_SQL),
    "benchmark_consistency": (analytics.benchmark_consistency, analytics.BENCHMARK_CONSISTENCY_SQL),
    "subnational_poverty_spread": (analytics.subnational_poverty_spread, analytics.SUBNATIONAL_POVERTY_SPREAD_SQL),
    "area_rollup_to_country": (analytics.area_rollup_to_country, analytics.AREA_ROLLUP_TO_COUNTRY_SQL),
    "ancestor_fallback_fill": (analytics.ancestor_fallback_fill, analytics.ANCESTOR_FALLBACK_FILL_SQL),
    "area_poverty_gap_to_country": (analytics.area_poverty_gap_to_country, analytics.AREA_POVERTY_GAP_TO_COUNTRY_SQL),
    "poverty_data_gaps": (analytics.poverty_data_gaps, analytics.POVERTY_DATA_GAPS_SQL),
    "rows_dropped_by_spine": (analytics.rows_dropped_by_spine, analytics.ROWS_DROPPED_BY_SPINE_SQL),
    "fuse_feeds_long": (long_feeds.fuse_feeds_long, long_feeds.FUSE_FEEDS_LONG_SQL),
    "indicator_correlations": (correlations.indicator_correlations, correlations.INDICATOR_CORRELATIONS_SQL),
    "poverty_known_at_survey": (source_checks.poverty_known_at_survey, source_checks.POVERTY_KNOWN_AT_SURVEY_SQL),
}

JOBS = {name: job for name, (job, _) in _PAIRS.items()}
REFERENCE_SQL = {name: sql for name, (_, sql) in _PAIRS.items()}
