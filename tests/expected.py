"""Maps each entry point that has an exact result to its reference SQL."""

from airtally.queries import (
    analyses,
    analyses_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    health,
    health_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
)

EXPECTED_SQL = {
    ingestion.feed_requests: ingestion_sql.FEED_REQUESTS,
    ingestion.pending_requests: ingestion_sql.PENDING_REQUESTS,
    ingestion.screen_responses: ingestion_sql.PULL_VERDICTS,
    ingestion.flatten_hourly: ingestion_sql.HOURLY_ENTRIES,
    ingestion.extract_raw_readings: ingestion_sql.EXTRACTED_READINGS,
    ingestion.feed_join_losses: ingestion_sql.FEED_JOIN_LOSSES,
    ingestion.feed_schema_drift: ingestion_sql.FEED_SCHEMA_DRIFT,
    ingestion.forecast_error_by_lead: ingestion_sql.FORECAST_ERROR_BY_LEAD,
    ingestion.upload_header_report: ingestion_sql.UPLOAD_HEADER_REPORT,
    ingestion.stage_csv_uploads: ingestion_sql.STAGED_LINES,
    ingestion.backfill_from_uploads: ingestion_sql.RECOVERED_READINGS,
    cleaning.standardize_readings: cleaning_sql.STANDARDIZED_READINGS,
    cleaning.city_spellings: cleaning_sql.CITY_SPELLINGS,
    cleaning.resolve_alias_chains: cleaning_sql.ALIAS_CHAINS,
    cleaning.dedup_readings: cleaning_sql.DEDUPED_READINGS,
    cleaning.reading_revision_history: cleaning_sql.REVISION_HISTORY,
    cleaning.impute_missing: cleaning_sql.IMPUTED_READINGS,
    cleaning.repair_ranges: cleaning_sql.REPAIRED_READINGS,
    cleaning.find_gaps: cleaning_sql.GAPS,
    cleaning.resample_hourly: cleaning_sql.RESAMPLED_HOURS,
    cleaning.clean_readings: cleaning_sql.CLEAN_READINGS,
    cleaning.clean_uploaded_readings: cleaning_sql.CLEAN_UPLOADED_READINGS,
    cleaning.cleaning_report: cleaning_sql.CLEANING_COUNTS,
    cleaning.upsert_published_readings: cleaning_sql.MERGED_HISTORY,
    cleaning.export_to_database: cleaning_sql.EXPORTED_TOTALS,
    cleaning.refresh_end_to_end: cleaning_sql.REFRESHED_OVERVIEW,
    cleaning.fetch_to_dashboard: cleaning_sql.FETCHED_SCORECARD,
    quality.profile_raw_readings: quality_sql.RAW_PROFILE,
    quality.validate_contract: quality_sql.PUBLISHING_CHECKS,
    quality.null_counts: quality_sql.NULL_COUNTS,
    quality.duplicate_counts: quality_sql.DUPLICATE_COUNTS,
    quality.range_violations: quality_sql.RANGE_VIOLATIONS,
    quality.gap_summary: quality_sql.GAP_SUMMARY,
    quality.interpolation_error_by_gap: quality_sql.INTERPOLATION_ERRORS,
    quality.stuck_sensor_runs: quality_sql.STUCK_SENSOR_RUNS,
    quality.late_arrivals: quality_sql.LATE_ARRIVALS,
    analyses.avg_pm25_by_city: analyses_sql.AVG_PM25_BY_CITY,
    analyses.weekday_vs_weekend: analyses_sql.WEEKDAY_VS_WEEKEND,
    analyses.day_vs_night: analyses_sql.DAY_VS_NIGHT,
    analyses.temperature_extremes: analyses_sql.TEMPERATURE_EXTREMES,
    analyses.rush_hour_profile: analyses_sql.RUSH_HOUR_PROFILE,
    analyses.volatility_ranking: analyses_sql.VOLATILITY_RANKING,
    analyses.coverage: analyses_sql.COVERAGE,
    analyses.rainy_hours: analyses_sql.RAINY_HOURS,
    analyses.rain_intensity: analyses_sql.RAIN_INTENSITY,
    analyses.worst_day: analyses_sql.WORST_DAY,
    analyses.analysis_report: analyses_sql.CITY_SCORECARD,
    dashboard.select_pollutant: dashboard_sql.LABELLED_POLLUTANTS,
    dashboard.pollutant_kpis: dashboard_sql.POLLUTANT_KPIS,
    dashboard.pollutant_trend: dashboard_sql.POLLUTANT_TREND,
    dashboard.peak_by_city: dashboard_sql.PEAK_BY_CITY,
    dashboard.weather_factor_split: dashboard_sql.WEATHER_FACTOR_SPLIT,
    dashboard.geo_hotspots: dashboard_sql.GEO_HOTSPOTS,
    dashboard.hotspot_map_cells: dashboard_sql.HOTSPOT_MAP_CELLS,
    dashboard.dashboard_refresh: dashboard_sql.DAILY_CITY_FIGURES,
    health.heat_stress: health_sql.HEAT_STRESS,
    health.heat_stress_exposure: health_sql.HEAT_STRESS_EXPOSURE,
    health.heat_and_smog_days: health_sql.HEAT_AND_SMOG_DAYS,
    health.rolling_pollutant_means: health_sql.ROLLING_POLLUTANT_MEANS,
    health.air_quality_index: health_sql.AIR_QUALITY_INDEX,
    health.pollution_spikes: health_sql.POLLUTION_SPIKES,
    health.pollution_episodes: health_sql.POLLUTION_EPISODES,
    health.exceedance_days: health_sql.EXCEEDANCE_DAYS,
    health.weather_pollution_correlation: health_sql.WEATHER_POLLUTION_CORRELATION,
    health.rain_washout: health_sql.RAIN_WASHOUT,
    health.local_hour_profile: health_sql.LOCAL_HOUR_PROFILE,
    health.neighbour_correlation: health_sql.NEIGHBOUR_CORRELATION,
    health.local_pollution_excess: health_sql.LOCAL_POLLUTION_EXCESS,
    health.hotspot_regions: health_sql.HOTSPOT_REGIONS,
    live.stream_extract_readings: ingestion_sql.EXTRACTED_READINGS,
    live.stream_stage_uploads: ingestion_sql.LOAD_LEDGER,
    live.stream_upsert_readings: live_sql.LAST_DELIVERED_READINGS,
    live.stream_clean_readings: cleaning_sql.CLEAN_READINGS,
    live.stream_daily_pollution: live_sql.DAILY_POLLUTION,
    live.stream_quality_counters: live_sql.QUALITY_COUNTERS,
    live.stream_current_conditions: live_sql.CURRENT_CONDITIONS,
    live.stream_outage_alerts: live_sql.OUTAGE_ALERTS,
    live.stream_smog_alerts: live_sql.SMOG_ALERTS,
    live.stream_heat_spells: live_sql.HEAT_SPELLS,
    steps.locations: steps_sql.GEOLOCATED_LOCATIONS,
    steps.fetch_payloads: ingestion_sql.REPLAYED_ATTEMPTS,
    steps.screen_payloads: steps_sql.SKIPPED_PULLS,
    steps.tag_readings: steps_sql.WEATHER_READINGS,
    steps.join_feeds: steps_sql.JOINED_FEEDS,
    steps.ingest: ingestion_sql.EXTRACTED_READINGS,
    steps.union_readings: steps_sql.ALL_DELIVERED_ROWS,
    steps.table_shape: steps_sql.RAW_SHAPE,
    steps.profile_schema: steps_sql.RAW_COLUMNS,
    steps.preview: steps_sql.FIRST_RAW_ROWS,
    steps.normalize_labels: steps_sql.NORMALIZED_NAMES,
    steps.apply_aliases: steps_sql.CANONICAL_NAMES,
    steps.distinct_labels: steps_sql.DISTINCT_CITIES,
    steps.parse_timestamps: steps_sql.PARSED_TIMES,
    steps.coerce_numeric: steps_sql.PARSED_NUMBERS,
    steps.drop_bad_timestamps: steps_sql.VALID_TIMESTAMP_ROWS,
    steps.drop_missing_keys: steps_sql.VALID_KEY_ROWS,
    steps.dedup_exact: steps_sql.EXACT_DEDUPED_ROWS,
    steps.dedup_keep_last: steps_sql.LAST_ARRIVALS,
    steps.interpolate_linear: steps_sql.INTERPOLATED_READINGS,
    steps.fill_global_median: steps_sql.MEDIAN_FILLED_READINGS,
    steps.clip_ranges: steps_sql.CLAMPED_READINGS,
    steps.floor_nonnegative: steps_sql.FLOORED_READINGS,
    steps.enforce_at_least: steps_sql.PM10_ADJUSTED_READINGS,
    steps.order_violations: steps_sql.ORDER_VIOLATIONS,
    steps.hourly_grid: steps_sql.HOURLY_GRID,
    steps.fill_gaps: cleaning_sql.CLEAN_READINGS,
    steps.describe_numeric: steps_sql.PUBLISHED_STATISTICS,
    steps.heat_index: steps_sql.HEAT_INDEX,
    steps.sort_readings: steps_sql.PUBLISHED_READINGS,
    steps.write_csv: steps_sql.PUBLISHED_READINGS,
    steps.ensure_database: steps_sql.TABLE_SHAPES,
    steps.write_table: steps_sql.PUBLISHED_READINGS,
    steps.read_table: steps_sql.PUBLISHED_READINGS,
}
