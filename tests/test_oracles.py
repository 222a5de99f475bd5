"""Spark queries against reference SQL run by DuckDB on the sf0.01 tables."""

import pytest

from cityscope.plans import census, composite, metrics, osm, weather, yearly
from tests.oracle import assert_same

CASES = [
    ("clean_weather_files", weather.clean_weather_files, weather.CLEAN_WEATHER_FILES_SQL),
    ("dedupe_weather_readings", weather.dedupe_weather_readings, weather.DEDUPE_WEATHER_READINGS_SQL),
    ("city_daily_weather", weather.city_daily_weather, weather.CITY_DAILY_WEATHER_SQL),
    ("heat_stress_days", weather.heat_stress_days, weather.HEAT_STRESS_DAYS_SQL),
    ("rainfall_monthly_by_city", weather.rainfall_monthly_by_city, weather.RAINFALL_MONTHLY_BY_CITY_SQL),
    ("wind_rose", weather.wind_rose, weather.WIND_ROSE_SQL),
    ("weather_region_codes", weather.weather_region_codes, weather.WEATHER_REGION_CODES_SQL),
    ("late_readings", weather.late_readings, weather.LATE_READINGS_SQL),
    ("uvi_yearly_index", yearly.uvi_yearly_index, yearly.UVI_YEARLY_INDEX_SQL),
    ("clean_census", census.clean_census, census.CLEAN_CENSUS_ROWS_SQL),
    ("census_quarantine", census.census_quarantine, census.CENSUS_QUARANTINE_SQL),
    ("flood_risk_resolved", census.flood_risk_resolved, census.FLOOD_RISK_RESOLVED_SQL),
    ("metric_period_aggregates", metrics.metric_period_aggregates, metrics.METRIC_PERIOD_AGGREGATES_SQL),
    ("late_metric_datapoints", metrics.late_metric_datapoints, metrics.LATE_METRIC_DATAPOINTS_SQL),
    ("metrics_daily_summary", metrics.metrics_daily_summary, metrics.METRICS_DAILY_SUMMARY_SQL),
    ("threshold_alarms", metrics.threshold_alarms, metrics.THRESHOLD_ALARMS_SQL),
    ("latest_node_versions", osm.latest_node_versions, osm.LATEST_NODE_VERSIONS_SQL),
    ("grid_node_counts", osm.grid_node_counts, osm.GRID_NODE_COUNTS_SQL),
    ("uvi_grid_index", osm.uvi_grid_index, osm.UVI_GRID_INDEX_SQL),
    ("dangling_way_refs", osm.dangling_way_refs, osm.DANGLING_WAY_REFS_SQL),
    ("city_monthly_climatology", weather.city_monthly_climatology, weather.CITY_MONTHLY_CLIMATOLOGY_SQL),
    ("city_weekly_weather", weather.city_weekly_weather, weather.CITY_WEEKLY_WEATHER_SQL),
    ("temperature_anomaly", weather.temperature_anomaly, weather.TEMPERATURE_ANOMALY_SQL),
    ("weather_condition_counts", weather.weather_condition_counts, weather.WEATHER_CONDITION_COUNTS_SQL),
    ("hottest_cities_top10", weather.hottest_cities_top10, weather.HOTTEST_CITIES_TOP10_SQL),
    ("reading_gaps", weather.reading_gaps, weather.READING_GAPS_SQL),
    ("current_conditions_upsert", weather.current_conditions_upsert, weather.CURRENT_CONDITIONS_UPSERT_SQL),
    ("land_weather_payloads", weather.land_weather_payloads, weather.LAND_WEATHER_PAYLOADS_SQL),
    ("uvi_yearly_seeded", yearly.uvi_yearly_seeded, yearly.UVI_YEARLY_SEEDED_SQL),
    ("yearly_census_coverage", yearly.yearly_census_coverage, yearly.YEARLY_CENSUS_COVERAGE_SQL),
    ("validate_yearly_index", yearly.validate_yearly_index, yearly.VALIDATE_YEARLY_INDEX_SQL),
    ("densify_census_years", census.densify_census_years, census.DENSIFY_CENSUS_YEARS_SQL),
    ("census_population_growth", census.census_population_growth, census.CENSUS_POPULATION_GROWTH_SQL),
    ("unmatched_region_years", census.unmatched_region_years, census.UNMATCHED_REGION_YEARS_SQL),
    ("rain_flood_population_index", census.rain_flood_population_index, census.RAIN_FLOOD_POPULATION_INDEX_SQL),
    ("uvi_composite_index", composite.uvi_composite_index, composite.UVI_COMPOSITE_INDEX_SQL),
    ("publish_composite_scores", composite.publish_composite_scores, composite.PUBLISH_COMPOSITE_SCORES_SQL),
    ("cpu_rolling_average", metrics.cpu_rolling_average, metrics.CPU_ROLLING_AVERAGE_SQL),
    ("alarm_episodes", metrics.alarm_episodes, metrics.ALARM_EPISODES_SQL),
    ("alarm_state_timeline", metrics.alarm_state_timeline, metrics.ALARM_STATE_TIMELINE_SQL),
    ("merge_node_versions", osm.merge_node_versions, osm.LATEST_NODE_VERSIONS_SQL),
    ("node_tag_counts", osm.node_tag_counts, osm.NODE_TAG_COUNTS_SQL),
    ("way_coordinates", osm.way_coordinates, osm.WAY_COORDINATES_SQL),
    ("way_lengths_by_highway", osm.way_lengths_by_highway, osm.WAY_LENGTHS_BY_HIGHWAY_SQL),
    ("extract_london_box", osm.extract_london_box, osm.EXTRACT_LONDON_BOX_SQL),
    ("incomplete_relations", osm.incomplete_relations, osm.INCOMPLETE_RELATIONS_SQL),
    ("weather_field_types", weather.weather_field_types, weather.WEATHER_FIELD_TYPES_SQL),
    ("weather_quarantine", weather.weather_quarantine, weather.WEATHER_QUARANTINE_SQL),
    ("ingestion_throughput", weather.ingestion_throughput, weather.INGESTION_THROUGHPUT_SQL),
    ("coordinate_drift", weather.coordinate_drift, weather.COORDINATE_DRIFT_SQL),
    ("stage_row_counts", yearly.stage_row_counts, yearly.STAGE_ROW_COUNTS_SQL),
    ("register_yearly_table", yearly.register_yearly_table, yearly.REGISTER_YEARLY_TABLE_SQL),
    ("ingest_osm_nodes", osm.ingest_osm_nodes, osm.INGEST_OSM_NODES_SQL),
    ("compact_node_table", osm.compact_node_table, osm.COMPACT_NODE_TABLE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, folder, name, query, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(query(spark, tables), tables, sql, rel=1e-9, abs_=1e-6)
