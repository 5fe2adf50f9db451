"""Each report job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from gridspark.plans import backfill, batch_summary, investigations, live_quality, loads, operations, warehouse
from tests.compare import duckdb_rows, same_rows

CASES = [
    ("hourly_consumption_stats", warehouse.hourly_consumption_stats,
     warehouse.HOURLY_CONSUMPTION_STATS_SQL),
    ("daily_node_consumption", warehouse.daily_node_consumption, warehouse.DAILY_NODE_CONSUMPTION_SQL),
    ("daily_region_generation", warehouse.daily_region_generation,
     warehouse.DAILY_REGION_GENERATION_SQL),
    ("node_consumption_stats", warehouse.node_consumption_stats, warehouse.NODE_CONSUMPTION_STATS_SQL),
    ("historical_alert_scan", warehouse.historical_alert_scan, warehouse.HISTORICAL_ALERT_SCAN_SQL),
    ("orphan_readings", warehouse.orphan_readings, warehouse.ORPHAN_READINGS_SQL),
    ("table_row_counts", warehouse.table_row_counts, warehouse.TABLE_ROW_COUNTS_SQL),
    ("region_capacity_totals", warehouse.region_capacity_totals, warehouse.REGION_CAPACITY_TOTALS_SQL),
    ("alert_resolution_stats", warehouse.alert_resolution_stats, warehouse.ALERT_RESOLUTION_STATS_SQL),
    ("detected_vs_logged_alerts", warehouse.detected_vs_logged_alerts,
     warehouse.DETECTED_VS_LOGGED_ALERTS_SQL),
    ("key_violations", warehouse.key_violations, warehouse.KEY_VIOLATIONS_SQL),
    ("latest_day_per_node", warehouse.latest_day_per_node, warehouse.LATEST_DAY_PER_NODE_SQL),
    ("rolling_7day_consumption", warehouse.rolling_7day_consumption,
     warehouse.ROLLING_7DAY_CONSUMPTION_SQL),
    ("anomaly_count", warehouse.anomaly_count, warehouse.ANOMALY_COUNT_SQL),
    ("duplicate_readings_report", warehouse.duplicate_readings_report,
     warehouse.DUPLICATE_READINGS_REPORT_SQL),
    ("daily_renewable_share", warehouse.daily_renewable_share, warehouse.DAILY_RENEWABLE_SHARE_SQL),
    ("regional_daily_summary_landed", batch_summary.regional_daily_summary_landed,
     warehouse.REGIONAL_DAILY_SUMMARY_LANDED_SQL),
    ("hourly_node_summary", loads.hourly_node_summary, warehouse.HOURLY_NODE_SUMMARY_SQL),
    ("hourly_node_counts", loads.hourly_node_counts, warehouse.HOURLY_NODE_COUNTS_SQL),
    ("outage_episodes", warehouse.outage_episodes, warehouse.OUTAGE_EPISODES_SQL),
    ("demand_spikes", warehouse.demand_spikes, warehouse.DEMAND_SPIKES_SQL),
    ("alert_history_lookup", loads.alert_history_lookup, warehouse.ALERT_HISTORY_LOOKUP_SQL),
    ("latest_landed_events", warehouse.latest_landed_events, warehouse.LATEST_LANDED_EVENTS_SQL),
    ("generation_moving_avg", warehouse.generation_moving_avg, warehouse.GENERATION_MOVING_AVG_SQL),
    ("top_outage_nodes", warehouse.top_outage_nodes, warehouse.TOP_OUTAGE_NODES_SQL),
    ("zscore_anomalies", warehouse.zscore_anomalies, warehouse.ZSCORE_ANOMALIES_SQL),
    ("zscore_anomalies_abs", warehouse.zscore_anomalies_abs, warehouse.ZSCORE_ANOMALIES_ABS_SQL),
    ("anomaly_severity", warehouse.anomaly_severity, warehouse.ANOMALY_SEVERITY_SQL),
    ("top_spikes", warehouse.top_spikes, warehouse.TOP_SPIKES_SQL),
    ("utilisation_bands", warehouse.utilisation_bands, warehouse.UTILISATION_BANDS_SQL),
    ("decommission_candidates", warehouse.decommission_candidates,
     warehouse.DECOMMISSION_CANDIDATES_SQL),
    ("underutilised_nodes", warehouse.underutilised_nodes, warehouse.UNDERUTILISED_NODES_SQL),
    ("consumption_surges", warehouse.consumption_surges, warehouse.CONSUMPTION_SURGES_SQL),
    ("generation_moving_avg_joined", warehouse.generation_moving_avg_joined,
     warehouse.GENERATION_MOVING_AVG_JOINED_SQL),
    ("historical_overvoltage_scan", warehouse.historical_overvoltage_scan,
     warehouse.HISTORICAL_OVERVOLTAGE_SCAN_SQL),
    ("readings_batch_parse", batch_summary.readings_batch_parse,
     batch_summary.READINGS_BATCH_PARSE_SQL),
    ("regional_daily_summary", batch_summary.regional_daily_summary,
     batch_summary.REGIONAL_DAILY_SUMMARY_SQL),
    ("top_renewable_generators", batch_summary.top_renewable_generators,
     batch_summary.TOP_RENEWABLE_GENERATORS_SQL),
    ("readings_csv_load_lenient", loads.readings_csv_load_lenient,
     loads.READINGS_CSV_LOAD_LENIENT_SQL),
    ("clean_readings", loads.clean_readings, loads.CLEAN_READINGS_SQL),
    ("readings_table_layout", loads.readings_table_layout, loads.READINGS_TABLE_LAYOUT_SQL),
    ("landed_csv_round_trip", loads.landed_csv_round_trip, loads.LANDED_CSV_ROUND_TRIP_SQL),
    ("alert_reading_context", investigations.alert_reading_context, investigations.ALERT_READING_CONTEXT_SQL),
    ("regional_outage_timeline", investigations.regional_outage_timeline,
     investigations.REGIONAL_OUTAGE_TIMELINE_SQL),
    ("node_reporting_gaps", investigations.node_reporting_gaps, investigations.NODE_REPORTING_GAPS_SQL),
    ("node_registry_history", investigations.node_registry_history, investigations.NODE_REGISTRY_HISTORY_SQL),
    ("readings_backfill", backfill.readings_backfill, backfill.READINGS_BACKFILL_SQL),
    ("late_window_corrections", live_quality.late_window_corrections, live_quality.LATE_WINDOW_CORRECTIONS_SQL),
    ("window_alert_latency", live_quality.window_alert_latency, live_quality.WINDOW_ALERT_LATENCY_SQL),
    ("daily_consumption_restatements", operations.daily_consumption_restatements,
     operations.DAILY_CONSUMPTION_RESTATEMENTS_SQL),
    ("hourly_load_series", operations.hourly_load_series, operations.HOURLY_LOAD_SERIES_SQL),
    ("regional_operations_report", operations.regional_operations_report,
     operations.REGIONAL_OPERATIONS_REPORT_SQL),
    ("node_health_scorecard", warehouse.node_health_scorecard, warehouse.NODE_HEALTH_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, folder):
    import os
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), folder)
    result = job(spark, root)
    columns, expected = duckdb_rows(root, sql)
    assert result.columns == columns
    problem = same_rows([tuple(r) for r in result.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_refresh_equals_full_build(spark, folder):
    import os
    from gridspark.plans import refresh
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), folder)
    refreshed = refresh.hourly_summary_refresh(spark, root)
    columns, expected = duckdb_rows(root, warehouse.HOURLY_NODE_SUMMARY_SQL)
    assert refreshed.columns == columns
    problem = same_rows([tuple(r) for r in refreshed.collect()], expected)
    assert problem is None, problem
