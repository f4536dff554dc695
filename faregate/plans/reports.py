"""All reports by name, and their export as CSV for people who work with spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faregate.operators import (
    approx,
    dependencies,
    exploration,
    graph,
    models,
    permits,
    pois,
    quality_reports,
    raw_history,
    trip_reports,
    weather,
)
from faregate.plans import completeness, curated, neighbour_check, profiles
from faregate.plans.landing import export_table, read_csv_table
from faregate.session import new_work_dir

REPORTS = {
    "quarantine_reason_counts": quality_reports.run_quarantine_reason_counts,
    "rule_failure_counts": quality_reports.run_rule_failure_counts,
    "quarantine_restore_trips": quality_reports.run_quarantine_restore_trips,
    "quarantine_rate_by_zone": quality_reports.run_quarantine_rate_by_zone,
    "weather_quarantine_reason_counts": quality_reports.run_weather_quarantine_reason_counts,
    "partition_load_history": raw_history.run_partition_load_history,
    "profile_columns": exploration.run_profile_columns,
    "null_profile_by_month": exploration.run_null_profile_by_month,
    "filter_any_null": exploration.run_filter_any_null,
    "filter_positive_trips": exploration.run_filter_positive_trips,
    "filter_negative_fares": exploration.run_filter_negative_fares,
    "fare_iqr": exploration.run_fare_iqr,
    "fare_outliers_iqr": exploration.run_fare_outliers_iqr,
    "fare_quartiles_by_day": exploration.run_fare_quartiles_by_day,
    "preview_rows": exploration.run_preview_rows,
    "late_trip_rows": exploration.run_late_trip_rows,
    "duplicate_trip_rows": exploration.run_duplicate_trip_rows,
    "conform_trips_schema": exploration.run_conform_trips_schema,
    "sample_trips": exploration.run_sample_trips,
    "trips_with_zones": trip_reports.run_trips_with_zones,
    "daily_zone_pickups": trip_reports.run_daily_zone_pickups,
    "zone_pair_flows": trip_reports.run_zone_pair_flows,
    "airport_trips_daily": trip_reports.run_airport_trips_daily,
    "trip_duration_percentiles": trip_reports.run_trip_duration_percentiles,
    "payment_mix_daily": trip_reports.run_payment_mix_daily,
    "tip_rate_by_borough": trip_reports.run_tip_rate_by_borough,
    "vendor_daily_revenue": trip_reports.run_vendor_daily_revenue,
    "zone_lookup_gaps": trip_reports.run_zone_lookup_gaps,
    "hourly_trips_weather": trip_reports.run_hourly_trips_weather,
    "curated_weather_hours": curated.run_curated_weather_hours,
    "curated_trips": curated.run_curated_trips,
    "profile_trip_range": profiles.run_profile_trip_range,
    "column_dependencies": dependencies.run_column_dependencies,
    "incomplete_trip_days": completeness.run_incomplete_trip_days,
    "weather_neighbour_check": neighbour_check.run_weather_neighbour_check,
    "borough_daily_mart": curated.run_borough_daily_mart,
    "weather_doc_coverage": weather.run_weather_doc_coverage,
    "weather_doc_duplicates": weather.run_weather_doc_duplicates,
    "weather_daily_summary": weather.run_weather_daily_summary,
    "permit_events": permits.run_permit_events,
    "permits_by_day_borough": permits.run_permits_by_day_borough,
    "trips_during_permits": permits.run_trips_during_permits,
    "flatten_pois": pois.run_flatten_pois,
    "pois_by_area_kind": pois.run_pois_by_area_kind,
    "approx_fare_quartiles": approx.run_approx_fare_quartiles,
    "approx_distinct_zone_pairs_daily": approx.run_approx_distinct_zone_pairs_daily,
    "approx_top_pickup_zones": approx.run_approx_top_pickup_zones,
    "zone_flow_rank": graph.run_zone_flow_rank,
    "fare_model": models.run_fare_model,
    "trip_anomaly_scores": models.run_trip_anomaly_scores,
    "demand_forecast_zone_hour": models.run_demand_forecast_zone_hour,
}

DEFAULT_REPORTS = (
    "airport_trips_daily",
    "daily_zone_pickups",
    "hourly_trips_weather",
    "payment_mix_daily",
    "permit_events",
    "permits_by_day_borough",
    "pois_by_area_kind",
    "quarantine_reason_counts",
    "tip_rate_by_borough",
    "trip_duration_percentiles",
    "vendor_daily_revenue",
    "weather_daily_summary",
    "zone_pair_flows",
)


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str, names: Sequence[str] = DEFAULT_REPORTS) -> DataFrame:
    """Write each report to a new folder under ``out_dir`` as CSV with a header.

    Returns the columns and rows of each, counted in the files. An unknown name is an
    error before anything is written.
    """
    unknown = set(names) - set(REPORTS)
    if unknown:
        raise ValueError(f"no report is called {', '.join(sorted(unknown))}")
    written = []
    for name in dict.fromkeys(names):
        path = f"{out_dir.rstrip('/')}/{name}"
        # Rebalanced, so that a small report is one file and a large one has many writers.
        export_table(REPORTS[name](spark, tables_dir).hint("rebalance"), path, "csv")
        table = read_csv_table(spark, path)
        written.append((name, len(table.columns), table.count()))
    return spark.createDataFrame(written, "report string, columns bigint, rows bigint")


def run_export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the usual reports; returns what was written."""
    return export_reports(spark, tables_dir, new_work_dir(spark, "reports"))
