"""Jobs whose output carries the run clock: their clock-free columns compared with DuckDB."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from faregate.plans import jobs
from faregate.schemas import TRIP_SOURCE_COLUMNS, WEATHER_DOC_SCHEMA
from faregate.sources.zones import LANDED_ZONES_SQL
from faregate.streaming import jobs as streams
from faregate.streaming.trips import STREAM_QUARANTINE_REASON_COUNTS_SQL
from tests.compare import assert_same_rows

D = "2025-01-01"
RAW_COLUMNS = TRIP_SOURCE_COLUMNS + ["partition_date"]


def test_load_trips_day_rows(spark, duck, data_dir):
    got = jobs.run_load_trips_day(spark, data_dir, D).select(*RAW_COLUMNS).collect()
    sql = f"SELECT * FROM ({jobs.LOADED_RANGE_ROWS_SQL.format(first=D, last=D)}) WHERE partition_date = DATE '{D}'"
    assert_same_rows(got, duck.execute(sql).fetchall(), "load_trips_day")


def test_load_trips_range_rows(spark, duck, data_dir):
    got = jobs.run_load_trips_range(spark, data_dir).select(*RAW_COLUMNS).collect()
    sql = jobs.LOADED_RANGE_ROWS_SQL.format(first="2025-01-01", last="2025-06-30")
    assert_same_rows(got, duck.execute(sql).fetchall(), "load_trips_range")


def _reason_counts(df, keys=("ingestion_date", "failure_reason")):
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).collect()


def test_weather_and_zone_jobs(spark, duck, data_dir):
    nine = ", ".join(WEATHER_DOC_SCHEMA.fieldNames())
    loaded = jobs.run_load_weather_day(spark, data_dir, D).select(*WEATHER_DOC_SCHEMA.fieldNames(), "partition_date").collect()
    assert_same_rows(
        loaded,
        duck.execute(f"SELECT {nine}, start_date FROM weather_docs WHERE start_date = DATE '{D}' AND end_date = DATE '{D}'").fetchall(),
        "load_weather_day",
    )
    weather = jobs.run_validate_weather_day(spark, data_dir, D).select("source_table", "failure_reason", "ingestion_date").collect()
    assert_same_rows(weather, duck.execute(jobs.VALIDATED_WEATHER_SQL.format(first=D, last=D)).fetchall(), "validate_weather_day")
    zones = jobs.run_replace_zones(spark, data_dir).drop("ingestion_date").collect()
    assert_same_rows(zones, duck.execute(f"SELECT * FROM {LANDED_ZONES_SQL}").fetchall(), "replace_zones")
    bad = jobs.run_validate_zones(spark, data_dir).select("source_table", "failure_reason").collect()
    assert_same_rows(bad, duck.execute(jobs.VALIDATED_ZONES_SQL).fetchall(), "validate_zones")


def test_daily_run_partitions(spark, duck, data_dir):
    got = jobs.run_daily_run(spark, data_dir, D)
    rows = got.select("source_table", "failure_reason", "ingestion_date").collect()
    trips_weather = [r for r in rows if r["source_table"] != "raw.taxi_zones"]
    zones = [(r["source_table"], r["failure_reason"]) for r in rows if r["source_table"] == "raw.taxi_zones"]
    expected = duck.execute(jobs.VALIDATED_RANGE_TRIPS_SQL.format(first=D, last=D)).fetchall()
    expected += duck.execute(jobs.VALIDATED_WEATHER_SQL.format(first=D, last=D)).fetchall()
    assert_same_rows(trips_weather, expected, "daily_run trips and weather")
    assert_same_rows(zones, duck.execute(jobs.VALIDATED_ZONES_SQL).fetchall(), "daily_run zones")


def test_backfill_days_counts(spark, duck, data_dir):
    first, last = "2025-01-01", "2025-01-31"
    got = {r["day"]: tuple(r)[1:] for r in jobs.run_backfill_days(spark, data_dir, first, last).collect()}
    loaded = Counter(r[0] for r in duck.execute(f"SELECT partition_date FROM ({jobs.LOADED_RANGE_ROWS_SQL.format(first=first, last=last)})").fetchall())
    trips_q = Counter(r[2] for r in duck.execute(jobs.VALIDATED_RANGE_TRIPS_SQL.format(first=first, last=last)).fetchall())
    weather = Counter(
        r[0] for r in duck.execute(
            f"SELECT start_date FROM weather_docs WHERE start_date = end_date AND start_date BETWEEN DATE '{first}' AND DATE '{last}'"
        ).fetchall()
    )
    weather_q = Counter(r[2] for r in duck.execute(jobs.VALIDATED_WEATHER_SQL.format(first=first, last=last)).fetchall())
    assert len(got) == 31
    for day, (trip_rows, trips_quarantined, weather_rows, weather_quarantined) in got.items():
        assert (trip_rows, trips_quarantined, weather_rows, weather_quarantined) == (
            loaded[day], trips_q[day], weather[day], weather_q[day]
        ), day


def test_stream_validation_matches_batch(spark, duck, data_dir):
    got = _reason_counts(streams.run_stream_validate_trips(spark, data_dir), ("failure_reason",))
    assert_same_rows(got, duck.execute(STREAM_QUARANTINE_REASON_COUNTS_SQL).fetchall(), "stream_validate_trips")
