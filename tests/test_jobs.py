"""Loads, reconciliation, daily runs, backfills and streams on small landed tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from faregate.plans import daily, jobs, repair
from faregate.plans.validation import validate_trips_day, validate_trips_since
from faregate.plans.warehouse import Warehouse, read_quarantine, read_raw_trips, read_raw_weather
from faregate.schemas import LANDED_TRIPS_SCHEMA, LANDED_WEATHER_SCHEMA, RAW_TRIPS_SCHEMA, ZONE_SOURCE_SCHEMA
from faregate.streaming import jobs as streams
from faregate.streaming import trips as stream_trips

CLOCK = dt.datetime(2025, 3, 1, 6, 0, tzinfo=dt.timezone.utc)


def landed_trip(day: dt.date, minute: int, file_month: str | None = None, **changes):
    pickup = dt.datetime.combine(day, dt.time(8, 0)) + dt.timedelta(minutes=minute)
    row = {name: None for name in LANDED_TRIPS_SCHEMA.fieldNames()}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=pickup + dt.timedelta(minutes=12),
        passenger_count=1,
        trip_distance=3.0,
        RatecodeID=1,
        PULocationID=10,
        DOLocationID=20,
        payment_type=1,
        fare_amount=14.0,
        total_amount=18.0,
        source_file=f"yellow_tripdata_{file_month or day.strftime('%Y-%m')}.parquet",
    )
    row.update(changes)
    return row


D1, D2, D3, D4, D5 = (dt.date(2025, 1, d) for d in (1, 2, 3, 4, 5))


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder of landed tables: five January days in states skip, replace, load, nothing, clear."""
    landed_rows = (
        [landed_trip(D1, m) for m in range(5)]
        + [landed_trip(D2, m) for m in range(5)]
        + [landed_trip(D3, m, passenger_count=0) for m in range(4)]
        + [landed_trip(D3, 99)] * 2  # an exact repeat, kept as two rows
        + [landed_trip(D1, 300, file_month="2025-02")]  # a late row in February's file
        + [landed_trip(D2, 5, tpep_dropoff_datetime=None)]
    )
    stored_rows = []
    for day, n in ((D1, 5), (D2, 3), (D5, 2)):
        for r in [landed_trip(day, m) for m in range(n)]:
            r.pop("source_file")
            r.update(partition_date=day, ingestion_date=dt.datetime(2025, 1, 9, 5, 0))
            stored_rows.append(r)
    hourly = {"time": [f"2025-01-01T{h:02d}:00" for h in range(24)], "temperature_2m": [1.0] * 24, "precipitation": [0.0] * 24}
    weather = [
        {"latitude": 40.7, "longitude": -74.0, "generationtime_ms": 1.0, "utc_offset_seconds": 0, "timezone": "GMT",
         "timezone_abbreviation": "GMT", "elevation": 10.0, "hourly_units": None, "hourly": hourly, "start_date": D1, "end_date": D1},
        {"latitude": 95.0, "longitude": -74.0, "generationtime_ms": 2.0, "utc_offset_seconds": 0, "timezone": "",
         "timezone_abbreviation": "GMT", "elevation": 10.0, "hourly_units": None, "hourly": hourly, "start_date": D1, "end_date": D1},
        {"latitude": 40.7, "longitude": -74.0, "generationtime_ms": 3.0, "utc_offset_seconds": 0, "timezone": "GMT",
         "timezone_abbreviation": "GMT", "elevation": 10.0, "hourly_units": None, "hourly": None, "start_date": D1, "end_date": D2},
    ]
    zones = [(10, "Manhattan", "Alpha", "Yellow Zone"), (20, "N/A", "Beta", "Boro Zone"), (30, "Queens", "", "Airports")]
    root = str(tmp_path / "landed")
    spark.createDataFrame(landed_rows, LANDED_TRIPS_SCHEMA).write.parquet(f"{root}/yellow_trips.parquet")
    spark.createDataFrame(stored_rows, RAW_TRIPS_SCHEMA).write.parquet(f"{root}/stored_trips.parquet")
    spark.createDataFrame(weather, LANDED_WEATHER_SCHEMA).write.parquet(f"{root}/weather_docs.parquet")
    spark.createDataFrame(zones, ZONE_SOURCE_SCHEMA).write.parquet(f"{root}/taxi_zones.parquet")
    return root


def test_reconcile_cases(spark, tables):
    got = {r["partition_date"]: (r["stored_rows"], r["incoming_rows"], r["action"]) for r in
           jobs.run_reconcile_partition_counts(spark, tables, "2025-01-01", "2025-01-05").collect()}
    assert got[D1] == (5, 5, "skip")
    assert got[D2] == (3, 6, "replace")
    assert got[D3] == (0, 6, "load")
    assert got[D4] == (0, 0, "load")
    assert got[D5] == (2, 0, "replace")
    assert jobs.run_reconcile_partition_counts(spark, tables, "2025-01-05", "2025-01-01").count() == 0


def test_validation_partition_cleared_when_failures_vanish(spark, tables, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    jobs.restore_raw_trips(spark.read.parquet(f"{tables}/stored_trips.parquet"), wh.raw_trips)
    row = {k: v for k, v in landed_trip(D1, 0, passenger_count=0).items() if k != "source_file"}
    bad = spark.createDataFrame([dict(row, partition_date=D1, ingestion_date=dt.datetime(2025, 1, 9))], RAW_TRIPS_SCHEMA)
    assert validate_trips_day(bad, wh.quarantine, D1, CLOCK).written_rows == 1
    good = read_raw_trips(spark, wh.raw_trips)
    assert validate_trips_day(good, wh.quarantine, D1, CLOCK).written_rows == 0
    assert read_quarantine(spark, wh.quarantine).count() == 0


def test_appended_failures_are_counted_in_the_table(spark, tables, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    raw = jobs.stored_raw_trips(spark, tables)
    first = validate_trips_since(raw, wh.quarantine, D1, CLOCK)
    second = validate_trips_since(raw, wh.quarantine, D1, CLOCK)
    assert first == second and first.written_rows == first.quarantined_rows
    assert read_quarantine(spark, wh.quarantine).count() == 2 * first.written_rows


def test_only_the_latest_load_of_a_day_stays(spark, tables, tmp_path):
    stored = spark.read.parquet(f"{tables}/stored_trips.parquet")
    later = stored.where(F.col("partition_date") == D1).limit(2).withColumn("ingestion_date", F.lit(CLOCK).cast("timestamp"))
    wh = Warehouse(str(tmp_path / "wh"))
    jobs.restore_raw_trips(stored.unionByName(later), wh.raw_trips)
    report = repair.repair_double_loads(spark, wh.raw_trips, wh.path("repaired"))
    assert [(r["partition_date"], r["loads"], r["removed_rows"]) for r in report] == [(D1, 2, 5)]
    counts = {r["partition_date"]: r["count"] for r in read_raw_trips(spark, wh.raw_trips).groupBy("partition_date").count().collect()}
    assert counts == {D1: 2, D2: 3, D5: 2}
    assert repair.repair_double_loads(spark, wh.raw_trips, wh.path("again")) == []


def test_clean_stream_and_quarantine_hold_every_row_once(spark, tables):
    assert streams.run_stream_clean_trips(spark, tables).count() + streams.run_stream_validate_trips(spark, tables).count() == 18


def test_backfill_resumes_to_the_uninterrupted_state(spark, tables, tmp_path):
    args = (spark.read.parquet(f"{tables}/yellow_trips.parquet"), spark.read.parquet(f"{tables}/weather_docs.parquet"),
            spark.read.parquet(f"{tables}/taxi_zones.parquet"))
    stored = spark.read.parquet(f"{tables}/stored_trips.parquet")
    whole, cut = Warehouse(str(tmp_path / "whole")), Warehouse(str(tmp_path / "cut"))
    for wh in (whole, cut):
        jobs.restore_raw_trips(stored, wh.raw_trips)
    daily.backfill(spark, whole, *args, D1, D5, chunk_days=2, clock=CLOCK)
    done = daily.backfill(spark, cut, *args, D1, D5, chunk_days=2, clock=CLOCK, stop_after_chunks=1)
    assert done == [D1, D2]
    rest = daily.backfill(spark, cut, *args, D1, D5, chunk_days=2, clock=CLOCK)
    assert rest == [D3, D4, D5]
    assert daily.backfill(spark, cut, *args, D1, D5, chunk_days=2, clock=CLOCK) == []
    # A finished day that gains landed rows is loaded again, and only that day.
    more = args[0].unionByName(args[0].where(F.col("tpep_pickup_datetime").cast("date") == D3).limit(1))
    assert daily.backfill(spark, cut, more, *args[1:], D1, D5, clock=CLOCK) == [D3]
    assert daily.backfill(spark, cut, *args, D1, D5, clock=CLOCK) == [D3]
    a = sorted(tuple(r) for r in daily.backfill_summary(spark, whole, D1, D5).collect())
    b = sorted(tuple(r) for r in daily.backfill_summary(spark, cut, D1, D5).collect())
    assert a == b
    by_day = {r[0]: r for r in a}
    assert by_day[D3] == (D3, 6, 4, 0, 0) and by_day[D5] == (D5, 0, 0, 0, 0)
    assert by_day[D1][3] == 2 and by_day[D1][4] == 1
    q_a = sorted(tuple(r)[:4] for r in read_quarantine(spark, whole.quarantine).collect())
    q_b = sorted(tuple(r)[:4] for r in read_quarantine(spark, cut.quarantine).collect())
    assert q_a == q_b
    assert read_raw_weather(spark, whole.raw_weather).count() == 2


def test_stream_validation_survives_restart(spark, tables, tmp_path):
    work = str(tmp_path / "stream")
    streams.land_trip_files(spark.read.parquet(f"{tables}/yellow_trips.parquet"), f"{work}/landing")
    stream = stream_trips.landed_trip_stream(spark, f"{work}/landing")
    for q in stream_trips.stream_validate_trips(spark, stream, f"{work}/raw", f"{work}/q", f"{work}/ck"):
        q.awaitTermination()
    # A second start on the same checkpoints finds nothing new and writes nothing again.
    for q in stream_trips.stream_validate_trips(spark, stream, f"{work}/raw", f"{work}/q", f"{work}/ck"):
        q.awaitTermination()
    quarantined = stream_trips.read_stream_quarantine(spark, f"{work}/q")
    assert quarantined.count() == 4
    clean = spark.read.parquet(f"{work}/raw")
    assert clean.count() == 18 - 4
