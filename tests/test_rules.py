"""Boundary cases of the quality rules, the split and the quarantine envelope, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from faregate.functions.timecols import duration_minutes, hour_floor, month_text
from faregate.schemas import RAW_TRIPS_SCHEMA, RAW_WEATHER_SCHEMA, RAW_ZONES_SCHEMA

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def trip(**changes):
    """A valid raw trip row; keyword arguments change single fields."""
    row = {name: None for name in RAW_TRIPS_SCHEMA.fieldNames()}
    row.update(
        VendorID=1,
        tpep_pickup_datetime=T0,
        tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
        passenger_count=1,
        trip_distance=2.0,
        RatecodeID=1,
        PULocationID=10,
        DOLocationID=20,
        payment_type=1,
        fare_amount=12.0,
        total_amount=15.0,
        partition_date=dt.date(2025, 1, 1),
        ingestion_date=dt.datetime(2025, 1, 2, 5, 0, tzinfo=dt.timezone.utc),
    )
    row.update(changes)
    return row


def weather_row(**changes):
    row = {name: None for name in RAW_WEATHER_SCHEMA.fieldNames()}
    row.update(
        latitude=40.7,
        longitude=-74.0,
        timezone="GMT",
        hourly={"time": ["2025-01-01T00:00"], "temperature_2m": [1.0], "precipitation": [0.0]},
        partition_date=dt.date(2025, 1, 1),
    )
    row.update(changes)
    return row


def test_zone_schema_has_load_column():
    assert RAW_ZONES_SCHEMA.fieldNames()[-1] == "ingestion_date"


def test_hour_floor_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on the spring-forward day does not exist in that zone, but is a valid wall-clock value here.
        row = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t").select(hour_floor(F.col("t")).alias("h")).first()
        assert row["h"] == dt.datetime(2025, 3, 9, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_durations_and_months_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2025-03-09 01:30:59.75' AS s, timestamp_ntz'2025-03-09 02:30:00.250001' AS e, "
            "timestamp_ntz'2025-11-02 01:59:00' AS m"
        )
        row = df.select(duration_minutes(F.col("s"), F.col("e")).alias("d"), month_text(F.col("m")).alias("mon")).first()
        assert row["d"] == pytest.approx(3540.500001 / 60, abs=1e-12)
        assert row["mon"] == "2025-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
