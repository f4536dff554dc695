"""Runnable streaming jobs over a folder of landed tables.

Trips arrive as monthly files: the landed trip table is first written out as
one folder per source file, and the streams consume those folders a file at a
time, as they would consume a landing zone. Weather documents and permit
extracts are landed as one folder per month and streamed the same way. Each job runs until the
available files are processed and returns its sink's committed content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.plans.warehouse import ensure_table, read_raw_trips, spread_for_write
from faregate.schemas import LANDED_TRIPS_COLUMNS, LANDED_WEATHER_SCHEMA, PERMITS_SCHEMA, QUARANTINE_SCHEMA
from faregate.session import new_work_dir
from faregate.sources import landed
from faregate.streaming import documents, trips


def land_trip_files(trip_rows: DataFrame, landing_dir: str) -> None:
    """Write landed trip rows as one folder per source file (``source_file=<name>``)."""
    rows = trip_rows.select(*LANDED_TRIPS_COLUMNS)
    spread_for_write(rows, ["source_file"]).write.mode("errorifexists").partitionBy("source_file").parquet(landing_dir)


LANDING_MONTH = "landing_month"


def land_by_month(rows: DataFrame, date_column: str, landing_dir: str) -> None:
    """Write landed documents as one folder per month of ``date_column`` (``landing_month=yyyy-MM``)."""
    month = F.substring(F.col(date_column).cast("string"), 1, 7)
    spread_for_write(rows.withColumn(LANDING_MONTH, month), [LANDING_MONTH]).write.mode("errorifexists").partitionBy(
        LANDING_MONTH
    ).parquet(landing_dir)


def with_landing_month(schema: T.StructType) -> T.StructType:
    """A landed document schema plus the month folder it was landed under."""
    return T.StructType(schema.fields + [T.StructField(LANDING_MONTH, T.StringType())])


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _landed_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    land_trip_files(landed.yellow_trips(spark, tables_dir), f"{work}/landing")
    return trips.landed_trip_stream(spark, f"{work}/landing")


def run_stream_validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_validate_trips")
    stream = _landed_stream(spark, tables_dir, work)
    _await(trips.stream_validate_trips(spark, stream, f"{work}/raw", f"{work}/quarantine", f"{work}/_checkpoints"))
    ensure_table(spark, f"{work}/quarantine", QUARANTINE_SCHEMA)
    return trips.read_stream_quarantine(spark, f"{work}/quarantine")


def run_stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows that the streaming validation appends to the raw trip table."""
    work = new_work_dir(spark, "stream_clean_trips")
    stream = _landed_stream(spark, tables_dir, work)
    _await(trips.stream_validate_trips(spark, stream, f"{work}/raw", f"{work}/quarantine", f"{work}/_checkpoints"))
    return read_raw_trips(spark, f"{work}/raw")


def run_stream_quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_quarantine_reason_counts")
    stream = _landed_stream(spark, tables_dir, work)
    ensure_table(spark, f"{work}/counts", trips.REASON_COUNT_SCHEMA)
    _await([trips.stream_quarantine_reason_counts(stream, f"{work}/counts", f"{work}/_checkpoints")])
    return trips.running_reason_counts(spark, f"{work}/counts")


def run_stream_hourly_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_hourly_zone_pickups")
    stream = _landed_stream(spark, tables_dir, work)
    ensure_table(spark, f"{work}/partials", trips.PARTIAL_SCHEMA, ["batch_id"])
    _await([trips.stream_hourly_zone_pickups(stream, f"{work}/partials", f"{work}/_checkpoints")])
    return trips.hourly_zone_pickups(spark, f"{work}/partials")


def run_stream_weather_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_weather_flatten")
    land_by_month(landed.weather_docs(spark, tables_dir), "start_date", f"{work}/landing")
    stream = documents.document_stream(spark, f"{work}/landing", with_landing_month(LANDED_WEATHER_SCHEMA))
    _await([documents.stream_weather_flatten(stream, f"{work}/hourly", f"{work}/_checkpoints")])
    return documents.read_stream_hourly(spark, f"{work}/hourly")


def run_stream_permit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_permit_events")
    land_by_month(landed.permits(spark, tables_dir), "start_date", f"{work}/landing")
    stream = documents.document_stream(spark, f"{work}/landing", with_landing_month(PERMITS_SCHEMA))
    ensure_table(spark, f"{work}/events", documents.EVENT_SCHEMA, ["batch_id"])
    _await([documents.stream_permit_events(stream, f"{work}/events", f"{work}/_checkpoints")])
    return documents.read_permit_events(spark, f"{work}/events")


__all__ = [
    "LANDING_MONTH",
    "land_by_month",
    "land_trip_files",
    "run_stream_clean_trips",
    "run_stream_hourly_zone_pickups",
    "run_stream_permit_events",
    "run_stream_quarantine_reason_counts",
    "run_stream_validate_trips",
    "run_stream_weather_flatten",
    "with_landing_month",
]
