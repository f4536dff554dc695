"""Readers for the landed tables kept as Parquet in one folder.

A folder holds ``yellow_trips`` (monthly trip files, one row per record as
sent, with ``source_file``), ``stored_trips`` (a snapshot of the raw trip
table), ``weather_docs``, ``taxi_zones``, ``permits`` and ``poi_docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW_TRIPS = "yellow_trips"
STORED_TRIPS = "stored_trips"
WEATHER_DOCS = "weather_docs"
TAXI_ZONES = "taxi_zones"
PERMITS = "permits"
POI_DOCS = "poi_docs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, YELLOW_TRIPS)


def stored_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_TRIPS)


def weather_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_DOCS)


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_ZONES)


def permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PERMITS)


def poi_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POI_DOCS)
