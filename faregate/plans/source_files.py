"""Load a folder of downloaded source files into the landing tables that all jobs read.

The folder is laid out as downloads are usually kept:

    trips/    yellow_tripdata_2025-01.parquet, ..., in any subfolders
    geo/      taxi_zone_lookup.csv
    weather/  JSON documents; the dates asked for are in the path, as in
              openmeteo_hourly_2025-01-01_2025-01-31.json
    events/   permitted events as JSON records or arrays of them
    pois/     JSON documents; without an ``area`` and ``fetched_at`` of its own, a document
              takes them from its file: osm_pois_manhattan.json, and the time it was written

JSON files have a document on every line, or with ``whole_files`` one in each file.

Each of these may also be a folder of part files with that name. A file that can't be
read, or whose name lacks what the table needs, fails the load.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.stats import missing
from faregate.schemas import LANDED_WEATHER_SCHEMA, POI_DOCS_SCHEMA, TRIP_SOURCE_SCHEMA, conform, floating_columns
from faregate.sources import landed
from faregate.sources.documents import read_permits_json, read_poi_json, read_weather_json
from faregate.sources.zones import read_zone_csv

log = logging.getLogger(__name__)

MONTH_FILE = r"yellow_tripdata_\d{4}-\d{2}\.parquet"
DATES = r"/weather/.*?(\d{4}-\d{2}-\d{2})\D+(\d{4}-\d{2}-\d{2})"
AREA = r"osm_pois_([^/]+)\.json"
REPORT = "table_name string, rows bigint, null_values bigint"


def _from_path(pattern: str, group: int) -> Column:
    """A part of the path of a record's file; a path without it fails the job."""
    path = F.col("_metadata.file_path")
    found = F.regexp_extract(path, pattern, group)
    return F.when(found != "", found).otherwise(F.raise_error(F.concat(F.lit("the name lacks what the table needs: "), path)))


def read_trip_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All monthly trip files under a folder by name, each fitted to the declared schema by itself."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    month = F.regexp_extract("path", f"^(.*{MONTH_FILE})", 1)
    files = [r[0] for r in listed.select(month.alias("file")).distinct().orderBy("file").collect()]  # one row per month
    if not files or not files[0]:
        raise ValueError(f"{folder} has no trip files, or some that aren't named by a month")
    months: dict[str, DataFrame] = {}
    for file in files:
        name, rows = file.rsplit("/")[-1].split("=")[-1], conform(spark.read.parquet(file), TRIP_SOURCE_SCHEMA, nan_to_null=False)
        months[name] = months[name].unionByName(rows) if name in months else rows
    return months


def write_trip_months(months: dict[str, DataFrame], path: str) -> None:
    """Write a new table of trips with a partition for each month file.

    Each month goes straight to its folder: one write of them all would sort every task's rows by month first.
    """
    first = next(iter(months.values()))
    first.limit(0).withColumn("source_file", F.lit("")).write.mode("errorifexists").partitionBy("source_file").parquet(path)
    for name, rows in months.items():
        rows.write.mode("errorifexists").parquet(f"{path}/source_file={name}")


def read_weather_files(spark: SparkSession, folder: str, whole_files: bool) -> DataFrame:
    """Weather documents with the dates that they were asked for."""
    docs = read_weather_json(spark, folder, whole_files)
    dates = {"start_date": _from_path(DATES, 1).cast("date"), "end_date": _from_path(DATES, 2).cast("date")}
    return docs.withColumns(dates).select(*LANDED_WEATHER_SCHEMA.fieldNames())


def read_poi_files(spark: SparkSession, folder: str, whole_files: bool) -> DataFrame:
    """Points of interest with the area asked for and the time of the answer."""
    area = F.coalesce("area", F.initcap(F.translate(_from_path(AREA, 1), "_", " ")))
    fetched = F.coalesce("fetched_at", F.col("_metadata.file_modification_time"))
    docs = read_poi_json(spark, folder, whole_files)
    return docs.withColumns({"area": area, "fetched_at": fetched}).select(*POI_DOCS_SCHEMA.fieldNames())


def count_missing(table: DataFrame) -> Column:
    """How many values of all columns are NULL or NaN."""
    floating = floating_columns(table)
    return sum((F.count_if(missing(F.col(f"`{c}`"), c in floating)) for c in table.columns), F.lit(0))


def load_source_folder(spark: SparkSession, folder: str, tables_dir: str, whole_files: bool = False) -> DataFrame:
    """Write the five landing tables to a new folder; returns the rows and missing values that each then holds.

    Trips are kept apart by month file, so that a daily run reads only its month. Missing-value
    tokens of the zone lookup become NULL; all other values stay as they were sent. After a
    failed load, load again into another folder.
    """
    root = folder.rstrip("/")
    tables = {
        landed.TAXI_ZONES: read_zone_csv(spark, f"{root}/geo/taxi_zone_lookup.csv"),
        landed.WEATHER_DOCS: read_weather_files(spark, f"{root}/weather", whole_files),
        landed.PERMITS: read_permits_json(spark, f"{root}/events", whole_files),
        landed.POI_DOCS: read_poi_files(spark, f"{root}/pois", whole_files),
    }
    write_trip_months(read_trip_files(spark, f"{root}/trips"), landed.table_path(tables_dir, landed.YELLOW_TRIPS))
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(landed.table_path(tables_dir, name))
    report = []
    for name in (landed.YELLOW_TRIPS, *tables):
        table = landed.read_table(spark, tables_dir, name)
        report.append((name, *table.agg(F.count(F.lit(1)), count_missing(table)).first()))
        log.info("loaded %s: %d rows, %d missing values", *report[-1])
    return spark.createDataFrame(report, REPORT)
