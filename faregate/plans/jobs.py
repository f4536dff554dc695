"""Runnable jobs over a folder of landed tables.

Each ``run_*`` function takes a session and the folder holding the landed
tables, runs its job against a fresh warehouse under the cluster's shared
folder (``spark.checkpoint.dir``) and returns the resulting rows as a
DataFrame. ``stored_trips`` is the raw trip table as it stood before the run:
validations read it in place, and loads start from the days they can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.timecols import as_date
from faregate.operators.quality import (
    TRIP_REASONS_SQL,
    TRIPS_TABLE,
    WEATHER_REASONS_SQL,
    WEATHER_TABLE,
    ZONE_REASONS_SQL,
    ZONES_TABLE,
    nan_sql,
)
from faregate.operators.quality_reports import one_day_weather_as_loaded
from faregate.plans import daily, loads, repair, validation
from faregate.plans.warehouse import (
    QUARANTINE_PARTITIONS,
    Warehouse,
    ensure_table,
    read_quarantine,
    read_raw_trips,
    read_raw_weather,
    read_raw_zones,
    run_clock,
    spread_for_write,
)
from faregate.schemas import QUARANTINE_SCHEMA, RAW_TRIPS_SCHEMA, TRIP_SOURCE_COLUMNS, conform
from faregate.session import new_work_dir
from faregate.sources import landed
from faregate.sources.zones import LANDED_ZONES_SQL, landed_zones

DEFAULT_DAY = "2025-01-01"
DEFAULT_LAST_DAY = "2025-01-31"


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(new_work_dir(spark, purpose))


def restore_raw_trips(stored: DataFrame, raw_path: str) -> None:
    """Write a snapshot of the raw trip table as a new day-partitioned table, rows as they are."""
    rows = conform(stored, RAW_TRIPS_SCHEMA, nan_to_null=False)
    spread_for_write(rows, ["partition_date"]).write.mode("errorifexists").partitionBy("partition_date").parquet(raw_path)


def stored_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table before the run, read in place."""
    return conform(landed.stored_trips(spark, tables_dir), RAW_TRIPS_SCHEMA, nan_to_null=False)


def _warehouse_with_days(spark: SparkSession, tables_dir: str, purpose: str, first: str, last: str) -> Warehouse:
    """A fresh warehouse whose raw trip table holds the stored days ``first``..``last``."""
    wh = fresh_warehouse(spark, purpose)
    days = F.col("partition_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    restore_raw_trips(landed.stored_trips(spark, tables_dir).where(days), wh.raw_trips)
    ensure_table(spark, wh.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    return wh


def run_load_trips_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load one pickup day; returns the raw table's rows for that day after the run."""
    wh = _warehouse_with_days(spark, tables_dir, "load_trips_day", day, day)
    loads.load_trips_day(spark, landed.yellow_trips(spark, tables_dir), wh.raw_trips, day)
    return read_raw_trips(spark, wh.raw_trips).where(F.col("partition_date") == F.lit(as_date(day)))


def run_load_trips_range(spark: SparkSession, tables_dir: str, first: str = DEFAULT_DAY, last: str = "2025-06-30") -> DataFrame:
    """Bulk load of a day range; returns the whole raw table after the run."""
    wh = fresh_warehouse(spark, "load_trips_range")
    restore_raw_trips(landed.stored_trips(spark, tables_dir), wh.raw_trips)
    loads.load_trips_range(spark, landed.yellow_trips(spark, tables_dir), wh.raw_trips, first, last)
    return read_raw_trips(spark, wh.raw_trips)


def run_load_weather_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load one day of weather documents into an empty raw weather table; returns that day's rows."""
    wh = fresh_warehouse(spark, "load_weather_day")
    loads.load_weather_day(spark, landed.weather_docs(spark, tables_dir), wh.raw_weather, day)
    return read_raw_weather(spark, wh.raw_weather).where(F.col("partition_date") == F.lit(as_date(day)))


def run_replace_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the zone table with the landed lookup; returns the new table."""
    wh = fresh_warehouse(spark, "replace_zones")
    loads.replace_zones(spark, landed.taxi_zones(spark, tables_dir), wh.raw_zones)
    return read_raw_zones(spark, wh.raw_zones)


def run_validate_trips_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Validate one day of the raw trip table; returns its quarantine partition."""
    wh = fresh_warehouse(spark, "validate_trips_day")
    validation.validate_trips_day(stored_raw_trips(spark, tables_dir), wh.quarantine, day)
    return read_quarantine(spark, wh.quarantine).where(
        (F.col("ingestion_date") == F.lit(as_date(day))) & (F.col("source_table") == TRIPS_TABLE)
    )


def run_validate_trips_since(spark: SparkSession, tables_dir: str, since: str = DEFAULT_DAY) -> DataFrame:
    """Validate all raw trip partitions from a date on; returns the rows the run appended."""
    wh = fresh_warehouse(spark, "validate_trips_since")
    validation.validate_trips_since(stored_raw_trips(spark, tables_dir), wh.quarantine, since)
    return read_quarantine(spark, wh.quarantine)


def run_validate_raw_since(spark: SparkSession, tables_dir: str, since: str = DEFAULT_DAY, task: str | None = None) -> DataFrame:
    """Run the validations on their own over loaded tables; returns the quarantine rows they append."""
    wh = fresh_warehouse(spark, "validate_raw_since")
    ensure_table(spark, wh.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    weather = one_day_weather_as_loaded(landed.weather_docs(spark, tables_dir))
    zones = landed_zones(landed.taxi_zones(spark, tables_dir))
    validation.validate_raw_since(stored_raw_trips(spark, tables_dir), weather, zones, wh.quarantine, since, task)
    return read_quarantine(spark, wh.quarantine)


def run_repair_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only the latest load of each day that was loaded more than once; returns the whole raw table after the repair."""
    stored = stored_raw_trips(spark, tables_dir)
    days = [r["partition_date"] for r in repair.double_loads(stored).collect()]
    doubled = F.coalesce(F.col("partition_date").isin(days), F.lit(False))
    wh = fresh_warehouse(spark, "repair_double_loads")
    restore_raw_trips(stored.where(doubled), wh.raw_trips)
    repair.repair_double_loads(spark, wh.raw_trips, wh.path("repaired_days"))
    return stored.where(~doubled).unionByName(read_raw_trips(spark, wh.raw_trips))


def _loaded_weather(spark: SparkSession, tables_dir: str, wh: Warehouse, day: str, clock) -> DataFrame:
    loads.load_weather_day(spark, landed.weather_docs(spark, tables_dir), wh.raw_weather, day, clock)
    return read_raw_weather(spark, wh.raw_weather)


def run_validate_weather_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load and validate one day of weather documents; returns its quarantine partition."""
    wh = fresh_warehouse(spark, "validate_weather_day")
    clock = run_clock()
    raw = _loaded_weather(spark, tables_dir, wh, day, clock)
    validation.validate_weather_day(raw, wh.quarantine, day, clock)
    return read_quarantine(spark, wh.quarantine).where(
        (F.col("ingestion_date") == F.lit(as_date(day))) & (F.col("source_table") == WEATHER_TABLE)
    )


def run_validate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace and validate the zone lookup; returns its quarantine partition."""
    wh = fresh_warehouse(spark, "validate_zones")
    clock = run_clock()
    loads.replace_zones(spark, landed.taxi_zones(spark, tables_dir), wh.raw_zones, clock)
    validation.validate_zones(spark, read_raw_zones(spark, wh.raw_zones), wh.quarantine, clock)
    return read_quarantine(spark, wh.quarantine).where(F.col("source_table") == ZONES_TABLE)


def run_daily_run(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, task: str | None = None) -> DataFrame:
    """The whole daily job for one date; returns the quarantine rows of the run's partitions."""
    wh = _warehouse_with_days(spark, tables_dir, "daily_run", day, day)
    clock = run_clock()
    daily.daily_run(
        spark,
        wh,
        landed.yellow_trips(spark, tables_dir),
        landed.weather_docs(spark, tables_dir),
        landed.taxi_zones(spark, tables_dir),
        day,
        task,
        clock,
    )
    return daily.daily_run_partitions(spark, wh, day, clock)


def run_backfill_days(spark: SparkSession, tables_dir: str, first: str = DEFAULT_DAY, last: str = DEFAULT_LAST_DAY) -> DataFrame:
    """The daily job over a date range, resumable; returns per-day table counts."""
    wh = _warehouse_with_days(spark, tables_dir, "backfill_days", first, last)
    daily.backfill(
        spark,
        wh,
        landed.yellow_trips(spark, tables_dir),
        landed.weather_docs(spark, tables_dir),
        landed.taxi_zones(spark, tables_dir),
        first,
        last,
    )
    return daily.backfill_summary(spark, wh, first, last)


def run_reconcile_partition_counts(spark: SparkSession, tables_dir: str, first: str = DEFAULT_DAY, last: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Per-day stored and incoming trip counts over a range, with the load decision."""
    return loads.reconcile_counts(
        spark, landed.stored_trips(spark, tables_dir), landed.yellow_trips(spark, tables_dir), first, last
    )


VALIDATION_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("written_rows", T.LongType()),
    ]
)


def run_validation_counts(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Input, clean, quarantined and written counts of the three validations of a run date."""
    wh = fresh_warehouse(spark, "validation_counts")
    clock = run_clock()
    reports = [
        validation.validate_trips_day(stored_raw_trips(spark, tables_dir), wh.quarantine, day, clock),
        validation.validate_weather_day(_loaded_weather(spark, tables_dir, wh, day, clock), wh.quarantine, day, clock),
    ]
    loads.replace_zones(spark, landed.taxi_zones(spark, tables_dir), wh.raw_zones, clock)
    reports.append(validation.validate_zones(spark, read_raw_zones(spark, wh.raw_zones), wh.quarantine, clock))
    rows = [(r.source_table, r.input_rows, r.clean_rows, r.quarantined_rows, r.written_rows) for r in reports]
    return spark.createDataFrame(rows, VALIDATION_COUNTS_SCHEMA)




# ------------------------------------------------------------------ SQL form
# DuckDB statement of the validation counts of the default run date.
VALIDATION_COUNTS_SQL = f"""
SELECT 'raw.yellow_trips' AS source_table, count(*) AS input_rows, count(*) FILTER (WHERE r = '') AS clean_rows,
  count(*) FILTER (WHERE r <> '') AS quarantined_rows, count(*) FILTER (WHERE r <> '') AS written_rows
FROM (SELECT {TRIP_REASONS_SQL} AS r FROM stored_trips WHERE partition_date = DATE '2025-01-01')
UNION ALL
SELECT 'raw.weather', count(*), count(*) FILTER (WHERE r = ''), count(*) FILTER (WHERE r <> ''), count(*) FILTER (WHERE r <> '')
FROM (SELECT {WEATHER_REASONS_SQL} AS r FROM weather_docs WHERE start_date = DATE '2025-01-01' AND end_date = DATE '2025-01-01')
UNION ALL
SELECT 'raw.taxi_zones', count(*), count(*) FILTER (WHERE r = ''), count(*) FILTER (WHERE r <> ''), count(*) FILTER (WHERE r <> '')
FROM (SELECT {ZONE_REASONS_SQL} AS r FROM {LANDED_ZONES_SQL})
"""

# DuckDB statements of the clock-free columns the jobs leave for their default
# parameters; the run clock itself cannot be stated in SQL.

_SOURCE_COLUMNS_NAN_AS_NULL = ", ".join(
    f"CASE WHEN {nan_sql(c)} THEN NULL ELSE {c} END AS {c}" if c in ("trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee") else c
    for c in TRIP_SOURCE_COLUMNS
)
_INCOMING_SQL = f"""
SELECT {_SOURCE_COLUMNS_NAN_AS_NULL}, CAST(tpep_pickup_datetime AS DATE) AS partition_date FROM yellow_trips
WHERE source_file = 'yellow_tripdata_' || strftime(tpep_pickup_datetime, '%Y-%m') || '.parquet'
"""

# Raw rows for every day of a range after a load: skipped days keep their
# stored rows, every other day holds its incoming rows.
LOADED_RANGE_ROWS_SQL = f"""
WITH inc AS ({_INCOMING_SQL}),
ic AS (SELECT partition_date, count(*) AS n FROM inc GROUP BY 1),
sc AS (SELECT partition_date, count(*) AS n FROM stored_trips GROUP BY 1),
skip AS (SELECT sc.partition_date FROM sc JOIN ic USING (partition_date) WHERE sc.n = ic.n AND sc.n > 0)
SELECT {", ".join(TRIP_SOURCE_COLUMNS)}, partition_date FROM stored_trips
WHERE partition_date NOT BETWEEN DATE '{{first}}' AND DATE '{{last}}' OR partition_date IN (SELECT partition_date FROM skip)
UNION ALL
SELECT {", ".join(TRIP_SOURCE_COLUMNS)}, partition_date FROM inc
WHERE partition_date BETWEEN DATE '{{first}}' AND DATE '{{last}}' AND partition_date NOT IN (SELECT partition_date FROM skip)
"""

# Failure reasons and quarantine days the trip validation leaves over those rows.
VALIDATED_RANGE_TRIPS_SQL = f"""
SELECT 'raw.yellow_trips' AS source_table, r AS failure_reason, partition_date AS ingestion_date
FROM (SELECT {TRIP_REASONS_SQL} AS r, partition_date FROM ({LOADED_RANGE_ROWS_SQL}))
WHERE r <> '' AND partition_date BETWEEN DATE '{{first}}' AND DATE '{{last}}'
"""

VALIDATED_WEATHER_SQL = f"""
SELECT 'raw.weather' AS source_table, r AS failure_reason, start_date AS ingestion_date
FROM (SELECT {WEATHER_REASONS_SQL} AS r, start_date FROM weather_docs
      WHERE start_date = end_date AND start_date BETWEEN DATE '{{first}}' AND DATE '{{last}}')
WHERE r <> ''
"""

VALIDATED_ZONES_SQL = f"""
SELECT 'raw.taxi_zones' AS source_table, r AS failure_reason FROM (SELECT {ZONE_REASONS_SQL} AS r FROM {LANDED_ZONES_SQL}) WHERE r <> ''
"""
