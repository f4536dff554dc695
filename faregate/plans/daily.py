"""The daily pipeline and its resumable backfill.

One run date drives everything: the trip and weather loads of the day, the
zone replacement, the three validations and the replacement of the run's
quarantine partitions, all stamped with one clock. Rerunning a date leaves the
same rows.

A backfill processes a range in chunks of days. Each chunk is loaded and
validated with a constant number of Spark jobs (range reconciliation, one
dynamic partition overwrite per table) instead of one job chain per day, and
is recorded in a progress table once its partitions are written. A restarted
backfill skips the days already recorded; a chunk that was cut short is simply
run again, which the count reconciliation and the partition overwrites make
harmless.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.timecols import as_date
from faregate.operators.quality import (
    TRIPS_TABLE,
    WEATHER_TABLE,
    ZONES_TABLE,
    is_quarantined,
    quarantine_envelope,
    tagged_trips,
    tagged_weather,
)
from faregate.plans.loads import (
    REPLACE,
    SKIP,
    LoadReport,
    day_frame,
    decide,
    load_trips_day,
    load_trips_range,
    load_weather_day,
    reconcile_counts,
    replace_zones,
)
from faregate.plans.validation import (
    ValidationReport,
    load_day_of,
    validate_trips_day,
    validate_weather_day,
    validate_zones,
)
from faregate.plans.warehouse import (
    QUARANTINE_PARTITIONS,
    Warehouse,
    ensure_table,
    overwrite_partition,
    overwrite_partitions,
    read_quarantine,
    read_raw_trips,
    read_raw_weather,
    read_raw_zones,
    run_clock,
)
from faregate.schemas import QUARANTINE_SCHEMA, RAW_WEATHER_COLUMNS, RAW_WEATHER_SCHEMA, WEATHER_DOC_SCHEMA

log = logging.getLogger(__name__)

# Task names accepted by the daily job, with the validation task names of the
# scheduler as aliases.
TASKS = {
    "trips": "trips",
    "weather": "weather",
    "zones": "zones",
    "validate_trips": "trips",
    "validate_weather": "weather",
    "validate_zones": "zones",
}


@dataclass
class DailyReport:
    run_date: date
    loads: dict[str, LoadReport | int] = field(default_factory=dict)
    validations: dict[str, ValidationReport] = field(default_factory=dict)


def resolve_task(task: str | None) -> str | None:
    if task is None:
        return None
    if task not in TASKS:
        raise ValueError(f"no task is called {task!r}; choose from {sorted(TASKS)}")
    return TASKS[task]


def daily_run(
    spark: SparkSession,
    warehouse: Warehouse,
    landed_trips: DataFrame,
    weather_docs: DataFrame,
    zones: DataFrame,
    run_date: date | str,
    task: str | None = None,
    clock: datetime | None = None,
) -> DailyReport:
    """Load, validate and quarantine one date; ``task`` limits the run to one source."""
    d = as_date(run_date)
    only = resolve_task(task)
    clock = clock or run_clock()
    report = DailyReport(d)
    ensure_table(spark, warehouse.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    if only in (None, "trips"):
        report.loads["trips"] = load_trips_day(spark, landed_trips, warehouse.raw_trips, d, clock)
    if only in (None, "weather"):
        report.loads["weather"] = load_weather_day(spark, weather_docs, warehouse.raw_weather, d, clock)
    if only in (None, "zones"):
        report.loads["zones"] = replace_zones(spark, zones, warehouse.raw_zones, clock)
    if only in (None, "trips"):
        raw = read_raw_trips(spark, warehouse.raw_trips)
        report.validations["trips"] = validate_trips_day(raw, warehouse.quarantine, d, clock)
    if only in (None, "weather"):
        raw = read_raw_weather(spark, warehouse.raw_weather)
        report.validations["weather"] = validate_weather_day(raw, warehouse.quarantine, d, clock)
    if only in (None, "zones"):
        raw = read_raw_zones(spark, warehouse.raw_zones)
        report.validations["zones"] = validate_zones(spark, raw, warehouse.quarantine, clock)
    log.info("daily run %s", report)
    return report


def daily_run_partitions(spark: SparkSession, warehouse: Warehouse, run_date: date | str, clock: datetime) -> DataFrame:
    """The quarantine rows of the three partitions a daily run owns."""
    d = as_date(run_date)
    zones_day = load_day_of(spark, clock)
    q = read_quarantine(spark, warehouse.quarantine)
    own = ((F.col("ingestion_date") == F.lit(d)) & F.col("source_table").isin(TRIPS_TABLE, WEATHER_TABLE)) | (
        (F.col("ingestion_date") == F.lit(zones_day)) & (F.col("source_table") == ZONES_TABLE)
    )
    return q.where(own)


# ---------------------------------------------------------------- backfill

# Days per backfill chunk: each chunk is loaded and validated by a fixed number
# of Spark jobs, and progress is committed once per chunk.
DEFAULT_CHUNK_DAYS = 31

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("finished_at", T.TimestampType())]
)


def one_day_documents(docs: DataFrame, first: date, last: date) -> DataFrame:
    """The one-day weather documents of a range, under their day as ``partition_date``."""
    one_day = docs.where((F.col("start_date") == F.col("end_date")) & F.col("start_date").between(F.lit(first), F.lit(last)))
    return one_day.select(*[F.col(c) for c in WEATHER_DOC_SCHEMA.fieldNames()], F.col("start_date").alias("partition_date"))


def reconcile_weather(spark: SparkSession, docs: DataFrame, raw_path: str, first: date, last: date) -> list[LoadReport]:
    """Stored and incoming document counts of every day in a range, and the action each day gets."""
    stored = read_raw_weather(spark, raw_path).where(F.col("partition_date").between(F.lit(first), F.lit(last)))
    incoming = one_day_documents(docs, first, last)
    counts = (
        day_frame(spark, first, last)
        .join(stored.groupBy("partition_date").agg(F.count(F.lit(1)).alias("s")), "partition_date", "left")
        .join(incoming.groupBy("partition_date").agg(F.count(F.lit(1)).alias("n")), "partition_date", "left")
        .select("partition_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("s", "n")])
        .collect()
    )
    return [LoadReport(r["partition_date"], r["s"], r["n"], decide(r["s"], r["n"])) for r in counts]


def load_weather_range(spark: SparkSession, docs: DataFrame, raw_path: str, first: date, last: date, clock: datetime) -> list[LoadReport]:
    """Load the one-day documents of every day in a range, each day reconciled by count."""
    ensure_table(spark, raw_path, RAW_WEATHER_SCHEMA, ["partition_date"])
    reports = reconcile_weather(spark, docs, raw_path, first, last)
    to_write = [r.partition_date for r in reports if r.action != SKIP and r.incoming_rows > 0]
    to_clear = [r.partition_date for r in reports if r.action == REPLACE and r.incoming_rows == 0]
    if to_write:
        incoming = one_day_documents(docs, first, last).where(F.col("partition_date").isin(to_write))
        rows = incoming.withColumn("ingestion_date", F.lit(clock).cast("timestamp"))
        overwrite_partitions(rows.select(*RAW_WEATHER_COLUMNS), raw_path, ["partition_date"])
    empty = spark.createDataFrame([], RAW_WEATHER_SCHEMA)
    for d in to_clear:
        overwrite_partition(empty, raw_path, partition_date=d)
    return reports


def replace_quarantine_days(
    spark: SparkSession, tagged: DataFrame, quarantine_path: str, source_table: str, days: list[date], clock: datetime
) -> dict[date, int]:
    """Replace the quarantine partitions (day, source) of ``days`` with the failures of ``tagged``.

    Per-day failure counts are aggregated first (a small result, one row per
    day); the failing rows are then written by one dynamic partition
    overwrite. Days without failures that still hold rows from an earlier
    run are cleared; days with nothing stored are left alone.
    """
    failing = tagged.where(is_quarantined())
    stored = (
        read_quarantine(spark, quarantine_path)
        .where(F.col("ingestion_date").isin(days) & (F.col("source_table") == source_table))
        .select(F.col("ingestion_date").alias("day"), F.lit("stored").alias("side"))
    )
    new = failing.select(F.col("partition_date").alias("day"), F.lit("new").alias("side"))
    # One grouped pass gives both the new failures per day and the days that hold older rows.
    counts = stored.unionByName(new).groupBy("day", "side").agg(F.count(F.lit(1)).alias("n")).collect()
    per_day = {r["day"]: int(r["n"]) for r in counts if r["side"] == "new"}
    stale = sorted({r["day"] for r in counts if r["side"] == "stored"} - set(per_day))
    if per_day:
        overwrite_partitions(quarantine_envelope(failing, source_table, F.col("partition_date"), clock), quarantine_path, QUARANTINE_PARTITIONS)
    empty = spark.createDataFrame([], QUARANTINE_SCHEMA)
    for d in stale:
        overwrite_partition(empty, quarantine_path, ingestion_date=d, source_table=source_table)
    return per_day


def run_chunk(
    spark: SparkSession,
    warehouse: Warehouse,
    landed_trips: DataFrame,
    weather_docs: DataFrame,
    zones: DataFrame,
    first: date,
    last: date,
    clock: datetime,
) -> None:
    """The daily job for every day of ``first``..``last`` at once, with the same outcome per day."""
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    load_trips_range(spark, landed_trips, warehouse.raw_trips, first, last, clock)
    load_weather_range(spark, weather_docs, warehouse.raw_weather, first, last, clock)
    replace_zones(spark, zones, warehouse.raw_zones, clock)
    in_range = F.col("partition_date").between(F.lit(first), F.lit(last))
    trips = tagged_trips(read_raw_trips(spark, warehouse.raw_trips).where(in_range))
    replace_quarantine_days(spark, trips, warehouse.quarantine, TRIPS_TABLE, days, clock)
    weather = tagged_weather(read_raw_weather(spark, warehouse.raw_weather).where(in_range))
    replace_quarantine_days(spark, weather, warehouse.quarantine, WEATHER_TABLE, days, clock)
    validate_zones(spark, read_raw_zones(spark, warehouse.raw_zones), warehouse.quarantine, clock)


def finished_days(spark: SparkSession, progress_path: str) -> set[date]:
    ensure_table(spark, progress_path, PROGRESS_SCHEMA)
    return {r["day"] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).select("day").distinct().collect()}


def unchanged_days(
    spark: SparkSession, warehouse: Warehouse, landed_trips: DataFrame, weather_docs: DataFrame, days: list[date]
) -> set[date]:
    """The days of ``days`` whose stored trips and weather documents still match the landed ones in number."""
    if not days:
        return set()
    first, last = min(days), max(days)
    trips = reconcile_counts(spark, read_raw_trips(spark, warehouse.raw_trips), landed_trips, first, last)
    same_trips = {r["partition_date"] for r in trips.where("stored_rows = incoming_rows").collect()}
    weather = reconcile_weather(spark, weather_docs, warehouse.raw_weather, first, last)
    same_weather = {r.partition_date for r in weather if r.stored_rows == r.incoming_rows}
    return set(days) & same_trips & same_weather


def backfill(
    spark: SparkSession,
    warehouse: Warehouse,
    landed_trips: DataFrame,
    weather_docs: DataFrame,
    zones: DataFrame,
    first: date | str,
    last: date | str,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    clock: datetime | None = None,
    stop_after_chunks: int | None = None,
) -> list[date]:
    """Run the daily job over ``first``..``last``, resumable; returns the days processed now.

    Days recorded in the progress table are skipped while their stored rows
    still match the landed ones in number. The remaining days are grouped into
    runs of consecutive days of at most ``chunk_days``.
    ``stop_after_chunks`` ends the run early, as a stop would.
    """
    lo, hi = as_date(first), as_date(last)
    progress = warehouse.path("ops/backfill_progress")
    recorded = sorted(d for d in finished_days(spark, progress) if lo <= d <= hi)
    done = unchanged_days(spark, warehouse, landed_trips, weather_docs, recorded)
    todo = [lo + timedelta(days=i) for i in range((hi - lo).days + 1) if lo + timedelta(days=i) not in done] if lo <= hi else []
    ensure_table(spark, warehouse.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    chunks: list[list[date]] = []
    for d in todo:
        if chunks and (d - chunks[-1][-1]).days == 1 and len(chunks[-1]) < chunk_days:
            chunks[-1].append(d)
        else:
            chunks.append([d])
    processed: list[date] = []
    for i, chunk in enumerate(chunks):
        if stop_after_chunks is not None and i >= stop_after_chunks:
            break
        chunk_clock = clock or run_clock()
        run_chunk(spark, warehouse, landed_trips, weather_docs, zones, chunk[0], chunk[-1], chunk_clock)
        spark.createDataFrame([(d, chunk_clock) for d in chunk], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress)
        processed.extend(chunk)
    return processed


def backfill_summary(spark: SparkSession, warehouse: Warehouse, first: date | str, last: date | str) -> DataFrame:
    """Per day: raw trip and weather rows, and the quarantine rows of both sources."""
    lo, hi = as_date(first), as_date(last)
    days = day_frame(spark, lo, hi, "day")
    in_range = F.col("partition_date").between(F.lit(lo), F.lit(hi))
    trips = read_raw_trips(spark, warehouse.raw_trips).where(in_range).groupBy(F.col("partition_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    weather = read_raw_weather(spark, warehouse.raw_weather).where(in_range).groupBy(F.col("partition_date").alias("day")).agg(
        F.count(F.lit(1)).alias("weather_rows")
    )
    q = read_quarantine(spark, warehouse.quarantine).where(F.col("ingestion_date").between(F.lit(lo), F.lit(hi)))
    quarantined = q.groupBy(F.col("ingestion_date").alias("day")).agg(
        F.count_if(F.col("source_table") == TRIPS_TABLE).alias("trips_quarantined"),
        F.count_if(F.col("source_table") == WEATHER_TABLE).alias("weather_quarantined"),
    )
    out = days.join(trips, "day", "left").join(weather, "day", "left").join(quarantined, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day",
        F.coalesce(F.col("trip_rows"), zero).alias("trip_rows"),
        F.coalesce(F.col("trips_quarantined"), zero).alias("trips_quarantined"),
        F.coalesce(F.col("weather_rows"), zero).alias("weather_rows"),
        F.coalesce(F.col("weather_quarantined"), zero).alias("weather_quarantined"),
    )


__all__ = ["DailyReport", "TASKS", "backfill", "backfill_summary", "daily_run", "daily_run_partitions"]
