"""Validation runs: tag raw rows with the quality rules and write the failures to quarantine.

The tagging is one projection. An aggregate counts the rows read and rejected,
and the rows written are counted in the quarantine table after the write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.timecols import as_date
from faregate.operators.quality import (
    TRIPS_TABLE,
    WEATHER_TABLE,
    ZONES_TABLE,
    is_quarantined,
    quarantine_envelope,
    tagged_trips,
    tagged_weather,
    tagged_zones,
)
from faregate.plans.warehouse import (
    append_quarantine,
    counted_write,
    replace_quarantine_partition,
    run_clock,
)
from faregate.sources.trips import scan_since_partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationReport:
    source_table: str
    input_rows: int
    clean_rows: int
    quarantined_rows: int
    written_rows: int


def load_day_of(spark: SparkSession, clock: datetime) -> date:
    """The calendar day of the run clock in the session time zone."""
    tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    return clock.astimezone(tz).date()


# Trips and weather are filed under the day they were loaded for, the zone lookup under the day it was loaded on.
FILED_UNDER = {TRIPS_TABLE: "partition_date", WEATHER_TABLE: "partition_date", ZONES_TABLE: "ingestion_date"}


def _run(tagged: DataFrame, source_table: str, clock: datetime, write) -> ValidationReport:
    day = F.col(FILED_UNDER[source_table])
    counts = counted_write(tagged, is_quarantined(), lambda failing: write(quarantine_envelope(failing, source_table, day, clock)))
    report = ValidationReport(source_table, counts.input_rows, counts.clean_rows, counts.quarantined_rows, counts.written_rows)
    log.info("validation %s", report)
    return report


def validate_trips_day(raw: DataFrame, quarantine_path: str, day: date | str, clock: datetime | None = None) -> ValidationReport:
    """Validate one day of the raw trip table and replace its quarantine partition."""
    d = as_date(day)
    clock = clock or run_clock()
    rows = tagged_trips(raw.where(F.col("partition_date") == F.lit(d)))
    return _run(rows, TRIPS_TABLE, clock, lambda env: replace_quarantine_partition(env, quarantine_path, d, TRIPS_TABLE))


def validate_trips_since(raw: DataFrame, quarantine_path: str, since: date | str, clock: datetime | None = None) -> ValidationReport:
    """Validate every raw trip partition from ``since`` on and append the failures.

    This is the scheduled behaviour: the scan has no upper bound and the
    write appends, so a second run appends the same rows again.
    """
    clock = clock or run_clock()
    rows = tagged_trips(scan_since_partition(raw, since))
    return _run(rows, TRIPS_TABLE, clock, lambda env: append_quarantine(env, quarantine_path, as_date(since), TRIPS_TABLE))


def validate_weather_since(raw: DataFrame, quarantine_path: str, since: date | str, clock: datetime | None = None) -> ValidationReport:
    """Validate every raw weather partition from ``since`` on and append the failures."""
    clock = clock or run_clock()
    rows = tagged_weather(scan_since_partition(raw, since))
    return _run(rows, WEATHER_TABLE, clock, lambda env: append_quarantine(env, quarantine_path, as_date(since), WEATHER_TABLE))


def validate_all_zones(raw: DataFrame, quarantine_path: str, day: date | str, clock: datetime | None = None) -> ValidationReport:
    """Validate the whole zone table and append the failures under ``day``."""
    clock = clock or run_clock()
    rows = tagged_zones(raw.withColumn("ingestion_date", F.lit(as_date(day)).cast("timestamp")))
    return _run(rows, ZONES_TABLE, clock, lambda env: append_quarantine(env, quarantine_path, as_date(day), ZONES_TABLE))


SINCE_TASKS = ("validate_trips", "validate_weather", "validate_zones")


def validate_raw_since(
    trips: DataFrame, weather: DataFrame, zones: DataFrame, quarantine_path: str, since: date | str, task: str | None = None
) -> list[ValidationReport]:
    """Validate raw tables that are already loaded: trips and weather from ``since`` on and all zones, or one ``task`` of these.

    Nothing is loaded, and earlier quarantine rows stay.
    """
    if task is not None and task not in SINCE_TASKS:
        raise ValueError(f"no validation is called {task!r}; choose from {SINCE_TASKS}")
    runs = zip(SINCE_TASKS, (validate_trips_since, validate_weather_since, validate_all_zones), (trips, weather, zones), strict=True)
    clock = run_clock()
    return [validate(raw, quarantine_path, since, clock) for name, validate, raw in runs if task in (None, name)]


def validate_weather_day(raw: DataFrame, quarantine_path: str, day: date | str, clock: datetime | None = None) -> ValidationReport:
    """Validate one day of the raw weather table and replace its quarantine partition."""
    d = as_date(day)
    clock = clock or run_clock()
    rows = tagged_weather(raw.where(F.col("partition_date") == F.lit(d)))
    return _run(rows, WEATHER_TABLE, clock, lambda env: replace_quarantine_partition(env, quarantine_path, d, WEATHER_TABLE))


def validate_zones(spark: SparkSession, raw: DataFrame, quarantine_path: str, clock: datetime | None = None) -> ValidationReport:
    """Validate the whole zone table; failures go under the load day of the run clock."""
    clock = clock or run_clock()
    day = load_day_of(spark, clock)
    rows = tagged_zones(raw)
    return _run(rows, ZONES_TABLE, clock, lambda env: replace_quarantine_partition(env, quarantine_path, day, ZONES_TABLE))


__all__ = [
    "ValidationReport",
    "validate_all_zones",
    "validate_raw_since",
    "validate_trips_day",
    "validate_trips_since",
    "validate_weather_day",
    "validate_weather_since",
    "validate_zones",
]
