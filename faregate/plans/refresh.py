"""Reload days whose source rows changed, also where their number stayed the same."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.timecols import as_date
from faregate.plans.loads import LOAD, REPLACE, SKIP, LoadReport, day_frame, write_days
from faregate.plans.warehouse import ensure_table, read_raw_trips, run_clock
from faregate.schemas import RAW_TRIPS_SCHEMA, TRIP_SOURCE_COLUMNS, nan_to_null_columns
from faregate.sources.trips import incoming_trips_for_range

def row_hash() -> Column:
    """A 64-bit hash of a trip's source columns. Spark's hash passes over NULLs, so each column is preceded by whether it has a value."""
    return F.xxhash64(*[part for name in TRIP_SOURCE_COLUMNS for part in (F.col(name).isNull(), F.col(name))])


def day_fingerprints(trips: DataFrame) -> DataFrame:
    """Rows per day, and the sum of their hashes in two halves: equal for the same rows in any order, repeats counted.

    Sums of parts of a day add up to the day's, so tasks combine their rows before the shuffle.
    """
    hashed = trips.select("partition_date", row_hash().alias("h"))
    return hashed.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright("h", 32)).alias("high"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low")
    )


def changed_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per day, how many stored rows have no incoming counterpart (removed_rows), and the reverse (added_rows)."""
    sides = stored.withColumn("side", F.lit(-1)).unionByName(incoming.withColumn("side", F.lit(1)))
    surplus = sides.groupBy("partition_date", *TRIP_SOURCE_COLUMNS).agg(F.sum("side").alias("n")).where("n <> 0")
    return surplus.groupBy("partition_date").agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed_rows"), F.sum(F.greatest("n", F.lit(0))).alias("added_rows")
    )


def compare_days(spark: SparkSession, raw: DataFrame, landed: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """One row per day of a range: stored and incoming rows, removed and added ones, and what a refresh does.

    Days are told apart by their fingerprints. Only the rows of days that differ are
    compared one by one. NaN counts as NULL.
    """
    lo, hi = as_date(first), as_date(last)
    incoming = incoming_trips_for_range(landed, lo, hi)
    stored = raw.where(F.col("partition_date").between(F.lit(lo), F.lit(hi))).select("partition_date", *TRIP_SOURCE_COLUMNS)
    stored, day = nan_to_null_columns(stored), F.col("partition_date")
    before, after = day_fingerprints(stored), day_fingerprints(incoming)
    both = before.select("partition_date", F.struct("rows", "high", "low").alias("stored")).join(
        after.select("partition_date", F.struct("rows", "high", "low").alias("incoming")), "partition_date", "full"
    )
    days = day_frame(spark, lo, hi).join(both, "partition_date", "left").checkpoint()  # one row per day
    differ = [r[0] for r in days.where(~F.col("stored").eqNullSafe(F.col("incoming"))).select("partition_date").collect()]
    changes = changed_rows(stored.where(day.isin(differ)), incoming.where(day.isin(differ)))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    action = F.when(F.col("stored").isNull(), LOAD).when(F.col("stored") == F.col("incoming"), SKIP).otherwise(REPLACE)
    return days.join(changes, "partition_date", "left").select(
        "partition_date",
        count("stored.rows").alias("stored_rows"),
        count("incoming.rows").alias("incoming_rows"),
        count("removed_rows").alias("removed_rows"),
        count("added_rows").alias("added_rows"),
        action.alias("action"),
    )


def refresh_days(spark: SparkSession, landed: DataFrame, raw_path: str, first: date | str, last: date | str, clock: datetime | None = None) -> DataFrame:
    """Make the raw trip table hold exactly the incoming rows on every day of a range that differs.

    Returns what :func:`compare_days` found before. A day that now has no incoming rows is
    cleared. Days that agree keep their rows and load time. Each day is one partition,
    so after a stop the next run goes on with the days that still differ.
    """
    ensure_table(spark, raw_path, RAW_TRIPS_SCHEMA, ["partition_date"])
    report = compare_days(spark, read_raw_trips(spark, raw_path), landed, first, last).checkpoint()
    decisions = [LoadReport(r["partition_date"], r["stored_rows"], r["incoming_rows"], r["action"]) for r in report.collect()]
    write_days(landed, raw_path, decisions, clock or run_clock())
    return report
