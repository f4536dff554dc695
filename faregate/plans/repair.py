"""Repair of days that were loaded again without their old rows being deleted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faregate.plans.warehouse import overwrite_partitions, read_raw_trips, spread_for_write

log = logging.getLogger(__name__)


def double_loads(raw: DataFrame) -> DataFrame:
    """Days with more than one load: partition_date, loads, the latest ``ingestion_date`` and the rows of older loads."""
    per_load = raw.groupBy("partition_date", "ingestion_date").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_load.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max("ingestion_date").alias("latest"),
        (F.sum("n") - F.max_by("n", "ingestion_date")).alias("removed_rows"),
    )
    return per_day.where(F.col("loads") > 1)


def repair_double_loads(spark: SparkSession, raw_path: str, staging_path: str) -> list[Row]:
    """Keep only the latest load of every day in the raw trip table that has several; returns a report row per repaired day.

    The rows to keep are first written to ``staging_path``, a new folder that
    stays, so that a stop while days are replaced loses none of them.
    """
    raw = read_raw_trips(spark, raw_path)
    repaired = double_loads(raw).collect()  # one row per day
    if repaired:
        latest = spark.createDataFrame([(r["partition_date"], r["latest"]) for r in repaired], "partition_date date, ingestion_date timestamp")
        days = F.col("partition_date").isin([r["partition_date"] for r in repaired])
        kept = raw.where(days).join(F.broadcast(latest), ["partition_date", "ingestion_date"], "left_semi")
        spread_for_write(kept, ["partition_date"]).write.mode("errorifexists").partitionBy("partition_date").parquet(staging_path)
        overwrite_partitions(read_raw_trips(spark, staging_path), raw_path, ["partition_date"])
    log.info("repaired days: %s", repaired)
    return repaired


# DuckDB statement of the raw trip table after the repair.
REPAIRED_TRIPS_SQL = """
SELECT s.* FROM stored_trips s JOIN (SELECT partition_date, max(ingestion_date) AS latest FROM stored_trips GROUP BY 1) l
ON s.partition_date = l.partition_date AND s.ingestion_date = l.latest
"""
