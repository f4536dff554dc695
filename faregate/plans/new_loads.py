"""Validate each load of trips once, however often the validation runs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.joins import sized_broadcast
from faregate.operators.quality import TRIPS_TABLE, is_quarantined, quarantine_envelope, tagged_trips
from faregate.plans.journal import Journal, Replacement
from faregate.plans.warehouse import QUARANTINE_PARTITIONS, Warehouse, ensure_table, read_partitioned, read_quarantine, run_clock
from faregate.schemas import CHECKED_LOADS_SCHEMA, QUARANTINE_SCHEMA

log = logging.getLogger(__name__)


def read_checked_loads(spark: SparkSession, path: str) -> DataFrame:
    """The loads that were checked, with the run that did so and what it found."""
    return read_partitioned(spark, path, CHECKED_LOADS_SCHEMA)


def validate_new_loads(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, clock: datetime | None = None) -> int:
    """Check the loads of the raw trip table that no earlier run has checked; returns how many there were.

    A load is what has one partition_date and ingestion_date. Its failing rows are added
    to quarantine and the load to the checked loads in one change, so a run that was
    stopped leaves both or, once the next run has opened the journal, gets both.
    """
    ensure_table(spark, warehouse.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    ensure_table(spark, warehouse.checked_loads, CHECKED_LOADS_SCHEMA, ["run"])
    journal = Journal(spark, warehouse.journal)
    checked = read_checked_loads(spark, warehouse.checked_loads)
    run = (checked.agg(F.max("run")).first()[0] or 0) + 1

    def same_load(one: DataFrame, other: DataFrame) -> F.Column:
        return one["partition_date"].eqNullSafe(other["partition_date"]) & one["ingestion_date"].eqNullSafe(other["ingestion_date"])

    loads = raw.select("partition_date", "ingestion_date").distinct()
    new = loads.join(checked, same_load(loads, checked), "left_anti").checkpoint()
    days = [r[0] for r in new.select("partition_date").distinct().collect()]
    if days:
        rows = raw.where(F.col("partition_date").isin(days))
        tagged = tagged_trips(rows.join(sized_broadcast(new), same_load(rows, new), "left_semi"))
        failing = quarantine_envelope(tagged.where(is_quarantined()), TRIPS_TABLE, F.col("partition_date"), clock or run_clock())
        before = read_quarantine(spark, warehouse.quarantine).where(F.col("ingestion_date").isin(days) & (F.col("source_table") == TRIPS_TABLE))
        found = tagged.groupBy("partition_date", "ingestion_date").agg(
            F.lit(run).cast("bigint").alias("run"), F.count(F.lit(1)).alias("rows"), F.count_if(is_quarantined()).alias("quarantined_rows")
        )
        journal.change(
            Replacement(warehouse.quarantine, QUARANTINE_PARTITIONS, before.unionByName(failing)),
            Replacement(warehouse.checked_loads, ["run"], found),
        )
    log.info("run %d checked the new loads of %d days", run, len(days))
    return new.count()
