"""Take trips out of quarantine after a rule is waived."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.quality import REASON_SEPARATOR, TRIP_RULES, TRIPS_TABLE
from faregate.operators.quality_reports import restore_quarantined_trips
from faregate.plans.journal import Journal, Replacement
from faregate.plans.warehouse import CLEAN_TRIPS_PARTITIONS, QUARANTINE_PARTITIONS, Warehouse, ensure_table, read_clean_trips, read_quarantine
from faregate.schemas import CLEAN_TRIPS_SCHEMA, QUARANTINE_SCHEMA, RAW_TRIPS_COLUMNS

log = logging.getLogger(__name__)


def release_trips(spark: SparkSession, warehouse: Warehouse, waived: Sequence[str] = ("T2",)) -> DataFrame:
    """Move trips that fail no rule but the waived ones from quarantine to the clean trips; returns the moved rows.

    The rows are restored from their quarantine records alone. A trip that fails another
    rule too stays as it is. After a stop, the next run first finishes the move, and no
    trip is lost or there twice. A payload that can't be read stops the job.
    """
    unknown = set(waived) - {rule.rule_id for rule in TRIP_RULES}
    if unknown:
        raise ValueError(f"no trip rule is called {', '.join(sorted(unknown))}")
    ensure_table(spark, warehouse.quarantine, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)
    ensure_table(spark, warehouse.clean_trips, CLEAN_TRIPS_SCHEMA, CLEAN_TRIPS_PARTITIONS)
    journal = Journal(spark, warehouse.journal)
    reasons = [rule.reason for rule in TRIP_RULES if rule.rule_id in waived]
    records = read_quarantine(spark, warehouse.quarantine).where(F.col("source_table") == TRIPS_TABLE)
    passes = F.coalesce(F.forall(F.split("failure_reason", REASON_SEPARATOR), lambda reason: reason.isin(reasons)), F.lit(False))
    days = [r[0] for r in records.where(passes).select("ingestion_date").distinct().collect()]
    batch = f"release-{uuid.uuid4().hex}"
    if days:
        touched = records.where(F.col("ingestion_date").isin(days))
        released = restore_quarantined_trips(touched.where(passes)).select(*RAW_TRIPS_COLUMNS, F.lit(batch).alias("batch"))
        journal.change(
            Replacement(warehouse.clean_trips, CLEAN_TRIPS_PARTITIONS, released),
            Replacement(
                warehouse.quarantine,
                QUARANTINE_PARTITIONS,
                touched.where(~passes),
                [{"ingestion_date": day, "source_table": TRIPS_TABLE} for day in days],
            ),
        )
    log.info("released trips of %d days as %s", len(days), batch)
    return read_clean_trips(spark, warehouse.clean_trips).where(F.col("batch") == batch).select(*RAW_TRIPS_COLUMNS)
