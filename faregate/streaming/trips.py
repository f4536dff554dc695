"""Streaming trip jobs: continuous validation, running reason counts and hourly zone pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.timecols import pickup_day
from faregate.operators.quality import (
    FAILURES,
    REASON_SEPARATOR,
    TRIP_REASONS_SQL,
    TRIP_RULES,
    TRIPS_TABLE,
    is_quarantined,
    payload_column,
    tag_failures,
)
from faregate.schemas import (
    LANDED_TRIPS_COLUMNS,
    LANDED_TRIPS_SCHEMA,
    QUARANTINE_SCHEMA,
    TRIP_SOURCE_SCHEMA,
    conform,
    floating_columns,
)
from faregate.streaming.snapshots import latest_snapshot

# Files taken per micro-batch: bounded batches keep each one quick to redo
# after a failure; size it to what the cluster processes in one trigger.
FILES_PER_BATCH = 16


def landed_trip_stream(spark: SparkSession, landing_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Landed monthly trip files as a stream, a bounded number of files per micro-batch."""
    return (
        spark.readStream.schema(schema or LANDED_TRIPS_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
    )


def _tagged(stream: DataFrame) -> DataFrame:
    rows = conform(stream, LANDED_TRIPS_SCHEMA, nan_to_null=False)
    return tag_failures(rows, TRIP_RULES)


def clean_stream_rows(stream: DataFrame) -> DataFrame:
    """The landed trips that fail no rule, in raw-table form, NaN made NULL as a load does."""
    clean = _tagged(stream).where(F.size(F.col(FAILURES)) == 0)
    return conform(clean, TRIP_SOURCE_SCHEMA).select(
        "*", pickup_day(F.col("tpep_pickup_datetime")).alias("partition_date"), F.current_timestamp().alias("ingestion_date")
    )


def stream_validate_trips(
    spark: SparkSession,
    stream: DataFrame,
    raw_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
) -> list[StreamingQuery]:
    """Validate trips as files land: clean rows to the raw table by pickup day, failures to quarantine.

    Two queries share the source, each with its own checkpoint and a file
    sink whose commit log makes every row land exactly once across restarts.
    Quarantine rows carry the pickup day as ``ingestion_date`` and the batch's
    processing time as ``ingestion_timestamp``.
    """
    tagged = _tagged(stream)
    failing = tagged.where(is_quarantined()).select(
        F.lit(TRIPS_TABLE).alias("source_table"),
        F.concat_ws(REASON_SEPARATOR, F.col(FAILURES)).alias("failure_reason"),
        payload_column(LANDED_TRIPS_COLUMNS, floating=floating_columns(tagged)).alias("record_content"),
        pickup_day(F.col("tpep_pickup_datetime")).alias("ingestion_date"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )
    q_clean = (
        clean_stream_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .partitionBy("partition_date")
        .trigger(availableNow=True)
        .start(raw_dir)
    )
    q_bad = (
        failing.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .partitionBy("ingestion_date", "source_table")
        .trigger(availableNow=True)
        .start(quarantine_dir)
    )
    return [q_clean, q_bad]


def read_stream_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Committed quarantine rows of the streaming validation (read through the sink's commit log)."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir).select(*QUARANTINE_SCHEMA.fieldNames())


REASON_COUNT_SCHEMA = T.StructType([T.StructField("failure_reason", T.StringType()), T.StructField("rows", T.LongType())])
_REASON_RESULT_SCHEMA = T.StructType(REASON_COUNT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def stream_quarantine_reason_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running count of failing rows per combined reason, kept in the checkpoint's state store.

    After every micro-batch the complete result (one row per reason
    combination, a small set) is written to that batch's own folder
    (``batch_id=N``); a replayed batch rewrites only its folder, and
    :func:`running_reason_counts` reads the latest one.
    """
    failing = _tagged(stream).where(is_quarantined())
    counts = failing.groupBy(F.concat_ws(REASON_SEPARATOR, F.col(FAILURES)).alias("failure_reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def running_reason_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete reason counts written by :func:`stream_quarantine_reason_counts`."""
    results = spark.read.schema(_REASON_RESULT_SCHEMA).option("basePath", out_dir).parquet(out_dir)
    latest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == F.lit(latest if latest is not None else -1)).drop("batch_id")


PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_hourly_zone_pickups(stream: DataFrame, partials_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Hourly pickups per zone as trips stream in, late rows counted in their own window.

    Each micro-batch is reduced to counts per (hour window, zone) and written
    to its own ``batch_id`` partition with an overwrite, so a replayed batch
    replaces itself. Counts add up across batches, so no window state has to
    be kept however late a row arrives; :func:`hourly_zone_pickups` sums them.
    """
    rows = stream.where(F.col("PULocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(
            F.window(F.col("tpep_pickup_datetime"), "1 hour").start.cast("timestamp_ntz").alias("window_start"),
            F.col("PULocationID"),
        ).agg(F.count(F.lit(1)).alias("trips"))
        hourly.write.mode("overwrite").parquet(f"{partials_dir}/batch_id={batch_id}")

    return (
        rows.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("upto_batch", T.LongType()),
    ]
)


def _partials(spark: SparkSession, partials_dir: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SCHEMA).option("basePath", partials_dir).parquet(partials_dir)


def hourly_zone_pickups(spark: SparkSession, partials_dir: str, snapshots_dir: str | None = None) -> DataFrame:
    """Current hourly pickups per zone: the latest snapshot plus every newer batch's counts."""
    base, upto = latest_snapshot(spark, snapshots_dir, SNAPSHOT_SCHEMA)
    newer = _partials(spark, partials_dir).where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    counts = newer if base is None else base.unionByName(newer)
    return counts.groupBy("window_start", "PULocationID").agg(F.sum("trips").alias("trips"))


def compact_hourly_partials(spark: SparkSession, partials_dir: str, snapshots_dir: str) -> int:
    """Fold every committed batch into a new snapshot; returns the last batch folded in.

    Readers use the latest snapshot plus the batches after it, so the
    per-batch counts already folded in are pruned by partition and never
    read again; nothing is deleted. A replayed batch rewrites identical counts,
    so a compaction running beside the stream stays consistent.
    """
    upto = _partials(spark, partials_dir).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    base, done = latest_snapshot(spark, snapshots_dir, SNAPSHOT_SCHEMA)
    folded = _partials(spark, partials_dir).where((F.col("batch_id") > F.lit(done)) & (F.col("batch_id") <= F.lit(upto)))
    counts = folded.drop("batch_id") if base is None else base.unionByName(folded.drop("batch_id"))
    snapshot = counts.groupBy("window_start", "PULocationID").agg(F.sum("trips").alias("trips"))
    snapshot.hint("rebalance").write.mode("overwrite").parquet(f"{snapshots_dir}/upto_batch={upto}")
    return int(upto)


# ------------------------------------------------------------------ SQL form
# DuckDB statements of the final results the streaming trip jobs converge to.

STREAM_QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT reason AS failure_reason, count(*) AS rows
FROM (SELECT {TRIP_REASONS_SQL} AS reason FROM yellow_trips) WHERE reason <> '' GROUP BY ALL
"""

HOURLY_ZONE_PICKUPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, count(*) AS trips
FROM yellow_trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""
