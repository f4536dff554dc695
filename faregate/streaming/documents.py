"""Streaming document jobs: hourly weather rows as documents land, and the merged permit-event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.timecols import parse_millis_ntz
from faregate.operators.weather import flatten_weather_hourly
from faregate.schemas import HOURLY_WEATHER_SCHEMA
from faregate.streaming.snapshots import latest_snapshot

# Landed document files taken per micro-batch.
FILES_PER_BATCH = 16


def document_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("basePath", path).parquet(path)


def stream_weather_flatten(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the hourly rows of every landed document as Parquet; the file sink's log makes it exactly-once."""
    return (
        flatten_weather_hourly(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def read_stream_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_WEATHER_SCHEMA).parquet(out_dir)


EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_agency", T.StringType()),
        T.StructField("event_borough", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("locations", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)


EVENT_SNAPSHOT_SCHEMA = T.StructType(EVENT_SCHEMA.fields[:-1] + [T.StructField("upto_batch", T.LongType())])


def _batch_events(batch: DataFrame) -> DataFrame:
    """A micro-batch of permit rows in event form: one row per event, locations as a set."""
    return batch.groupBy("event_id").agg(
        F.max("event_name").alias("event_name"),
        F.max("event_type").alias("event_type"),
        F.max("event_agency").alias("event_agency"),
        F.max("event_borough").alias("event_borough"),
        F.max(parse_millis_ntz(F.col("start_date"))).alias("start_ts"),
        F.max(parse_millis_ntz(F.col("end_date"))).alias("end_ts"),
        F.collect_set("event_location").alias("locations"),
    )


def merge_events(events: DataFrame) -> DataFrame:
    """One row per event: attributes by maximum, locations by set union.

    Merging a row twice changes nothing, so overlapping extracts and replayed
    batches leave the same events.
    """
    return events.groupBy("event_id").agg(
        *[F.max(c).alias(c) for c in ("event_name", "event_type", "event_agency", "event_borough", "start_ts", "end_ts")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("locations")))).alias("locations"),
    )


def stream_permit_events(stream: DataFrame, target_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Upsert each micro-batch of permit rows into the permit-event table.

    A batch writes its events to its own ``batch_id`` partition and touches
    no other, so a stop in the middle of a write loses nothing: the replayed
    batch replaces its partition. :func:`read_permit_events` merges the
    batches into one row per event, :func:`compact_permit_events` folds them.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _batch_events(batch).write.mode("overwrite").parquet(f"{target_dir}/batch_id={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def _current_events(spark: SparkSession, target_dir: str, snapshots_dir: str | None) -> DataFrame:
    base, upto = latest_snapshot(spark, snapshots_dir, EVENT_SNAPSHOT_SCHEMA)
    batches = spark.read.schema(EVENT_SCHEMA).option("basePath", target_dir).parquet(target_dir)
    newer = batches.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    return merge_events(newer if base is None else base.unionByName(newer))


def read_permit_events(spark: SparkSession, target_dir: str, snapshots_dir: str | None = None) -> DataFrame:
    """The permit events seen so far, one row each: the latest snapshot and every newer batch."""
    return _current_events(spark, target_dir, snapshots_dir).withColumn("location_count", F.size("locations").cast("bigint"))


def compact_permit_events(spark: SparkSession, target_dir: str, snapshots_dir: str) -> int:
    """Fold all batches into a new snapshot; returns the last batch folded in, -1 without any.

    Run it between runs of the stream, so that no half-written batch is folded.
    """
    batches = spark.read.schema(EVENT_SCHEMA).option("basePath", target_dir).parquet(target_dir)
    upto = batches.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    _current_events(spark, target_dir, snapshots_dir).write.mode("overwrite").parquet(f"{snapshots_dir}/upto_batch={upto}")
    return upto
