"""Snapshots that fold the per-batch results of a stream, one ``upto_batch=N`` folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.plans.warehouse import table_exists


def latest_snapshot(spark: SparkSession, snapshots_dir: str | None, schema: T.StructType) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last batch folded into it; None and -1 when there is none."""
    if snapshots_dir is None or not table_exists(spark, snapshots_dir):
        return None, -1
    snaps = spark.read.schema(schema).option("basePath", snapshots_dir).parquet(snapshots_dir)
    latest = snaps.agg(F.max("upto_batch")).first()[0]
    if latest is None:
        return None, -1
    return snaps.where(F.col("upto_batch") == F.lit(latest)).drop("upto_batch"), int(latest)
