"""JSON document sources: weather documents, permitted events and points of interest.

Each reader passes an explicit schema, so a missing key is NULL and extra keys
are dropped; nothing is inferred from the data. A record that isn't JSON, or has a
value of another type, fails the read: it would otherwise be a row of NULLs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.timecols import as_date, parse_millis_ntz
from faregate.schemas import LANDED_WEATHER_SCHEMA, PERMITS_SCHEMA, POI_DOCS_SCHEMA, WEATHER_DOC_SCHEMA


def _read_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", multiline).option("recursiveFileLookup", True).option("mode", "FAILFAST").json(path)


def read_weather_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Weather provider documents, one per file (or per line), keeping the nine keys."""
    return _read_json(spark, path, WEATHER_DOC_SCHEMA, multiline)


def weather_docs_for_day(docs: DataFrame, day: date | str) -> DataFrame:
    """Landed one-day documents of ``day``; multi-day documents are left out."""
    d = F.lit(as_date(day))
    return docs.where((F.col("start_date") == d) & (F.col("end_date") == d))


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_WEATHER_SCHEMA).parquet(path)


def read_permits_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Permitted-event records as JSON, text kept as sent."""
    return _read_json(spark, path, PERMITS_SCHEMA, multiline)


def permits_in_window(permits: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Rows whose start lies from ``first`` 00:00:00.000 to ``last`` 23:59:59.999, both ends included.

    Unreadable or NULL starts drop out. Adds ``start_ts``.
    """
    lo = f"{as_date(first).isoformat()} 00:00:00.000"
    hi = f"{as_date(last).isoformat()} 23:59:59.999"
    start = parse_millis_ntz(F.col("start_date"))
    return permits.withColumn("start_ts", start).where(
        F.col("start_ts").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    )


def read_poi_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Point-of-interest query results: ``area``, ``fetched_at`` and the ``elements`` array."""
    return _read_json(spark, path, POI_DOCS_SCHEMA, multiline)
