"""The history of the zone lookup, so that a trip keeps the zone names that held at its pickup.

A version of a zone holds from the day of the load that brought it up to the day of the
load that changed or dropped it. The first lookup also holds for all earlier trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.joins import sized_broadcast
from faregate.functions.timecols import as_date, pickup_day
from faregate.plans.warehouse import ensure_table, overwrite_partition, read_partitioned
from faregate.schemas import ZONE_HISTORY_SCHEMA, ZONE_SOURCE_SCHEMA

NAMES = [name for name in ZONE_SOURCE_SCHEMA.fieldNames() if name != "LocationID"]
COLUMNS = [name for name in ZONE_HISTORY_SCHEMA.fieldNames() if name != "load_day"]


def next_history(history: DataFrame, zones: DataFrame, day: date | str) -> DataFrame:
    """The history after a load of the lookup on ``day``. Names are compared exactly, NULL equal to NULL."""
    current = history.where("valid_to IS NULL").select("LocationID", F.struct(*NAMES).alias("old"), "valid_from")
    both = current.join(zones.select("LocationID", F.struct(*NAMES).alias("new")), "LocationID", "full")
    first, today = history.isEmpty(), F.lit(as_date(day))
    kept = F.col("old").eqNullSafe(F.col("new"))
    version = lambda names, since, until: F.struct(names.alias("names"), since.cast("date").alias("valid_from"), until.cast("date").alias("valid_to"))
    never = F.lit(None)
    versions = F.when(kept, F.array(version(F.col("old"), F.col("valid_from"), never))).otherwise(
        F.filter(
            F.array(version(F.col("old"), F.col("valid_from"), today), version(F.col("new"), never if first else today, never)),
            lambda v: v["names"].isNotNull(),
        )
    )
    changed = both.select("LocationID", F.explode(versions).alias("v")).select("LocationID", "v.names.*", "v.valid_from", "v.valid_to")
    return history.where("valid_to IS NOT NULL").select(*COLUMNS).unionByName(changed.select(*COLUMNS))


def read_zone_history(spark: SparkSession, path: str, before: date | None = None) -> DataFrame:
    """The history as its latest load left it, or as it was before the load of a day."""
    loads = read_partitioned(spark, path, ZONE_HISTORY_SCHEMA)
    latest = loads.where(F.col("load_day") < F.lit(before) if before else F.lit(True)).agg(F.max("load_day")).first()[0]
    return loads.where(F.col("load_day") == F.lit(latest)).select(*COLUMNS)


def record_zones(spark: SparkSession, zones: DataFrame, path: str, day: date | str) -> bool:
    """Bring the history up to date with the lookup loaded on ``day``; returns whether anything changed.

    Each load that changes something writes the whole history, a few hundred rows, under its
    own day. So a load that was stopped can run again, and one without changes adds nothing.
    """
    ensure_table(spark, path, ZONE_HISTORY_SCHEMA, ["load_day"])
    history = read_zone_history(spark, path, as_date(day))
    after = next_history(history, zones, day).checkpoint()
    if after.exceptAll(history).isEmpty() and history.exceptAll(after).isEmpty():
        return False
    overwrite_partition(after, path, load_day=as_date(day))
    return True


def name_pickups(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Every trip once, with the names that its pickup zone had on that day (pu_...) and since when (pu_valid_from).

    A zone that wasn't in the lookup then has no names.
    """
    versions = history.select(*[F.col(c).alias(f"pu_{c}") for c in COLUMNS])
    day = pickup_day(F.col("tpep_pickup_datetime"))
    held = (F.col("pu_valid_from").isNull() | (F.col("pu_valid_from") <= day)) & (F.col("pu_valid_to").isNull() | (day < F.col("pu_valid_to")))
    return trips.join(sized_broadcast(versions), (F.col("PULocationID") == F.col("pu_LocationID")) & held, "left").drop("pu_valid_to")


def count_trips(history: DataFrame, named: DataFrame) -> DataFrame:
    """The history with the number of trips that each version names."""
    counts = named.where("pu_LocationID IS NOT NULL").groupBy("pu_LocationID", "pu_valid_from").agg(F.count(F.lit(1)).alias("trips"))
    same = (F.col("LocationID") == F.col("pu_LocationID")) & F.col("valid_from").eqNullSafe(F.col("pu_valid_from"))
    return history.join(counts, same, "left").select(*COLUMNS, F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
