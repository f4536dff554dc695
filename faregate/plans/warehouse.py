"""Table layout and partition writes for the raw and quarantine tables.

Tables are Parquet folders partitioned by day (Hive-style ``name=value``
folders). A day is replaced by overwriting its own partition folder, which
also clears it when nothing comes in; several days are replaced in one job by
dynamic partition overwrite, which touches only the partitions present in the
data. Plain Parquet has no transactions, so each table assumes one writer.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.schemas import CLEAN_TRIPS_SCHEMA, QUARANTINE_SCHEMA, RAW_TRIPS_SCHEMA, RAW_WEATHER_SCHEMA, RAW_ZONES_SCHEMA

log = logging.getLogger(__name__)

QUARANTINE_PARTITIONS = ("ingestion_date", "source_table")
CLEAN_TRIPS_PARTITIONS = ("batch", "partition_date")


def run_clock() -> datetime:
    """The clock stamped on every row a run writes: one UTC instant per run."""
    return datetime.now(timezone.utc).replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the tables under one root folder."""

    root: str

    @property
    def raw_trips(self) -> str:
        return f"{self.root}/raw/yellow_trips"

    @property
    def raw_weather(self) -> str:
        return f"{self.root}/raw/weather"

    @property
    def raw_zones(self) -> str:
        return f"{self.root}/raw/taxi_zones"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/dq_failures"

    @property
    def clean_trips(self) -> str:
        return f"{self.root}/clean/yellow_trips"

    @property
    def checked_loads(self) -> str:
        return f"{self.root}/quarantine/checked_loads"

    @property
    def journal(self) -> str:
        return f"{self.root}/journal"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def partition_path(table: str, **values: object) -> str:
    parts = "/".join(f"{k}={v.isoformat() if isinstance(v, date) else v}" for k, v in values.items())
    return f"{table}/{parts}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists; resolving a read lists it, so use it on small folders only."""
    try:
        # A given schema skips inference, so an empty table folder counts as existing.
        spark.read.schema("__probe INT").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Iterable[str] = ()) -> None:
    """Create an empty table folder when none exists, so reads never fail on a missing path.

    An empty append adds no rows and, unlike resolving a read, never lists the
    files of a large existing table.
    """
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("append")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A day-partitioned table in its declared column order (Spark lists partition columns last)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, RAW_TRIPS_SCHEMA)


def read_raw_weather(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, RAW_WEATHER_SCHEMA)


def read_raw_zones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_ZONES_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, QUARANTINE_SCHEMA)


def read_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, CLEAN_TRIPS_SCHEMA)


def overwrite_partition(rows: DataFrame, table: str, **partition: object) -> None:
    """Make one partition hold exactly ``rows``; no rows clears it.

    The partition columns are part of the folder name, so they are dropped
    from the data files.
    """
    # Rebalanced so the partition gets files near the advisory size rather than
    # one small file per input task.
    rows.drop(*partition.keys()).hint("rebalance").write.mode("overwrite").parquet(partition_path(table, **partition))


def spread_for_write(rows: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Group rows by partition value for writing, without one task per value.

    The ``rebalance`` hint lets adaptive execution split a partition value
    that is larger than the advisory partition size over several tasks (a
    day holding a third of the data is written by many writers) and merge
    small ones, so files stay near the advisory size at any scale.
    """
    return rows.hint("rebalance", *list(partition_by))


def overwrite_partitions(rows: DataFrame, table: str, partition_by: Iterable[str]) -> None:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
    cols = list(partition_by)
    (
        spread_for_write(rows, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(table)
    )


@dataclass(frozen=True)
class WriteCounts:
    input_rows: int
    quarantined_rows: int
    written_rows: int

    @property
    def clean_rows(self) -> int:
        return self.input_rows - self.quarantined_rows


def counted_write(tagged: DataFrame, failed: F.Column, write: Callable[[DataFrame], int]) -> WriteCounts:
    """Write the failing rows of ``tagged`` with ``write``, which returns the rows that the table gained.

    Input and failing rows come from an aggregate and written rows from the
    table itself, so a task that runs twice changes none of the counts.
    """
    counts = tagged.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(failed).alias("quarantined_rows")).first()
    return WriteCounts(counts["input_rows"], counts["quarantined_rows"], write(tagged.where(failed)))


def append_quarantine(envelope: DataFrame, quarantine_path: str, since: date, source_table: str) -> int:
    """Append quarantine rows of one source from ``since`` on; returns how many rows the table gained."""
    spark = envelope.sparkSession
    ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS)

    def stored() -> int:
        own = (F.col("ingestion_date") >= F.lit(since)) & (F.col("source_table") == source_table)
        return read_quarantine(spark, quarantine_path).where(own).count()

    before = stored()
    spread_for_write(envelope, QUARANTINE_PARTITIONS).write.mode("append").partitionBy(*QUARANTINE_PARTITIONS).parquet(quarantine_path)
    return stored() - before


def replace_quarantine_partition(envelope: DataFrame, quarantine_path: str, day: date, source_table: str) -> int:
    """Make the (day, source) quarantine partition hold exactly ``envelope``; returns the rows it then holds.

    Empty input clears the partition.
    """
    partition = {"ingestion_date": day, "source_table": source_table}
    overwrite_partition(envelope, quarantine_path, **partition)
    return envelope.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(partition_path(quarantine_path, **partition)).count()
