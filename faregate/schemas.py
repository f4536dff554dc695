"""Declared table schemas and conformance of incoming batches to them.

Sources are read as they come and fitted to the declared schema at the
boundary: names matched without case, values cast to the declared type (a
value that cannot be cast fails the job), absent columns as typed NULLs,
undeclared columns dropped, and NaN in floating columns made NULL so that
every later step sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twenty source columns of a trip record, in declared order.
TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
TRIP_SOURCE_COLUMNS = TRIP_SOURCE_SCHEMA.fieldNames()

# Columns every raw table gains at load time.
LOAD_FIELDS = [
    T.StructField("partition_date", T.DateType()),
    T.StructField("ingestion_date", T.TimestampType()),
]

# raw.yellow_trips: the source columns plus the load columns, partitioned by day.
RAW_TRIPS_SCHEMA = T.StructType(TRIP_SOURCE_SCHEMA.fields + LOAD_FIELDS)
RAW_TRIPS_COLUMNS = RAW_TRIPS_SCHEMA.fieldNames()

# Landed trips keep the name of the monthly file each row arrived in.
LANDED_TRIPS_SCHEMA = T.StructType(TRIP_SOURCE_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
LANDED_TRIPS_COLUMNS = LANDED_TRIPS_SCHEMA.fieldNames()

# clean.yellow_trips: rows that passed, in the batches that brought them.
CLEAN_TRIPS_SCHEMA = T.StructType(RAW_TRIPS_SCHEMA.fields + [T.StructField("batch", T.StringType())])

# Loads of the raw trip table that a validation has checked.
CHECKED_LOADS_SCHEMA = T.StructType(
    LOAD_FIELDS
    + [T.StructField("run", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("quarantined_rows", T.LongType())]
)

HOURLY_UNITS_TYPE = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.StringType()),
        T.StructField("precipitation", T.StringType()),
    ]
)
HOURLY_TYPE = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    ]
)

# The nine top-level keys kept from a weather provider document.
WEATHER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("hourly_units", HOURLY_UNITS_TYPE),
        T.StructField("hourly", HOURLY_TYPE),
    ]
)
WEATHER_DOC_COLUMNS = WEATHER_DOC_SCHEMA.fieldNames()

# Landed documents also carry the date range they were requested for.
LANDED_WEATHER_SCHEMA = T.StructType(
    WEATHER_DOC_SCHEMA.fields
    + [T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())]
)

# raw.weather: one document per row, partitioned by day.
RAW_WEATHER_SCHEMA = T.StructType(WEATHER_DOC_SCHEMA.fields + LOAD_FIELDS)
RAW_WEATHER_COLUMNS = RAW_WEATHER_SCHEMA.fieldNames()

# The landed zone lookup and raw.taxi_zones, which is replaced whole.
ZONE_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
RAW_ZONES_SCHEMA = T.StructType(ZONE_SOURCE_SCHEMA.fields + [T.StructField("ingestion_date", T.TimestampType())])
RAW_ZONES_COLUMNS = RAW_ZONES_SCHEMA.fieldNames()

# Versions of the zone lookup's rows, as they stood after the load of a day.
ZONE_HISTORY_SCHEMA = T.StructType(
    ZONE_SOURCE_SCHEMA.fields + [T.StructField(name, T.DateType()) for name in ("valid_from", "valid_to", "load_day")]
)

# quarantine.dq_failures: one row per rejected record of any source.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("record_content", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()

# Permitted-event extract rows, text as the provider sends it.
PERMITS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("event_agency", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_borough", T.StringType()),
        T.StructField("event_location", T.StringType()),
        T.StructField("event_street_side", T.StringType()),
        T.StructField("street_closure_type", T.StringType()),
        T.StructField("community_board", T.StringType()),
        T.StructField("police_precinct", T.StringType()),
    ]
)

POI_ELEMENT_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]
)
POI_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("elements", T.ArrayType(POI_ELEMENT_TYPE)),
    ]
)

HOURLY_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ts_utc", T.TimestampNTZType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
    ]
)


def nan_as_null(column: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(column, F.lit(None).cast(T.DoubleType()))


def _is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def conform(df: DataFrame, schema: T.StructType, nan_to_null: bool = True) -> DataFrame:
    """Fit ``df`` to ``schema``: declared names, order and types.

    Names match without regard to case; a declared column the input lacks is a
    typed NULL; columns the schema does not declare are dropped. Casts are
    strict, so a value that cannot be represented in its declared type fails
    the job instead of turning silently into NULL. With ``nan_to_null`` a NaN in
    a floating column becomes NULL, whatever the declared type. A floating value
    under an integer column must be whole, or the job fails.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    columns = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            value = F.lit(None).cast(field.dataType)
        else:
            value = F.col(f"`{source}`")
            floating = _is_floating(df.schema[source].dataType)
            if nan_to_null and floating:
                value = nan_as_null(value)
            if floating and isinstance(field.dataType, T.IntegralType):
                lost = F.concat(F.lit(f"{field.name} is not a whole number: "), value.cast("string"))
                value = F.when(value == F.floor(value), value).when(value.isNotNull(), F.raise_error(lost).cast("double"))
            if df.schema[source].dataType != field.dataType:
                value = value.cast(field.dataType)
            if nan_to_null and not floating and _is_floating(field.dataType):
                value = nan_as_null(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def floating_columns(df: DataFrame) -> list[str]:
    """Names of the float and double columns of ``df``."""
    return [f.name for f in df.schema.fields if _is_floating(f.dataType)]


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping names and order."""
    floats = set(floating_columns(df))
    if not floats:
        return df
    return df.select(*[nan_as_null(F.col(f"`{c}`")).alias(c) if c in floats else F.col(f"`{c}`") for c in df.columns])
