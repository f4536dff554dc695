"""The zone lookup: CSV reading and missing-value tokens.

The lookup file marks unknown names with text such as ``N/A``. The loader
reads those tokens as missing, exactly and case-sensitively, so that the zone
rules see them as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.schemas import ZONE_SOURCE_SCHEMA, conform

# Text values read as missing: the default missing-value tokens of the
# pandas CSV reader that the lookup has always been loaded with.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ZONE_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")


def null_tokens(df: DataFrame, columns: Sequence[str] = ZONE_TEXT_COLUMNS, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn exact matches of ``tokens`` in ``columns`` into NULL; all else unchanged."""
    token_list = list(tokens)
    replaced = {c: F.when(~F.col(c).isin(token_list), F.col(c)) for c in columns}
    return df.withColumns(replaced)


def read_zone_csv(spark: SparkSession, path: str, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read the quoted lookup CSV with its header, tokens read as missing.

    The schema is given, so nothing is inferred; quoted empty strings stay
    empty strings until the token step makes them NULL. Quoted text may hold line
    breaks. Another header or a broken row fails the read.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(ZONE_SOURCE_SCHEMA)
        .csv(path)
    )
    return null_tokens(raw, tokens=tokens)


def landed_zones(zones: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """A landed lookup table conformed to the declared schema, tokens read as missing."""
    return null_tokens(conform(zones, ZONE_SOURCE_SCHEMA), tokens=tokens)


def _token_case(column: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END AS {column}"


# DuckDB form of the landed lookup with missing-value tokens read as NULL.
LANDED_ZONES_SQL = (
    "(SELECT LocationID, "
    + ", ".join(_token_case(c) for c in ZONE_TEXT_COLUMNS)
    + " FROM taxi_zones)"
)
