"""Stored tables and their schemas.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.  The
schemas are explicit so a scan never infers types and always prunes to the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OBSERVATIONS = StructType(
    [
        StructField("station_code", StringType()),
        StructField("locality", StringType()),
        StructField("day", DateType()),
        StructField("ts", TimestampNTZType()),
        StructField("temp_c", DoubleType()),
        StructField("rain_mm", DoubleType()),
        StructField("wind_ms", DoubleType()),
        StructField("wind_deg", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# The 18 forecast columns, in stored order; loaded_at follows them.
FORECAST_COLUMNS = (
    "locality",
    "day",
    "lead_day",
    "fc_temp_min",
    "fc_temp_max",
    "band",
    "fc_rain_prob",
    "fc_rain_prob_desc",
    "fc_rain_class",
    "fc_rain_class_desc",
    "fc_aloft_class",
    "fc_aloft_class_desc",
    "fc_aloft_sector",
    "fc_aloft_sector_desc",
    "fc_wind_class",
    "fc_wind_class_desc",
    "fc_wind_sector",
    "fc_wind_sector_desc",
)

_FORECAST_TYPES = {"locality": StringType(), "day": DateType(), "band": StringType()}

FORECASTS = StructType(
    [
        StructField(
            c,
            _FORECAST_TYPES.get(c, StringType() if c.endswith("_desc") else IntegerType()),
        )
        for c in FORECAST_COLUMNS
    ]
    + [StructField("loaded_at", TimestampNTZType())]
)

LANDED_DOCS = StructType(
    [
        StructField("source_key", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

SCENARIOS = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("band_choice", IntegerType()),
        StructField("prob_choice", IntegerType()),
        StructField("intensity_choice", IntegerType()),
        StructField("wind_choice", IntegerType()),
        StructField("temp_min", DoubleType()),
        StructField("temp_max", DoubleType()),
    ]
)

LOOKUP_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("locality", StringType()),
        StructField("measure_group", IntegerType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "forecasts": FORECASTS,
    "registry_docs": LANDED_DOCS,
    "reading_docs": LANDED_DOCS,
    "bulletin_docs": LANDED_DOCS,
    "scenarios": SCENARIOS,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a landed-document table.

    Bodies are parsed where they are read; ``spark.sql.files.maxPartitionBytes``
    and the size of the files' row groups set how many tasks share that work.
    """
    return read_table(spark, tables_dir, name)
