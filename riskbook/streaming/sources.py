"""File streams of delivered tables.

Deliveries land as Parquet files in a folder; a stream picks up each new
file once. ``file_glob`` selects one table's files when several tables
share a landing folder. Progress (which files were read) is kept in the
query's checkpoint, so a restarted stream neither skips nor re-reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskbook.sources import schemas


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def trades_stream(spark: SparkSession, landing_dir: str, file_glob: str = "trades*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.TRADES, file_glob, max_files_per_trigger)


def deals_stream(spark: SparkSession, landing_dir: str, file_glob: str = "deals*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.DEALS, file_glob, max_files_per_trigger)
