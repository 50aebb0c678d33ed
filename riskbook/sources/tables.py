"""Read the book's tables from a folder of Parquet files.

Each table is read by name from ``<folder>/<name>.parquet`` and bound to its
fixed record, so later operators can rely on names and types. Parquet scans
prune columns and take pushed-down filters, so binding costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbook.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "products"))
    conformed = schemas.conform_optional_columns(raw)
    return schemas.bind_schema(conformed, schemas.PRODUCTS)


def read_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schemas.bind_schema(spark.read.parquet(table_path(tables_dir, "deals")),
                               schemas.DEALS)


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schemas.bind_schema(spark.read.parquet(table_path(tables_dir, "trades")),
                               schemas.TRADES)


def read_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schemas.bind_composition(
        spark.read.parquet(table_path(tables_dir, "composition")))


def read_product_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key from products to composition nodes."""
    return schemas.bind_schema(spark.read.parquet(table_path(tables_dir, "product_nodes")),
                               schemas.PRODUCT_NODES)
