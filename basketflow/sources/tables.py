"""Readers for the order, catalogue, user, vector, menu and request tables.

Every table is one Parquet dataset under a data folder.  Reads are lazy: the
operators select and filter, and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fact_orders", "dim_product", "catalogue_products", "brands", "categories", "brand_groups",
    "dim_user", "user_segments", "user_vectors", "item_vectors", "menu_items", "predict_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load any Parquet dataset, e.g. a menu export or a saved index."""
    return spark.read.parquet(path)


def read_query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run a parameterised SQL query over registered tables or views."""
    return spark.sql(sql, args=params or None)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).fact_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
