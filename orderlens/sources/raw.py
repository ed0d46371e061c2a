"""Readers for the raw marketplace tables.

Every table is read with its declared schema (no inference pass over the data)
so the scan plans column pruning and filter pushdown from the start. A table is
``<root>/<name>.parquet`` or, where that is missing, ``<root>/<name>.csv`` with a
header line; both can be a file or a folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.paths import path_exists
from orderlens.sources.csv_files import read_csv
from orderlens.sources.schemas import RAW_SCHEMAS

RAW_TABLE_NAMES = tuple(RAW_SCHEMAS)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def table_format(spark: SparkSession, root: str, name: str) -> str:
    """``csv`` where a table is there only as CSV, else ``parquet``."""
    there = [fmt for fmt in ("parquet", "csv") if path_exists(spark, table_path(root, name, fmt))]
    return there[0] if there else "parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema; ``fmt`` is found out if it is not given."""
    fmt = fmt or table_format(spark, root, name)
    schema, path = RAW_SCHEMAS[name], table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported raw format: {fmt}")


class RawTables:
    """Lazily opened raw tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("order_customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")


def load_raw_tables(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    source_format: str | None = None,
) -> DataFrame:
    """Copy the nine raw tables into ``target_root`` and report stored row counts.

    Each table is read with its declared schema and written unchanged as
    Parquet, replacing an earlier copy; copies, orphans and NULLs stay. The
    counts are taken from the stored tables, so they prove what was written.
    """
    counts = []
    for name in RAW_TABLE_NAMES:
        target = table_path(target_root, name)
        read_table(spark, source_root, name, source_format).write.mode("overwrite").parquet(target)
        stored = spark.read.schema(RAW_SCHEMAS[name]).parquet(target)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
