"""Reports stay exact when one key holds a third of all rows.

The hot tables are derived from the sf0.01 set with Spark. Every line of
about a third of the orders goes to one existing seller; every line of
another third (drawn independently) to one existing product; about a third
of the customer records get one real customer id; and about a third of the
geolocation points one zip prefix. All other tables are copied unchanged.
Spark and DuckDB then run on the same files.
"""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from frames import assert_same, expected_frame, spark_frame
from pyspark.sql import functions as F

from orderlens.plans import catalog
from orderlens.sources.raw import RAW_TABLE_NAMES


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    src = data_dir("sf0.01")
    out = str(tmp_path_factory.mktemp("hot"))
    for name in RAW_TABLE_NAMES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "order_items":
            hot = df.groupBy("seller_id").count().orderBy(F.col("count").desc(), "seller_id").first().seller_id
            chosen = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
            df = df.withColumn("seller_id", F.when(chosen, F.lit(hot)).otherwise(F.col("seller_id")))
            product = df.groupBy("product_id").count().orderBy(F.col("count").desc(), "product_id").first().product_id
            also = F.pmod(F.xxhash64("order_id", F.lit("product")), F.lit(3)) == 0
            df = df.withColumn("product_id", F.when(also, F.lit(product)).otherwise(F.col("product_id")))
        if name == "order_customers":
            hot = df.orderBy("customer_unique_id").first().customer_unique_id
            chosen = F.pmod(F.xxhash64("customer_id"), F.lit(3)) == 0
            df = df.withColumn(
                "customer_unique_id", F.when(chosen, F.lit(hot)).otherwise(F.col("customer_unique_id"))
            )
        if name == "geolocation":
            prefix = "geolocation_zip_code_prefix"
            hot = df.groupBy(prefix).count().orderBy(F.col("count").desc(), prefix).first()[0]
            chosen = F.pmod(F.xxhash64(prefix, "geolocation_lat", "geolocation_lng"), F.lit(3)) == 0
            df = df.withColumn(prefix, F.when(chosen, F.lit(hot)).otherwise(F.col(prefix)))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_one_seller_holds_a_third(spark, hot_root):
    items = spark.read.parquet(os.path.join(hot_root, "order_items.parquet"))
    top = items.groupBy("seller_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= items.count() * 0.9


def test_one_product_holds_a_third(spark, hot_root):
    items = spark.read.parquet(os.path.join(hot_root, "order_items.parquet"))
    top = items.groupBy("product_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= items.count() * 0.9


def test_one_prefix_holds_a_third(spark, hot_root):
    geo = spark.read.parquet(os.path.join(hot_root, "geolocation.parquet"))
    top = geo.groupBy("geolocation_zip_code_prefix").count().agg(F.max("count")).first()[0]
    assert top * 3 >= geo.count() * 0.9


def test_one_customer_holds_a_third(spark, hot_root):
    cust = spark.read.parquet(os.path.join(hot_root, "order_customers.parquet"))
    top = cust.groupBy("customer_unique_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= cust.count() * 0.9


@pytest.mark.parametrize("name", [
    "seller_delivery_performance", "delivery_lane_delay", "delivery_distance_delay",
    "customer_order_count", "repeat_rate", "frequency_band",
    "category_delay_risk", "category_priority",
    "category_score_gap", "category_month_heatmap", "top_categories",
])
def test_hot_key_reports_match_reference_sql(spark, hot_root, name):
    actual = spark_frame(getattr(catalog, name)(spark, hot_root))
    assert_same(actual, expected_frame(spark, name, hot_root))
