"""Streaming jobs: arrival in several files, a restart between them, idempotent
re-runs of a micro-batch, and equality with the batch reports."""

from __future__ import annotations

import time
import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from frames import assert_same, spark_frame
from pyspark.sql import functions as F

from orderlens.plans import catalog
from orderlens.sources.raw import read_table
from orderlens.sources.schemas import SHOP_ORDERS
from orderlens.streaming import common, delivery_kpi, late_alerts, order_ingest, review_aggregates


def split_into_files(table_path: str, folder: str, parts: int, first: int) -> list[str]:
    """Split a Parquet table into ``parts`` files; write the first ``first`` now, return the rest."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    pending = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if i < first:
            pq.write_table(chunk, path)
        else:
            pending.append((path, chunk))
    return pending


def release(pending):
    for path, chunk in pending:
        pq.write_table(chunk, path)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_review_aggregates_survive_restart(spark, root, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    pending = split_into_files(os.path.join(root, "order_reviews.parquet"), source, 4, 2)
    review_aggregates.start_review_aggregates(spark, source, work, max_files_per_trigger=1).awaitTermination()
    release(pending)  # the query is stopped; more files arrive; it restarts from its checkpoint
    review_aggregates.start_review_aggregates(spark, source, work, max_files_per_trigger=1).awaitTermination()
    got = review_aggregates.review_aggregates(spark, work)
    reviews = read_table(spark, root, "order_reviews")
    expected = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("avg_score"),
        F.max("review_creation_date").alias("latest_review"))
    assert_same(spark_frame(got), spark_frame(expected))
    base = catalog.order_reviews_agg(spark, root)
    assert_same(spark_frame(got.drop("latest_review")), spark_frame(base))


def test_order_ingest_quarantines_and_restarts(spark, root, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    pending = split_into_files(os.path.join(root, "shop_orders.parquet"), source, 3, 1)
    order_ingest.start_order_ingest(spark, source, work, max_files_per_trigger=1).awaitTermination()
    release(pending)
    order_ingest.start_order_ingest(spark, source, work, max_files_per_trigger=1).awaitTermination()
    got = order_ingest.ingested_orders(spark, work)
    orders = read_table(spark, root, "shop_orders")
    assert got.count() == orders.count() == got.select("order_id").distinct().count()
    bad = orders.filter(order_ingest.rejection_reason(orders).isNotNull()).select("order_id")
    flagged = got.filter("quarantined").select("order_id")
    assert sorted(bad.collect()) == sorted(flagged.collect())
    stored = spark.read.parquet(f"{work}/orders").count()
    quarantined = order_ingest.quarantined_rows(spark, work).count()
    assert stored + quarantined == orders.count()  # every row landed exactly once


def test_rejection_rules(spark):
    # Made-up order rows, one per rule.
    rows = [
        ("a", "c", None, "2018-01-02 00:00:00", None, None, None),
        ("b", "c", "Delivered", "2018-01-02 00:00:00", None, None, None),
        ("c", "c", "delivered", "2018-01-02 00:00:00", "2018-01-01 00:00:00", None, None),
        ("d", "c", "delivered", "2018-01-02 00:00:00", None, "2018-01-01 00:00:00", None),
        ("e", "c", "delivered", "2018-01-02 00:00:00", None, None, "2018-01-01 00:00:00"),
        ("f", "c", "shipped", "2018-01-02 00:00:00", "2018-01-02 01:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, p string, a string, s string, d string")
    df = df.select("order_id", "order_status", *[F.to_timestamp_ntz(c).alias(n) for c, n in [
        ("p", "order_purchase_timestamp"), ("a", "order_approved_at"), ("s", "order_delivered_carrier_date"),
        ("d", "order_delivered_customer_date")]])
    got = dict(df.select("order_id", order_ingest.rejection_reason(df).alias("r")).collect())
    assert got == {"a": "status_missing", "b": "status_unknown", "c": "approved_before_purchase",
                   "d": "carrier_before_purchase", "e": "delivered_before_purchase", "f": None}


def test_daily_delivery_kpi_counts_duplicates_once(spark, root, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    pending = split_into_files(os.path.join(root, "shop_orders.parquet"), source, 3, 2)
    delivery_kpi.start_delivery_kpi(spark, source, work, max_files_per_trigger=1).awaitTermination()
    # The first file arrives again under another name after the restart: its orders must not count twice.
    pending.append((os.path.join(source, "replayed.parquet"), pq.read_table(os.path.join(source, "part-000.parquet"))))
    release(pending)
    delivery_kpi.start_delivery_kpi(spark, source, work, max_files_per_trigger=1).awaitTermination()
    got = delivery_kpi.daily_delivery_kpi(spark, work)
    orders = read_table(spark, root, "shop_orders")
    d = F.col("order_delivered_customer_date")
    expected = orders.filter(d.isNotNull()).groupBy(F.to_date(d).alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(d > F.col("order_estimated_delivery_date"), 1)).alias("late"))
    assert_same(spark_frame(got.drop("late_pct")), spark_frame(expected))


def test_late_alerts_once_per_order(spark, root, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    pending = split_into_files(os.path.join(root, "shop_orders.parquet"), source, 2, 1)
    customers = read_table(spark, root, "order_customers")
    late_alerts.start_late_alerts(spark, source, customers, work).awaitTermination()
    pending.append((os.path.join(source, "replayed.parquet"), pq.read_table(os.path.join(source, "part-000.parquet"))))
    release(pending)
    late_alerts.start_late_alerts(spark, source, customers, work).awaitTermination()
    got = late_alerts.late_alerts(spark, work)
    facts = catalog.order_facts(spark, root).filter("is_late = 1")
    assert got.count() == facts.count() == got.select("order_id").distinct().count()
    same = got.join(facts.select("order_id", "customer_state", "delay_days"), ["order_id"]).filter(
        got.customer_state.eqNullSafe(facts.customer_state) & (got.delay_days == facts.delay_days))
    assert same.count() == facts.count()


def test_batch_writer_is_idempotent(spark, scratch):
    sink = os.path.join(scratch, "sink")
    df = spark.range(5).withColumnRenamed("id", "x")
    common.write_batch(df, sink, 7)
    common.write_batch(df, sink, 7)  # a restarted micro-batch writes again under its id
    from pyspark.sql.types import LongType, StructField, StructType
    assert common.read_batches(spark, sink, StructType([StructField("x", LongType())])).count() == 5


def test_latest_row_comes_from_the_later_file(spark, scratch):
    # Made-up orders: a small older file and a large newer one, read in one micro-batch.
    def rows(n, status):
        times = [F.lit(None).cast(f.dataType).alias(f.name) for f in SHOP_ORDERS.fields[4:]]
        return spark.range(n).select(
            F.format_string("o%05d", "id").alias("order_id"), F.lit("c").alias("customer_id"), F.lit(status).alias("order_status"),
            F.lit("2018-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp"), *times).coalesce(1)

    source = f"{scratch}/orders"
    rows(3, "shipped").write.parquet(source)
    time.sleep(1.1)
    rows(20000, "canceled").write.mode("append").parquet(source)
    order_ingest.start_order_ingest(spark, source, f"{scratch}/work").awaitTermination()
    found = {r.order_id: r.order_status for r in order_ingest.ingested_orders(spark, f"{scratch}/work").where("order_id < 'o00003'").collect()}
    assert found == {"o00000": "canceled", "o00001": "canceled", "o00002": "canceled"}
