"""Validated ingest of raw orders arriving as files, with a quarantine.

A row is quarantined when its status is missing or not a known status, or
when its approval, carrier or delivery timestamp precedes the purchase. Good
rows go to ``orders``, bad rows with their reason to ``quarantine``; both are
written per micro-batch, so a restart neither loses nor repeats rows. The
current state is the latest row per order id over both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.flags import KNOWN_STATUSES
from orderlens.session import new_run_dir
from orderlens.sources.schemas import SHOP_ORDERS
from orderlens.streaming.common import StreamRun, latest_by_key, read_batches, read_stream, start, table_glob, write_batch

SEQ = "ingest_seq"


def _with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, dtype) for name, dtype in fields])


#: Where a row stood: rows arrive by the time of their file, then by its name and their place in it.
ARRIVAL = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])


def rejection_reason(orders: DataFrame) -> Column:
    """Why a raw order row is invalid, or NULL for a valid row (first failing rule)."""
    purchase = F.col("order_purchase_timestamp")
    status = F.col("order_status")
    return (
        F.when(status.isNull(), "status_missing")
        .when(~status.isin(*KNOWN_STATUSES), "status_unknown")
        .when(F.col("order_approved_at") < purchase, "approved_before_purchase")
        .when(F.col("order_delivered_carrier_date") < purchase, "carrier_before_purchase")
        .when(F.col("order_delivered_customer_date") < purchase, "delivered_before_purchase")
    )


def _handler(run: StreamRun):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", rejection_reason(batch))
        tagged.persist()
        write_batch(tagged.filter(F.col("reason").isNull()).drop("reason"), run.sink("orders"), batch_id)
        write_batch(tagged.filter(F.col("reason").isNotNull()), run.sink("quarantine"), batch_id)
        tagged.unpersist()

    return handle


def start_order_ingest(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the ingest query over order files under ``source``; state lives in ``work``."""
    run = StreamRun(work)
    rows = read_stream(spark, source, "shop_orders", max_files_per_trigger).select("*", F.struct(
        F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias(SEQ))
    return start(rows, run, _handler(run),
                 available_now=available_now)


def ingested_orders(spark: SparkSession, work: str) -> DataFrame:
    """Latest row per order id over good and quarantined rows, with the quarantine flag."""
    run = StreamRun(work)
    seq = _with_fields(SHOP_ORDERS, (SEQ, ARRIVAL))
    good = read_batches(spark, run.sink("orders"), seq).withColumn("quarantined", F.lit(False))
    bad = read_batches(spark, run.sink("quarantine"), _with_fields(seq, ("reason", T.StringType()))).drop(
        "reason").withColumn(
        "quarantined", F.lit(True))
    both = good.unionByName(bad)
    latest = latest_by_key(both, ["order_id"], ["batch_id", SEQ])
    return latest.select("order_id", "order_status", "order_purchase_timestamp", "quarantined")


def quarantined_rows(spark: SparkSession, work: str) -> DataFrame:
    schema = _with_fields(SHOP_ORDERS, (SEQ, ARRIVAL), ("reason", T.StringType()))
    return read_batches(spark, StreamRun(work).sink("quarantine"), schema)


def streaming_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the orders table as a stream into a fresh work folder and return the result."""
    work = new_run_dir(spark, "order-ingest")
    start_order_ingest(spark, table_glob(root, "shop_orders"), work).awaitTermination()
    return ingested_orders(spark, work)
