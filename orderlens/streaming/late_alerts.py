"""One alert per order delivered after its promised time, from orders arriving as files.

Late rows are deduplicated by order id in the state store, enriched with the
customer state from the static customer table (a stream-static left join whose
strategy Spark picks from the table's size), and appended per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import new_run_dir
from orderlens.sources.raw import read_table
from orderlens.streaming.common import StreamRun, read_batches, read_stream, start, table_glob, write_batch

ALERT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("promised_at", T.TimestampNTZType()),
    T.StructField("delay_days", T.IntegerType()),
])


def start_late_alerts(spark: SparkSession, source: str, customers: DataFrame, work: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    run = StreamRun(work)
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = (
        orders.filter(delivered > promised)
        .select("order_id", "customer_id", delivered.alias("delivered_at"), promised.alias("promised_at"))
        .dropDuplicates(["order_id"])
    )
    alerts = late.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "customer_state", "delivered_at", "promised_at",
        F.datediff("delivered_at", "promised_at").alias("delay_days"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.sink("alerts"), batch_id)

    return start(alerts, run, handle, available_now=available_now)


def late_alerts(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, StreamRun(work).sink("alerts"), ALERT_SCHEMA).drop("batch_id")


def streaming_late_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "late-alerts")
    customers = read_table(spark, root, "order_customers")
    start_late_alerts(spark, table_glob(root, "shop_orders"), customers, work).awaitTermination()
    return late_alerts(spark, work)
