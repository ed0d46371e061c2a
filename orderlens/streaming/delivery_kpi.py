"""Daily delivered and late order counts from orders arriving as files.

Delivered rows are deduplicated by order id (state per order, no watermark,
because rows may arrive long after their delivery date and must still count),
then counted per delivery date in a streaming aggregation. Each micro-batch
writes the dates it changed; the current table is the latest row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import count_pct
from orderlens.session import new_run_dir
from orderlens.streaming.common import StreamRun, latest_by_key, read_batches, read_stream, start, table_glob, write_batch

COUNTS_SCHEMA = T.StructType([
    T.StructField("delivery_date", T.DateType()),
    T.StructField("delivered", T.LongType()),
    T.StructField("late", T.LongType()),
])


def start_delivery_kpi(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    run = StreamRun(work)
    orders = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    delivered = F.col("order_delivered_customer_date")
    counts = (
        orders.filter(delivered.isNotNull())
        .select("order_id", delivered.alias("delivered_at"), F.col("order_estimated_delivery_date").alias("promised_at"))
        .dropDuplicates(["order_id"])
        .groupBy(F.to_date("delivered_at").alias("delivery_date"))
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count(F.when(F.col("delivered_at") > F.col("promised_at"), 1)).alias("late"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.sink("updates"), batch_id)

    return start(counts, run, handle, output_mode="update", available_now=available_now)


def daily_delivery_kpi(spark: SparkSession, work: str) -> DataFrame:
    updates = read_batches(spark, StreamRun(work).sink("updates"), COUNTS_SCHEMA)
    latest = latest_by_key(updates, ["delivery_date"], ["batch_id"])
    return latest.select(
        "delivery_date", "delivered", "late", count_pct("late", "delivered").alias("late_pct")
    ).orderBy("delivery_date")


def streaming_daily_delivery_kpi(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "delivery-kpi")
    start_delivery_kpi(spark, table_glob(root, "shop_orders"), work).awaitTermination()
    return daily_delivery_kpi(spark, work)
