"""Per-order review count and mean score kept current from reviews arriving as files.

A streaming aggregation keyed by order id holds (rows, score sum, scored rows,
latest creation date) in the state store - RocksDB when the session is built
with :func:`orderlens.session.build_session`, so state beyond memory spills to
local disk and is checkpointed. There is no watermark: a review months after
its order must still count. Each micro-batch writes the orders it changed; the
current table is the latest row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import new_run_dir
from orderlens.streaming.common import StreamRun, latest_by_key, read_batches, read_stream, start, table_glob, write_batch

STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("score_sum", T.LongType()),
    T.StructField("scored", T.LongType()),
    T.StructField("latest_review", T.TimestampNTZType()),
])


def start_review_aggregates(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    run = StreamRun(work)
    reviews = read_stream(spark, source, "order_reviews", max_files_per_trigger)
    state = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("review_score").cast("long")).alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.max("review_creation_date").alias("latest_review"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.sink("updates"), batch_id)

    return start(state, run, handle, output_mode="update", available_now=available_now)


def review_aggregates(spark: SparkSession, work: str) -> DataFrame:
    updates = read_batches(spark, StreamRun(work).sink("updates"), STATE_SCHEMA)
    latest = latest_by_key(updates, ["order_id"], ["batch_id"])
    return latest.select(
        "order_id",
        "review_count",
        F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("avg_score"),
        "latest_review",
    )


def streaming_review_aggregates(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "review-aggregates")
    start_review_aggregates(spark, table_glob(root, "order_reviews"), work).awaitTermination()
    return review_aggregates(spark, work)
