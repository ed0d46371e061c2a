"""Building blocks shared by the streaming jobs.

Sources are file streams of raw-table Parquet files with the declared schema.
Sinks are written from ``foreachBatch`` into one folder per micro-batch id
(``<sink>/batch_id=<n>``) with overwrite: when a query restarts, Spark re-runs
the last uncommitted micro-batch under the same id, so its output replaces the
partial one and every input row lands exactly once. Readers of an update log
keep the latest row per key (highest batch id).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.paths import path_exists
from orderlens.sources.schemas import RAW_SCHEMAS


def table_glob(root: str, name: str) -> str:
    """A glob matching ``<root>/<name>.parquet`` whether it is one file or a folder.

    File streams list folders; a glob lets a single-file table be streamed too.
    """
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All micro-batch folders of a sink with their ``batch_id`` (empty before the first)."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", sink).parquet(f"{sink}/batch_id=*")


def latest_by_key(df: DataFrame, keys: list[str], newest_first: list[str]) -> DataFrame:
    """Keep one row per key: the one with the largest ``newest_first`` values.

    Written as ``max(struct(...))`` per key, which aggregates partially before
    the shuffle, so a key with very many rows never sorts them in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(newest_first)], F.struct(*rest).alias("_row"))
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, "_m._row.*")


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and its output."""

    work: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/_checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.work}/{name}"


def start(
    stream: DataFrame,
    run: StreamRun,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with the run's checkpoint.

    ``available_now`` processes everything present and stops (batch-style
    scheduling of a streaming job); otherwise ``processing_time`` sets the
    trigger interval of a long-running query.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
