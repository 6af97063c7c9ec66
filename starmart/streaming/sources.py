"""Streaming reads of source tables and a restartable sink for running aggregates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob pattern).

    Files arriving later are picked up as new micro-batches. ``files_per_batch``
    caps how many files one micro-batch reads, for a bounded batch size.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_pattern(folder: str, name: str) -> str:
    """Glob matching table ``name`` stored as ``<name>.parquet``, whether one file or a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def run_complete_aggregate(aggregated: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Run a streaming aggregate in complete mode, storing every micro-batch's full result.

    Each micro-batch writes the whole aggregate to a new folder,
    ``<out_dir>/batch=<id>/attempt=<unique>``; a batch replayed after a failure
    writes another attempt beside the first instead of replacing it, so no
    file is ever deleted. With ``available_now`` the query processes
    everything present and stops. Returns the started ``StreamingQuery``.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex}")

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The full aggregate stored by the newest micro-batch (one attempt of it)."""
    stored = spark.read.parquet(out_dir)
    newest = stored.groupBy("batch").agg(F.max("attempt").alias("attempt")).orderBy(F.col("batch").desc()).limit(1).collect()
    if not newest:
        return stored.drop("batch", "attempt")
    batch, attempt = newest[0]
    return stored.where((F.col("batch") == batch) & (F.col("attempt") == attempt)).drop("batch", "attempt")
