"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, run folders.

Every job reads files as they arrive (``readStream`` over Parquet) and writes
each micro-batch through ``foreachBatch`` into ``<sink>/batch_id=<n>`` with
overwrite. Structured Streaming replays a batch with the same id after a
failure, so a replay rewrites the same folder with the same rows: the sink
holds every row exactly once. Progress lives in the checkpoint folder, so a
restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Bytes of the Parquet files in a micro-batch that isn't limited by their number. Every batch
# has a fixed cost, and may write the same dates again, so a backlog should take few batches.
BATCH_BYTES = 8 * 2**30


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path``.

    ``path`` is a folder that sensors add files to; a single file is also
    accepted (its folder is watched for that name only). Without
    ``max_files_per_trigger``, a micro-batch takes files up to ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``<sink>/batch_id=<batch_id>``, replacing any earlier attempt."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: StructType | None = None) -> DataFrame:
    """All committed batches of a sink, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(sink).drop("batch_id")


def run_available(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now through ``handle`` and stop (resumable)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_max_time(df: DataFrame, column: str = "timestamp"):
    return df.agg(F.max(column)).first()[0]
