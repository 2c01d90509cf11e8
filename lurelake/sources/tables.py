"""Reading and writing the Parquet tables.

A data folder holds one ``<table>.parquet`` per table (a file or a folder of
files). Writes partition event tables by ``event_date`` and sort rows by time
within each file so that time filters skip row groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the telemetry jobs read.
TELEMETRY_TABLES = [
    "attack_events", "session_log", "alert_log", "conn_log", "traffic", "capture_labels",
    "captured_files", "geo_ranges", "known_credentials", "alert_suppressions",
    "technique_catalog", "subject_requests",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def write_partitioned(
    df: DataFrame,
    path: str,
    sort_by: list[str],
    partition_by: str = "event_date",
    mode: str = "append",
    compression_level: int = 3,
    dynamic: bool = False,
) -> None:
    """Write ``df`` partitioned by a date column, rows sorted by ``sort_by`` in each file.

    With ``dynamic``, an overwrite replaces only the partitions present in ``df``.

    Rows are clustered by the partition column first so each task writes few
    partitions. Adaptive execution sizes the tasks: it splits a large date over
    several, each with a file of its own, and joins small ones.
    """
    (
        df.hint("rebalance", partition_by)
        .sortWithinPartitions(partition_by, *sort_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(compression_level))
        .partitionBy(partition_by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, sort_by: list[str], partition_by: str) -> None:
    """Replace only the partitions present in ``df``."""
    write_partitioned(df, path, sort_by, partition_by=partition_by, mode="overwrite", dynamic=True)
