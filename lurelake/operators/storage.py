"""Writing, rewriting and sizing the stored tables.

Rewrites never edit files in place: the new rows of the affected partitions
are first written to a staging folder (which also cuts the plan's lineage, so
a table can be rewritten from itself), then moved into the table with
dynamic partition overwrite, which replaces exactly the partitions present in
the staged rows. Partitions without changes are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.functions.timefmt import readable_size
from lurelake.operators import rollups as A
from lurelake.session import new_run_dir
from lurelake.sources.tables import overwrite_partitions, table_path, write_partitioned


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rewrite_partitions(new_rows: DataFrame, path: str, sort_by: list[str], partition_by: str = "event_date") -> None:
    """Replace the partitions of ``path`` that appear in ``new_rows`` with those rows."""
    staged = stage(new_rows, "staged-rows")
    overwrite_partitions(staged, path, sort_by, partition_by)


def write_dataset(df: DataFrame, out_dir: str, name: str, compression_level: int = 9) -> str | None:
    """Write a time-ordered ZSTD Parquet dataset named ``name``; nothing when ``df`` is empty.

    The dataset is a folder of part files whose order follows ``df``'s sort, as
    Spark writes one file per task.
    """
    if df.isEmpty():
        return None
    path = f"{out_dir.rstrip('/')}/{name}"
    (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(compression_level))
        .parquet(path)
    )
    return path


def export_name(table: str, date_from: dt.date, date_to: dt.date) -> str:
    return f"{table}_{date_from.isoformat()}_to_{date_to.isoformat()}.parquet"


def table_sizes(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Data files and bytes per table and in total, with readable sizes.

    File lengths come from the ``binaryFile`` source with only ``path`` and
    ``length`` selected, so file contents are never read.
    """
    parts = []
    for name in tables:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(table_path(root, name))
            .select(F.lit(name).alias("table_name"), "length")
        )
        parts.append(files)
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    sized = files.rollup("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )
    return sized.select(
        F.coalesce("table_name", F.lit("total")).alias("table_name"),
        "files", "bytes", readable_size(F.col("bytes")).alias("readable"),
    )


def refresh_rollups(events: DataFrame, out_dir: str, changed: DataFrame | None = None) -> DataFrame:
    """Bring the seven rollup tables under ``out_dir`` up to date and return their manifest.

    ``events`` is the whole events table; ``changed`` (optional) the rows added
    since the last refresh. Only the dates of ``changed`` are recomputed (from
    all events of those dates) and rewritten; without it every date is. The
    manifest has one row per rollup and date: rollup, date, row_count.
    """
    ev = events.withColumn("_d", F.to_date("timestamp"))
    if changed is not None:
        dates = changed.select(F.to_date("timestamp").alias("_d")).distinct()
        ev = ev.join(F.broadcast(dates), "_d", "left_semi")  # at most one row per calendar day
    write_rollups(ev.drop("_d"), out_dir)
    return rollup_manifest(events.sparkSession, out_dir)


def write_rollups(events: DataFrame, out_dir: str) -> None:
    """Compute the seven rollups of ``events``, which may be reduced, and replace the dates that they have."""
    ev = stage(events, "rollup-input")
    for name, (fn, time_col) in A.ROLLUPS.items():
        table = fn(ev)
        if name == "attacker_daily_states":
            table = A.finalize_attacker_states(table)
        table = table.withColumn("partition_date", A.partition_date(table, time_col))
        overwrite_partitions(table, f"{out_dir}/{name}", [time_col], "partition_date")


def rollup_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = []
    for name in A.ROLLUPS:
        part = spark.read.parquet(f"{out_dir}/{name}").groupBy(F.col("partition_date").alias("date")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("rollup"), "date", "row_count")
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_events(df: DataFrame, path: str) -> None:
    """Append rows to an event table partitioned by ``event_date``, time-sorted in each file."""
    write_partitioned(df, path, ["timestamp"])


def _replace_dates(kept: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Put ``kept`` in the place of all rows of ``dates``; a date without rows gets an empty file."""
    if not dates:
        return
    staged = stage(kept, "staged-rows")
    overwrite_partitions(staged, path, ["timestamp"], "event_date")
    remaining = {r[0] for r in staged.select("event_date").distinct().collect()}  # at most one row per day
    empty = staged.drop("event_date").limit(0)
    for day in dates:
        if day not in remaining:
            empty.write.mode("overwrite").parquet(f"{path}/event_date={day.isoformat()}")


def erase_subjects(spark: SparkSession, path: str, requests: DataFrame, key: str) -> list[dt.date]:
    """Remove the rows of erasure requests from the event table at ``path``.

    Only the dates that held such rows are rewritten. Returns those dates.
    Running it again finds nothing to erase and rewrites nothing.
    """
    from lurelake.operators.privacy import erased_dates, subject_erase

    events = spark.read.parquet(path)
    dates = [r[0] for r in erased_dates(requests, events, key).collect()]  # at most one row per day
    _replace_dates(subject_erase(requests, events.where(F.col("event_date").isin(dates)), key), path, dates)
    return dates


def enforce_retention(spark: SparkSession, path: str, as_of: dt.datetime, days: int) -> list[dt.date]:
    """Remove expired rows from the event table at ``path``.

    Dates that expired entirely are emptied, and the boundary date is rewritten.
    Returns the dates that held expired rows; running it again finds none.
    """
    from lurelake.operators.privacy import apply_retention

    events = spark.read.parquet(path)
    cutoff = as_of - dt.timedelta(days=days)
    old = events.where(F.col("event_date") <= F.lit(cutoff.date()))
    expired = old.where(F.col("timestamp") <= F.lit(cutoff)).select("event_date").distinct()
    dates = sorted(r[0] for r in expired.collect())  # at most one row per day
    _replace_dates(apply_retention(old.where(F.col("event_date").isin(dates)), as_of, days), path, dates)
    return dates
