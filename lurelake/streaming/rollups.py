"""Rollups kept current from a stream of events, however late rows arrive.

Each micro-batch is reduced to aggregates that merge exactly (see ``partials``).
Then the dates that it touched are computed from their merged aggregates, and only
those dates are rewritten. Earlier events are never read again, a late row lands in
its own date, and replaying a batch writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import rollups, storage
from lurelake.sources.tables import overwrite_partitions
from lurelake.streaming import partials
from lurelake.streaming.common import run_available, stream_parquet


def _run(events: DataFrame, out_dir: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame],
         merge: Callable[[DataFrame], DataFrame], publish: Callable[[DataFrame], None]) -> None:
    """Reduce and add each micro-batch, then ``publish`` the merged aggregates of the dates it touched."""
    path = f"{out_dir}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = reduce(batch)
        partials.add_batch(partial, path, batch_id, merge)
        touched = batch.select(F.to_date("timestamp")).distinct().collect()  # a row per date
        if touched:
            dates = [row[0] for row in touched]
            publish(partials.read_dates(batch.sparkSession, path, batch_id, partial.schema, dates, merge))

    run_available(events, handle, checkpoint)


def stream_rollups(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = 1) -> DataFrame:
    """Keep the seven rollups under ``out_dir/rollups`` current; return their manifest."""
    events = stream_parquet(spark, source, schema, max_files_per_trigger)
    _run(events, out_dir, checkpoint, rollups.reduce_events, rollups.merge_reduced,
         lambda reduced: storage.write_rollups(reduced, f"{out_dir}/rollups"))
    return storage.rollup_manifest(spark, f"{out_dir}/rollups")


def _hourly_sources(events: DataFrame) -> DataFrame:
    """Events of each source in each UTC hour: the state behind exact hourly distinct counts."""
    hour = F.date_trunc("hour", "timestamp")
    return events.groupBy(hour.alias("hour"), "source_ip_anon").agg(F.count(F.lit(1)).alias("event_count")).withColumn(
        "event_date", F.to_date("hour")
    )


def _merge_hourly_sources(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "source_ip_anon", "event_date").agg(F.sum("event_count").alias("event_count")).select(
        *counts.columns
    )


def hourly_counts(sources: DataFrame) -> DataFrame:
    """Tumbling UTC hours: events and distinct sources, from one row per hour and source."""
    return sources.groupBy("hour", "event_date").agg(
        F.sum("event_count").alias("event_count"), F.count("source_ip_anon").alias("unique_sources")
    ).select(
        F.col("hour").alias("window_start"), (F.col("hour") + F.expr("interval 1 hour")).alias("window_end"),
        "event_count", "unique_sources", F.col("event_date").alias("partition_date"),
    )


def stream_hourly(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """Live hourly counts: each batch rewrites the dates of the hours it touched. Events without a time have no hour."""
    events = stream_parquet(spark, source, schema, max_files_per_trigger).where("timestamp is not null")
    _run(events, out_dir, checkpoint, _hourly_sources, _merge_hourly_sources,
         lambda sources: overwrite_partitions(hourly_counts(sources), f"{out_dir}/hourly", ["window_start"], "partition_date"))
    return spark.read.parquet(f"{out_dir}/hourly").drop("partition_date")
