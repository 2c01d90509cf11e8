"""Stateful detectors on streams: Telnet scan notices and signature alerts.

A detector makes events of rows (a scan notice needs the connections of the minute
before it), counts the events in anchored windows, and reports some of them. Rows
arrive out of order. Each micro-batch therefore:

1. drops rows older than the watermark (the largest time of earlier batches minus the
   allowed lateness) and adds the rest to the rows that it was handed;
2. makes the events that just became final, with time in ``[previous watermark, new
   watermark)``, and counts them after those of the windows still open: no row that
   could change them can arrive any more, so a result is written once and never
   withdrawn;
3. hands on what later results need: rows from shortly before the watermark on, and
   the events of windows that are open there. All else is forgotten.

So a batch reads no history, and state follows the lateness and the window length,
not the age of the stream. State is Parquet in one of two folders in turn: a batch that
is replayed still finds what the batch before it handed on. ``finish`` writes the
results not yet final once the input is complete (the end of a replayed capture, or a
planned shutdown). If the job is resumed after that, rows up to the last time seen by
then count as too late, so no result is written a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.streaming.common import run_available, write_batch

# Times are handled as microseconds since the epoch, independent of any time zone.
FAR_FUTURE = 2**62
FAR_PAST = -(2**62)
FINAL_BATCH = 2**30  # results of a finish come under this number plus that of the last batch


class Detector(NamedTuple):
    """What a detector does with a stream; every table has a ``timestamp``."""

    prepare: Callable[[DataFrame], DataFrame]  # the rows and columns of a batch that matter
    events: Callable[[DataFrame], DataFrame]  # what the rows show
    windows: Callable[[DataFrame], DataFrame]  # events with their windows, and ``expires``, the end of each (or null)
    report: Callable[[DataFrame], DataFrame]  # the results among these
    horizon: dt.timedelta = dt.timedelta(0)  # how long before an event its rows may lie


def _micros(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def _at_or_after(bound: int, column: str = "timestamp"):
    return F.unix_micros(F.col(column)) >= F.lit(bound)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _handed_on(spark: SparkSession, state_dir: str, batch_id: int) -> str | None:
    """The folder of the state after a batch: that of a finish if there was one."""
    for folder in (f"{state_dir}/finished-{batch_id}", f"{state_dir}/state-{batch_id % 2}"):
        if _read(spark, f"{folder}/progress") is not None:
            return folder
    return None


def _advance(detector: Detector, rows: DataFrame | None, before: str | None, lo: int, hi: int, latest: int,
             state_dir: str, sink_id: int, batch_id: int, after: str) -> None:
    """Write the results from ``lo`` up to ``hi``, and what later ones need to the folder ``after``."""
    spark = SparkSession.active()
    parts = [rows] if rows is not None else []
    if before is not None:
        parts.append(spark.read.parquet(f"{before}/rows"))
    known = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    known = known.persist()
    events = detector.events(known).where(_at_or_after(lo) & ~_at_or_after(hi))
    if before is not None:
        events = spark.read.parquet(f"{before}/events").unionByName(events)
    counted = detector.windows(events).persist()
    write_batch(detector.report(counted.where(_at_or_after(lo))), f"{state_dir}/results", sink_id)
    known.where(_at_or_after(hi - _micros(detector.horizon))).write.mode("overwrite").parquet(f"{after}/rows")
    still_open = F.col("expires").isNotNull() & _at_or_after(hi + 1, "expires")
    counted.where(still_open).select(*events.columns).write.mode("overwrite").parquet(f"{after}/events")
    # Written last: a state without it isn't complete.
    progress = spark.range(1).select(F.lit(batch_id).alias("batch"), F.lit(latest).alias("latest"), F.lit(hi).alias("until"))
    progress.write.mode("overwrite").parquet(f"{after}/progress")
    counted.unpersist()
    known.unpersist()


def run_finalizing(spark: SparkSession, stream: DataFrame, detector: Detector, state_dir: str, checkpoint: str,
                   lateness: dt.timedelta) -> None:
    """Drive a detector over all that ``stream`` has now; it resumes from ``checkpoint``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _handed_on(spark, state_dir, batch_id - 1) if batch_id else None
        latest, until = FAR_PAST, FAR_PAST
        if before is not None:
            _, latest, until = spark.read.parquet(f"{before}/progress").first()
        rows = detector.prepare(batch).where(_at_or_after(until))
        newest = rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        latest = max(latest, FAR_PAST if newest is None else newest)
        hi = max(until, latest - _micros(lateness))
        _advance(detector, rows, before, until, hi, latest, state_dir, batch_id, batch_id, f"{state_dir}/state-{batch_id % 2}")

    run_available(stream, handle, checkpoint)


def finish(spark: SparkSession, state_dir: str, detector: Detector) -> None:
    """Write every result that is not final yet, treating the input as complete."""
    states = [_read(spark, f"{state_dir}/state-{slot}/progress") for slot in (0, 1)]
    batches = [state.first().batch for state in states if state is not None]
    if not batches:
        return
    last = max(batches)
    before = _handed_on(spark, state_dir, last)
    _, latest, until = spark.read.parquet(f"{before}/progress").first()
    if until > latest:
        return
    _advance(detector, None, before, until, latest + 1, latest, state_dir, FINAL_BATCH + last, last, f"{state_dir}/finished-{last}")


def results(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/results").drop("batch_id")
