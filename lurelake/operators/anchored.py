"""Anchored windows: per key, the first event opens ``[t0, t0 + T)``, and the first event
at or after its end opens the next.

Every window depends on the previous one, so no window frame or ``F.window``
expresses this. To spread a key that never pauses over many tasks, its events are
cut into time buckets of ``BUCKET_PERIODS`` window lengths:

1. Each bucket, by itself, works out when its last window ends, for every time at
   which the window before the bucket may end. Neighbouring times soon lead to the
   same end, so a busy bucket comes down to a few rows.
2. These rows alone are walked through in time order, key by key. That gives the
   time from which each bucket is free to open windows.
3. With this time, each bucket opens its windows, and the events of each window
   are numbered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.session import materialize

BUCKET_PERIODS = 16
LONG_AGO = -(2**62)  # microseconds; before any event


def _runs(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The number, from 0, of each row's run of equal key and bucket."""
    key = rows["_key"]
    key = (key.combine_chunks() if isinstance(key, pa.ChunkedArray) else key).dictionary_encode().indices.to_numpy()
    bucket = rows["_bucket"].to_numpy()
    return np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1])])


def _place(rows: pa.RecordBatch | pa.Table, at: int) -> tuple[str, int]:
    return rows["_key"][at].as_py(), rows["_bucket"][at].as_py()


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only between runs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        run = _runs(batch)
        cut = int(np.searchsorted(run, run[-1]))
        if held and (cut or _place(held[-1], -1) != _place(batch, 0)):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _followers(run: np.ndarray, since: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Index of the first event a period or more after each event; that of the next run if there is none."""
    line = run * (2 * BUCKET_PERIODS * period.max()) + since  # all runs on one line, far apart
    return np.searchsorted(line, line + period)


def _summarise_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (until, end): if the window before the bucket ends by ``until``, the bucket's last one ends at ``end``."""
    for rows in _whole_runs(batches):
        run, time, period = _runs(rows), rows["_t"].to_numpy(), rows["_period"].to_numpy()
        since = time - rows["_bucket"].to_numpy() * period * BUCKET_PERIODS
        following, last = _followers(run, since, period), np.arange(len(run))
        inside = np.r_[run, -1][following] == run
        last[inside] = following[inside]
        while (last[last] != last).any():
            last = last[last]
        end = time[last] + period
        # The window before ends less than a period into the bucket.
        needed = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (since[:-1] < period[:-1])])
        same = (run[needed[1:]] == run[needed[:-1]]) & (end[needed[1:]] == end[needed[:-1]])
        chosen = needed[np.r_[~same, True]]
        found = rows.select(["_key", "_bucket"]).take(pa.array(chosen))
        found = found.append_column("_until", pa.array(time[chosen])).append_column("_end", pa.array(end[chosen]))
        yield from found.to_batches()


def _walk_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The time from which each bucket is free to open windows, from its summary and those before it."""
    place, free, moved = (None, None), LONG_AGO, False
    for batch in batches:
        found = []
        for key, bucket, until, end in zip(*(column.to_pylist() for column in batch.columns)):
            if (key, bucket) != place:
                free = free if key == place[0] else LONG_AGO
                place, moved = (key, bucket), False
                found.append((key, bucket, free))
            if not moved and until >= free:
                free, moved = end, True
        columns = list(zip(*found)) or [(), (), ()]
        types = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["_key", "_bucket", "_free"]
        )


def _open_windows(names: list[str]):
    """Adds ``_start``, the start of each event's window; a run begins with the row that holds its ``_free``."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, free_next = None, LONG_AGO
        for batch in batches:
            if not batch.num_rows:
                continue
            run = _runs(batch)
            given = batch["_free"].fill_null(LONG_AGO).to_numpy()[np.searchsorted(run, np.arange(run[-1] + 1))]
            if _place(batch, 0) == place:
                given[0] = free_next
            place, free_next = _place(batch, -1), int(given[-1])
            events = batch.filter(batch["_free"].is_null())
            if not events.num_rows:
                continue
            last_run = run[-1]
            run = run[batch["_free"].is_null().to_numpy(zero_copy_only=False)]
            free, time, period = given[run], events["_t"].to_numpy(), events["_period"].to_numpy()
            since = time - events["_bucket"].to_numpy() * period * BUCKET_PERIODS
            # The next event, from each one on, that the window before its bucket doesn't cover.
            size = len(run)
            ahead = np.minimum.accumulate(np.r_[np.where(time >= free, np.arange(size), size), size][::-1])[::-1]
            following = ahead[_followers(run, since, period)].tolist()
            opening, at = np.full(size, -1), int(ahead[0])
            while at < size:
                opening[at] = at
                at = following[at]
            opened = np.maximum.accumulate(opening)
            start = np.where(opened >= np.searchsorted(run, run), time[opened], free - period)
            if run[-1] == last_run:
                free_next = int(max(free_next, start[-1] + period[-1]))
            yield pa.RecordBatch.from_arrays([*(events[n] for n in names), pa.array(start)], names=[*names, "_start"])

    return run_task


def anchored_windows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order_cols: list[str],
    period_seconds: Column | int,
    input_is_stored: bool = False,
) -> DataFrame:
    """Add ``window_start`` (timestamp) and ``position`` (1-based int) per anchored window.

    ``keys`` name the grouping columns (for example signature and source),
    ``time_col`` the event time, ``order_cols`` the tie-breaks among equal times,
    and ``period_seconds`` the window length (a constant, or a column that is the
    same in all rows of a key). Null keys are equal. Rows without a time belong to
    no window and are left out. ``input_is_stored`` says ``df`` is already a cheap
    scan of stored rows, so it is not checkpointed again.
    """
    if not isinstance(period_seconds, Column):
        period_seconds = F.lit(period_seconds)
    base = df.where(F.col(time_col).isNotNull()).withColumns({
        "_t": F.unix_micros(F.col(time_col)),
        "_period": period_seconds.cast("long") * 1_000_000,
        "_key": F.to_json(F.struct(*keys)),
    }).withColumn("_bucket", F.floor(F.col("_t") / (F.col("_period") * BUCKET_PERIODS)))
    if not input_is_stored:  # it is read twice
        base = materialize(base)
    place = ["_key", "_bucket"]
    summaries = (
        base.select(*place, "_period", "_t").repartition(*place).sortWithinPartitions(*place, "_t")
        .mapInArrow(_summarise_buckets, "_key string, _bucket long, _until long, _end long")
    )
    free = (
        summaries.repartition("_key").sortWithinPartitions(*place, "_until")
        .mapInArrow(_walk_buckets, "_key string, _bucket long, _free long")
    )
    rows = base.unionByName(free.withColumn("_t", F.lit(LONG_AGO)), allowMissingColumns=True)
    names = [*df.columns, "_t", "_key"]
    opened = (
        rows.repartition(*place).sortWithinPartitions(*place, "_t")
        .mapInArrow(_open_windows(names), T.StructType([rows.schema[n] for n in names]).add("_start", "long"))
    )
    in_window = Window.partitionBy("_key", "_start").orderBy("_t", *order_cols)
    return opened.withColumns({
        "window_start": F.timestamp_micros("_start"), "position": F.row_number().over(in_window),
    }).drop("_t", "_key", "_start")


RATE_MODES = ("threshold", "limit", "both", "detection_filter")


def rate_filter(mode: Column, count: Column, position: Column) -> Column:
    """Which positions alert under each rate mode.

    threshold: every n-th match; limit: the first n; both: the n-th only;
    detection_filter: every match after the n-th.
    """
    return (
        F.when(mode == "threshold", (position % count) == 0)
        .when(mode == "limit", position <= count)
        .when(mode == "both", position == count)
        .when(mode == "detection_filter", position > count)
        .otherwise(F.lit(True))
    )
