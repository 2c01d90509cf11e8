"""Aggregates of a stream that grow by micro-batch and are never computed anew.

Batch n (counted from 1) writes one folder. It holds the merged aggregates of the
last ``n & -n`` batches: of one batch if n is odd, of two for 2, 6 or 10, of four for
4 or 12, and so on. All batches up to n are thus in at most log2(n) + 1 folders, and
a row is merged that many times at most, so small files don't pile up for readers.

A folder follows from the stream's batches alone: a replayed batch writes the same
rows to the same place, and nothing is ever counted twice. What a later folder has
merged is not read again, except when that later batch is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folders(last: int, after: int = 0) -> Iterator[int]:
    """The folders that together hold batches ``after`` + 1 to ``last``."""
    while last > after:
        yield last
        last -= last & -last


def _read(spark: SparkSession, path: str, numbers: list[int], schema: T.StructType) -> DataFrame:
    paths = [f"{path}/batch={number}" for number in numbers]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*schema.names)


def add_batch(partial: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the aggregates of one micro-batch, which have an ``event_date``.

    ``merge`` turns several aggregates of the same group into one, with the same columns.
    """
    number = batch_id + 1
    earlier = list(folders(number - 1, number - (number & -number)))
    if earlier:
        partial = merge(partial.unionByName(_read(partial.sparkSession, path, earlier, partial.schema)))
    partial.hint("rebalance", "event_date").write.mode("overwrite").option("compression", "zstd").partitionBy(
        "event_date"
    ).parquet(f"{path}/batch={number}")


def in_dates(dates: list[dt.date | None]) -> Column:
    """Whether a row's ``event_date`` is among ``dates``, None included."""
    return F.col("event_date").isin([day for day in dates if day]) | (F.lit(None in dates) & F.col("event_date").isNull())


def read_dates(spark: SparkSession, path: str, batch_id: int, schema: T.StructType, dates: list[dt.date | None],
               merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The aggregates of ``dates`` over all batches up to ``batch_id``, one for each group."""
    numbers = list(folders(batch_id + 1))
    found = _read(spark, path, numbers, schema).where(in_dates(dates))
    return found if len(numbers) == 1 else merge(found)  # those of one folder are merged already
