"""Privacy upkeep of the stored event tables: expiry, erasure and redaction in one pass.

A table is scanned once for how many rows of each date have to go or change. Only
dates with such rows are written anew; a date that has expired as a whole is dropped
without being read again. Readers see a table's changes all at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.functions.text import redact_pii_text
from lurelake.operators.enrich import bounded_broadcast
from lurelake.operators.event_store import EVENT_TABLES
from lurelake.operators.privacy import RETENTION_DAYS, request_pseudonyms
from lurelake.session import store
from lurelake.sources.tables import table_path
from lurelake.sources.versioned import read_dates, replace_dates, scrub

PERSONAL_TEXT = ["payload", "user_agent", "command"]


def _redacted(rows: DataFrame) -> dict[str, Column]:
    return {c: redact_pii_text(F.col(c)) for c in PERSONAL_TEXT if c in rows.columns}


def clean_table(path: str, erase: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame | None:
    """Clean one table and return event_date, expired, erased, redacted and kept; None if there is no such table.

    ``erase`` has the pseudonyms to erase in a column ``_match``, each once.
    """
    spark = erase.sparkSession
    rows = read_dates(spark, path)
    if rows is None:
        return None
    expired = F.col("timestamp") <= F.lit(as_of - dt.timedelta(days=days))

    def find(some: DataFrame) -> DataFrame:
        marks = erase.select(F.col("_match").alias("source_ip_anon"), F.lit(True).alias("_erase"))
        return some.join(marks, "source_ip_anon", "left")

    gone = F.coalesce("_erase", F.lit(False))
    changed = reduce(Column.__or__, (~F.col(c).eqNullSafe(new) for c, new in _redacted(rows).items()), F.lit(False))
    figures = store(find(rows).groupBy("event_date").agg(
        F.count_if(expired).alias("expired"), F.count_if(~expired & gone).alias("erased"),
        F.count_if(~expired & ~gone & changed).alias("redacted"), F.count_if(~expired & ~gone).alias("kept"),
    ), "upkeep")
    dates = {r.event_date: r.kept for r in figures.where("expired + erased + redacted > 0").collect()}  # a row per date
    filled, dropped = ([day for day, kept in dates.items() if bool(kept) == some] for some in (True, False))
    left = find(read_dates(spark, path, filled)).where(~expired & ~gone)
    replace_dates(left.withColumns(_redacted(rows)).select(*rows.columns), path, filled, dropped)
    scrub(spark, path, list(dates))
    return figures


def clean_event_store(spark: SparkSession, root: str, requests: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    """Clean every event table below ``root``; a table that doesn't exist is left out.

    Returns a row for each table and date that had rows: those expired, those of
    people who asked for erasure, those redacted and those kept (redacted ones too).
    """
    erase = bounded_broadcast(request_pseudonyms(requests, key, "erase").select("_match").distinct())
    done = {name: clean_table(table_path(root, name), erase, as_of) for name in EVENT_TABLES}
    none = spark.createDataFrame([], "table_name string, event_date date, expired long, erased long, redacted long, kept long")
    return reduce(DataFrame.unionByName, (
        figures.withColumn("table_name", F.lit(name)) for name, figures in done.items() if figures is not None
    ), none)
