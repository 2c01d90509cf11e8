"""Parameters shared by the named jobs in this package.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame. The values below are
the deployment's parameters: the pseudonym key the stored tables were written
with and the reference time of the dashboard reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lurelake.session import use_utc
from lurelake.sources.tables import read_table

# Key of the keyed pseudonyms (HMAC-SHA256 of the address text) in the stored tables.
PSEUDONYM_KEY = "decoy-lab-pseudonym-key-01"

# Reference time of the dashboard and report jobs ("now"), UTC.
AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)

# Secret of the weekly-rotating pseudonyms.
WEEKLY_SECRET = "wk-secret-7"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
