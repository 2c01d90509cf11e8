"""Table rewrites touch only affected partitions and are idempotent."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lurelake.operators import storage
from lurelake.operators.privacy import apply_retention, subject_erase
from lurelake.plans.common import PSEUDONYM_KEY
from lurelake.sources.tables import read_table, write_partitioned


def snapshot(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(root, f)] = os.path.getmtime(os.path.join(root, f))
    return out


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_erasure_rewrites_only_touched_dates(spark, sf001):
    path = tempfile.mkdtemp(prefix="events-") + "/attack_events"
    events = read_table(spark, sf001, "attack_events")
    write_partitioned(events, path, ["timestamp"], mode="overwrite")
    requests = read_table(spark, sf001, "subject_requests")
    before = snapshot(path)
    dates = storage.erase_subjects(spark, path, requests, PSEUDONYM_KEY)
    after = snapshot(path)
    assert dates
    untouched = [p for p in before if not any(f"event_date={d}" in p for d in dates)]
    assert all(after.get(p) == before[p] for p in untouched)
    assert rows(spark.read.parquet(path)) == rows(subject_erase(requests, events, PSEUDONYM_KEY))
    assert storage.erase_subjects(spark, path, requests, PSEUDONYM_KEY) == []


def test_retention_leaves_no_expired_row(spark, sf001):
    path = tempfile.mkdtemp(prefix="events-") + "/attack_events"
    events = read_table(spark, sf001, "attack_events")
    write_partitioned(events, path, ["timestamp"], mode="overwrite")
    as_of = dt.datetime(2026, 6, 15)
    dates = storage.enforce_retention(spark, path, as_of, 90)
    assert len(dates) > 1 and max(dates) <= (as_of - dt.timedelta(days=90)).date()
    assert rows(spark.read.parquet(path)) == rows(apply_retention(events, as_of, 90))
    assert storage.enforce_retention(spark, path, as_of, 90) == []


def test_erasure_empties_a_date_with_only_erased_rows(spark, tmp_path):
    # Made-up rows for the test: one date holds only the requester's events.
    from lurelake.functions.crypto import hmac_sha256_hex

    events = spark.createDataFrame(
        [("2026-04-01 10:00:00", "10.9.9.9"), ("2026-04-02 10:00:00", "10.9.9.9"), ("2026-04-02 11:00:00", "10.1.1.1")],
        "ts string, ip string",
    ).select(
        F.to_timestamp("ts").alias("timestamp"), F.to_date(F.to_timestamp("ts")).alias("event_date"),
        hmac_sha256_hex(F.col("ip"), PSEUDONYM_KEY).alias("source_ip_anon"),
    )
    path = str(tmp_path / "events")
    write_partitioned(events, path, ["timestamp"], mode="overwrite")
    requests = spark.createDataFrame([(1, " 10.9.9.9 ", "erase")], "request_id long, address string, request_type string")
    storage.erase_subjects(spark, path, requests, PSEUDONYM_KEY)
    left = spark.read.parquet(path).collect()
    assert len(left) == 1 and str(left[0].event_date) == "2026-04-02"
