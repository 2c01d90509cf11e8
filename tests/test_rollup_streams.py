"""Rollup streams equal their batch jobs over late, repeated and replayed rows; quartiles equal a sort."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurelake.operators import reports, rollups, storage
from lurelake.sources.tables import read_table
from lurelake.streaming import partials
from lurelake.streaming import rollups as streams


def rows(df, columns=None):
    return sorted((tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def events(spark, odd, tmp_path_factory):
    """Events of three days, nulls and repeated rows among them, in five files that each hold all days."""
    table = read_table(spark, odd, "attack_events")
    busiest = [r[0] for r in table.groupBy(F.to_date("timestamp")).count().orderBy(F.desc("count")).limit(3).collect()]
    table = table.where(F.to_date("timestamp").isin(busiest)).limit(2_000)
    folder = str(tmp_path_factory.mktemp("events"))
    table.unionByName(table.limit(50)).repartition(5).write.parquet(f"{folder}/all")
    files = sorted(f"{folder}/all/{f}" for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return spark.read.parquet(f"{folder}/all"), files


def deliver(files, source):
    os.makedirs(source, exist_ok=True)
    for path in files:
        shutil.copy(path, source)


def test_prefixes_of_batches_are_in_few_folders():
    for last in range(1, 200):
        found = list(partials.folders(last))
        assert len(found) <= last.bit_length()
        assert sorted(b for n in found for b in range(n - (n & -n) + 1, n + 1)) == list(range(1, last + 1))


def test_reduced_events_have_the_same_rollups(spark, events):
    table, _ = events
    reduced = rollups.reduce_events(table)
    assert reduced.agg(F.sum("repeats")).first()[0] == table.count() > reduced.count()
    for name, (roll_up, _) in rollups.ROLLUPS.items():
        want = roll_up(table)
        assert want.count() > 0, name
        assert rows(roll_up(reduced), want.columns) == rows(want), name


def test_rollup_stream_equals_batch_after_a_restart(spark, events, tmp_path):
    table, files = events
    args = spark, f"{tmp_path}/source", table.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    deliver(files[:2], args[1])
    streams.stream_rollups(*args)
    deliver(files[2:], args[1])
    got = streams.stream_rollups(*args)
    assert rows(got) == rows(storage.refresh_rollups(table, f"{tmp_path}/batch"))
    for name in rollups.ROLLUPS:
        want = spark.read.parquet(f"{tmp_path}/batch/{name}")
        assert rows(spark.read.parquet(f"{tmp_path}/out/rollups/{name}"), want.columns) == rows(want), name


def test_hourly_stream_counts_late_rows_once_even_if_a_batch_is_replayed(spark, events, tmp_path):
    table, files = events
    args = spark, f"{tmp_path}/source", table.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    deliver(files[:3], args[1])
    streams.stream_hourly(*args)
    deliver(files[3:], args[1])
    streams.stream_hourly(*args)
    os.remove(f"{tmp_path}/checkpoint/commits/4")  # as if the stream had stopped before it noted its last batch
    if os.path.exists(f"{tmp_path}/checkpoint/commits/.4.crc"):
        os.remove(f"{tmp_path}/checkpoint/commits/.4.crc")
    got = streams.stream_hourly(*args)
    want = {}
    for r in table.select("timestamp", "source_ip_anon").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        want.setdefault(hour, []).append(r.source_ip_anon)
    assert rows(got) == sorted(
        ((h, h + dt.timedelta(hours=1), len(s), len(set(s) - {None})) for h, s in want.items()), key=str)


def test_quartiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    columns = {"few": rng.integers(0, 4, 999), "many": rng.integers(-2**60, 2**60, 999), "hot": np.where(rng.random(999) < 0.7, 5, rng.integers(0, 99, 999))}
    table = spark.createDataFrame(
        [(*map(int, values), None, None if n else 7, "x") for n, values in enumerate(zip(*columns.values()))],
        "few int, many long, hot long, none int, one int, name string")
    got = {r.column_name: r for r in reports.profile_columns(table).collect()}
    for name, values in columns.items():
        assert [got[name].q1, got[name].median, got[name].q3] == pytest.approx(np.percentile(values.astype(float), [25, 50, 75]))
    assert (got["one"].q1, got["one"].median, got["one"].stddev, got["one"].non_null) == (7, 7, None, 1)
    assert (got["none"].median, got["name"].median, got["name"].non_null) == (None, None, 999)
    assert [r.median for r in reports.profile_columns(table.limit(0)).collect()] == [None] * 6
    assert reports.profile_columns(table.select("name")).count() == 1
