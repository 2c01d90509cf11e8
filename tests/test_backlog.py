"""A backlog of many small files takes a stream few micro-batches."""

import os

import pytest

from lurelake.plans import streams
from lurelake.sources.tables import read_table, table_path

JOBS = {
    "stream_rollups": ["attack_events"],
    "stream_ingest_session_log": ["session_log", "geo_ranges"],
    "stream_telnet_scans": ["conn_log"],
    "stream_hourly": ["attack_events"],
    "stream_detect": ["traffic", "alert_suppressions"],
    "stream_ingest_conn_log": ["conn_log", "geo_ranges"],
    "stream_ingest_alert_log": ["alert_log", "geo_ranges"],
}


@pytest.mark.parametrize("job", JOBS)
def test_small_files_share_a_batch(spark, sf001, tmp_path, monkeypatch, job):
    for name in JOBS[job]:
        read_table(spark, sf001, name).repartition(3).write.parquet(table_path(str(tmp_path), name))
    monkeypatch.setattr(streams, "new_run_dir", lambda spark, purpose: f"{tmp_path}/run")
    assert getattr(streams, job)(spark, str(tmp_path)).count() > 0
    assert [name for name in os.listdir(f"{tmp_path}/run/_checkpoint/commits") if name.isdigit()] == ["0"]
