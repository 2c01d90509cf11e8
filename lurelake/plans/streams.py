"""Streaming jobs. Each consumes a table's files as a stream from the start, in a new
run folder under the shared folder, and returns what its sink holds afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import behaviour as B
from lurelake.operators import signatures as S
from lurelake.plans.common import PSEUDONYM_KEY, table
from lurelake.schemas import RAW_LOG_SCHEMA
from lurelake.session import new_run_dir
from lurelake.sources import logs
from lurelake.sources.tables import table_path
from lurelake.streaming import detectors, ingest, rollups
from lurelake.streaming.common import stream_parquet

LATENESS = dt.timedelta(days=1)


def _ingest(spark: SparkSession, data_dir: str, kind: str, name: str) -> DataFrame:
    run = new_run_dir(spark, f"stream-{name}")
    return ingest.stream_ingest(
        spark, kind, table_path(data_dir, name), table(spark, data_dir, "geo_ranges"), PSEUDONYM_KEY,
        out_dir=run, checkpoint=f"{run}/_checkpoint", max_files_per_trigger=None,
    )


def stream_ingest_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log ingested as a stream; returns the normalised rows sink."""
    return _ingest(spark, data_dir, "session", "session_log")


def stream_ingest_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IDS log ingested as a stream; returns the alert rows sink."""
    return _ingest(spark, data_dir, "alert", "alert_log")


def stream_ingest_conn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection log ingested as a stream; returns the connection rows sink."""
    return _ingest(spark, data_dir, "conn", "conn_log")


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven rollups kept current from the events stream; returns their manifest."""
    run = new_run_dir(spark, "stream-rollups")
    schema = table(spark, data_dir, "attack_events").schema
    return rollups.stream_rollups(spark, table_path(data_dir, "attack_events"), schema, run, f"{run}/_checkpoint", None)


def stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling hourly counts and distinct sources from the events stream."""
    run = new_run_dir(spark, "stream-hourly")
    schema = table(spark, data_dir, "attack_events").schema
    return rollups.stream_hourly(spark, table_path(data_dir, "attack_events"), schema, run, f"{run}/_checkpoint", None)


def _scan_rows(batch: DataFrame) -> DataFrame:
    return logs.parse_conn_log(batch).select(
        "log_file", "line_no", "timestamp", "uid", "orig_h", "resp_p", "proto", "conn_state"
    )


SCANS = detectors.Detector(
    prepare=_scan_rows,
    events=lambda rows: B.detect_telnet_scans(rows, PSEUDONYM_KEY),
    windows=B.suppression_periods,
    report=B.first_notices,
    horizon=dt.timedelta(minutes=1),
)


def stream_telnet_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telnet scan notices, suppressed hourly, from the connection log as a stream."""
    table(spark, data_dir, "conn_log")  # sets the session's time zone
    run = new_run_dir(spark, "stream-scans")
    stream = stream_parquet(spark, table_path(data_dir, "conn_log"), RAW_LOG_SCHEMA, None)
    detectors.run_finalizing(spark, stream, SCANS, run, f"{run}/_checkpoint", LATENESS)
    detectors.finish(spark, run, SCANS)
    return detectors.results(spark, run)


def signature_detector(rules: list[S.Rule], suppressions: DataFrame) -> detectors.Detector:
    def windows(hits: DataFrame) -> DataFrame:
        end = F.timestamp_add("SECOND", F.col("rate_seconds"), F.col("window_start"))
        return S.count_hits(hits).withColumn("expires", end)

    return detectors.Detector(
        prepare=lambda batch: S.rule_hits(batch, rules),
        events=lambda hits: hits,
        windows=windows,
        report=lambda counted: S.alerts_from_counted(counted, suppressions, PSEUDONYM_KEY),
    )


def stream_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature alerts of both packs from the traffic table as a stream."""
    run = new_run_dir(spark, "stream-detect")
    detector = signature_detector(S.PACK_A + S.PACK_B, table(spark, data_dir, "alert_suppressions"))
    stream = stream_parquet(spark, table_path(data_dir, "traffic"), table(spark, data_dir, "traffic").schema, None)
    detectors.run_finalizing(spark, stream, detector, run, f"{run}/_checkpoint", LATENESS)
    detectors.finish(spark, run, detector)
    return detectors.results(spark, run)
