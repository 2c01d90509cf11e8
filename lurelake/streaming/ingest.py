"""Continuous ingest of the three sensor logs.

Each source is one independent stream. Every micro-batch is parsed and
normalised exactly as the batch jobs do, and written to three idempotent
sinks under ``out_dir``: ``rows`` (the normalised rows of that source),
``quarantine`` (unreadable lines) and ``events`` (the rows in the 30-column
events form, partitioned by ``event_date``). The ``rows`` of alert batches are the
``ids_alerts`` table. Session batches also write ``session_details`` and
``session_ports``: the lines of a session may arrive in any number of batches, so
``read_ssh_events`` joins the two when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators import normalize as N
from lurelake.schemas import RAW_LOG_SCHEMA
from lurelake.sources import logs
from lurelake.streaming.common import read_batches, run_available, stream_parquet, write_batch

KINDS = ("session", "alert", "conn")
PORT_COLUMNS = ["session", "timestamp", "log_file", "line_no", "dst_port"]


def _normalise(kind: str, lines: DataFrame, geo: DataFrame, key: str) -> DataFrame:
    if kind == "session":
        return N.normalize_sessions(logs.parse_session_log(lines), geo, key)
    if kind == "alert":
        return N.normalize_alerts(logs.parse_alert_log(lines), geo, key)
    return N.normalize_connections(logs.parse_conn_log(lines), geo, key)


def _sinks(kind: str, lines: DataFrame, rows: DataFrame, geo: DataFrame, key: str) -> dict[str, DataFrame]:
    """What each sink gets from a batch of ``lines``, whose normalised ``rows`` are given."""
    if kind == "session":
        parsed = logs.parse_session_log(lines)
        return {
            "rows": rows.select(*N.SESSION_COLUMNS),
            "quarantine": logs.session_log_quarantine(lines),
            "events": N.conform_events(rows, keep=["log_file", "line_no"]),
            "session_details": N.to_session_details(parsed, geo, key),
            "session_ports": parsed.where("dst_port is not null and session is not null").select(*PORT_COLUMNS),
        }
    if kind == "alert":
        return {
            "rows": rows.select(*N.ALERT_COLUMNS),
            "quarantine": logs.alert_log_quarantine(lines),
            "events": N.conform_events(N.alerts_as_events(rows), keep=["log_file", "line_no"]),
        }
    return {
        "rows": rows.select(*N.CONNECTION_COLUMNS),
        "quarantine": logs.conn_log_quarantine(lines),
        "events": N.conform_events(rows, keep=["log_file", "line_no"]),
    }


def stream_ingest(
    spark: SparkSession,
    kind: str,
    source: str,
    geo: DataFrame,
    key: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Ingest everything available from ``source`` (raw log rows) and return the ``rows`` sink.

    Safe to call again after a stop: it resumes from ``checkpoint``, and a
    replayed batch overwrites its own output folders.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    lines = stream_parquet(spark, source, RAW_LOG_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _normalise(kind, batch, geo, key).persist()
        for sink, df in _sinks(kind, batch, rows, geo, key).items():
            partition = ["event_date"] if sink in ("events", "session_details") else None
            write_batch(df, f"{out_dir}/{sink}", batch_id, partition)
        rows.unpersist()

    run_available(lines, handle, checkpoint)
    return read_batches(spark, f"{out_dir}/rows")


def read_ssh_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The session detail rows ingested so far, with ports filled from all lines of their sessions."""
    details = read_batches(spark, f"{out_dir}/session_details")
    return N.fill_session_ports(details, read_batches(spark, f"{out_dir}/session_ports"))
