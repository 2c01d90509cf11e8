"""Privacy and table-management jobs over the stored events and raw session log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators import privacy as P
from lurelake.operators import storage, upkeep
from lurelake.plans import ingest
from lurelake.plans.common import AS_OF, PSEUDONYM_KEY, WEEKLY_SECRET, table
from lurelake.session import new_run_dir
from lurelake.sources import logs
from lurelake.sources.tables import TELEMETRY_TABLES

# Retention is enforced as of this time in the retention job.
RETENTION_AS_OF = dt.datetime(2026, 6, 15, 0, 0, 0)
EXPORT_FROM = dt.date(2026, 4, 1)
EXPORT_TO = dt.date(2026, 4, 7)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "attack_events")


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_session_log(table(spark, data_dir, "session_log"))


def pseudonymize_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-rotating 32-character pseudonyms of session sources."""
    return P.pseudonymize_weekly(_sessions(spark, data_dir), WEEKLY_SECRET)


def audit_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision check of keyed pseudonyms at 64 and 32 characters."""
    return P.audit_collisions(_sessions(spark, data_dir), PSEUDONYM_KEY)


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose payload or user agent held e-mail addresses or phone numbers, redacted."""
    return P.redact_events(_events(spark, data_dir))


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a dataset called ``name`` in a new folder and read it; nothing is written without rows."""
    spark = rows.sparkSession
    path = storage.write_dataset(rows, new_run_dir(spark, "datasets"), name)
    return rows if path is None else spark.read.schema(rows.schema).parquet(path)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public research release of the events table, written in time order."""
    return _saved(P.publish_dataset(_events(spark, data_dir)).orderBy("timestamp"), "release.parquet")


def subject_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to data-subject access requests."""
    return P.subject_access(table(spark, data_dir, "subject_requests"), _events(spark, data_dir), PSEUDONYM_KEY)


def subject_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table after erasing the addresses of erasure requests."""
    return P.subject_erase(table(spark, data_dir, "subject_requests"), _events(spark, data_dir), PSEUDONYM_KEY)


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events still inside the 90-day retention period."""
    return P.apply_retention(_events(spark, data_dir), RETENTION_AS_OF)


def snapshot_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seven days of events, all columns, as backed up."""
    return _saved(P.snapshot_recent(_events(spark, data_dir), AS_OF), f"events-{AS_OF.date()}.parquet")


def export_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen-column export of the first week of April, written and returned in time order."""
    rows = P.export_rows(_events(spark, data_dir), EXPORT_FROM, EXPORT_TO)
    return _saved(rows, storage.export_name("attack_events", EXPORT_FROM, EXPORT_TO)).orderBy("timestamp")


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes of each stored table and in total."""
    return storage.table_sizes(spark, data_dir, TELEMETRY_TABLES)


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the seven rollups of the events table to a new folder and returns their manifest."""
    out_dir = new_run_dir(spark, "rollups")
    return storage.refresh_rollups(_events(spark, data_dir), out_dir)


def clean_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event tables, then remove expired rows and erased people from them and redact the rest."""
    root = new_run_dir(spark, "event-store")
    ingest.load_event_store(spark, data_dir, root)
    requests = table(spark, data_dir, "subject_requests")
    return upkeep.clean_event_store(spark, root, requests, PSEUDONYM_KEY, RETENTION_AS_OF)


def subject_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to access requests over events stored under weekly keys."""
    return P.subject_history(table(spark, data_dir, "subject_requests"), _sessions(spark, data_dir), WEEKLY_SECRET)


def measure_reidentification(spark: SparkSession, data_dir: str) -> DataFrame:
    """How easily each source of the public release could be singled out."""
    return P.measure_reidentification(P.publish_dataset(_events(spark, data_dir)))
