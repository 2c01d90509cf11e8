"""Normalisation of sensor logs into the stored event tables.

Every function here is a DataFrame-to-DataFrame transform that runs per row
(no shuffle) except for the broadcast geo lookup and, in ``to_ssh_events``,
one aggregate per session. Raw addresses are used for the location lookup and
then replaced by keyed pseudonyms; plaintext passwords are replaced by their
SHA-256 before anything is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.functions.crypto import hmac_sha256_hex, sha256_hex
from lurelake.functions.text import http_header_value
from lurelake.operators.enrich import (
    classify_session_event,
    enrich_geo,
    grade_alert_priority,
    is_exploit_flag,
    tactic_of_technique,
)
from lurelake.schemas import EVENTS_COLUMNS

SESSION_COLUMNS = [
    "log_file", "line_no", "timestamp", "event_type", "honeypot_name", "session_id",
    "source_ip_anon", "source_port", "dest_port", "country_code", "asn",
    "attack_technique", "attack_tactic", "severity", "is_bruteforce", "duration",
    "payload", "username", "password_hash",
]

ALERT_COLUMNS = [
    "log_file", "line_no", "timestamp", "source_ip_anon", "source_port", "dest_ip",
    "dest_port", "protocol", "signature_id", "revision", "alert_signature",
    "alert_category", "alert_severity", "severity", "mitre_technique", "mitre_tactic",
    "is_exploit", "country_code", "asn", "payload",
]

CONNECTION_COLUMNS = [
    "log_file", "line_no", "timestamp", "session_id", "source_ip_anon", "source_port",
    "dest_ip", "dest_port", "protocol", "duration", "payload_size", "conn_state",
    "event_type", "honeypot_name", "country_code", "asn",
]


def pseudonym(address: Column, key: str) -> Column:
    """Keyed pseudonym of a raw address: lower-case hex HMAC-SHA256, '' when absent."""
    return F.coalesce(hmac_sha256_hex(address, key), F.lit(""))


def password_digest(password: Column) -> Column:
    """Unsalted SHA-256 of the password; empty passwords are hashed, absent ones give ''."""
    return F.coalesce(sha256_hex(password), F.lit(""))


def normalize_sessions(parsed: DataFrame, geo: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """Classified, geo-enriched, pseudonymised rows from parsed session lines.

    Returns the session event columns plus ``dest_ip``, ``url`` and
    ``file_hash`` (download lines), which the unified events table stores.
    ``keep`` names columns of ``parsed`` to carry along, such as ``AS_LOGGED``.
    """
    labels = classify_session_event(F.col("eventid"))
    enriched = enrich_geo(parsed, F.col("src_ip"), geo)
    return enriched.select(
        "log_file", "line_no", "timestamp",
        F.col("eventid").alias("event_type"),
        F.coalesce("sensor", F.lit("")).alias("honeypot_name"),
        F.coalesce("session", F.lit("")).alias("session_id"),
        pseudonym(F.col("src_ip"), key).alias("source_ip_anon"),
        F.coalesce("src_port", F.lit(0)).alias("source_port"),
        F.coalesce("dst_port", F.lit(0)).alias("dest_port"),
        "country_code", "asn",
        labels["attack_technique"].alias("attack_technique"),
        labels["attack_tactic"].alias("attack_tactic"),
        labels["severity"].alias("severity"),
        labels["is_bruteforce"].alias("is_bruteforce"),
        F.coalesce("duration", F.lit(0)).cast("long").alias("duration"),
        F.coalesce("input", F.lit("")).alias("payload"),
        F.coalesce("username", F.lit("")).alias("username"),
        password_digest(F.col("password")).alias("password_hash"),
        F.coalesce("dst_ip", F.lit("")).alias("dest_ip"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.lower(F.coalesce("shasum", F.lit(""))).alias("file_hash"),
        *(keep or []),
    )


def first_technique(metadata: Column) -> Column:
    """First listed ``mitre_technique_id`` of an alert's metadata map, '' if none."""
    techniques = F.try_element_at(metadata, F.lit("mitre_technique_id"))
    return F.coalesce(F.try_element_at(techniques, F.lit(1)), F.lit(""))


def normalize_alerts(parsed: DataFrame, geo: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """Typed alert rows with technique, tactic, graded severity, geo data and pseudonyms, and the columns ``keep``."""
    technique = first_technique(F.col("metadata"))
    enriched = enrich_geo(parsed.withColumn("_technique", technique), F.col("src_ip"), geo)
    return enriched.select(
        "log_file", "line_no", "timestamp",
        pseudonym(F.col("src_ip"), key).alias("source_ip_anon"),
        F.coalesce("src_port", F.lit(0)).alias("source_port"),
        F.coalesce("dest_ip", F.lit("")).alias("dest_ip"),
        F.coalesce("dest_port", F.lit(0)).alias("dest_port"),
        F.lower(F.coalesce("proto", F.lit(""))).alias("protocol"),
        F.coalesce("signature_id", F.lit(0)).cast("long").alias("signature_id"),
        F.coalesce("rev", F.lit(0)).alias("revision"),
        F.coalesce("signature", F.lit("")).alias("alert_signature"),
        F.coalesce("category", F.lit("")).alias("alert_category"),
        F.coalesce("severity", F.lit(0)).alias("alert_severity"),
        grade_alert_priority(F.col("severity")).alias("severity"),
        F.col("_technique").alias("mitre_technique"),
        tactic_of_technique(F.col("_technique")).alias("mitre_tactic"),
        is_exploit_flag(F.col("category"), F.col("_technique")).alias("is_exploit"),
        "country_code", "asn",
        F.coalesce("payload_printable", F.lit("")).alias("payload"),
        *(keep or []),
    )


def normalize_connections(parsed: DataFrame, geo: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """Typed connection events with sizes, geo data and pseudonyms, and the columns ``keep``; raw address dropped."""
    enriched = enrich_geo(parsed, F.col("orig_h"), geo)
    return enriched.select(
        "log_file", "line_no", "timestamp",
        F.coalesce("uid", F.lit("")).alias("session_id"),
        pseudonym(F.col("orig_h"), key).alias("source_ip_anon"),
        F.coalesce("orig_p", F.lit(0)).alias("source_port"),
        F.coalesce("resp_h", F.lit("")).alias("dest_ip"),
        F.coalesce("resp_p", F.lit(0)).alias("dest_port"),
        F.lower(F.coalesce("proto", F.lit(""))).alias("protocol"),
        F.coalesce(F.floor("duration_s"), F.lit(0)).cast("long").alias("duration"),
        (F.coalesce("orig_bytes", F.lit(0)) + F.coalesce("resp_bytes", F.lit(0))).cast("long")
        .alias("payload_size"),
        F.coalesce("conn_state", F.lit("")).alias("conn_state"),
        F.lit("zeek_conn").alias("event_type"),
        F.lit("zeek").alias("honeypot_name"),
        "country_code", "asn",
        *(keep or []),
    )


def event_id(columns: list[str]) -> Column:
    """Deterministic UUID-formatted id from the given columns.

    The columns are serialised unambiguously as JSON, hashed with SHA-256, and
    the first 128 bits are written in 8-4-4-4-12 form: equal rows share an id,
    rows that differ get different ids (up to hash collisions).
    """
    text = F.left(F.sha2(F.to_json(F.struct(*columns)), 256), F.lit(32))
    for hyphen in (21, 17, 13, 9):  # from the end, so that earlier places stay
        text = F.overlay(text, F.lit("-"), F.lit(hyphen), F.lit(0))
    return text


def conform_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fit rows to the 30-column events table: order, types, defaults, date and id.

    Columns the input lacks take the table default; ``event_date`` is the UTC
    date of ``timestamp``; ``event_id`` hashes the other 29 columns. ``keep``
    names extra leading columns to carry along (such as the source line key).
    """
    present = set(df.columns)
    cols = []
    for name, dtype, default in EVENTS_COLUMNS:
        if name in ("event_date", "event_id"):
            continue
        if name in present:
            value = F.col(name).cast(dtype)
            if default is not None:
                value = F.coalesce(value, F.lit(default).cast(dtype))
        else:
            value = F.lit(default).cast(dtype)
        cols.append(value.alias(name))
    out = df.select(*(keep or []), *cols).withColumn("event_date", F.to_date("timestamp"))
    ordered = [c[0] for c in EVENTS_COLUMNS]
    hashed = [c for c in ordered if c != "event_id"]
    out = out.withColumn("event_id", event_id(hashed))
    return out.select(*(keep or []), *ordered)


def alerts_as_events(alerts: DataFrame) -> DataFrame:
    """Alert rows in event form: sensor 'suricata', event type 'alert', ATT&CK columns renamed."""
    return alerts.withColumnsRenamed(
        {"mitre_technique": "attack_technique", "mitre_tactic": "attack_tactic"}
    ).withColumns({"event_type": F.lit("alert"), "honeypot_name": F.lit("suricata")})


def unify_events(sessions: DataFrame, alerts: DataFrame, connections: DataFrame) -> DataFrame:
    """All sensors in one events table, keyed by each row's own log file and line.

    Sensors are not deduplicated against each other: the same attack seen by
    two sensors is two events.
    """
    key = ["log_file", "line_no"]
    parts = [
        conform_events(sessions, keep=key),
        conform_events(alerts_as_events(alerts), keep=key),
        conform_events(connections, keep=key),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SSH_EVENT_TYPES = {
    "cowrie.login.success": "login",
    "cowrie.login.failed": "login",
    "cowrie.command.input": "command",
    "cowrie.session.file_download": "download",
    "cowrie.session.closed": "disconnect",
}


AS_LOGGED = ["session", "dst_port"]  # what session details need as the line has it, null where it has none


def session_ports(parsed: DataFrame) -> DataFrame:
    """Per session value: the destination port of its earliest line that carries one."""
    order = F.struct("timestamp", "log_file", "line_no")
    return (
        parsed.where(F.col("dst_port").isNotNull() & F.col("session").isNotNull())
        .groupBy("session")
        .agg(F.min_by("dst_port", order).alias("_session_port"))
    )


def to_ssh_events(parsed: DataFrame, geo: DataFrame, key: str) -> DataFrame:
    """Session detail rows (login, command, download, disconnect) with ports filled per session."""
    return fill_session_ports(to_session_details(parsed, geo, key), parsed)


def fill_session_ports(details: DataFrame, parsed: DataFrame) -> DataFrame:
    """Give a row without its own port that of the earliest line of its session that has one.

    Some sensors log the port only on connect.
    """
    port = F.coalesce("dest_port", "_session_port", F.lit(0))
    return details.join(session_ports(parsed), "session", "left").withColumn("dest_port", port).drop(
        "session", "_session_port"
    )


def to_session_details(parsed: DataFrame, geo: DataFrame, key: str) -> DataFrame:
    """Session detail rows with the port of their own line (or null) and the session value as logged."""
    return session_details(normalize_sessions(parsed, geo, key, AS_LOGGED))


def session_details(sessions: DataFrame) -> DataFrame:
    """As ``to_session_details``, from normalised rows that carry ``AS_LOGGED``."""
    kind = None
    for event, label in SSH_EVENT_TYPES.items():
        cond = F.col("event_type") == event
        kind = F.when(cond, F.lit(label)) if kind is None else kind.when(cond, F.lit(label))
    return sessions.withColumn("_kind", kind).where(F.col("_kind").isNotNull()).select(
        "session", "log_file", "line_no", "timestamp",
        F.to_date("timestamp").alias("event_date"),
        "source_ip_anon", "session_id",
        F.col("_kind").alias("event_type"),
        "username", "password_hash",
        F.when(F.col("_kind") == "command", F.col("payload")).otherwise(F.lit("")).alias("command"),
        (F.col("event_type") == "cowrie.login.success").cast("int").alias("success"),
        "country_code",
        F.col("dst_port").alias("dest_port"),
    )


def to_http_events(traffic: DataFrame, geo: DataFrame, key: str, hits: DataFrame | None = None) -> DataFrame:
    """One row per decoded HTTP request sent to a server.

    With ``hits`` (signature alerts with ``record_id``, ``signature_id`` and
    ``exploit``), ``is_exploit`` and ``exploit_type`` come from the lowest
    exploit signature that matched the record, and ``referer`` from its header.
    """
    requests = traffic.where(
        (F.col("app_proto") == "http") & F.col("to_server") & F.col("http_method").isNotNull()
    )
    enriched = enrich_geo(requests, F.col("src_ip"), geo)
    out = enriched.select(
        "record_id", "timestamp",
        pseudonym(F.col("src_ip"), key).alias("source_ip_anon"),
        F.col("http_method").alias("method"),
        F.coalesce("http_uri", F.lit("")).alias("url"),
        http_header_value(F.coalesce("http_header", F.lit("")), "User-Agent").alias("user_agent"),
        F.coalesce("http_body", F.lit("")).alias("payload"),
        "country_code",
        F.lit(0).alias("status_code"),
        F.lit(0).cast("long").alias("response_size"),
        http_header_value(F.coalesce("http_header", F.lit("")), "Referer").alias("referer"),
    )
    if hits is None:
        return out.drop("referer")
    per_record = (
        hits.where(F.col("exploit"))
        .groupBy("record_id")
        .agg(F.min("signature_id").alias("_exploit_sid"))
    )
    return (
        out.join(per_record, "record_id", "left")
        .withColumn("is_exploit", F.col("_exploit_sid").isNotNull().cast("int"))
        .withColumn("exploit_type", F.coalesce(F.col("_exploit_sid").cast("string"), F.lit("")))
        .drop("_exploit_sid")
    )


def file_type_of(content: Column) -> Column:
    """'ELF', 'PE', 'Shell Script' from a file's leading bytes, else ''."""
    return (
        F.when(F.substring(content, 1, 4) == F.lit(b"\x7fELF"), F.lit("ELF"))
        .when(F.substring(content, 1, 2) == F.lit(b"MZ"), F.lit("PE"))
        .when(F.substring(content, 1, 2) == F.lit(b"#!"), F.lit("Shell Script"))
        .otherwise(F.lit(""))
    )


MAX_CATALOG_BYTES = 10_485_760


def catalog_files(files: DataFrame, max_bytes: int = MAX_CATALOG_BYTES) -> DataFrame:
    """Digests, size and type of captured files; larger files are flagged and skipped."""
    small = F.col("length") <= max_bytes
    content = F.col("content")
    return files.select(
        "path", "length",
        (~small).alias("skipped"),
        F.when(small, F.md5(content)).alias("md5"),
        F.when(small, F.sha2(content, 256)).alias("sha256"),
        F.when(small, file_type_of(content)).alias("file_type"),
    )


def to_downloaded_files(parsed: DataFrame, files: DataFrame, geo: DataFrame, key: str) -> DataFrame:
    """One row per download line, with size and type from the catalogued file of that hash."""
    return session_downloads(normalize_sessions(parsed, geo, key), files)


def session_downloads(sessions: DataFrame, files: DataFrame) -> DataFrame:
    """As ``to_downloaded_files``, from normalised rows."""
    catalog = (
        catalog_files(files)
        .where(~F.col("skipped"))
        .groupBy(F.col("sha256").alias("file_hash"))
        .agg(F.first("length").alias("_size"), F.first("file_type").alias("_type"))
    )
    downloads = sessions.where(F.col("event_type") == "cowrie.session.file_download")
    return downloads.join(catalog, "file_hash", "left").select(
        "log_file", "line_no", "timestamp", "source_ip_anon", "file_hash",
        F.coalesce("_size", F.lit(0)).cast("long").alias("file_size"),
        F.coalesce("_type", F.lit("")).alias("file_type"),
        F.col("url").alias("download_url"),
        "honeypot_name", "country_code",
    )
