"""Column layouts of the stored tables, with the default each column takes when a source lacks it."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored event table: (name, Spark type, default). No column is null; missing
# values are '' or 0, severity defaults to 'info', metadata to '{}'.
EVENTS_COLUMNS: list[tuple[str, str, object]] = [
    ("timestamp", "timestamp", None),
    ("event_date", "date", None),
    ("event_id", "string", None),
    ("event_type", "string", ""),
    ("honeypot_name", "string", ""),
    ("source_ip_anon", "string", ""),
    ("source_port", "int", 0),
    ("dest_ip", "string", ""),
    ("dest_port", "int", 0),
    ("protocol", "string", ""),
    ("country_code", "string", ""),
    ("asn", "bigint", 0),
    ("attack_technique", "string", ""),
    ("attack_tactic", "string", ""),
    ("severity", "string", "info"),
    ("session_id", "string", ""),
    ("duration", "bigint", 0),
    ("payload", "string", ""),
    ("payload_size", "bigint", 0),
    ("user_agent", "string", ""),
    ("username", "string", ""),
    ("password_hash", "string", ""),
    ("url", "string", ""),
    ("http_method", "string", ""),
    ("file_hash", "string", ""),
    ("file_size", "bigint", 0),
    ("is_malicious", "int", 1),
    ("is_bruteforce", "int", 0),
    ("is_exploit", "int", 0),
    ("metadata", "string", "{}"),
]

EVENT_COLUMN_NAMES = [c[0] for c in EVENTS_COLUMNS]

# What the other event tables hold where a source has no value for a column.
DETAIL_DEFAULTS: dict[str, dict[str, tuple[str, object]]] = {
    "ssh_events": {"command": ("string", ""), "success": ("int", 0), "country_code": ("string", ""), "metadata": ("string", "{}")},
    "http_events": {"referer": ("string", ""), "country_code": ("string", ""), "is_exploit": ("int", 0),
                    "exploit_type": ("string", ""), "payload": ("string", "")},
    "ids_alerts": {"mitre_technique": ("string", ""), "mitre_tactic": ("string", ""), "payload": ("string", ""),
                   "country_code": ("string", "")},
    "downloaded_files": {"file_type": ("string", ""), "country_code": ("string", "")},
}

# The eighteen columns of an exported or published dataset, in file order.
EXPORT_COLUMNS = [
    "timestamp", "event_type", "honeypot_name", "source_ip_anon", "source_port",
    "dest_port", "protocol", "country_code", "asn", "attack_technique",
    "attack_tactic", "severity", "session_id", "duration", "payload", "username",
    "url", "http_method",
]

# Raw log tables: one row per line of a sensor's rotated file.
RAW_LOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Decoy session log fields. Everything is read as text: ports and durations
# arrive both as numbers and as quoted strings, and are cast afterwards.
SESSION_LINE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType(), True)
    for name in [
        "eventid", "timestamp", "session", "sensor", "src_ip", "src_port", "dst_ip",
        "dst_port", "protocol", "message", "version", "username", "password", "input",
        "url", "shasum", "outfile", "duration",
    ]
])

ALERT_LINE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("flow_id", T.StringType(), True),
    T.StructField("in_iface", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("src_ip", T.StringType(), True),
    T.StructField("src_port", T.StringType(), True),
    T.StructField("dest_ip", T.StringType(), True),
    T.StructField("dest_port", T.StringType(), True),
    T.StructField("proto", T.StringType(), True),
    T.StructField("app_proto", T.StringType(), True),
    T.StructField("payload_printable", T.StringType(), True),
    T.StructField("alert", T.StructType([
        T.StructField("action", T.StringType(), True),
        T.StructField("gid", T.StringType(), True),
        T.StructField("signature_id", T.StringType(), True),
        T.StructField("rev", T.StringType(), True),
        T.StructField("signature", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("metadata", T.MapType(T.StringType(), T.ArrayType(T.StringType())), True),
    ]), True),
])

# Connection log data fields, in file order.
CONN_FIELDS = [
    "ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto", "service",
    "duration", "orig_bytes", "resp_bytes", "conn_state", "local_orig", "local_resp",
    "missed_bytes", "history", "orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes",
]
