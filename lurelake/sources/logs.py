"""Readers for the three raw sensor logs.

Each raw table holds one row per line: ``log_file``, ``line_no``, ``line``. The
parsers turn lines into typed columns with explicit schemas (nothing inferred)
and split off lines that cannot be read, keeping their file and line number so
they can be quarantined. Parsing is row-local, so it runs in the scan stage
with no shuffle. For a job that needs both kinds of lines, ``read_*_log`` returns
them in one table, so that each line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.functions.timefmt import cut_to_millis, parse_iso_instant, unix_seconds_to_instant
from lurelake.schemas import ALERT_LINE_SCHEMA, CONN_FIELDS, SESSION_LINE_SCHEMA


def _once(value: Column) -> Column:
    """``value`` as a column that later filters use as it is.

    Spark moves a filter below the columns it tests, and then works out their
    expressions again for each use. It doesn't move one below an explode.
    """
    return F.explode(F.array(value))


def _json_objects(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with the fields of each line that holds exactly one JSON object in ``j``; null for any other line.

    A parser stops after the first value it finds. So the line is put into a list
    with a field after it, which is only read if the line is one whole value.
    """
    line = F.col("line")
    wrapped = F.concat(F.lit('{"lines":['), line, F.lit('],"end":1}'))
    kind = T.StructType([T.StructField("lines", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    read = _once(F.from_json(wrapped, kind, {"allowSingleQuotes": "false"})).alias("_read")
    whole = (F.size("_read.lines") == 1) & F.col("_read.end").isNotNull() & F.ltrim(line).startswith("{")
    return lines.select("log_file", "line_no", "line", read).select(
        "log_file", "line_no", "line", _once(F.when(whole, F.get("_read.lines", F.lit(0)))).alias("j")
    )


def to_int(text: Column) -> Column:
    """Integer from a number or quoted number; fractional text is floored; else null."""
    return F.coalesce(text.try_cast("int"), F.floor(text.try_cast("double")).try_cast("int"))


def to_whole_seconds(text: Column) -> Column:
    """Floor of a seconds value given as number or text; null when absent or unreadable."""
    return F.floor(text.try_cast("double")).try_cast("long")


# ---------------------------------------------------------------- session log

def _session_parsed(lines: DataFrame) -> DataFrame:
    return _json_objects(lines, SESSION_LINE_SCHEMA).withColumn("timestamp", _once(cut_to_millis(parse_iso_instant(F.col("j.timestamp")))))


def _session_readable(parsed: DataFrame) -> Column:
    # A non-null eventid can only come from a well-formed JSON object.
    return F.col("j.eventid").isNotNull() & F.col("timestamp").isNotNull()


def _session_fields() -> list[Column]:
    return [
        F.col("j.eventid").alias("eventid"),
        F.col("j.session").alias("session"),
        F.col("j.sensor").alias("sensor"),
        F.col("j.src_ip").alias("src_ip"),
        to_int(F.col("j.src_port")).alias("src_port"),
        F.col("j.dst_ip").alias("dst_ip"),
        to_int(F.col("j.dst_port")).alias("dst_port"),
        F.col("j.protocol").alias("protocol"),
        F.col("j.version").alias("version"),
        F.col("j.username").alias("username"),
        F.col("j.password").alias("password"),
        F.col("j.input").alias("input"),
        F.col("j.url").alias("url"),
        F.col("j.shasum").alias("shasum"),
        to_whole_seconds(F.col("j.duration")).alias("duration"),
    ]


def _session_fault() -> Column:
    """Why an unreadable line can't be read."""
    return (
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("j").isNull(), F.lit("not a JSON object"))
        .when(F.col("j.eventid").isNull(), F.lit("no eventid"))
        .otherwise(F.lit("no readable timestamp"))
    )


def read_session_log(lines: DataFrame) -> DataFrame:
    """All session lines as ``parse_session_log`` types them, with the ``reason`` of those that can't be read."""
    parsed = _session_parsed(lines)
    reason = F.when(~_session_readable(parsed), _session_fault()).alias("reason")
    return parsed.select("log_file", "line_no", "timestamp", *_session_fields(), reason)


def parse_session_log(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Readable decoy session lines as typed rows; repeated lines stay repeated.

    Columns: log_file, line_no, timestamp, eventid, session, sensor, src_ip,
    src_port, dst_ip, dst_port, protocol, version, username, password, input,
    url, shasum, duration, and the raw ``line`` when ``keep_line``. Absent
    fields are null here; callers choose defaults.
    """
    parsed = _session_parsed(lines)
    return parsed.where(_session_readable(parsed)).select(
        "log_file", "line_no", "timestamp",
        *(["line"] if keep_line else []),
        *_session_fields(),
    )


def session_log_quarantine(lines: DataFrame) -> DataFrame:
    """Unreadable session lines: blank, torn, foreign, or without eventid or time."""
    parsed = _session_parsed(lines)
    return parsed.where(~_session_readable(parsed)).select(
        "log_file", "line_no", "line", _session_fault().alias("reason")
    )


# ------------------------------------------------------------------ alert log

def _alert_parsed(lines: DataFrame) -> DataFrame:
    return _json_objects(lines, ALERT_LINE_SCHEMA).withColumn("timestamp", _once(cut_to_millis(parse_iso_instant(F.col("j.timestamp")))))


def _alert_readable() -> Column:
    # A readable timestamp can only come from a well-formed JSON object.
    return F.col("timestamp").isNotNull()


def _alert_fields() -> list[Column]:
    return [
        F.col("j.src_ip").alias("src_ip"),
        to_int(F.col("j.src_port")).alias("src_port"),
        F.col("j.dest_ip").alias("dest_ip"),
        to_int(F.col("j.dest_port")).alias("dest_port"),
        F.col("j.proto").alias("proto"),
        F.col("j.app_proto").alias("app_proto"),
        F.col("j.payload_printable").alias("payload_printable"),
        F.col("j.alert.signature_id").try_cast("long").alias("signature_id"),
        to_int(F.col("j.alert.rev")).alias("rev"),
        F.col("j.alert.signature").alias("signature"),
        F.col("j.alert.category").alias("category"),
        to_int(F.col("j.alert.severity")).alias("severity"),
        F.col("j.alert.metadata").alias("metadata"),
    ]


def _alert_fault() -> Column:
    """Why an unreadable line can't be read."""
    return (
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("j").isNull(), F.lit("not a JSON object"))
        .otherwise(F.lit("no readable timestamp"))
    )


def read_alert_log(lines: DataFrame) -> DataFrame:
    """Alerts as ``parse_alert_log`` types them and the lines that can't be read, these with a ``reason``."""
    parsed = _alert_parsed(lines)
    return parsed.where(~_alert_readable() | (F.col("j.event_type") == "alert")).select(
        "log_file", "line_no", "timestamp", *_alert_fields(), F.when(~_alert_readable(), _alert_fault()).alias("reason")
    )


def parse_alert_log(lines: DataFrame) -> DataFrame:
    """Readable IDS lines of event type 'alert' with the alert object flattened.

    Columns: log_file, line_no, timestamp, src_ip, src_port, dest_ip, dest_port,
    proto, app_proto, payload_printable, signature_id, rev, signature, category,
    severity, metadata (map of string lists). Other event types are skipped.
    """
    parsed = _alert_parsed(lines)
    return parsed.where(_alert_readable() & (F.col("j.event_type") == "alert")).select(
        "log_file", "line_no", "timestamp", *_alert_fields()
    )


def alert_log_quarantine(lines: DataFrame) -> DataFrame:
    """Unreadable IDS lines: not a JSON object, or without a readable timestamp."""
    parsed = _alert_parsed(lines)
    return parsed.where(~_alert_readable()).select("log_file", "line_no", "line", _alert_fault().alias("reason"))


# ------------------------------------------------------------- connection log

def _conn_data_lines(lines: DataFrame) -> DataFrame:
    data = lines.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    return data.withColumn("_f", _once(F.split(F.col("line"), "\t", -1)))


def _conn_readable() -> Column:
    ts = F.get(F.col("_f"), 0)
    return (F.size("_f") >= len(CONN_FIELDS)) & ts.try_cast("decimal(24,6)").isNotNull()


def _conn_field(name: str) -> Column:
    value = F.get(F.col("_f"), CONN_FIELDS.index(name))
    return F.nullif(value, F.lit("-"))


def _conn_time() -> Column:
    return unix_seconds_to_instant(F.get(F.col("_f"), 0)).alias("timestamp")


def _conn_fields() -> list[Column]:
    return [
        _conn_field("uid").alias("uid"),
        _conn_field("id.orig_h").alias("orig_h"),
        to_int(_conn_field("id.orig_p")).alias("orig_p"),
        _conn_field("id.resp_h").alias("resp_h"),
        to_int(_conn_field("id.resp_p")).alias("resp_p"),
        _conn_field("proto").alias("proto"),
        _conn_field("service").alias("service"),
        _conn_field("duration").try_cast("double").alias("duration_s"),
        _conn_field("orig_bytes").try_cast("long").alias("orig_bytes"),
        _conn_field("resp_bytes").try_cast("long").alias("resp_bytes"),
        _conn_field("conn_state").alias("conn_state"),
        _conn_field("history").alias("history"),
    ]


def _conn_fault() -> Column:
    """Why an unreadable line can't be read."""
    return F.when(F.size("_f") < len(CONN_FIELDS), F.lit("too few fields")).otherwise(F.lit("ts is not a number"))


def read_conn_log(lines: DataFrame) -> DataFrame:
    """All data lines as ``parse_conn_log`` types them; those that can't be read have a ``reason`` and no values."""
    data, good = _conn_data_lines(lines), _conn_readable()
    fields = F.when(good, F.struct(_conn_time(), *_conn_fields())).alias("_row")
    return data.select("log_file", "line_no", fields, F.when(~good, _conn_fault()).alias("reason")).select(
        "log_file", "line_no", "_row.*", "reason"
    )


def parse_conn_log(lines: DataFrame) -> DataFrame:
    """Connection-log data lines split into the twenty named fields.

    Header (`#`) and empty lines are skipped; lines with fewer than twenty
    fields or a non-numeric ts are left out (see ``conn_log_quarantine``).
    Fields after the twentieth are ignored; '-' becomes null. Columns: log_file,
    line_no, timestamp, uid, orig_h, orig_p, resp_h, resp_p, proto, service,
    duration_s (double), orig_bytes, resp_bytes, conn_state, history.
    """
    data = _conn_data_lines(lines)
    return data.where(_conn_readable()).select(
        "log_file", "line_no", _conn_time(), *_conn_fields()
    )


def conn_log_quarantine(lines: DataFrame) -> DataFrame:
    """Connection data lines with fewer than twenty fields or a non-numeric ts."""
    data = _conn_data_lines(lines)
    return data.where(~_conn_readable()).select("log_file", "line_no", "line", _conn_fault().alias("reason"))
