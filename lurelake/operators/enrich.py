"""Lookups that attach location, ATT&CK labels and severity to events.

The location lookup is a range join (address between ``ip_start`` and
``ip_end``). Spark has no range-join operator and would plan a nested loop, so
ranges are split into /16 buckets and joined on the bucket first; the
``between`` test then runs only against the few ranges in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.functions.net import ipv4_to_long

# Largest lookup table (in rows) that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

BUCKET_BITS = 16


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows. A larger table is returned
    unhinted, so the join falls back to a shuffle join (AQE may still pick a
    broadcast at run time from the actual size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def geo_buckets(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 bucket it touches)."""
    return ranges.select(
        F.col("ip_start").alias("_geo_start"),
        F.col("ip_end").alias("_geo_end"),
        F.col("country_code").alias("_geo_country"),
        F.col("asn").alias("_geo_asn"),
        F.explode(
            F.sequence(
                F.shiftright("ip_start", BUCKET_BITS), F.shiftright("ip_end", BUCKET_BITS)
            )
        ).alias("_geo_bucket"),
    )


def enrich_geo(df: DataFrame, address: Column, ranges: DataFrame) -> DataFrame:
    """Add ``country_code`` (''), ``asn`` (0) and ``geo_found`` for a raw address column.

    Ranges do not overlap, so a row matches at most one range and the left
    join keeps the row count. IPv6 and malformed text never match.
    """
    keyed = df.withColumn("_geo_ip", ipv4_to_long(address)).withColumn(
        "_geo_key", F.shiftright("_geo_ip", BUCKET_BITS)
    )
    buckets = bounded_broadcast(geo_buckets(ranges))
    joined = keyed.join(
        buckets,
        (keyed["_geo_key"] == buckets["_geo_bucket"])
        & keyed["_geo_ip"].between(buckets["_geo_start"], buckets["_geo_end"]),
        "left",
    )
    return joined.withColumn("country_code", F.coalesce(F.col("_geo_country"), F.lit(""))) \
        .withColumn("asn", F.coalesce(F.col("_geo_asn"), F.lit(0)).cast("long")) \
        .withColumn("geo_found", F.col("_geo_start").isNotNull()) \
        .drop("_geo_ip", "_geo_key", "_geo_start", "_geo_end", "_geo_country", "_geo_asn", "_geo_bucket")


# Session event classes: eventid -> (technique, tactic, severity, is_bruteforce).
SESSION_CLASSES = {
    "cowrie.login.success": ("T1078.001", "Initial Access", "medium", 1),
    "cowrie.login.failed": ("T1110.001", "Credential Access", "low", 1),
    "cowrie.command.input": ("T1059.004", "Execution", "high", 0),
    "cowrie.session.file_download": ("T1105", "Command and Control", "critical", 0),
}


def classify_session_event(eventid: Column) -> dict[str, Column]:
    """Technique, tactic, severity and brute-force flag of a session event id."""
    out = {}
    defaults = ("", "", "info", 0)
    names = ["attack_technique", "attack_tactic", "severity", "is_bruteforce"]
    for i, name in enumerate(names):
        expr = None
        for event, labels in SESSION_CLASSES.items():
            expr = (F.when(eventid == event, F.lit(labels[i])) if expr is None
                    else expr.when(eventid == event, F.lit(labels[i])))
        out[name] = expr.otherwise(F.lit(defaults[i]))
    out["is_bruteforce"] = out["is_bruteforce"].cast("int")
    return out


# Tactic of an alert technique: first matching prefix wins.
ALERT_TACTIC_PREFIXES = [
    ("T1595", "Reconnaissance"),
    ("T1078", "Initial Access"),
    ("T1190", "Initial Access"),
    ("T1110", "Credential Access"),
    ("T1059", "Execution"),
    ("T1105", "Command and Control"),
    ("T1498", "Impact"),
]


def tactic_of_technique(technique: Column, prefixes=ALERT_TACTIC_PREFIXES) -> Column:
    expr = None
    for prefix, tactic in prefixes:
        cond = technique.startswith(prefix)
        expr = F.when(cond, F.lit(tactic)) if expr is None else expr.when(cond, F.lit(tactic))
    return expr.otherwise(F.lit(""))


def grade_alert_priority(priority: Column) -> Column:
    """IDS priority 1 critical, 2 high, 3 medium; anything else or missing low."""
    return (
        F.when(priority == 1, F.lit("critical"))
        .when(priority == 2, F.lit("high"))
        .when(priority == 3, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


# Alert classes and techniques that mark an exploit attempt.
EXPLOIT_CATEGORIES = ["web-application-attack", "attempted-admin"]
EXPLOIT_TECHNIQUES = ["T1190", "T1210"]


def is_exploit_flag(category: Column, technique: Column) -> Column:
    hit = F.coalesce(category.isin(EXPLOIT_CATEGORIES), F.lit(False)) | F.coalesce(
        technique.isin(EXPLOIT_TECHNIQUES), F.lit(False)
    )
    return hit.cast("int")


def severity_rank(severity: Column) -> Column:
    """Enum rank of a severity name: info 1, low 2, medium 3, high 4, critical 5."""
    return (
        F.when(severity == "info", 1)
        .when(severity == "low", 2)
        .when(severity == "medium", 3)
        .when(severity == "high", 4)
        .when(severity == "critical", 5)
    )
