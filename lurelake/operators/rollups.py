"""The seven daily and hourly rollups of the events table, exact and sketched.

Each rollup is one hash aggregate. Distinct counts are exact by default
(``count_distinct``: Spark first deduplicates (group, value) pairs map-side,
so a source that sends a tenth of all rows is collapsed before the shuffle).
The sketched variants keep HyperLogLog sketches (``hll_sketch_agg``) that merge
across days and batches and estimate within about 1% at ``lgConfigK=14``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.operators.enrich import severity_rank
from lurelake.operators.reports import LOGIN_EVENTS

# Sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def _date() -> Column:
    return F.to_date("timestamp").alias("date")


# Columns that the rollups group by or count; see reduce_events.
REDUCED_KEY = [
    "timestamp", "dest_port", "country_code", "asn", "protocol", "honeypot_name", "source_ip_anon", "attack_tactic",
    "attack_technique", "severity", "is_exploit", "event_type", "username", "password_hash", "payload",
]


def reduce_events(ev: DataFrame) -> DataFrame:
    """Events that are alike to every rollup as one row, with their number in ``repeats``.

    All rollups of these rows equal those of the events. Times are cut to the hour,
    and values that no rollup reads are left out: user names of events other than
    logins, password digests but for their presence, and payloads of other events
    than exploits; the rest of the payloads are digests.
    """
    login = F.col("event_type").isin(LOGIN_EVENTS)
    alike = {
        "timestamp": F.date_trunc("hour", "timestamp"),
        "event_type": F.when(login, F.col("event_type")),
        "username": F.when(login, F.col("username")),
        "password_hash": F.when(login & (F.col("password_hash") != ""), F.lit("set")),
        "payload": F.when(F.col("is_exploit") == 1, F.sha2(F.col("payload").cast("binary"), 256)),
    }
    return merge_reduced(ev.select(
        *(alike.get(c, F.col(c)).alias(c) for c in REDUCED_KEY), F.col("payload_size").cast("long").alias("payload_size"),
        F.lit(1).cast("long").alias("repeats"), F.to_date("timestamp").alias("event_date"),
    ))


def merge_reduced(reduced: DataFrame) -> DataFrame:
    """Reduced events of several batches, again with one row for those that are alike."""
    return reduced.groupBy(*REDUCED_KEY, "event_date").agg(
        F.sum("payload_size").alias("payload_size"), F.sum("repeats").alias("repeats")
    ).select(*REDUCED_KEY, "payload_size", "repeats", "event_date")


def _rows(ev: DataFrame) -> Column:
    """The number of events, which may be reduced."""
    return F.sum("repeats") if "repeats" in ev.columns else F.count(F.lit(1))


def _rows_where(ev: DataFrame, condition: Column) -> Column:
    if "repeats" not in ev.columns:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col("repeats"))), F.lit(0).cast("long"))


def _mean_severity(ev: DataFrame) -> Column:
    rank = severity_rank(F.col("severity")).cast("double")
    if "repeats" not in ev.columns:
        return F.avg(rank)
    return F.try_divide(F.sum(rank * F.col("repeats")), F.sum(F.when(rank.isNotNull(), F.col("repeats"))))


def events_daily(ev: DataFrame) -> DataFrame:
    return ev.groupBy(_date(), "dest_port", "country_code", "protocol", "attack_tactic").agg(
        _rows(ev).alias("event_count"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
        F.sum("payload_size").cast("long").alias("total_payload_size"),
    )


def events_hourly(ev: DataFrame) -> DataFrame:
    return ev.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"), "dest_port", "protocol", "honeypot_name"
    ).agg(
        _rows(ev).alias("event_count"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
    )


ATTACKER_KEY = ["source_ip_anon", "country_code", "asn"]


def attacker_daily_states(ev: DataFrame) -> DataFrame:
    """Per (date, source, country, asn): row count and the exact sets of ports and techniques.

    The sets are the mergeable state: merging days is a set union, so a port
    seen on several days counts once. A set holds at most 65,536 ports.
    """
    return ev.groupBy(_date(), *ATTACKER_KEY).agg(
        _rows(ev).alias("attack_count"),
        F.collect_set("dest_port").alias("ports_state"),
        F.collect_set("attack_technique").alias("techniques_state"),
    )


def finalize_attacker_states(states: DataFrame) -> DataFrame:
    return states.select(
        "date", *ATTACKER_KEY, "attack_count",
        F.size("ports_state").cast("long").alias("unique_ports_targeted"),
        F.size("techniques_state").cast("long").alias("unique_techniques_used"),
    )


def merge_attacker_states(states: DataFrame) -> DataFrame:
    """All-time figures per source from daily states: counts add up, sets unite.

    The sets are exploded and de-duplicated by Spark's aggregate rather than
    concatenated in one row, so a long history never builds one huge array.
    """
    totals = states.groupBy(*ATTACKER_KEY).agg(
        F.sum("attack_count").cast("long").alias("attack_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ports = states.select(*ATTACKER_KEY, F.explode("ports_state").alias("v")).groupBy(*ATTACKER_KEY).agg(
        F.count_distinct("v").alias("unique_ports_targeted")
    )
    techniques = states.select(*ATTACKER_KEY, F.explode("techniques_state").alias("v")).groupBy(
        *ATTACKER_KEY
    ).agg(F.count_distinct("v").alias("unique_techniques_used"))
    return totals.join(ports, ATTACKER_KEY, "left").join(techniques, ATTACKER_KEY, "left").select(
        *ATTACKER_KEY, "attack_count",
        F.coalesce("unique_ports_targeted", F.lit(0)).cast("long").alias("unique_ports_targeted"),
        F.coalesce("unique_techniques_used", F.lit(0)).cast("long").alias("unique_techniques_used"),
        "first_date", "last_date",
    )


def mitre_coverage(ev: DataFrame) -> DataFrame:
    rows = ev.where(F.col("attack_technique") != "")
    return rows.groupBy(_date(), "attack_tactic", "attack_technique").agg(
        _rows(ev).alias("occurrence_count"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
        _mean_severity(ev).alias("avg_severity"),
    )


def bruteforce_stats(ev: DataFrame) -> DataFrame:
    rows = ev.where(F.col("event_type").isin(LOGIN_EVENTS))
    return rows.groupBy(_date(), "dest_port", "username").agg(
        _rows(ev).alias("attempt_count"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
        _rows_where(ev, F.col("password_hash") != "").alias("password_attempts"),
    )


def exploit_attempts(ev: DataFrame) -> DataFrame:
    rows = ev.where(F.col("is_exploit") == 1)
    return rows.groupBy(_date(), "attack_technique", "dest_port", "protocol").agg(
        _rows(ev).alias("exploit_count"),
        F.count_distinct("source_ip_anon").alias("unique_sources"),
        F.count_distinct("payload").alias("unique_payloads"),
    )


def geo_distribution(ev: DataFrame) -> DataFrame:
    rows = ev.where(F.col("country_code") != "")
    return rows.groupBy(_date(), "country_code").agg(
        _rows(ev).alias("attack_count"),
        F.count_distinct("source_ip_anon").alias("unique_ips"),
        F.count_distinct("dest_port").alias("ports_targeted"),
        _mean_severity(ev).alias("avg_severity"),
    )


# Rollup name -> (function over events, column holding its date partition).
ROLLUPS = {
    "events_daily": (events_daily, "date"),
    "events_hourly": (events_hourly, "hour"),
    "attacker_daily_states": (attacker_daily_states, "date"),
    "mitre_coverage": (mitre_coverage, "date"),
    "bruteforce_stats": (bruteforce_stats, "date"),
    "exploit_attempts": (exploit_attempts, "date"),
    "geo_distribution": (geo_distribution, "date"),
}


def partition_date(df: DataFrame, time_column: str) -> Column:
    return F.to_date(time_column) if time_column == "hour" else F.col(time_column)


# ---------------------------------------------------------------- sketches

def _sketched(column: str) -> Column:
    """A sketch ignores empty strings, which count as a value here; so no value may be empty."""
    return F.concat(F.lit("v"), F.col(column))


def approx_unique_sources_states(ev: DataFrame) -> DataFrame:
    """Per date: a mergeable HLL sketch of the source pseudonyms."""
    return ev.groupBy(_date()).agg(F.hll_sketch_agg(_sketched("source_ip_anon"), HLL_LG_K).alias("sources_sketch"))


def approx_unique_sources(ev: DataFrame) -> DataFrame:
    states = approx_unique_sources_states(ev)
    return states.select("date", F.hll_sketch_estimate("sources_sketch").cast("double").alias("approx_unique_sources"))


def merge_source_sketches(states: DataFrame) -> DataFrame:
    """Distinct sources of the union of the given dates, from their sketches."""
    return states.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sources_sketch", True)).cast("double").alias("approx_unique_sources")
    )


def approx_events_daily(ev: DataFrame) -> DataFrame:
    grouped = ev.groupBy(_date(), "dest_port", "country_code", "protocol", "attack_tactic").agg(
        _rows(ev).alias("event_count"),
        F.hll_sketch_agg(_sketched("source_ip_anon"), HLL_LG_K).alias("_sketch"),
        F.sum("payload_size").cast("long").alias("total_payload_size"),
    )
    return grouped.select(
        "date", "dest_port", "country_code", "protocol", "attack_tactic", "event_count",
        F.hll_sketch_estimate("_sketch").cast("double").alias("unique_sources"),
        "total_payload_size",
    )


def attacker_daily_sketches(ev: DataFrame) -> DataFrame:
    """Per (date, source, country, asn): row count and HLL sketches of ports and techniques."""
    return ev.groupBy(_date(), *ATTACKER_KEY).agg(
        _rows(ev).alias("attack_count"),
        F.hll_sketch_agg(F.col("dest_port").cast("long"), HLL_LG_K).alias("ports_sketch"),
        F.hll_sketch_agg(_sketched("attack_technique"), HLL_LG_K).alias("techniques_sketch"),
    )


def merge_attacker_sketches(states: DataFrame) -> DataFrame:
    merged = states.groupBy(*ATTACKER_KEY).agg(
        F.sum("attack_count").cast("long").alias("attack_count"),
        F.hll_union_agg("ports_sketch", True).alias("_ports"),
        F.hll_union_agg("techniques_sketch", True).alias("_techniques"),
    )
    return merged.select(
        *ATTACKER_KEY, "attack_count",
        F.hll_sketch_estimate("_ports").cast("double").alias("approx_unique_ports"),
        F.hll_sketch_estimate("_techniques").cast("double").alias("approx_unique_techniques"),
    )
