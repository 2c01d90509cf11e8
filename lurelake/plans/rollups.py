"""Daily and hourly rollups of the events table, exact and sketched.

The ``*_SQL`` constants state each exact rollup in plain SQL over a view named
``attack_events`` (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators import rollups as A
from lurelake.plans.common import table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "attack_events")


_DATE = 'CAST(make_timestamp(epoch_us("timestamp")) AS DATE)'
_RANK = ("CASE severity WHEN 'info' THEN 1 WHEN 'low' THEN 2 WHEN 'medium' THEN 3 "
         "WHEN 'high' THEN 4 WHEN 'critical' THEN 5 END")


def events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events by port, country, protocol and tactic."""
    return A.events_daily(_events(spark, data_dir))


EVENTS_DAILY_SQL = f"""
SELECT {_DATE} AS date, dest_port, country_code, protocol, attack_tactic, count(*) AS event_count,
       count(DISTINCT source_ip_anon) AS unique_sources, CAST(sum(payload_size) AS BIGINT) AS total_payload_size
FROM attack_events GROUP BY ALL
"""


def events_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events by port, protocol and sensor."""
    return A.events_hourly(_events(spark, data_dir))


EVENTS_HOURLY_SQL = """
SELECT date_trunc('hour', make_timestamp(epoch_us("timestamp"))) AS hour, dest_port, protocol, honeypot_name,
       count(*) AS event_count, count(DISTINCT source_ip_anon) AS unique_sources
FROM attack_events GROUP BY ALL
"""


def attacker_daily_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day: attacks, distinct ports and distinct techniques (finalised states)."""
    return A.finalize_attacker_states(A.attacker_daily_states(_events(spark, data_dir)))


ATTACKER_DAILY_STATES_SQL = f"""
SELECT {_DATE} AS date, source_ip_anon, country_code, asn, count(*) AS attack_count,
       count(DISTINCT dest_port) AS unique_ports_targeted,
       count(DISTINCT attack_technique) AS unique_techniques_used
FROM attack_events GROUP BY ALL
"""


def merge_attacker_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time attacker figures merged from the daily states."""
    return A.merge_attacker_states(A.attacker_daily_states(_events(spark, data_dir)))


MERGE_ATTACKER_STATES_SQL = f"""
SELECT source_ip_anon, country_code, asn, count(*) AS attack_count,
       count(DISTINCT dest_port) AS unique_ports_targeted,
       count(DISTINCT attack_technique) AS unique_techniques_used,
       min({_DATE}) AS first_date, max({_DATE}) AS last_date
FROM attack_events GROUP BY ALL
"""


def mitre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occurrences, sources and mean severity per tactic and technique."""
    return A.mitre_coverage(_events(spark, data_dir))


MITRE_COVERAGE_SQL = f"""
SELECT {_DATE} AS date, attack_tactic, attack_technique, count(*) AS occurrence_count,
       count(DISTINCT source_ip_anon) AS unique_sources, avg({_RANK}) AS avg_severity
FROM attack_events WHERE attack_technique <> '' GROUP BY ALL
"""


def bruteforce_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login attempts per port and username."""
    return A.bruteforce_stats(_events(spark, data_dir))


BRUTEFORCE_STATS_SQL = f"""
SELECT {_DATE} AS date, dest_port, username, count(*) AS attempt_count,
       count(DISTINCT source_ip_anon) AS unique_sources,
       count(*) FILTER (WHERE password_hash <> '') AS password_attempts
FROM attack_events WHERE event_type IN ('cowrie.login.success', 'cowrie.login.failed') GROUP BY ALL
"""


def exploit_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exploit attempts per technique, port and protocol."""
    return A.exploit_attempts(_events(spark, data_dir))


EXPLOIT_ATTEMPTS_SQL = f"""
SELECT {_DATE} AS date, attack_technique, dest_port, protocol, count(*) AS exploit_count,
       count(DISTINCT source_ip_anon) AS unique_sources, count(DISTINCT payload) AS unique_payloads
FROM attack_events WHERE is_exploit = 1 GROUP BY ALL
"""


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attacks, sources, ports and mean severity per country."""
    return A.geo_distribution(_events(spark, data_dir))


GEO_DISTRIBUTION_SQL = f"""
SELECT {_DATE} AS date, country_code, count(*) AS attack_count, count(DISTINCT source_ip_anon) AS unique_ips,
       count(DISTINCT dest_port) AS ports_targeted, avg({_RANK}) AS avg_severity
FROM attack_events WHERE country_code <> '' GROUP BY ALL
"""


def approx_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sources per day estimated from mergeable sketches."""
    return A.approx_unique_sources(_events(spark, data_dir))


def approx_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily events rollup with sketched distinct sources."""
    return A.approx_events_daily(_events(spark, data_dir))


def merge_attacker_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time attacker figures from merged per-day distinct-count sketches."""
    return A.merge_attacker_sketches(A.attacker_daily_sketches(_events(spark, data_dir)))
