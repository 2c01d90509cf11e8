"""Dashboard panels, statistics and top lists over the stored events table.

Each job reads ``attack_events`` and answers one panel or report. The ``*_SQL``
constants state the same result in plain SQL over a view named
``attack_events`` (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import reports as R
from lurelake.plans.common import AS_OF, table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "attack_events")


# SQL fragments: the UTC wall-clock time of an event, and the report's "now".
_TS = 'make_timestamp(epoch_us("timestamp"))'
_AS_OF = "TIMESTAMP '2026-05-01 00:00:00'"


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the last 24 hours and over all time."""
    return R.total_events(_events(spark, data_dir), AS_OF)


TOTAL_EVENTS_SQL = f"""
SELECT 'last_day' AS "window", count(*) FILTER (WHERE {_TS} >= {_AS_OF} - INTERVAL 1 DAY) AS event_count
FROM attack_events
UNION ALL
SELECT 'all_time', count(*) FROM attack_events
"""


def unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attacking sources in the last 24 hours and over all time."""
    return R.unique_sources(_events(spark, data_dir), AS_OF)


UNIQUE_SOURCES_SQL = f"""
SELECT 'last_day' AS "window",
       count(DISTINCT source_ip_anon) FILTER (WHERE {_TS} >= {_AS_OF} - INTERVAL 1 DAY) AS unique_sources
FROM attack_events
UNION ALL
SELECT 'all_time', count(DISTINCT source_ip_anon) FROM attack_events
"""


def events_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour over the last seven days, in time order."""
    return R.events_per_hour(_events(spark, data_dir), AS_OF, days=7)


EVENTS_OVER_TIME_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS hour, count(*) AS event_count
FROM attack_events WHERE {_TS} >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""


def bruteforce_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force events per hour over the last seven days."""
    ev = _events(spark, data_dir).where(F.col("is_bruteforce") == 1)
    return R.events_per_hour(ev, AS_OF, days=7)


BRUTEFORCE_OVER_TIME_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS hour, count(*) AS event_count
FROM attack_events WHERE is_bruteforce = 1 AND {_TS} >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count per stored protocol value, last 24 hours and all time."""
    return R.protocol_distribution(_events(spark, data_dir), AS_OF)


PROTOCOL_DISTRIBUTION_SQL = f"""
SELECT * FROM (
  SELECT 'last_day' AS "window", protocol, count(*) AS event_count
  FROM attack_events WHERE {_TS} >= {_AS_OF} - INTERVAL 1 DAY GROUP BY protocol
  UNION ALL
  SELECT 'all_time', protocol, count(*) FROM attack_events GROUP BY protocol
) ORDER BY "window" = 'last_day', event_count DESC, protocol
"""


def technique_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (tactic, technique), last seven days and all time."""
    return R.technique_heatmap(_events(spark, data_dir), AS_OF)


TECHNIQUE_HEATMAP_SQL = f"""
SELECT * FROM (
  SELECT 'last_7_days' AS "window", attack_tactic, attack_technique, count(*) AS event_count
  FROM attack_events WHERE attack_technique <> '' AND {_TS} >= {_AS_OF} - INTERVAL 7 DAY
  GROUP BY attack_tactic, attack_technique
  UNION ALL
  SELECT 'all_time', attack_tactic, attack_technique, count(*)
  FROM attack_events WHERE attack_technique <> '' GROUP BY attack_tactic, attack_technique
) ORDER BY "window" = 'last_7_days', event_count DESC, attack_tactic, attack_technique
"""


def technique_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct techniques and tactics among classified events."""
    return R.technique_totals(_events(spark, data_dir))


TECHNIQUE_TOTALS_SQL = """
SELECT count(DISTINCT attack_technique) AS techniques,
       count(DISTINCT CASE WHEN attack_tactic <> '' THEN attack_tactic END) AS tactics
FROM attack_events WHERE attack_technique <> ''
"""


def technique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count per observed technique, most frequent first."""
    return R.counts_by(_events(spark, data_dir), "attack_technique")


TECHNIQUE_COUNTS_SQL = """
SELECT attack_technique, count(*) AS event_count FROM attack_events
WHERE attack_technique <> '' GROUP BY 1 ORDER BY 2 DESC, 1
"""


def tactic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count per observed tactic, most frequent first."""
    return R.counts_by(_events(spark, data_dir), "attack_tactic")


TACTIC_DISTRIBUTION_SQL = """
SELECT attack_tactic, count(*) AS event_count FROM attack_events
WHERE attack_tactic <> '' GROUP BY 1 ORDER BY 2 DESC, 1
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: events, sources, countries, date range, span and daily rate."""
    return R.dataset_overview(_events(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""
WITH a AS (
  SELECT count(*) AS total_events, count(DISTINCT source_ip_anon) AS unique_sources,
         count(DISTINCT CASE WHEN country_code <> '' THEN country_code END) AS countries,
         min({_TS}) AS f, max({_TS}) AS l
  FROM attack_events)
SELECT total_events, unique_sources, countries, CAST(f AS DATE) AS first_date, CAST(l AS DATE) AS last_date,
       CAST(floor((epoch_us(l) - epoch_us(f)) / 86400000000.0) AS BIGINT) AS span_days,
       total_events / (CAST(l AS DATE) - CAST(f AS DATE) + 1) AS events_per_day
FROM a
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day."""
    return R.daily_volume(_events(spark, data_dir))


DAILY_VOLUME_SQL = f"""
SELECT CAST({_TS} AS DATE) AS date, count(*) AS event_count FROM attack_events GROUP BY 1 ORDER BY 1
"""


def bruteforce_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force events and their percentage of all events."""
    return R.bruteforce_share(_events(spark, data_dir))


BRUTEFORCE_SHARE_SQL = """
SELECT count(*) FILTER (WHERE is_bruteforce = 1) AS bruteforce_events, count(*) AS total_events,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(round(100.0 * count(*) FILTER (WHERE is_bruteforce = 1) / count(*), 2) AS DOUBLE) END
         AS bruteforce_pct
FROM attack_events
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and numeric summary of every events column."""
    return R.profile_columns(_events(spark, data_dir))


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events per service family (SSH, Telnet, HTTP, other)."""
    return R.service_share(_events(spark, data_dir))


SERVICE_SHARE_SQL = """
WITH s AS (
  SELECT CASE WHEN dest_port = 22 THEN 'SSH' WHEN dest_port IN (23, 2323) THEN 'Telnet'
              WHEN dest_port IN (80, 443) THEN 'HTTP' ELSE 'Other' END AS service
  FROM attack_events)
SELECT service, count(*) AS event_count,
       CAST(round(100.0 * count(*) / (SELECT count(*) FROM attack_events), 2) AS DOUBLE) AS pct
FROM s GROUP BY service ORDER BY event_count DESC, service
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most events in the last seven days."""
    return R.top_countries(_events(spark, data_dir), AS_OF)


TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_code) AS INTEGER) AS rank,
       country_code, count(*) AS event_count
FROM attack_events WHERE {_TS} >= {_AS_OF} - INTERVAL 7 DAY AND country_code <> ''
GROUP BY country_code ORDER BY rank LIMIT 10
"""


def top_login_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty usernames most tried in logins over the last seven days."""
    return R.top_login_usernames(_events(spark, data_dir), AS_OF)


TOP_LOGIN_USERNAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, username) AS INTEGER) AS rank,
       username, count(*) AS attempts
FROM attack_events
WHERE event_type IN ('cowrie.login.success', 'cowrie.login.failed') AND {_TS} >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY username ORDER BY rank LIMIT 20
"""


def top_bruteforce_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty non-empty usernames most used in brute-force events."""
    return R.top_bruteforce_usernames(_events(spark, data_dir))


TOP_BRUTEFORCE_USERNAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, username) AS INTEGER) AS rank,
       username, count(*) AS event_count
FROM attack_events WHERE is_bruteforce = 1 AND username <> ''
GROUP BY username ORDER BY rank LIMIT 20
"""


def top_exploit_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten techniques most seen in exploit events over the last seven days."""
    return R.top_exploit_techniques(_events(spark, data_dir), AS_OF)


TOP_EXPLOIT_TECHNIQUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, attack_technique) AS INTEGER) AS rank,
       attack_technique, count(*) AS event_count
FROM attack_events WHERE is_exploit = 1 AND {_TS} >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY attack_technique ORDER BY rank LIMIT 10
"""


def latest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty newest file downloads of the last seven days."""
    return R.latest_downloads(_events(spark, data_dir), AS_OF)


LATEST_DOWNLOADS_SQL = f"""
SELECT {_TS} AS "timestamp", file_hash, url, country_code, file_size FROM attack_events
WHERE event_type = 'cowrie.session.file_download' AND {_TS} >= {_AS_OF} - INTERVAL 7 DAY
ORDER BY 1 DESC, file_hash, url, country_code, file_size LIMIT 50
"""


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most targeted destination ports."""
    return R.top_ports(_events(spark, data_dir))


TOP_PORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dest_port) AS INTEGER) AS rank,
       dest_port, count(*) AS event_count
FROM attack_events GROUP BY dest_port ORDER BY rank LIMIT 10
"""


def top_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent (tactic, technique) pairs."""
    return R.top_techniques(_events(spark, data_dir))


TOP_TECHNIQUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, attack_tactic, attack_technique) AS INTEGER) AS rank,
       attack_tactic, attack_technique, count(*) AS event_count
FROM attack_events WHERE attack_technique <> ''
GROUP BY attack_tactic, attack_technique ORDER BY rank LIMIT 15
"""


def top_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most tried credential pairs, their share, and known factory defaults."""
    return R.top_credentials(_events(spark, data_dir), table(spark, data_dir, "known_credentials"))


TOP_CREDENTIALS_SQL = """
WITH l AS (
  SELECT username, password_hash FROM attack_events
  WHERE event_type IN ('cowrie.login.success', 'cowrie.login.failed') AND password_hash <> ''),
g AS (SELECT username, password_hash, count(*) AS attempts FROM l GROUP BY 1, 2),
k AS (SELECT username, password_hash, min(password) AS password FROM known_credentials GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, g.username, g.password_hash) AS INTEGER) AS rank,
       g.username, g.password_hash, attempts,
       CAST(round(100.0 * attempts / (SELECT count(*) FROM l), 2) AS DOUBLE) AS share_pct,
       k.password IS NOT NULL AS known_default, k.password
FROM g LEFT JOIN k ON g.username = k.username AND g.password_hash = k.password_hash
ORDER BY rank LIMIT 10
"""


def technique_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued and observed ATT&CK techniques with their event counts."""
    return R.technique_coverage(_events(spark, data_dir), table(spark, data_dir, "technique_catalog"))


TECHNIQUE_COVERAGE_SQL = """
WITH c AS (SELECT attack_technique AS technique, count(*) AS n FROM attack_events
           WHERE attack_technique <> '' GROUP BY 1)
SELECT coalesce(t.technique, c.technique) AS technique, t.matrix,
       coalesce(c.n, 0) > 0 AS observed, coalesce(c.n, 0) AS event_count
FROM technique_catalog t FULL OUTER JOIN c ON t.technique = c.technique
"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning text report for the last 24 hours."""
    return R.daily_report(_events(spark, data_dir), AS_OF)


def audit_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source pseudonym is empty or not 64 characters long."""
    ev = _events(spark, data_dir)
    return ev.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("source_ip_anon") == "").alias("empty"),
        F.count_if((F.col("source_ip_anon") != "") & (F.length("source_ip_anon") != 64)).alias("wrong_length"),
        F.count_if(F.length("source_ip_anon") == 64).alias("valid"),
    )


AUDIT_PSEUDONYMS_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE source_ip_anon = '') AS empty,
       count(*) FILTER (WHERE source_ip_anon <> '' AND length(source_ip_anon) <> 64) AS wrong_length,
       count(*) FILTER (WHERE length(source_ip_anon) = 64) AS valid
FROM attack_events
"""
