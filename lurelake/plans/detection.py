"""Signature detection over decoded traffic, rule scoring, and behavioural detectors.

Each ``rule_<sid>`` job applies one signature (header, payload tests, rate
clause, suppression) to the ``traffic`` table; ``detect_signatures`` and
``detect_pack_b`` apply a whole pack in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.operators import behaviour as B
from lurelake.operators import signatures as S
from lurelake.operators import traces
from lurelake.operators.campaigns import identify_campaigns as group_sources
from lurelake.operators.evaluation import evaluate_rules as score_rules
from lurelake.operators.evaluation import validate_sensor as score_sensor
from lurelake.plans.common import PSEUDONYM_KEY, table
from lurelake.sources import logs


def _alerts(spark: SparkSession, data_dir: str, rules: list[S.Rule]) -> DataFrame:
    return S.detect(table(spark, data_dir, "traffic"), rules, table(spark, data_dir, "alert_suppressions"),
                    PSEUDONYM_KEY)


def detect_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default 25-rule pack over decoded traffic, in one pass."""
    return _alerts(spark, data_dir, S.PACK_A)


def detect_pack_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second, 19-rule pack over decoded traffic, in one pass."""
    return _alerts(spark, data_dir, S.PACK_B)


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signature of both packs scored against the labelled captures."""
    alerts = _alerts(spark, data_dir, S.PACK_A + S.PACK_B)
    return score_rules(alerts, table(spark, data_dir, "capture_labels"), S.PACK_A + S.PACK_B)


def validate_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sensor's detection rates and latency on replayed captures, against the published targets."""
    return score_sensor(table(spark, data_dir, "capture_labels"), table(spark, data_dir, "replay_alerts"))


def rule_alerts(spark: SparkSession, data_dir: str, sid: int) -> DataFrame:
    """Alerts of one signature: record, time, pseudonymised source, signature, priority,
    and for rate-limited rules the anchored window start and position."""
    rule = S.ALL_RULES[sid]
    alerts = _alerts(spark, data_dir, [rule])
    cols = ["record_id", "timestamp", "source_ip_anon", "signature_id"]
    if rule.rate is not None:
        cols += ["window_start", "position"]
    return alerts.select(*cols, "priority")


def rule_2000001(spark, data_dir): return rule_alerts(spark, data_dir, 2000001)
def rule_2000002(spark, data_dir): return rule_alerts(spark, data_dir, 2000002)
def rule_2000003(spark, data_dir): return rule_alerts(spark, data_dir, 2000003)
def rule_2000004(spark, data_dir): return rule_alerts(spark, data_dir, 2000004)
def rule_2000005(spark, data_dir): return rule_alerts(spark, data_dir, 2000005)
def rule_2000006(spark, data_dir): return rule_alerts(spark, data_dir, 2000006)
def rule_2000007(spark, data_dir): return rule_alerts(spark, data_dir, 2000007)
def rule_2000008(spark, data_dir): return rule_alerts(spark, data_dir, 2000008)
def rule_2000009(spark, data_dir): return rule_alerts(spark, data_dir, 2000009)
def rule_2000010(spark, data_dir): return rule_alerts(spark, data_dir, 2000010)
def rule_2000011(spark, data_dir): return rule_alerts(spark, data_dir, 2000011)
def rule_2000012(spark, data_dir): return rule_alerts(spark, data_dir, 2000012)
def rule_2000013(spark, data_dir): return rule_alerts(spark, data_dir, 2000013)
def rule_2000014(spark, data_dir): return rule_alerts(spark, data_dir, 2000014)
def rule_2000015(spark, data_dir): return rule_alerts(spark, data_dir, 2000015)
def rule_2000016(spark, data_dir): return rule_alerts(spark, data_dir, 2000016)
def rule_2000017(spark, data_dir): return rule_alerts(spark, data_dir, 2000017)
def rule_2000018(spark, data_dir): return rule_alerts(spark, data_dir, 2000018)
def rule_2000019(spark, data_dir): return rule_alerts(spark, data_dir, 2000019)
def rule_2000020(spark, data_dir): return rule_alerts(spark, data_dir, 2000020)
def rule_2000021(spark, data_dir): return rule_alerts(spark, data_dir, 2000021)
def rule_2000022(spark, data_dir): return rule_alerts(spark, data_dir, 2000022)
def rule_2000023(spark, data_dir): return rule_alerts(spark, data_dir, 2000023)
def rule_2000024(spark, data_dir): return rule_alerts(spark, data_dir, 2000024)
def rule_2000025(spark, data_dir): return rule_alerts(spark, data_dir, 2000025)
def rule_5000001(spark, data_dir): return rule_alerts(spark, data_dir, 5000001)
def rule_5000002(spark, data_dir): return rule_alerts(spark, data_dir, 5000002)
def rule_5000003(spark, data_dir): return rule_alerts(spark, data_dir, 5000003)
def rule_5000004(spark, data_dir): return rule_alerts(spark, data_dir, 5000004)
def rule_5000005(spark, data_dir): return rule_alerts(spark, data_dir, 5000005)
def rule_5000010(spark, data_dir): return rule_alerts(spark, data_dir, 5000010)
def rule_5000011(spark, data_dir): return rule_alerts(spark, data_dir, 5000011)
def rule_5000020(spark, data_dir): return rule_alerts(spark, data_dir, 5000020)
def rule_5000021(spark, data_dir): return rule_alerts(spark, data_dir, 5000021)
def rule_5000022(spark, data_dir): return rule_alerts(spark, data_dir, 5000022)
def rule_5000023(spark, data_dir): return rule_alerts(spark, data_dir, 5000023)
def rule_5000030(spark, data_dir): return rule_alerts(spark, data_dir, 5000030)
def rule_5000031(spark, data_dir): return rule_alerts(spark, data_dir, 5000031)
def rule_5000040(spark, data_dir): return rule_alerts(spark, data_dir, 5000040)
def rule_5000050(spark, data_dir): return rule_alerts(spark, data_dir, 5000050)
def rule_5000060(spark, data_dir): return rule_alerts(spark, data_dir, 5000060)
def rule_5000061(spark, data_dir): return rule_alerts(spark, data_dir, 5000061)
def rule_5000100(spark, data_dir): return rule_alerts(spark, data_dir, 5000100)
def rule_5000101(spark, data_dir): return rule_alerts(spark, data_dir, 5000101)


# ------------------------------------------------------------ behavioural

def _conns(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_conn_log(table(spark, data_dir, "conn_log"))


def detect_telnet_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with ten or more established Telnet connections in a sliding minute."""
    return B.detect_telnet_scans(_conns(spark, data_dir), PSEUDONYM_KEY)


def dedupe_scan_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan notices, one per kind and source in each anchored hour."""
    return B.dedupe_notices(B.detect_telnet_scans(_conns(spark, data_dir), PSEUDONYM_KEY))


def detect_password_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A notice at a source's tenth failed login within an anchored half hour."""
    sessions = logs.parse_session_log(table(spark, data_dir, "session_log"), keep_line=True)
    return B.detect_password_guessing(sessions, PSEUDONYM_KEY)


def match_known_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Telnet logins with a known factory-default username and password."""
    sessions = logs.parse_session_log(table(spark, data_dir, "session_log"))
    return B.match_known_credentials(sessions, table(spark, data_dir, "known_credentials"), PSEUDONYM_KEY)


def known_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local decoy addresses seen in established TCP connections, per host and day."""
    return B.known_hosts(_conns(spark, data_dir))


def identify_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacking sources grouped into campaigns by telling pairs of credentials, commands and files."""
    return group_sources(table(spark, data_dir, "attacker_sessions"))


def find_detection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoy sessions with the IDS alerts meanwhile and the techniques that the IDS missed."""
    return traces.find_detection_gaps(table(spark, data_dir, "attack_events"))


def trace_attack_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source moved from tactic to tactic."""
    return traces.trace_attack_chains(table(spark, data_dir, "attack_events"))


def trace_botnet_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telnet break-ins with factory-default credentials, and what followed."""
    sessions = logs.parse_session_log(table(spark, data_dir, "session_log"), keep_line=True)
    known, files = table(spark, data_dir, "known_credentials"), table(spark, data_dir, "captured_files")
    return traces.trace_botnet_infections(sessions, known, files, PSEUDONYM_KEY)


def trace_containment_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections that decoys opened themselves, each with the break-in before it."""
    sessions = logs.parse_session_log(table(spark, data_dir, "session_log"))
    return traces.trace_containment_breaches(_conns(spark, data_dir), sessions, PSEUDONYM_KEY)
