"""Late deliveries, upkeep of stored tables, sensor scores and traces against plain Python."""

import datetime as dt
import hashlib
import hmac
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from lurelake.operators import upkeep
from lurelake.operators.evaluation import validate_sensor
from lurelake.plans import detection, privacy
from lurelake.plans.common import WEEKLY_SECRET
from lurelake.sources import logs
from lurelake.sources.tables import read_table

UTC = dt.timezone.utc


def rows(df, columns):
    return Counter(str(tuple(r)) for r in df.select(*columns).collect())


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_sensor_scores(spark, sf001):
    labels, alerts = (read_table(spark, sf001, t).collect() for t in ("capture_labels", "replay_alerts"))
    hits = {(a.signature_id, a.record_id) for a in alerts}
    cases = defaultdict(bool)
    for row in labels:
        cases[row.signature_id, row.capture_id, row.is_attack] |= (row.signature_id, row.record_id) in hits
    got = {r.signature_id: r for r in detection.validate_sensor(spark, sf001).collect()}
    assert set(got) == {k[0] for k in cases} | {a.signature_id for a in alerts} | {0}
    for sid, r in got.items():
        own = [(attack, hit) for (s, _, attack), hit in cases.items() if sid in (0, s)]
        attacks, caught = sum(a for a, _ in own), sum(a and h for a, h in own)
        near, false = len(own) - attacks, sum(h and not a for a, h in own)
        delays = sorted((a.raised_at - a.seen_at) / dt.timedelta(milliseconds=1) for a in alerts if sid in (0, a.signature_id))
        assert (r.attacks, r.near_misses, r.caught, r.false_hits) == (attacks, near, caught, false)
        p95 = delays[math.ceil(len(delays) * 95 / 100) - 1] if delays else None
        scores = {"tpr": caught / attacks if attacks else None, "fpr": false / near if near else None,
                  "precision": caught / (caught + false) if caught + false else None,
                  "f1": 2 * caught / (attacks + caught + false) if attacks + caught + false else None, "p95_ms": p95}
        assert {c: r[c] for c in scores} == pytest.approx(scores)
        bounds = {"tpr": lambda v: v > 0.8, "fpr": lambda v: v < 0.05, "precision": lambda v: v > 0.9, "f1": lambda v: v > 0.85, "p95_ms": lambda v: v < 100}
        assert r.missed_targets == ",".join(c for c, v in scores.items() if v is None or not bounds[c](v))


def test_a_sensor_without_captures_or_alerts_has_a_total(spark, sf001):
    labels, alerts = (read_table(spark, sf001, t).limit(0) for t in ("capture_labels", "replay_alerts"))
    (row,) = validate_sensor(labels, alerts).collect()
    assert row.signature_id == 0 and row.attacks == 0 and row.missed_targets == "tpr,fpr,precision,f1,p95_ms"


def test_requests_find_events_of_every_week(spark, sf001):
    sessions = [r for r in logs.parse_session_log(read_table(spark, sf001, "session_log")).select("src_ip", "timestamp").collect() if r.src_ip]
    expected = set()
    for r in read_table(spark, sf001, "subject_requests").where("request_type = 'access'").collect():
        address, weeks = r.address.strip(" ").lower(), defaultdict(list)
        for s in sessions:
            if s.src_ip == address:
                weeks["{}-W{:02}".format(*s.timestamp.isocalendar()[:2])].append(s.timestamp)
        for week, times in weeks.items():
            name = hmac.new(f"{week}-{WEEKLY_SECRET}".encode(), address.encode(), hashlib.sha256).hexdigest()[:32]
            expected.add((r.request_id, week, name, len(times), min(times), max(times), max(times).date() + dt.timedelta(days=90)))
        if not weeks:
            expected.add((r.request_id, "", None, 0, None, None, None))
    got = privacy.subject_history(spark, sf001).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 3


def test_crowds_of_the_release(spark, sf001):
    seen = {(r.source_ip_anon[:32], r.timestamp.replace(minute=0, second=0, microsecond=0), r.country_code, r.asn)
            for r in read_table(spark, sf001, "attack_events").select("source_ip_anon", "timestamp", "country_code", "asn").collect() if r.source_ip_anon}
    crowds, own = Counter(s[1:] for s in seen), defaultdict(list)
    for s in seen:
        own[s[0]].append((crowds[s[1:]], s[1]))
    expected = {(source, len(c), min(c)[0], sum(n == 1 for n, _ in c), min((t for n, t in c if n == 1), default=None)) for source, c in own.items()}
    assert {tuple(r) for r in privacy.measure_reidentification(spark, sf001).collect()} == expected


def test_breaches_name_the_break_in_before_them(spark, sf001):
    conns = logs.parse_conn_log(read_table(spark, sf001, "conn_log")).collect()
    sessions = sorted(logs.parse_session_log(read_table(spark, sf001, "session_log")).collect(), key=lambda r: (r.timestamp, r.log_file, r.line_no))
    decoys = {}
    for s in sessions:
        if s.dst_ip and s.session is not None:
            decoys.setdefault(s.session, s.dst_ip)
    logins = [(s.dst_ip or decoys.get(s.session), s) for s in sessions if s.eventid == "cowrie.login.success"]
    first, expected = {}, set()
    for c in sorted(conns, key=lambda r: (r.log_file, r.line_no)):
        first.setdefault(c.uid, c)
    for c in first.values():
        if (c.orig_h or "").startswith("172.20.0.") and c.resp_h and c.resp_h != c.orig_h:
            found = [s for decoy, s in logins if decoy == c.orig_h and s.timestamp <= c.timestamp][-1:]
            expected.add((c.uid, c.timestamp, c.orig_h, c.resp_h, c.resp_p or 0, not c.resp_h.startswith("172.20.0."),
                          found[0].session if found else None, found[0].timestamp if found else None))
    got = detection.trace_containment_breaches(spark, sf001)
    assert {tuple(r) for r in got.drop("source_ip_anon").collect()} == expected and got.count() == len(expected) > 10
    assert got.where("(session_id is null) <> (source_ip_anon is null)").count() == 0
