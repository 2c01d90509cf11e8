"""Signatures against a plain-Python re-implementation over the traffic table."""

import hashlib
import hmac
import ipaddress
import random
import re
import datetime as dt

import pytest
from pyspark.sql import functions as F

from lurelake.operators.anchored import anchored_windows
from lurelake.plans import detection
from lurelake.sources.tables import read_table

KEY = b"decoy-lab-pseudonym-key-01"
HOME = ipaddress.ip_network("172.20.0.0/24")


def home(addr):
    try:
        return ipaddress.ip_address(addr) in HOME
    except ValueError:
        return False


def anchored(rows, period_us):
    """rows: (key, t_us, order...) sorted; returns {row: (start, position)}."""
    out, last, start, pos = {}, None, 0, 0
    for r in sorted(rows):
        if r[0] != last or r[1] >= start + period_us:
            last, start, pos = r[0], r[1], 1
        else:
            pos += 1
        out[r] = (start, pos)
    return out


def brute_force(records, suppressions, sid, test, rate=None, count=0, seconds=0, priority=1):
    hits = [r for r in records if test(r)]
    sup = [(s, a) for s, a in suppressions if s == sid]
    if rate:
        keyed = [(r["src_ip"], int(r["timestamp"].timestamp() * 1_000_000), r["record_id"]) for r in hits]
        win = anchored(keyed, seconds * 1_000_000)
        by_id = {k[2]: win[k] for k in keyed}
    out = {}
    for r in hits:
        row = {"signature_id": sid, "priority": priority}
        if rate:
            start, pos = by_id[r["record_id"]]
            ok = {"threshold": pos % count == 0, "limit": pos <= count, "both": pos == count,
                  "detection_filter": pos > count}[rate]
            if not ok:
                continue
            row["position"] = pos
            row["window_start"] = start
        if any(a is None or a == r["src_ip"] for _, a in sup):
            continue
        row["source_ip_anon"] = hmac.new(KEY, r["src_ip"].encode(), hashlib.sha256).hexdigest()
        out[r["record_id"]] = row
    return out


def ext_to_home(r, proto="tcp"):
    return r["proto"] == proto and not home(r["src_ip"]) and home(r["dest_ip"])


def est(r):
    return bool(r["to_server"]) and bool(r["established"])


def pl(r):
    return (r["payload"] or b"").decode("latin-1")


CASES = {
    2000002: (lambda r: ext_to_home(r) and r["dest_port"] == 23 and r["tcp_flags"] == "S", "threshold", 10, 5, 2),
    2000003: (lambda r: r["proto"] == "tcp" and home(r["src_ip"]) and not home(r["dest_ip"]) and r["dest_port"] == 80
              and est(r) and r["http_method"] == "GET" and r["http_uri"] is not None
              and all(x in r["http_uri"] for x in (".sh", ".mips", ".arm"))
              and re.search(r"\.(sh|mips|arm|x86|m68k|ppc|mpsl|sh4)$", r["http_uri"], re.I),
              "limit", 1, 300, 1),
    2000005: (lambda r: ext_to_home(r) and r["app_proto"] == "ssh" and r["dest_port"] == 22 and est(r)
              and r["ssh_version"] == "2.0", "threshold", 15, 60, 2),
    2000007: (lambda r: ext_to_home(r) and r["app_proto"] == "http" and r["dest_port"] == 80 and est(r)
              and r["http_header"] is not None
              and any(r["http_header"].find(":;", m.end(), m.end() + 10) >= 0
                      for m in re.finditer(r"\(\) \{", r["http_header"]))
              and re.search(r"\(\)\s*\{\s*:;", r["http_header"]), None, 0, 0, 1),
    2000012: (lambda r: ext_to_home(r) and r["dest_port"] == 554 and est(r) and "DESCRIBE" in pl(r)[:10]
              and re.search(r"DESCRIBE\s+rtsp://\S+(?:%00|%20|%2e%2e)", pl(r), re.I), None, 0, 0, 1),
    2000016: (lambda r: ext_to_home(r) and r["dest_port"] == 502 and est(r) and len(r["payload"] or b"") >= 8
              and r["payload"][2:6] == b"\0\0\0\0" and r["payload"][7] == 0x10, None, 0, 0, 1),
    2000018: (lambda r: ext_to_home(r, "udp") and r["dest_port"] == 47808 and len(r["payload"] or b"") >= 5
              and r["payload"][0] == 0x81 and r["payload"][4] == 0x0C, "threshold", 20, 60, 2),
    2000021: (lambda r: ext_to_home(r) and r["tcp_flags"] == "S" and r["dest_port"] in
              (21, 22, 23, 25, 80, 110, 143, 443, 445, 502, 554, 1900, 2323, 3306, 5432, 8080, 8888),
              "threshold", 7, 10, 2),
    5000001: (lambda r: ext_to_home(r) and r["dest_port"] == 23 and est(r)
              and any(pl(r).lower().find("xc3511", m.end(), m.end() + 50) >= 0
                      for m in re.finditer("(?=root)", pl(r)[:10].lower()) if m.start() + 4 <= 10
                      for m in [re.compile("root").match(pl(r).lower(), m.start())]),
              None, 0, 0, 1),
    5000003: (lambda r: ext_to_home(r) and r["dest_port"] in (23, 2323) and r["tcp_flags"] == "S", "both", 10, 60, 2),
    5000010: (lambda r: ext_to_home(r) and r["dest_port"] == 22 and est(r), "detection_filter", 20, 60, 2),
    5000100: (lambda r: ext_to_home(r) and r["tcp_flags"] == "S", "both", 20, 10, 2),
}


@pytest.fixture(scope="module")
def traffic(spark, sf001):
    rows = [r.asDict() for r in read_table(spark, sf001, "traffic").collect()]
    sup = [(r.signature_id, r.src_ip) for r in read_table(spark, sf001, "alert_suppressions").collect()]
    return rows, sup


@pytest.mark.parametrize("sid", sorted(CASES))
def test_rule_matches_plain_python(spark, sf001, traffic, sid):
    test, rate, count, seconds, priority = CASES[sid]
    want = brute_force(traffic[0], traffic[1], sid, test, rate, count, seconds, priority)
    got_df = getattr(detection, f"rule_{sid}")(spark, sf001)
    got = {}
    for r in got_df.collect():
        d = r.asDict()
        rid = d.pop("record_id")
        d.pop("timestamp")
        if "window_start" in d:
            d["window_start"] = int(d["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        got[rid] = d
    assert len(want) > 0 or sid in (2000005, 2000018)
    assert got == want


def test_anchored_windows_match_a_loop_on_random_times(spark):
    rng = random.Random(7)
    rows = []
    rid = 0
    for key in ["hot", "a", "b"]:
        t = 0
        for _ in range(400 if key == "hot" else 60):
            t += rng.choice([0, 1, 2, 3, 7, 30, 61, 200, 400]) * 1_000_000
            rid += 1
            rows.append((key, t, rid))
    df = spark.createDataFrame(
        [(k, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=t), r) for k, t, r in rows],
        "k string, ts timestamp, rid long",
    )
    got = anchored_windows(df, ["k"], "ts", ["rid"], 60).select("rid", "position", F.unix_micros("window_start")).collect()
    base = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    want = anchored(rows, 60_000_000)
    expect = {r[2]: (s + base, p) for r, (s, p) in want.items()}
    assert {r[0]: (r[2], r[1]) for r in got} == expect


def test_busy_keys_are_windowed_in_pieces_like_a_loop(spark):
    """Keys that never pause span many time buckets, and small batches cut buckets anywhere."""
    rng = random.Random(11)
    rows = []
    for key, longest, events in (("steady", 900_000, 6_000), ("busy", 40_000, 6_000), (None, 3_000_000, 800), ("rare", 10**9, 50)):
        t = 1_700_000_000_000_000
        for _ in range(events):
            t += rng.choice([0, 1, rng.randrange(longest)])
            rows.append((key, t, len(rows)))
    df = spark.createDataFrame([(k or "", t, r, k is None) for k, t, r in rows], "k string, t long, rid long, gone boolean")
    df = df.select(F.when(~F.col("gone"), F.col("k")).alias("k"), F.timestamp_micros("t").alias("ts"), "rid")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = anchored_windows(df.repartition(5), ["k"], "ts", ["rid"], 5)
        got = {r[0]: (r[2], r[1]) for r in got.select("rid", "position", F.unix_micros("window_start")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = anchored([(k or "", t, r) for k, t, r in rows], 5_000_000)
    assert got == {row[2]: place for row, place in want.items()}
