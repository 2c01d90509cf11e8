"""Inputs at the edge: very long payloads and keys, touching addresses, lines that are almost JSON, empty values."""

import hashlib
import hmac

from pyspark.sql import functions as F
from lurelake.functions.crypto import hmac_sha256_hex
from lurelake.operators import rollups
from lurelake.operators import signatures as S
from lurelake.sources import logs
from lurelake.sources.tables import read_table


def value(spark, column, **inputs):
    return spark.range(1).select(*(F.lit(v).alias(k) for k, v in inputs.items())).select(column).first()[0]


def test_a_match_far_into_a_payload_alerts(spark, sf001):
    rule = S.ALL_RULES[2000012]
    traffic = read_table(spark, sf001, "traffic")
    hit = S.match_rules(traffic, [rule]).select("record_id").limit(1)
    record = traffic.join(hit, "record_id")
    assert record.count() == 1
    padded = record.withColumn("payload", F.expr("concat(payload, cast(repeat(' ', 1100000) as binary), payload)"))
    start = record.withColumn("payload", F.expr("concat(cast(repeat('x', 1100000) as binary), payload)"))
    assert S.match_rules(padded, [rule]).count() == 1
    assert start.select(F.octet_length("payload")).first()[0] > 1_100_000


def test_single_rules_read_only_their_traffic(spark, sf001, capsys):
    traffic = read_table(spark, sf001, "traffic")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # show all pushed filters
    S.match_rules(traffic, [S.ALL_RULES[2000002]]).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(tcp_flags,S)" in capsys.readouterr().out
    S.detect(traffic, [S.ALL_RULES[5000001]], None, "k").explain()
    assert "Python" not in capsys.readouterr().out


def test_long_row_keys_are_hashed_first(spark):
    for key in ("k", "k" * 64, "k" * 65, "é" * 40):
        want = hmac.new(key.encode(), b"10.0.0.1", hashlib.sha256).hexdigest()
        assert value(spark, hmac_sha256_hex(F.col("t"), F.col("k")), t="10.0.0.1", k=key) == want


def test_only_whole_json_objects_are_read(spark):
    good = '{"eventid": "e", "timestamp": "2026-03-02T00:00:00Z", "session": "s"}'
    bad = [good + " junk", good + good, good.replace('"', "'"), good + "," + good, "[" + good + "]", good[:-1], "", "text"]
    lines = spark.createDataFrame([("f", n, t) for n, t in enumerate([good, f" {good} ", *bad])],
                                  "log_file string, line_no long, line string")
    assert sorted(r.line_no for r in logs.parse_session_log(lines).collect()) == [0, 1]
    assert logs.session_log_quarantine(lines).count() == len(bad)


def test_connection_lines_are_split_once(spark, sf001, capsys):
    logs.parse_conn_log(read_table(spark, sf001, "conn_log")).explain()
    assert capsys.readouterr().out.count("split(line") == 1


def test_json_lines_are_parsed_once(spark, sf001, capsys):
    logs.parse_alert_log(read_table(spark, sf001, "alert_log")).explain()
    logs.parse_session_log(read_table(spark, sf001, "session_log")).explain()
    assert capsys.readouterr().out.count("from_json(") == 2


def test_sketches_count_empty_values(spark, odd):
    events = read_table(spark, odd, "attack_events")
    exact = {tuple(r)[:3]: r for r in events.groupBy(*rollups.ATTACKER_KEY).agg(
        F.countDistinct("attack_technique").alias("n")).collect()}
    got = rollups.merge_attacker_sketches(rollups.attacker_daily_sketches(events)).collect()
    assert len(got) == len(exact)
    assert all(abs(r.approx_unique_techniques - exact[tuple(r)[:3]].n) <= 0.05 * exact[tuple(r)[:3]].n for r in got)
    daily = {r.date: r.n for r in events.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("source_ip_anon").alias("n")).collect()}
    assert all(abs(r.approx_unique_sources - daily[r.date]) <= 0.05 * daily[r.date]
               for r in rollups.approx_unique_sources(events).collect())
