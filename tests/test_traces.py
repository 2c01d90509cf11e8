"""Components, campaigns and traces against plain-Python versions."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from lurelake.operators import campaigns
from lurelake.operators.components import connected_components
from lurelake.plans import detection
from lurelake.sources.tables import read_table


def test_a_chain_of_hundreds_is_one_component(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, 1001), (1001, 1002), (1002, 1000), (5, 5), (None, 3)]
    random.Random(1).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{k: 0 for k in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000}


def test_two_planted_campaigns_are_found_apart(spark):
    # Made-up sessions: two kits of five sources each among sources that share only common traits.
    pick = random.Random(2)
    rows = [(f"s{k}", [f"root:{pick.randrange(9)}", f"admin:{pick.randrange(9)}"], [f"cmd {pick.randrange(9)}"], ["common"])
            for k in range(300)]
    for kit in "ab":
        rows += [(f"kit-{kit}{k}", [f"{kit}:secret", "root:1"], [f"run {kit}", "cmd 1"], ["common"]) for k in range(5)]
    frame = spark.createDataFrame(
        [(n, *r) for n, r in enumerate(rows)],
        "attempt_id long, source_ip_anon string, credentials array<string>, commands array<string>, file_hashes array<string>",
    ).withColumn("started_at", F.current_timestamp())
    groups = defaultdict(set)
    for r in campaigns.identify_campaigns(frame).collect():
        groups[r.campaign_id].add(r.source_ip_anon)
    assert {frozenset(f"kit-{kit}{k}" for k in range(5)) for kit in "ab"} == {frozenset(g) for g in groups.values()}


def test_a_kit_of_a_third_of_all_sources_is_found(spark):
    # Made-up sessions: one kit among sources that share only common traits, in a large and a small network.
    pick = random.Random(4)
    for others, members in ((200, 100), (8, 4)):
        rows = [(f"s{k}", [f"root:{pick.randrange(9)}"], [f"cmd {pick.randrange(9)}"], ["common"]) for k in range(others)]
        rows += [(f"kit{k}", ["kit:secret", "root:1"], ["run kit"], ["common"]) for k in range(members)]
        frame = spark.createDataFrame(
            [(n, *r) for n, r in enumerate(rows)],
            "attempt_id long, source_ip_anon string, credentials array<string>, commands array<string>, file_hashes array<string>",
        ).withColumn("started_at", F.current_timestamp())
        got = campaigns.identify_campaigns(frame).where("campaign_sources > 2").collect()
        assert {r.source_ip_anon for r in got} == {f"kit{k}" for k in range(members)}


def test_long_traits_are_compared_by_short_digests(spark, monkeypatch):
    # Made-up sessions: two sources share a very long command and a credential, six others share nothing.
    rows = [(n, f"s{n}", [f"root:{n}"], [f"{n}" * 10_000], []) for n in range(6)]
    rows += [(n, f"kit{n}", ["kit:secret"], ["run kit" * 10_000], []) for n in (6, 7)]
    frame = spark.createDataFrame(
        rows, "attempt_id long, source_ip_anon string, credentials array<string>, commands array<string>, file_hashes array<string>")
    kept, store = [], campaigns.store
    monkeypatch.setattr(campaigns, "store", lambda df, purpose: kept.append(store(df, purpose)) or kept[-1])
    pairs = campaigns.shared_pairs(frame, least_lift=2.0).collect()
    assert sorted(r.source_ip_anon for r in pairs) == ["kit6", "kit7"] and len({r.pair for r in pairs}) == 1
    traits = kept[0].select(F.explode("commands").alias("trait"))
    assert traits.distinct().count() == 7
    assert traits.agg(F.max(F.octet_length("trait"))).first()[0] == 16


def test_no_campaign_takes_most_sources(spark, sf001):
    sessions = read_table(spark, sf001, "attacker_sessions")
    sizes = campaigns.identify_campaigns(sessions).groupBy("campaign_id").count().collect()
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 0.2 * sessions.select("source_ip_anon").distinct().count()


def events_of(spark, folder):
    columns = ["event_id", "source_ip_anon", "honeypot_name", "event_type", "session_id", "timestamp",
               "attack_technique", "attack_tactic"]
    rows = read_table(spark, folder, "attack_events").select(*columns).collect()
    return [r for r in {r.event_id: r for r in rows}.values() if r.source_ip_anon]


def test_detection_gaps_equal_a_loop(spark, sf001):
    sessions, alerts = defaultdict(list), defaultdict(list)
    for r in events_of(spark, sf001):
        if r.honeypot_name == "cowrie" and r.session_id:
            sessions[r.session_id, r.source_ip_anon[:32]].append(r)
        if r.event_type == "alert":
            alerts[r.source_ip_anon[:32]].append(r)
    got = detection.find_detection_gaps(spark, sf001).collect()
    assert len(got) == len(sessions) and sum(r.alerts for r in got) > 0
    for r in got:
        own = sessions[r.session_id, r.source]
        start, end = min(e.timestamp for e in own), max(e.timestamp for e in own)
        met = [a for a in alerts[r.source] if start <= a.timestamp <= end]
        missed = {e.attack_technique for e in own} - {a.attack_technique for a in met} - {""}
        assert (r.started_at, r.ended_at, r.events, r.alerts, r.missed) == (
            start, end, len(own), len(met), ",".join(sorted(missed)))


def test_attack_chains_equal_a_loop(spark, sf001):
    reached = defaultdict(dict)
    for r in events_of(spark, sf001):
        if r.attack_tactic:
            own = reached[r.source_ip_anon[:32]]
            own[r.attack_tactic] = min(r.timestamp, own.get(r.attack_tactic, r.timestamp))
    got = detection.trace_attack_chains(spark, sf001).collect()
    assert len(got) == len(reached)
    for r in got:
        steps = sorted((at, tactic) for tactic, at in reached[r.source].items())
        pauses = [(b[0] - a[0]).total_seconds() // 1 for a, b in zip(steps, steps[1:])]
        assert r.chain == " > ".join(t for _, t in steps) and r.tactics == len(steps)
        assert (r.first_reached, r.last_reached, r.longest_pause) == (steps[0][0], steps[-1][0], max(pauses, default=None))
