"""Campaigns: attacking sources grouped by behaviour that chance doesn't explain.

Many credentials, commands and files are common to unrelated sources, so one
shared trait says little. Two traits of different kinds in one session (say a
password and a file) say more: if the traits were unrelated, a known number of
sources would still have both. A pair that several sources share links them if
they are at least ``LEAST_LIFT`` times as many as chance would give. A large
group can't reach that, since chance gives much of it; there a pair links if the
traits certainly depend on each other (``LEAST_RATIO``) and, beyond chance, most
sources of either trait have both (``LEAST_EXCESS``). Linked sources form a
campaign, however long the chain.

Each source links to a pair, never to the other sources, so a pair shared by
many costs a row for each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.operators.components import connected_components
from lurelake.session import store

TRAITS = ["credentials", "commands", "file_hashes"]
LEAST_LIFT = 10.0
LEAST_RATIO = 15.0  # log-likelihood ratio; unrelated traits reach it once in 10,000 pairs
LEAST_EXCESS = 0.5


def _digest(text: Column) -> Column:
    """16 bytes that stand for a text of any length."""
    return F.unhex(F.md5(text))


def _marked(kind: str) -> Column:
    """Digests of a list of values with their kind, so that equal strings of two kinds stay apart."""
    return F.transform(kind, lambda value: _digest(F.to_json(F.struct(F.lit(kind).alias("kind"), value.alias("value")))))


def _likelihood_ratio(both: Column, n_a: Column, n_b: Column, total: Column) -> Column:
    """How much likelier the counts are if two traits depend on each other (twice the logarithm)."""
    cells = [(both, n_a, n_b), (n_a - both, n_a, total - n_b), (n_b - both, total - n_a, n_b),
             (total - n_a - n_b + both, total - n_a, total - n_b)]
    return 2 * sum((F.when(n > 0, n * F.ln(n * total / (a * b))).otherwise(0.0) for n, a, b in cells), F.lit(0.0))


def shared_pairs(sessions: DataFrame, least_lift: float = LEAST_LIFT) -> DataFrame:
    """``source_ip_anon`` and ``pair`` for each pair of traits that links the source to another.

    A source has many pairs, most of them its own. So sources and traits are short digests
    until the telling pairs are known.
    """
    traits = store(sessions.where("source_ip_anon <> ''").select(
        "source_ip_anon", _digest(F.col("source_ip_anon")).alias("source"),
        *(F.array_distinct(F.coalesce(_marked(t), F.array().cast("array<binary>"))).alias(t) for t in TRAITS),
    ), "campaign-traits")
    single = traits.select("source", F.explode(F.concat(*TRAITS)).alias("trait")).distinct()
    spread = single.groupBy("trait").agg(F.count(F.lit(1)).alias("n"))
    names = traits.select("source", "source_ip_anon").distinct()
    sources = names.count()
    found = None
    for first, second in combinations(TRAITS, 2):
        pairs = traits.select("source", F.explode(first).alias("a"), second).select(
            "source", "a", F.explode(second).alias("b")
        ).distinct()
        found = pairs if found is None else found.unionByName(pairs)
    together = found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")).where("both > 1")
    both, n_a, n_b, total = F.col("both"), F.col("n_a"), F.col("n_b"), F.lit(float(max(sources, 1)))
    chance = n_a * n_b / total
    certain = _likelihood_ratio(both, n_a, n_b, total) >= LEAST_RATIO
    most = both - chance >= LEAST_EXCESS * (F.greatest(n_a, n_b) - chance)
    telling = (
        together.join(spread.select(F.col("trait").alias("a"), F.col("n").alias("n_a")), "a")
        .join(spread.select(F.col("trait").alias("b"), F.col("n").alias("n_b")), "b")
        .where((both >= least_lift * chance) | (certain & most)).select("a", "b")
    )
    return found.join(telling, ["a", "b"]).join(names, "source").select("source_ip_anon", F.md5(F.concat("a", "b")).alias("pair"))


def identify_campaigns(sessions: DataFrame, least_lift: float = LEAST_LIFT) -> DataFrame:
    """One row per source in a campaign: its id and size, and the source's own pairs, sessions and activity.

    ``sessions`` has attempt_id, source_ip_anon, started_at and the traits as lists of strings.
    """
    pairs = store(shared_pairs(sessions, least_lift), "campaign-pairs")
    # Sources and pairs are nodes of one graph; the marks keep them apart and sources first.
    edges = pairs.select(F.concat(F.lit("1:"), "source_ip_anon").alias("source"), F.concat(F.lit("2:"), "pair").alias("pair"))
    members = connected_components(edges, "source", "pair").where(F.col("node").startswith("1:")).select(
        F.substring("node", 3, 128).alias("source_ip_anon"), F.substring(F.sha2("component", 256), 1, 16).alias("campaign_id")
    )
    sizes = members.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("campaign_sources"))
    own = pairs.groupBy("source_ip_anon").agg(F.count(F.lit(1)).alias("shared_pairs"))
    activity = sessions.groupBy("source_ip_anon").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen")
    )
    return members.join(sizes, "campaign_id").join(own, "source_ip_anon").join(activity, "source_ip_anon").select(
        "campaign_id", "source_ip_anon", "campaign_sources", "shared_pairs", "sessions", "first_seen", "last_seen"
    )
