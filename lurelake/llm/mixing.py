"""Mix a corpus to target weights by hierarchical budgeting, in DataFrame operations only.

The levels (say domain, language, source) form a tree. A budget of tokens runs
down from the root: at each node the children share it by weight. A child that
can't use its share, even with all its texts repeated as often as allowed,
takes what it can, and its siblings share the rest. Only what no sibling can use
stays with the parent's siblings, since a parent never gets more than its
subtree can use.

A leaf spends its budget in epochs. Full epochs take every text; the last one
takes the first texts, up to the budget, of an order that depends on the seed
and the epoch. That order is never sorted: tokens are summed for 256 parts of it,
then for 256 parts of the part in which the budget ends, and so on.

A null in a level is a node of its own. Weights may be given for values of a
level; others weigh 1. A null text has no tokens and comes with each full epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.operators.enrich import bounded_broadcast
from lurelake.session import materialize, store

ORDER_BITS = 63
STEP_BITS = 8
STEPS = 5  # until a part has one text of a trillion


def count_words(text: str) -> Column:
    """Runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")



def _join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Left join in which nulls match; ``right`` keeps its other columns only."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(renamed, reduce(lambda a, b: a & b, same, F.lit(True)), "left").drop(*(f"_{c}" for c in columns))


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight of a node by its value in this level."""
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def allocate(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: int) -> DataFrame:
    """``leaves`` (levels and ``capacity`` in tokens) with ``amount``, each leaf's part of the budget.

    Shares at a node: with the children ordered by capacity per weight, each
    child in turn would get an equal rate of what is left. The largest of these
    rates is the one at which the children that aren't full use up the budget.
    """
    given = None
    for depth, level in enumerate(levels, 1):
        path, parent = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {})))
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = _join(nodes, given.withColumnRenamed("amount", "budget"), parent)
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        in_order = siblings.orderBy(F.expr("capacity / nullif(weight, 0)").asc_nulls_last(), level)
        used = F.coalesce(F.sum("capacity").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sharing = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
        rate = F.when(F.col("weight") > 0, (F.col("budget") - used) / sharing)
        nodes = nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(siblings))
        amount = F.least(F.col("capacity").cast("double"), F.coalesce(F.col("rate") * F.col("weight"), F.lit(0.0)))
        given = nodes.select(*path, F.greatest(amount, F.lit(0.0)).alias("amount"))
    return _join(leaves, given, levels)


def _order(seed: int, epoch: str = "epochs") -> Column:
    """A text's place in its leaf's order for the last epoch."""
    return F.xxhash64("_key", F.lit(seed), F.col(epoch)).bitwiseAND(F.lit((1 << ORDER_BITS) - 1))


def plan_mixture(
    texts: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget_share: float, max_epochs: int,
    seed: int,
) -> DataFrame:
    """For each leaf its full ``epochs`` and ``end``, the place in the order before which the last epoch takes texts.

    ``texts`` has the levels, ``_key`` and ``n_tokens``.
    """
    leaves = materialize(texts.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    capacity = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    amounts = allocate(capacity, levels, weights, int(total * budget_share))
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("amount") / F.col("tokens"))).otherwise(1)
    plan = materialize(
        amounts.withColumn("epochs", epochs.cast("long"))
        .withColumn("rest", F.floor(F.col("amount") - F.col("epochs") * F.col("tokens")).cast("long"))
        .select(*levels, "tokens", "amount", "epochs", "rest")
    )
    # Narrow down where the prefix ends: each step splits the part of the order that holds the end.
    ends = plan.select(*levels, "epochs", F.lit(0).cast("long").alias("end"), F.col("rest").alias("left"))
    for step in range(1, STEPS + 1):
        bits = ORDER_BITS - STEP_BITS * step
        near = _join(texts.where("n_tokens > 0"), bounded_broadcast(ends), levels)
        near = near.withColumn("part", F.shiftright(_order(seed) - F.col("end"), bits))
        sums = near.where(F.col("part").between(0, (1 << STEP_BITS) - 1)).groupBy(*levels, "part").agg(
            F.sum("n_tokens").alias("own"), F.first("left").alias("left")
        )
        upto = F.sum("own").over(Window.partitionBy(*levels).orderBy("part"))
        inside = sums.withColumn("upto", upto)
        # The first part that doesn't fit holds the end.
        crossed = inside.where("upto > left").groupBy(*levels).agg(
            F.min("part").alias("part"), F.min("upto").alias("upto"), F.min_by("own", "part").alias("own")
        )
        skipped = F.coalesce(F.col("part"), F.lit(0)) * F.lit(1 << bits)
        ends = materialize(_join(ends, crossed, levels).select(
            *levels, "epochs", (F.col("end") + skipped).alias("end"),
            (F.col("left") - F.coalesce(F.col("upto") - F.col("own"), F.lit(0))).alias("left"),
        ))
    return ends.select(*levels, "epochs", "end")


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]] | None = None,
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 1,
    carry: list[str] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``carry``) with ``copies``, how often the mixture takes each text.

    The budget is ``budget_share`` of all tokens (words between white space).
    Rows equal in doc_id and text are taken together.
    """
    kept = [c for c in docs.columns if (carry is None or c in carry) and c.lower() != "copies"]
    # The columns to keep stand aside in one, so that their names can't clash with those used here.
    keyed = docs.select(*levels, F.xxhash64("doc_id", "text").alias("_key"), F.struct(*kept).alias("_row"))
    texts = store(docs.select(*levels, F.xxhash64("doc_id", "text").alias("_key"), count_words("text").alias("n_tokens")), "mix-sizes")
    plan = plan_mixture(texts, levels, weights or {}, budget_share, max_epochs, seed)
    plan = plan.withColumnsRenamed({"epochs": "_epochs", "end": "_end"})
    copies = F.col("_epochs") + (_order(seed, "_epochs") < F.col("_end")).cast("long")
    return _join(keyed, bounded_broadcast(plan), levels).select("_row.*", copies.alias("copies"))
