"""Quality rules with verdicts on hosts, in DataFrame operations only.

Each text is measured (words, symbols, repeated lines and passages) and fails
the base rules if it's too short or repeats itself too much. Failures are then
counted by host. A host's failure rate is shrunk towards the average by a beta
prior that is fitted to all hosts' rates, so a host with few documents isn't
judged on chance. Documents of a host whose shrunk rate is above the limit are
dropped as well.

A null text has no words. Documents without a host are judged alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.operators.enrich import bounded_broadcast
from lurelake.session import materialize, store

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PASSAGE = 5  # words in a passage that may repeat
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_HOST_FAILURES = 0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(passages: str, size: int) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Steps that count the words in passages found twice or more.

    ``passages`` names a column with a hash for each passage, by first word.
    Sorted, equal passages are neighbours; the first words of those that have
    an equal neighbour are put in order again, and each adds the words up to
    the next one, ``size`` at most.
    """
    ordered = {"_sorted": F.array_sort(F.transform(passages, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))}

    def hash_at(i: Column) -> Column:
        return F.get("_sorted", i)["hash"]

    repeated = {
        "_repeated": F.array_sort(F.transform(
            F.filter("_sorted", lambda p, i: (p["hash"] == hash_at(i - 1)) | (p["hash"] == hash_at(i + 1))),
            lambda p: p["at"],
        ))
    }
    steps = F.transform(
        "_repeated", lambda at, i: F.least(F.lit(size), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(size)))
    )
    return ordered, repeated, F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, ``host`` and the measures of each whole text."""
    text = F.coalesce("text", F.lit(""))
    # Each step reads the one before more than once, which keeps them apart in the plan.
    words = docs.select("doc_id", host, text.alias("_text"), F.trim(text, F.lit(SPACE)).alias("_trimmed"))
    words = words.withColumns({
        "_words": F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("_trimmed", f"[{SPACE}]+")),
    })
    codes = words.withColumns({
        "n_words": F.size("_words").cast("long"), "_codes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    passages = codes.withColumn("_passages", F.when(
        F.col("n_words") >= PASSAGE,
        F.transform(
            F.sequence(F.lit(0), (F.col("n_words") - PASSAGE).cast("int")),
            lambda i: F.xxhash64(*(F.get("_codes", i + k) for k in range(PASSAGE))),
        ),
    ).otherwise(F.array().cast("array<bigint>")))
    ordered, repeated, n_repeat_words = _repeated_words("_passages", PASSAGE)
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return (
        passages.withColumns(ordered).withColumns(repeated).withColumn("_lines", lines)
        .select(
            "doc_id", host, "n_words",
            _length_without(F.col("_text"), SPACE).cast("long").alias("word_chars"),
            (F.length("_text") - _length_without(F.col("_text"), SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
        )
    )


def judge_hosts(judged: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate of each host in ``judged`` (with ``base_failed``), shrunk by an empirical beta prior.

    The prior has the mean and the spread of the hosts' own rates (method of
    moments, less the spread that chance alone would give).
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    moments = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("by_n")
    )
    variance = F.col("mean") * (1 - F.col("mean"))
    own_spread = F.greatest(F.col("spread") - variance * F.col("by_n"), variance / 10_000, F.lit(1e-12))
    prior = moments.select("mean", F.greatest(variance / own_spread - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select(host, shrunk.alias("host_failure_rate"))  # the prior is one row


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdicts for each document: ``base_failed``, ``host_failure_rate`` and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = store(measure(docs, host).withColumn("base_failed", failed), "rule-measures")
    bad_host = F.coalesce(F.col("host_failure_rate") > MOST_HOST_FAILURES, F.lit(False))
    hosts = bounded_broadcast(materialize(judge_hosts(judged, host)))
    return judged.join(hosts, host, "left").select(
        "doc_id", host, *MEASURES, "base_failed", "host_failure_rate", (~F.col("base_failed") & ~bad_host).alias("kept")
    )
