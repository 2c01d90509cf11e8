"""Scoring signatures against labelled captures.

A labelled capture is a burst of traffic records built for one signature; its
records are either attacks or near misses. For each rule:

* ``captures`` / ``detected_captures``: captures built for the rule, and those
  in which the rule alerted on at least one attack record (recall is
  counted per capture, since rate-limited rules alert on every n-th match);
* ``near_misses`` / ``false_alerts``: near-miss records built for the rule,
  and those on which it alerted;
* ``alerts`` / ``true_alerts``: all its alerts, and those on attack records
  built for it (precision is counted per alert: alerts on background or on
  other rules' captures are false);
* ``tpr``, ``fpr``, ``precision``, ``f1`` from those counts, null when undefined.

A final row ``signature_id = 0`` sums the counts over all rules.

``validate_sensor`` scores a sensor instead, from the alerts that it raised while the
captures were replayed, and compares it with the published targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelake.operators.signatures import Rule, rule_table

COUNTS = ["captures", "detected_captures", "near_misses", "false_alerts", "alerts", "true_alerts"]


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def evaluate_rules(alerts: DataFrame, labels: DataFrame, rules: list[Rule]) -> DataFrame:
    fired = alerts.select("record_id", "signature_id").distinct().withColumn("_alerted", F.lit(True))
    labelled = labels.select("record_id", "capture_id", "signature_id", "is_attack").join(
        fired, ["record_id", "signature_id"], "left"
    ).withColumn("_alerted", F.coalesce("_alerted", F.lit(False)))

    per_capture = labelled.groupBy("signature_id", "capture_id").agg(
        F.max(F.col("is_attack") & F.col("_alerted")).alias("_detected")
    ).groupBy("signature_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if("_detected").alias("detected_captures"),
    )
    per_record = labelled.groupBy("signature_id").agg(
        F.count_if(~F.col("is_attack")).alias("near_misses"),
        F.count_if(~F.col("is_attack") & F.col("_alerted")).alias("false_alerts"),
        F.count_if(F.col("is_attack") & F.col("_alerted")).alias("true_alerts"),
    )
    per_alert = alerts.groupBy("signature_id").agg(F.count(F.lit(1)).alias("alerts"))

    meta = F.broadcast(rule_table(alerts.sparkSession, rules).select("signature_id", "signature"))
    joined = (
        meta.join(per_capture, "signature_id", "left")
        .join(per_record, "signature_id", "left")
        .join(per_alert, "signature_id", "left")
        .fillna(0, subset=COUNTS)
    )
    total = joined.agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        F.lit(0).cast("long").alias("signature_id"), F.lit("all rules").alias("signature"), *COUNTS
    )
    rows = joined.select("signature_id", "signature", *COUNTS).unionByName(total)
    precision = _ratio(F.col("true_alerts"), F.col("alerts"))
    recall = _ratio(F.col("detected_captures"), F.col("captures"))
    return rows.select(
        "signature_id", "signature",
        *[F.col(c).cast("long").alias(c) for c in COUNTS],
        (F.col("alerts") > 0).alias("fired"),
        recall.alias("tpr"),
        _ratio(F.col("false_alerts"), F.col("near_misses")).alias("fpr"),
        precision.alias("precision"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    ).orderBy("signature_id")


# The published targets of a sensor: rates and scores above or below a value, and the latency in milliseconds.
TARGETS = {"tpr": (">", 0.8), "fpr": ("<", 0.05), "precision": (">", 0.9), "f1": (">", 0.85), "p95_ms": ("<", 100)}


def latency_quantile(alerts: DataFrame, share: float = 0.95) -> DataFrame:
    """Per signature, and for all as signature 0: the smallest delay that ``share`` of the alerts don't exceed.

    Delays are counted per microsecond first, and running totals over the counts find
    the rank. So the result is exact, and a signature with most of the alerts needs no
    more memory than one with few.
    """
    delay = (F.unix_micros("raised_at") - F.unix_micros("seen_at")).alias("delay")
    each = alerts.select(F.explode(F.array(F.col("signature_id"), F.lit(0).cast("long"))).alias("signature_id"), delay)
    counts = each.groupBy("signature_id", "delay").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("signature_id").orderBy("delay"))
    total = F.sum("n").over(Window.partitionBy("signature_id"))
    reached = counts.select("signature_id", "delay", (upto >= F.ceil(total * F.lit(share).cast("decimal(6,4)"))).alias("reached"))
    return reached.where("reached").groupBy("signature_id").agg((F.min("delay") / 1000).alias("p95_ms"))


def validate_sensor(labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Score a sensor per signature, and over all as signature 0, against ``TARGETS``.

    A case is a capture's attack records, or its near misses, for one signature; one
    alert on any of them hits it. Every alert counts for the latency.
    """
    hit = alerts.select("signature_id", "record_id").distinct().withColumn("hit", F.lit(True))
    cases = labels.join(hit, ["signature_id", "record_id"], "left").groupBy("capture_id", "signature_id", "is_attack").agg(
        F.coalesce(F.bool_or("hit"), F.lit(False)).alias("hit")
    )
    attack = F.col("is_attack")
    counts = cases.select(F.explode(F.array(F.col("signature_id"), F.lit(0).cast("long"))).alias("signature_id"), "is_attack", "hit")
    counts = counts.groupBy("signature_id").agg(
        F.count_if(attack).alias("attacks"), F.count_if(~attack).alias("near_misses"),
        F.count_if(attack & F.col("hit")).alias("caught"), F.count_if(~attack & F.col("hit")).alias("false_hits"),
    )
    names = ["attacks", "near_misses", "caught", "false_hits"]
    every = labels.sparkSession.createDataFrame([(0,)], "signature_id long")  # there is a total without any case too
    rows = every.join(counts, "signature_id", "full").join(latency_quantile(alerts), "signature_id", "full").fillna(0, names)
    attacks, near_misses, caught, false_hits = map(F.col, names)
    scored = rows.withColumns({
        "tpr": _ratio(caught, attacks), "fpr": _ratio(false_hits, near_misses), "precision": _ratio(caught, caught + false_hits),
        "f1": _ratio(2 * caught, attacks + caught + false_hits),
    })
    missed = [
        F.when(F.coalesce(F.col(c) > limit if sign == ">" else F.col(c) < limit, F.lit(False)), None).otherwise(F.lit(c))
        for c, (sign, limit) in TARGETS.items()
    ]
    return scored.select("signature_id", *names, *TARGETS, F.concat_ws(",", *missed).alias("missed_targets"))
