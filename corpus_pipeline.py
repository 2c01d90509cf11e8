"""From raw documents to token ids: each stage reads what the one before wrote.

    run(spark, data_dir)

applies the stages to the table ``documents`` in ``data_dir``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.llm import decontaminate, mixing, quality, simhash, tokens
from lurelake.llm.queries import read, tokenizer_file
from lurelake.session import new_run_dir, store


USED = ["doc_id", "text", "lang", "source"]


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with names for the columns that no stage uses that can't clash with new ones, and all columns as they were."""
    names = {c: c if c in USED else f"column_{k}_of_documents" for k, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(c) for c, new in names.items()]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs, columns = _set_aside(docs)
    judged = quality.classify(docs, read(spark, data_dir, "labels"))
    return judged.where("predicted = 1").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    docs, columns = _set_aside(docs)
    # The keys are stored, so that they stay the same however often the rows are read.
    rows = store(docs.withColumn("row_key", F.monotonically_increasing_id()), "corpus-rows")
    groups = simhash.find_near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = rows.select("row_key", "doc_id").join(members, "row_key").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select(*columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    docs, columns = _set_aside(docs)
    found = decontaminate.find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*columns)


def mix_languages_and_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take half of the tokens, shared out by language and then by source; no document is repeated."""
    docs, columns = _set_aside(docs)
    weights = {"lang": {"en": 3.0}}
    mixed = mixing.mix(docs, ["lang", "source"], weights, budget_share=0.5, max_epochs=1)
    return mixed.where("copies > 0").select(*columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids; returns each document's place, length and checksum in them."""
    path = new_run_dir(spark, "corpus-tokens")
    tokens.write_tokens(docs, tokenizer_file(), path)
    return tokens.read_checksums(spark, path)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixture", mix_languages_and_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
