"""The corpus jobs as named queries: each takes ``(spark, data_dir)`` and returns its whole result.

``data_dir`` holds one ``<table>.parquet`` per table. The operators' parameters for
production use stand here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.llm import (
    alignment, bpe, chat, decontaminate, filter_audit, language_model, licences, mixing, pseudonyms, quality, rules,
    simhash, tokens,
)
from lurelake.session import new_run_dir

PSEUDONYM_KEY = "corpus-pseudonym-key-01"
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 2.0}, "lang": {"en": 3.0}}
LONG_TEXT = 5_000  # characters


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for each document, learned from the labels of other documents."""
    docs = read(spark, data_dir, "documents")
    return quality.classify(docs, read(spark, data_dir, "labels"), carry=["doc_id"])


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the benchmark items it repeats, and whether they contaminate it."""
    found = decontaminate.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), carry=["doc_id"]
    )
    return decontaminate.with_item_digest(found).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its personal data replaced by linked pseudonyms of the same format."""
    return pseudonyms.pseudonymize(read(spark, data_dir, "documents"), PSEUDONYM_KEY, carry=["doc_id"])


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the ids and read them back: place, length and checksum of each document."""
    path = new_run_dir(spark, "tokens")
    tokens.write_tokens(read(spark, data_dir, "documents"), tokenizer_file(), path)
    return tokens.read_checksums(spark, path)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the smallest id among its near duplicates."""
    return simhash.find_near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(read(spark, data_dir, "documents"), carry=["doc_id"])


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document under a language model of the corpus."""
    return language_model.score_texts(read(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken into a mixture by length class, language and source."""
    docs = read(spark, data_dir, "documents")
    domain = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return mixing.mix(docs.withColumn("domain", domain), MIX_LEVELS, MIX_WEIGHTS, carry=["doc_id", *MIX_LEVELS])


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict on it and its source."""
    return rules.apply_rules(read(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), F.col("source"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of a byte-level and a sentencepiece tokenizer are linked in each document."""
    return alignment.measure_alignment(read(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file(PIECES))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = bpe.encode_texts(read(spark, data_dir, "documents"), tokenizer_file(RANKS), carry=["doc_id"])
    digests = {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(F.array_join("ids", " "), 256)}
    decoded = bpe.decode_ids(encoded.withColumns(digests), tokenizer_file(RANKS))
    return decoded.select("doc_id", *digests, F.sha2("decoded", 256).alias("decoded_sha256"))


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training and read them back."""
    return chat.digest_conversations(chat.format_conversations(conversations))
