"""Quality classifier: averaged subword embeddings with a softmax output.

A text is the average of learned vectors for its byte n-grams, words and pairs
of neighbouring words; each is hashed into a fixed number of buckets. A pair is
hashed by the difference of its words' codes, so all immediate repetitions
share a bucket and are learned as one feature. The model is trained by
stochastic gradient descent, one text at a time, on a bounded sample of the
labelled rows. For scoring, each bucket's vector is multiplied with the output
layer once; a text then costs one table look-up per feature.

Texts without features (null, empty or blank) get the score of the bias alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns, find_words, id_remainder, text_bytes

BUCKET_BITS = 17  # buckets per kind of feature
KINDS = 4
GRAM_SIZES = (3, 5)
MAX_TRAINING_DOCUMENTS = 4_000  # size of the labelled sample that is read to the driver
MAX_TRAINING_BYTES = 100_000  # longer texts are scored but not learned from
SCORE_FIELD = T.StructField("score", T.DoubleType())


class Model(NamedTuple):
    weight: np.ndarray  # what each bucket adds to the log odds of label 1
    bias: float


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: buckets, and where each text's features begin and end."""
    data, begin = text_bytes(texts)
    found = []
    for kind, size in enumerate(GRAM_SIZES):
        grams = np.zeros(max(len(data) - size + 1, 0), np.uint32)
        for k in range(size):
            grams *= np.uint32(0x01000193)
            grams += data[k : k + len(grams)]
        grams *= np.uint32(0x9E3779B1)
        grams >>= np.uint32(32 - BUCKET_BITS)
        grams += np.uint32(kind << BUCKET_BITS)
        end = np.maximum(begin[1:] - size, begin[:-1])  # a text's own bytes, without its line end
        found.append((grams, begin[:-1], end))
    words = find_words(texts, fold_case=False)
    low, high = words.first[:-1], words.first[1:]
    pairs = (words.code[1:] - words.code[:-1]) * np.uint64(0x9E3779B97F4A7C15)
    for kind, codes, end in ((2, words.code, high), (3, pairs, np.maximum(high - 1, low))):
        buckets = (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (kind << BUCKET_BITS)
        found.append((buckets, low, end))
    return found


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text."""
    odds = np.full(len(texts), model.bias)
    for buckets, low, high in _features(texts):
        sums = np.concatenate([[0.0], np.cumsum(model.weight[buckets], dtype=np.float64)])
        odds += (sums[high] - sums[low]) / np.maximum(high - low, 1) / KINDS
    return 1 / (1 + np.exp(-odds))


def train(
    texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 4, rate: float = 2.0, seed: int = 7
) -> Model:
    """Fit bucket vectors and the softmax layer by gradient descent on one text after another."""
    examples: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(texts), 256):  # in pieces: a feature takes eight times the memory of a byte
        kinds = _features(texts[at : at + 256])
        for i in range(len(kinds[0][1])):
            parts = [b[low[i] : high[i]] for b, low, high in kinds]
            share = np.concatenate([np.full(len(p), 1 / max(len(p), 1) / KINDS) for p in parts])
            buckets, where = np.unique(np.concatenate(parts), return_inverse=True)
            examples.append((buckets, np.bincount(where, share, len(buckets)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (KINDS << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    total, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, share = examples[i]
            hidden = share @ vectors[buckets]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = rate * (1 - done / total)
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.05 * step * error
            # The mean of many features moves little, so their vectors take a longer step.
            vectors[buckets] -= (20 * step * share)[:, None] * back
            done += 1
    weight = vectors @ (output[:, 1] - output[:, 0])
    return Model(weight.astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Train on at most ``max_documents`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are
    left out. Without a labelled text, every text scores 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.max("quality").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text").where(F.octet_length("text") <= MAX_TRAINING_BYTES)
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").toArrow().sort_by("doc_id")
    )
    if not sample.num_rows:
        return Model(np.zeros(KINDS << BUCKET_BITS, np.float32), 0.0)
    return train(sample["text"].combine_chunks(), sample["_label"].to_numpy())


def score_quality(docs: DataFrame, model: Model, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with ``score``, the probability of label 1, from each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: one number per bucket
    return add_columns(docs, lambda part: [pa.array(score_texts(part["text"], shared.value))], [SCORE_FIELD], carry)


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """Learn from the labels of four fifths of the ids and judge every document.

    Adds score, ``held_out`` (the id belongs to the fifth that is never
    learned from) and ``predicted`` (1 if the score reaches ``threshold``).
    """
    model = fit(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return score_quality(docs, model, carry).withColumns({
        "held_out": id_remainder("doc_id", 5) == 0,
        "predicted": (F.col("score") >= threshold).cast("int"),
    })
