"""Benchmark decontamination: a prefix-filtered join of item windows with whole texts.

Each benchmark item is cut into windows of ``WINDOW`` words; an item with fewer
words is one window. A text contains a window only if it contains every word
of it, so it's enough to join on one of them, the necessary prefix: the word
that is rarest over all documents. A match of that word fixes where the window
would begin. It is dropped at once if it would cross an end of the text (the
bounds on position and length), and otherwise compared word by word.

Words are runs of ASCII digits, letters and anything beyond ASCII; A-Z count as
a-z, and 64-bit hashes stand for words. Documents are never shuffled. The
benchmark goes to the tasks in blocks of at most ``BLOCK_WORDS`` words, and the
documents pass through one block after another, so a large benchmark costs
more passes and no more memory.

A null text has no words. Rows of the benchmark that share an id are one item;
a null id is reported as an empty one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.llm.scan import Words, add_columns, find_words, slices
from lurelake.session import materialize

WINDOW = 13
BLOCK_WORDS = 500_000
SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

RESULT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.LongType())),  # begin, end, begin, end ... in words
    T.StructField("items", T.ArrayType(T.StringType())),
]


class Index(NamedTuple):
    """Windows of one block of items, sorted by the word they are joined on."""

    join_word: np.ndarray
    offset: np.ndarray  # of that word in its window
    length: np.ndarray
    words: np.ndarray  # a row of WINDOW words for each window; those after its length are 0
    item: np.ndarray  # position in item_ids
    item_ids: list[str]


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each distinct window of each item, the window's length, and the item's position."""
    found = find_words(texts, SEPARATORS)
    count = np.diff(found.first)
    windows = np.where(count > 0, np.maximum(count - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    begin = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(count[item], WINDOW)
    at = begin[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    words = np.where(inside, np.append(found.code, np.zeros(WINDOW, np.uint64))[np.where(inside, at, 0)], np.uint64(0))
    return words, length, item


def build_index(items: pa.Table, frequency: dict[int, int]) -> Index:
    """Order each window's words by their frequency in the documents and join on the rarest."""
    words, length, item = cut_windows(items["text"].combine_chunks())
    known, place = np.unique(words, return_inverse=True)
    counts = np.array([frequency.get(int(w), 0) for w in known.view(np.int64)], np.int64)
    rank = np.where(np.arange(WINDOW) < length[:, None], counts[place.reshape(words.shape)], np.iinfo(np.int64).max)
    offset = rank.argmin(axis=1)
    join_word = words[np.arange(len(words)), offset]
    order = np.argsort(join_word, kind="stable")
    ids = [i or "" for i in items["item_id"].to_pylist()]
    return Index(join_word[order], offset[order], length[order], words[order], item[order], ids)


def _repeat_ranges(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """low[0], low[0] + 1, ... for count[0] numbers, then those from low[1], and so on."""
    return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


def find_windows(found: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and window of every occurrence."""
    if not len(index.join_word) or not len(found.code):
        return (np.empty(0, np.int64),) * 3
    small = np.zeros(1 << 20, bool)  # most words end at this table
    small[index.join_word >> np.uint64(44)] = True
    at = np.flatnonzero(small[found.code >> np.uint64(44)])
    low, high = (np.searchsorted(index.join_word, found.code[at], side) for side in ("left", "right"))
    texts, begins, windows = [], [], []
    for part in np.array_split(np.arange(len(at)), (high - low).sum() // 500_000 + 1):
        count = high[part] - low[part]
        window = _repeat_ranges(low[part], count)
        place = np.repeat(at[part], count)
        text = np.searchsorted(found.first, place, "right") - 1
        begin = place - index.offset[window]
        fits = (begin >= found.first[text]) & (begin + index.length[window] <= found.first[text + 1])
        text, begin, window = text[fits], begin[fits], window[fits]
        for k in range(WINDOW):
            same = index.length[window] <= k
            same |= found.code[np.minimum(begin + k, len(found.code) - 1)] == index.words[window, k]
            text, begin, window = text[same], begin[same], window[same]
        texts.append(text)
        begins.append(begin)
        windows.append(window)
    return np.concatenate(texts), np.concatenate(begins), np.concatenate(windows)


def _mark(part: pa.RecordBatch, index: Index) -> list[pa.Array]:
    """Hits of this block of items, joined with those that earlier blocks left in the columns."""
    found = find_words(part["text"], SEPARATORS)
    text, begin, window = find_windows(found, index)
    cover = np.zeros(len(found.code) + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + index.length[window], -1)
    items: dict[int, set[str]] = {}
    for t, i in set(zip(text.tolist(), index.item[window].tolist())):
        items.setdefault(t, set()).add(index.item_ids[i])
    if "items" in part.schema.names:
        for t, (old, spans) in enumerate(zip(part["items"].to_pylist(), part["hit_spans"].to_pylist())):
            if old:
                items.setdefault(t, set()).update(old)
                np.add.at(cover, found.first[t] + np.array(spans[::2]), 1)
                np.add.at(cover, found.first[t] + np.array(spans[1::2]), -1)
    hit = np.cumsum(cover) > 0
    spans: list[list[int]] = [[] for _ in range(len(part))]
    for t in items:
        own = np.concatenate([[False], hit[found.first[t] : found.first[t + 1]], [False]])
        spans[t] = np.flatnonzero(own[1:] != own[:-1]).tolist()
    return [
        pa.array(np.diff(found.first)),
        pa.array(spans, pa.list_(pa.int64())),
        pa.array([sorted(items.get(t, ())) for t in range(len(part))], pa.list_(pa.string())),
    ]


def count_words(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of ``words`` (sorted hashes, one block's) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches):
        total = np.zeros(len(shared.value) + 1, np.int64)
        small = np.zeros(1 << 20, bool)
        small[shared.value >> np.uint64(44)] = True
        for part in slices(batches):
            code = find_words(part["text"], SEPARATORS).code
            code = code[small[code >> np.uint64(44)]]
            at = np.searchsorted(shared.value, code)
            at[shared.value[np.minimum(at, len(shared.value) - 1)] != code] = len(shared.value)
            total += np.bincount(at, minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(shared.value[seen].view(np.int64)), pa.array(total[seen])], names=["word", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    return dict(zip(found["word"].to_pylist(), found["n"].to_pylist()))


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about BLOCK_WORDS words; an item's rows stay together."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0  # a word has at least one character
    parts = words // (2 * BLOCK_WORDS) + 1
    if parts == 1:
        return [items]
    items = materialize(items.withColumn("_part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))))
    return [items.where(F.col("_part") == k).drop("_part") for k in range(parts)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with the benchmark items found in each text.

    Adds ``n_words``, ``hit_spans`` (begin and end, in words, of the passages
    that windows cover), ``n_hit`` (words in them), ``items`` (ids, sorted as
    strings) and ``contaminated``: hits make up a twentieth of the words or more.
    """
    clash = {"n_words", "hit_spans", "n_hit", "items", "contaminated"}
    found = docs.drop(*[c for c in docs.columns if c.lower() in clash])
    keep = [c for c in found.columns if carry is None or c in carry]
    blocks = _blocks(benchmark)
    for k, block in enumerate(blocks):
        items = block.toArrow()
        words, length, _ = cut_windows(items["text"].combine_chunks())
        frequency = count_words(docs, np.unique(words[np.arange(WINDOW) < length[:, None]])) if len(words) else {}
        index = docs.sparkSession.sparkContext.broadcast(build_index(items, frequency))
        passed = keep if k == len(blocks) - 1 else None
        found = add_columns(found, lambda part, index=index: _mark(part, index.value), RESULT, passed)
    hit = F.aggregate(
        F.sequence(F.lit(1), F.size("hit_spans"), F.lit(2)), F.lit(0).cast("long"),
        lambda total, i: total + F.element_at("hit_spans", i + 1) - F.element_at("hit_spans", i),
    )
    found = found.withColumn("n_hit", F.when(F.size("hit_spans") > 0, hit).otherwise(F.lit(0).cast("long")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def with_item_digest(found: DataFrame) -> DataFrame:
    """Adds the number of items and the SHA-256 of their ids, joined by commas."""
    return found.withColumns({
        "n_items": F.size("items").cast("long"), "items_sha256": F.sha2(F.array_join("items", ","), 256),
    })
