"""Scores of texts under a language model: a weighted backoff automaton.

The automaton has a root state and a state for each word of the corpus. An arc of
a word's state carries the smoothed probability of a word after it, for every pair
of neighbours in the training texts. If there is no arc for the next word, the
failure arc leads to the root at the state's backoff weight, and the root knows
every word. The path through a text from left to right adds up log probabilities.

At the root, counts are discounted, and the unknown word gets what that frees. A
state's counts are taken together with ``PRIOR`` words spread as the root spreads
them: the more often a word was seen, the less weight its failure arc has. So each
state's probabilities sum to 1.

The automaton grows with the corpus and is never in one place. Texts are packed into
blocks of some megabytes; each block asks for the counts of its own words and pairs and
is scored with that part of the automaton. Each word and pair is a 64-bit code. The
codes of a block are dealt to parts by their hash, a part adds up the counts of all
blocks, and its answer has the sums in the order in which the block asked. Texts are
never shuffled for this, and codes and counts travel compressed.

Tokens are lower-cased (A-Z) words between white space and an end token per
text. A null text is empty and has the end token only. Repeated rows each count and
are each scored. Other columns than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.llm.scan import find_words, id_remainder, slices
from lurelake.session import store

BLOCK_BYTES = 24 << 20
BASE_WEIGHT = 0.1  # added to each count in the base score
PRIOR = 300.0
END = np.uint64(0)  # the end token's code
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Totals(NamedTuple):
    """What all states share: the corpus totals and the discount."""

    tokens: int  # in the training texts
    distinct: int
    discount: float


class Block(NamedTuple):
    """The tokens of a block's texts as places among its distinct words and pairs."""

    begin: np.ndarray  # of each text among the tokens
    words: np.ndarray  # distinct codes, sorted
    place: np.ndarray  # of each token in words
    pairs: np.ndarray  # place of a word * len(words) + place of the next word, distinct and sorted
    follows: np.ndarray  # the tokens that another token of their text precedes
    step: np.ndarray  # the place in pairs of each of these


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens, and where each text's begin."""
    found = find_words(texts)
    begin = found.first[:-1] + np.arange(len(texts))
    return np.insert(found.code, found.first[1:], END), begin


def read_block(block: pa.Table) -> Block:
    """The tokens of all texts of a block; the same texts give the same words and pairs in any order."""
    parts = [read_tokens(part["text"]) for part in slices(iter(block.combine_chunks().to_batches()))]
    shift = np.cumsum([0, *(len(tokens) for tokens, _ in parts)])
    begin = np.concatenate([begin + s for (_, begin), s in zip(parts, shift)])
    words, place = np.unique(np.concatenate([tokens for tokens, _ in parts]), return_inverse=True)
    inner = np.ones(len(place), bool)
    inner[begin] = False
    follows = np.flatnonzero(inner)
    pairs, step = np.unique(place[follows - 1] * len(words) + place[follows], return_inverse=True)
    return Block(begin, words, place, pairs, follows, step)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: all first bytes, then all second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def pack_blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Rows of about ``limit`` bytes of text, each with a number of its own and a compressed table of documents."""
    number, size, waiting = TaskContext.get().partitionId() << 32, 0, []

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in waiting:
                out.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], names=["block", "docs"])

    for part in slices(batches):
        waiting.append(part)
        size += part["text"].nbytes
        if size >= limit:
            yield block()
            number, size, waiting = number + 1, 0, []
    if waiting:
        yield block()


def open_block(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def deal_codes(read: Block, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of a block's words and pairs, their order by part and code, and where each part begins (one more at the end).

    Words have even codes and pairs odd ones.
    """
    first, second = np.divmod(read.pairs, len(read.words))
    pairs = (read.words[first] * PAIR_FACTOR + read.words[second]) * PAIR_FACTOR
    codes = np.concatenate([read.words & ~np.uint64(1), pairs ^ pairs >> np.uint64(32) | np.uint64(1)])
    part = (codes >> np.uint64(20)) % np.uint64(parts)
    order = np.lexsort((codes, part))
    return codes, order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def ask_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each block and part, the codes in it with how often the block's training texts have them."""
    for batch in batches:
        for number, packed in zip(batch["block"].to_pylist(), batch["docs"]):
            docs = open_block(packed)
            read = read_block(docs)
            learned = np.repeat(docs["learned"].to_numpy(), np.diff(np.append(read.begin, len(read.place))))
            codes, order, cuts = deal_codes(read, parts)
            counts = np.concatenate([
                np.bincount(read.place, learned, len(read.words)), np.bincount(read.step, learned[read.follows], len(read.pairs)),
            ]).astype(np.uint32)
            del read
            for part in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[part] : cuts[part + 1]]
                row = [number, part, len(own), pack(np.diff(codes[own], prepend=np.uint64(0))), pack(counts[own])]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["block", "part", "size", "codes", "counts"])


def add_counts(asked: pa.Table) -> pa.Table:
    """Add up the counts of one part's codes over all blocks.

    Each block gets the sums in its order. A row without a block has the part's totals
    of words: tokens, and how many words occur at all, once and twice.
    """
    sizes = asked["size"].to_pylist()
    codes = np.concatenate([np.cumsum(unpack(c, n, np.uint64), dtype=np.uint64) for c, n in zip(asked["codes"].to_pylist(), sizes)])
    counts = np.concatenate([unpack(c, n, np.uint32) for c, n in zip(asked["counts"].to_pylist(), sizes)])
    distinct, which = np.unique(codes, return_inverse=True)
    sums = np.bincount(which, counts, len(distinct)).astype(np.int64)
    words = sums[distinct & np.uint64(1) == 0]
    ends = np.cumsum(sizes)
    totals = [int(words.sum()), *(int(n) for n in (np.count_nonzero(words), (words == 1).sum(), (words == 2).sum()))]
    return pa.table({
        "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
        "part": pa.array([*asked["part"].to_pylist(), None], pa.int64()),
        "size": pa.array([*sizes, None], pa.int64()),
        "sums": pa.array([*(pack(sums[which[b - n : b]]) for b, n in zip(ends, sizes)), None], pa.binary()),
        **{name: pa.array([None] * len(sizes) + [n], pa.int64()) for name, n in zip(("tokens", "distinct", "once", "twice"), totals)},
    })


def sum_up(answers: DataFrame) -> Totals:
    """Corpus totals from those of the parts."""
    names = ("tokens", "distinct", "once", "twice")
    tokens, distinct, once, twice = (n or 0 for n in answers.agg(*(F.sum(n) for n in names)).first())
    # Above 0 and below 1 in every corpus, also where no word occurs just once.
    return Totals(tokens, distinct, (once + 0.5) / (once + 2 * twice + 1))


def walk(read: Block, count: np.ndarray, pair_count: np.ndarray, totals: Totals) -> np.ndarray:
    """The probability of each token on the automaton's path through the texts.

    ``count`` and ``pair_count`` are those of the block's words and pairs. The state
    that a token leads to depends on that token alone, so all steps can be taken at once.
    """
    size = max(totals.tokens, 1)
    unknown = totals.discount * totals.distinct / size if totals.tokens else 1.0
    chance = np.where(count > 0, (count - totals.discount) / size, unknown)[read.place]
    before = count[read.place[read.follows - 1]]
    chance[read.follows] = (pair_count[read.step] + PRIOR * chance[read.follows]) / (before + PRIOR)
    return chance


def score_block(block: pa.Table, answers: pa.Table, totals: Totals, parts: int) -> pa.Table:
    """Score a block's texts; ``answers`` has the training counts of its words and pairs."""
    docs = open_block(block["docs"][0])
    read = read_block(docs)
    _, order, _ = deal_codes(read, parts)
    answers = answers.sort_by("part")
    sums = [unpack(packed, size, np.int64) for packed, size in zip(answers["sums"].to_pylist(), answers["size"].to_pylist())]
    found = np.empty(len(order), np.int64)
    found[order] = np.concatenate(sums)
    count, pair_count = found[: len(read.words)], found[len(read.words) :]
    base = np.log10((count + BASE_WEIGHT) / (totals.tokens + BASE_WEIGHT * (totals.distinct + 1)))
    return pa.table({
        "doc_id": docs["doc_id"],
        "held_out": pa.array(~docs["learned"].to_numpy()),
        "n_tokens": np.diff(np.append(read.begin, len(read.place))),
        "n_known": np.add.reduceat((count > 0).astype(np.int64)[read.place], read.begin),
        "train_tokens": np.full(len(read.begin), totals.tokens),
        "base_score": np.add.reduceat(base[read.place], read.begin),
        "score": np.add.reduceat(np.log10(walk(read, count, pair_count, totals)), read.begin),
    })


def score_texts(docs: DataFrame, held_out_parts: int = 10) -> DataFrame:
    """Learn from all but each ``held_out_parts``-th document and score every whole text.

    ``base_score`` is the log10 probability under single words with a small
    constant added to each count; ``score`` that of the automaton. ``n_known``
    counts tokens that the training texts have.
    """
    rows = docs.select("doc_id", "text", (id_remainder("doc_id", held_out_parts) != 0).alias("learned"))
    limit = BLOCK_BYTES
    blocks = store(rows.mapInArrow(lambda batches: pack_blocks(batches, limit), "block long, docs binary"), "text-blocks")
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // limit + 1
    asked = blocks.mapInArrow(
        lambda batches: ask_counts(batches, parts), "block long, part long, size long, codes binary, counts binary"
    )
    answers = store(asked.groupBy("part").applyInArrow(
        add_counts, "block long, part long, size long, sums binary, tokens long, distinct long, once long, twice long"
    ), "block-counts")
    totals = sum_up(answers)
    own = answers.where("block is not null").select(F.col("block").alias("asking"), "part", "size", "sums")
    return blocks.groupBy("block").cogroup(own.groupBy("asking")).applyInArrow(
        lambda block, counts: score_block(block, counts, totals, parts),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double",
    )
