"""Token ids of whole texts as a compressed, ordered table of shards.

Texts are range-partitioned by doc_id, so each task holds a run of the corpus in
order. It encodes them and writes shards of about ``SHARD_TOKENS`` ids, one row
each: the documents in it, the rules and the symbols (see ``grammar``). Spark
writes the table, so it may be in any store, and a repeated task replaces its own
files only. Readers need no index beside the table: a shard knows how many ids its
task wrote before it, and the totals of the tasks are one number each.

A null text is empty. Rows without a doc_id come first; rows with the same
doc_id are ordered by their text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelake.llm import grammar
from lurelake.llm.scan import WHITE_SPACE, hash_spans, keep, slices, text_bytes

SHARD_TOKENS = 2_000_000
CACHED_PIECES = 1_500_000
END_ID = 0
BASE = 50_257  # ids of the vocabulary; symbols from here on are rules
LETTERS = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
SIGNS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def cut_pieces(data: np.ndarray, begin: np.ndarray, whole: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where a byte-level tokenizer always does: before white space, and between a letter and a sign.

    ``data`` and ``begin`` are as ``text_bytes`` returns them. Before white space
    must stand a visible character; one beyond ASCII counts as visible unless its
    lead byte also begins a white-space character (U+0085, U+00A0, U+1680, U+2000
    and on, U+3000). Letters are A-Z, a-z and those of Latin-1. What matches
    ``whole`` is a piece of its own.
    """
    back = np.concatenate([np.zeros(4, np.uint8), data])
    one, two, three, four = (back[4 - k : len(back) - k] for k in (1, 2, 3, 4))
    visible = (one > 0x20) & (one < 0x7F)
    visible |= (one >= 0x80) & (((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE4) & (three < 0xF0)) | (four >= 0xF0))
    letter = LETTERS[one] | ((two == 0xC3) & (one != 0x97) & (one != 0xB7))  # not the signs for times and divided by
    cut = (WHITE_SPACE[data] & visible) | (SIGNS[data] & letter)
    for match in whole.finditer(data.tobytes()):
        cut[match.start() : match.end()] = False
        cut[[match.start(), match.end()]] = True
    ends = begin[1:] - 1  # the line ends that text_bytes added
    cut[begin[:-1]] = True
    cut[ends] = True
    start = np.flatnonzero(cut)
    stop = np.append(start[1:], len(data))
    added = np.zeros(len(data), bool)
    added[ends] = True
    own = ~added[start]
    return start[own], stop[own]


class Encoder:
    """A tokenizer that encodes each distinct piece of text once and remembers its ids.

    Pieces are found through a table of slots; each has a few slots that its
    hash names. The rare piece whose slots are all taken is encoded again
    each time.
    """

    SLOT_BITS = 23
    SHIFTS = (41, 20, 0)

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and threads keep memory
        self.tokenizer = Tokenizer.from_str(definition)
        # The tokenizer gives an added token its own id wherever its name stands in a text.
        names = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names)) or b"(?!)")
        self.forget()

    def forget(self) -> None:
        self.slots = np.zeros(1 << self.SLOT_BITS, np.int32)
        # The first piece is a dummy that free slots point to.
        self.codes, self.first = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.size, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint16)

    def _slots(self, codes: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << self.SLOT_BITS) - 1)
        return [((codes >> np.uint64(s)) & mask).astype(np.int64) for s in self.SHIFTS]

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each piece, 0 if it has none yet."""
        number = self.slots[((codes >> np.uint64(self.SHIFTS[0])) & np.uint64((1 << self.SLOT_BITS) - 1)).astype(np.int64)]
        number[self.codes[number] != codes] = 0
        left = np.flatnonzero(number == 0)
        for slots in self._slots(codes[left])[1:]:
            other = self.slots[slots]
            right = self.codes[other] == codes[left]
            number[left[right]] = other[right]
        return number

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new distinct pieces; returns their numbers."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        number = np.arange(len(self.codes), len(self.codes) + len(codes), dtype=np.int32)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint16, size.sum())])
        self.codes, self.size = np.concatenate([self.codes, codes]), np.concatenate([self.size, size])
        left = np.arange(len(codes))
        for slots in self._slots(codes):
            free = left[self.slots[slots[left]] == 0]
            self.slots[slots[free]] = number[free]
            left = left[self.slots[slots[left]] != number[left]]
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, an end id after each, and the number of ids up to each text's end."""
        data, begin = text_bytes(texts)
        start, stop = cut_pieces(data, begin, self.added)
        codes = hash_spans(data, start, stop, fold_case=False)
        if len(self.codes) > CACHED_PIECES:
            self.forget()
        number = self._find(codes)
        new = np.flatnonzero(number == 0)
        if len(new):
            own, sample, which = np.unique(codes[new], return_index=True, return_inverse=True)
            raw, sample = data.tobytes(), new[sample]
            spans = zip(start[sample].tolist(), stop[sample].tolist())
            number[new] = self._learn(own, [raw[a:b].decode() for a, b in spans])[which]
        size = self.size[number]
        upto = np.cumsum(size)
        ids = self.ids[np.arange(upto[-1] if len(upto) else 0) + np.repeat(self.first[number] - upto + size, size)]
        upto = np.concatenate([[0], upto])[np.searchsorted(start, begin[1:])]
        return np.insert(ids, upto, END_ID), upto + np.arange(1, len(texts) + 1)


SHARDS = (
    "part int, shard int, before long, n_tokens long, doc_id array<long>, doc_end array<long>, "
    "doc_symbol array<long>, rules binary, lengths binary, symbols binary"
)


def _write_shards(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder, part = keep("encoder", lambda: Encoder(definition)), TaskContext.get().partitionId()
    shard = before = size = 0
    waiting: list[tuple[list, np.ndarray, np.ndarray]] = []

    def pack() -> pa.RecordBatch:
        ids = np.concatenate([w[1] for w in waiting])
        shift = np.cumsum([0, *(len(w[1]) for w in waiting[:-1])])
        ends = np.concatenate([w[2] + s for w, s in zip(waiting, shift)])
        packed, symbol = grammar.compress(ids, ends, BASE)
        row = {
            "part": part, "shard": shard, "before": before, "n_tokens": len(ids),
            "doc_id": list(chain.from_iterable(w[0] for w in waiting)), "doc_end": ends, "doc_symbol": symbol,
            "rules": packed.rules.astype("<u2").tobytes(), "lengths": packed.lengths.astype("<u4").tobytes(),
            "symbols": packed.symbols.astype("<u2").tobytes(),
        }
        kinds = [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.list_(pa.int64())] * 3 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    for batch in slices(batches):
        ids, ends = encoder.encode(batch["text"])
        waiting.append((batch["doc_id"].to_pylist(), ids, ends))
        size += len(ids)
        if size >= SHARD_TOKENS:
            yield pack()
            shard, before, size, waiting = shard + 1, before + size, 0, []
    if waiting:
        yield pack()


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text and write the ids as shards to ``path``, in ascending order of doc_id.

    ``tokenizer_file`` is a file of the tokenizers library on the driver, with at
    most 50,257 ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    shards = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_shards(batches, shared.value), SHARDS
    )
    shards.write.option("compression", "zstd").parquet(path)


def _shard(row: dict) -> grammar.Shard:
    rules, lengths, symbols = (
        np.frombuffer(row[name], kind) for name, kind in (("rules", "<u2"), ("lengths", "<u4"), ("symbols", "<u2"))
    )
    return grammar.Shard(BASE, rules.reshape(-1, 2), lengths, symbols)


def _read(spark: SparkSession, path: str, values: Callable[[list[np.ndarray]], pa.Array], field: str) -> DataFrame:
    """doc_id, start, n_tokens and what ``values`` makes of each document's ids."""
    shards = spark.read.schema(SHARDS).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row for each task that wrote
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, ends = grammar.decode(_shard(row)), np.array(row["doc_end"])
                begin = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array(row["doc_id"], pa.int64()), pa.array(row["offset"] + row["before"] + begin),
                    pa.array(ends - begin), values([ids[a:b] for a, b in zip(begin, ends)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", field.split()[0]])

    return shards.join(F.broadcast(offsets), "part").mapInArrow(read, f"doc_id long, start long, n_tokens long, {field}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids, with ``start``, the number of ids of all documents before it."""
    return _read(spark, path, lambda ids: pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())), "ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the crc32 of the ids (as unsigned little-endian 32-bit numbers) in place of the ids."""
    return _read(spark, path, lambda ids: pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64()), "ids_crc32 long")
