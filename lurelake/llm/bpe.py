"""Byte-level BPE from a table of ranks: encoding with a queue of ranks, and decoding.

A text is split by a pattern; each match is encoded separately. A match starts as
a linked list of bytes. Two neighbours whose joined bytes have a rank may merge;
their position waits in the bucket of that rank. A bitmap of two levels marks
the ranks that have a bucket, so the lowest is found in a few steps however many
positions wait. A merge changes the ranks of its neighbours; old entries stay in
their buckets and are skipped when their turn comes. The time for a match of n
bytes is therefore n log n, also where it has no white space for megabytes.

Null texts are empty and have no ids. Every other text decodes to itself. Memory
follows the longest text.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns, keep

# How the published rank tables split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 800_000  # matches whose ids a worker keeps at a time
CUT = re.compile(r"(?<=\S)(?= )")  # no match of the pattern reaches across
CUT_CHARACTERS = 1_000_000
DECODED_IDS = 500_000  # about how many are decoded at a time
IDS_FIELD = T.StructField("ids", T.ArrayType(T.IntegerType(), containsNull=False))


class Codec(dict):
    """Encodes and decodes texts; as a dictionary, it holds the ids of matches that it has seen, as bytes."""

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        super().__init__()
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.words = [0] * ((len(self.tokens) >> 8) + 1)
        self.bit = [1 << k for k in range(max(256, len(self.words)))]
        self.pattern = regex.compile(pattern)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one match.

        The queue is inlined, as texts have many short matches: ``buckets`` has
        positions for each rank, ``words`` a bit for each rank with a bucket, and
        ``top`` a bit for each word that isn't 0.
        """
        find, size = self.ranks.get, len(piece)
        whole = find(piece)
        if whole is not None:
            return [whole]
        bit, words, top = self.bit, self.words, 0
        buckets: dict[int, list[int]] = {}
        numbers = list if size < 1_000 else functools.partial(array, "i")
        before, after = numbers(range(-1, size)), numbers(range(1, size + 2))
        waiting = numbers([find(piece[at : at + 2], -1) for at in range(size - 1)])  # the rank under which a position waits
        waiting.extend((-1, -1))
        for at, rank in enumerate(waiting):
            if rank in buckets:
                buckets[rank].append(at)
            elif rank >= 0:
                buckets[rank] = [at]
                words[rank >> 8] |= bit[rank & 255]
                top |= bit[rank >> 8]
        while top:
            lowest = top & -top
            word = lowest.bit_length() - 1
            bits = words[word]
            rest = bits & bits - 1
            rank = (word << 8) + (bits ^ rest).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                at = heappop(bucket)
            else:
                at = bucket[0]
                del buckets[rank]
                words[word] = rest
                if not rest:
                    top ^= lowest
            if waiting[at] != rank:
                continue
            gone = after[at]
            after[at] = end = after[gone]
            left, before[end], waiting[gone] = before[at], at, -1
            waiting[at] = rank = find(piece[at : after[end]], -1) if end < size else -1
            while True:  # for this position, then for the one to its left
                if rank in buckets:
                    heappush(buckets[rank], at)
                elif rank >= 0:
                    buckets[rank] = [at]
                    words[rank >> 8] |= bit[rank & 255]
                    top |= bit[rank >> 8]
                if left < 0:
                    break
                waiting[left] = rank = find(piece[left:end], -1)
                at, left = left, -1
        ids, at = [], 0
        while at < size:
            ids.append(find(piece[at : after[at]]))
            at = after[at]
        return ids

    def __missing__(self, match: str) -> bytes:
        ids = array("i", self.merge(match.encode())).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(match) < 100:
            self[match] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        found, at = [], 0
        while at < len(text):  # a few cuts keep the list of matches short
            cut = CUT.search(text, at + CUT_CHARACTERS)
            end = cut.start() if cut else len(text)
            found.append(b"".join(map(self.__getitem__, self.pattern.findall(text, at, end))))
            at = end
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, rank_file: str, carry: list[str] | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` (or its columns ``carry``) with ``ids``, the token ids of each whole ``text``.

    ``rank_file`` is a file on the driver with a base64 token and its rank on each
    line, in which every byte has a rank. A column of ``docs`` called ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_text())  # a vocabulary, fixed in size

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        codec = keep("codec", lambda: Codec(shared.value, pattern))
        ids = [codec.encode(text or "") for text in part["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]

    return add_columns(docs, encode, [IDS_FIELD], carry)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes that its ``ids`` stand for, in the place of ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_text())
    kept = [f for f in encoded.schema.fields if f.name not in ("ids", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = keep("codec", lambda: Codec(shared.value))
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(batch):  # a few rows at a time: a batch may hold many long texts
                start = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, start + DECODED_IDS)))
                cuts = [start, *ends[begin:end].tolist()]
                decoded = pa.array([codec.decode(ids[x:y].tolist()) for x, y in zip(cuts, cuts[1:])], pa.binary())
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([part[f.name] for f in kept] + [decoded], names=[*(f.name for f in kept), "decoded"])
                begin = end

    return encoded.mapInArrow(decode, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))
