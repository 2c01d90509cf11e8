"""Near duplicates by SimHash: a byte-position index with count filtering.

A fingerprint has 64 bits, one majority vote per bit over the hashes of a
text's word shingles. If two fingerprints differ in at most k bits, at least
8 - k of their 8 bytes are equal at the same position. Each distinct fingerprint
is therefore listed under small sets of positional bytes, chosen so that any
8 - k equal bytes contain one of the sets. Within a list, the equal bytes of
each pair are tallied, pairs below the guaranteed number are dropped, and the
differing bits of the rest are counted.

Copies of a text share one fingerprint and are listed once. A list hands on a
spanning tree of its links, not all pairs. A list that exceeds ``CHUNK``
fingerprints is cut into chunks, and each pair of chunks is a group of its own,
so no task holds a whole large list.

A text with fewer words than a shingle has one shingle of all its words; a text
without words (or null) has the fingerprint zero, linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelake.llm.scan import add_columns
from lurelake.operators.components import connected_components
from lurelake.session import materialize

CHUNK = 2048
HASH_SEED = 42
LISTED_BYTES = 4  # bytes in a key of the index
FIELD = T.StructField("fingerprint_bits", T.LongType())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles (repeats included), as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint_bits``, the SimHash of each whole text as a signed 64-bit number."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part["text"].cast(pa.binary()).to_pylist()
        return [pa.array(np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, compute, [FIELD], carry)


def position_sets(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``shared`` of the 8 positions contain one of them."""
    open_cases = set(combinations(range(8), shared))
    chosen = []
    while open_cases:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(c) for c in open_cases))
        chosen.append(best)
        open_cases = {c for c in open_cases if not set(best) <= set(c)}
    return chosen


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning tree of each set of distinct fingerprints that links join directly or in chains."""
    octets = prints.view(np.uint8).reshape(-1, 8)
    left, queue, links = np.arange(1, len(prints)), [0], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        at = queue.pop()
        near = (octets[left] == octets[at]).sum(axis=1) >= 8 - max_bits  # the count filter
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
        found = left[near].tolist()
        links += [(at, k) for k in found]
        queue += found
        left = left[~near]
    return links


def _join_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same list; runs may span batches."""
    rest = np.empty((0, 3), np.int64)
    for batch in _with_end(batches):
        rows = rest
        if batch is not None:
            rows = np.concatenate([rest, np.stack([batch[n].to_numpy() for n in ("list", "chunks", "bits")], 1)])
        new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        bounds = np.concatenate([[0], new, [len(rows)] if batch is None else []]).astype(np.int64)
        links = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low > 1:
                prints = np.ascontiguousarray(rows[low:high, 2]).view(np.uint64)
                links += [(rows[low + a, 2], rows[low + b, 2]) for a, b in spanning_links(prints, max_bits)]
        rest = rows[bounds[-1] :]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint_bits`` differing in at most ``max_bits`` bits."""
    if not 0 <= max_bits < 8:
        raise ValueError("positional bytes are only guaranteed to match for a distance below 8 bits")
    shared = 8 - max_bits
    bits = F.col("fingerprint_bits")
    keys = [
        F.xxhash64(F.lit(n), *(F.shiftrightunsigned(bits, 8 * p).bitwiseAND(255) for p in chosen))
        for n, chosen in enumerate(position_sets(shared, min(LISTED_BYTES, shared)))
    ]
    listed = prints.select(bits.alias("bits"), F.explode(F.array(*keys)).alias("list"))
    sizes = listed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CHUNK)
    mine, other = F.pmod(F.xxhash64("bits"), "parts"), F.col("other")
    grouped = (
        listed.join(sizes, "list").withColumn("parts", parts)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("list", (F.least(mine, other) * F.col("parts") + F.greatest(mine, other)).alias("chunks"), "bits")
    )
    return (
        grouped.repartition("list", "chunks").sortWithinPartitions("list", "chunks")
        .mapInArrow(lambda batches: _join_lists(batches, max_bits), "a long, b long")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, carry: list[str] | None = None
) -> DataFrame:
    """``docs`` (or its columns ``carry``, with doc_id) with their group of near duplicates.

    Adds ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id that links of at most ``max_bits`` differing bits reach. Rows
    without a doc_id join groups but never name them; a group of only such rows
    has a null component_id.
    """
    marked = materialize(add_fingerprints(docs.select("doc_id", "text"), shingle_words, ["doc_id"]))
    prints = materialize(marked.groupBy("fingerprint_bits").agg(F.min("doc_id").alias("least_id")))
    linked = connected_components(link_fingerprints(prints, max_bits), "a", "b")
    grouped = prints.join(linked, prints.fingerprint_bits == linked.node, "left").select(
        "fingerprint_bits", "least_id", F.coalesce("component", "fingerprint_bits").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(names, "component").select("fingerprint_bits", "component_id")
    return marked.join(groups, "fingerprint_bits").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint_bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
