"""How two tokenizers cut the same texts: groups, links and corpus-wide counts of linked ids.

Tokenizer A is a byte-level one of the tokenizers library, B a sentencepiece model
that puts a space before each text. Both read a space and the text. Two tokens are
linked if their byte ranges overlap; where tokens of both end at the same byte, a
group ends. A pair of ids counts each document that links it.

Equal texts are brought together first, so each distinct text is encoded and aligned
once and counts as often as it occurs. Neither tokenizer has a token that goes on
from a visible character into a space. So texts are cut before such spaces, and each
distinct piece is aligned once in a task. Aligned texts are stored in blocks. A block
asks for the counts of its own pairs; no table of all pairs is ever in one place.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
changes: their figures are 0. Repeated rows each get their text's figures. Only
doc_id and text are read. A task's memory follows its longest text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelake.llm.scan import slices
from lurelake.session import store

BLOCK_PAIRS = 800_000  # pairs of ids in a block, each counted once for a text
REMEMBERED = 300_000  # pieces whose alignment a task keeps at a time
IDS = (1 << 61) - 1  # the bits of a link that hold the two ids
BEFORE_SPACE = re.compile(r"(?<=\S) (?!\Z)")
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = (
    f"block long, texts array<struct<digest: binary, {', '.join(f'{m}: long' for m in MEASURES)}, groups: string, pairs: long>>, "
    "pair array<long>, documents array<long>, place array<int>, times array<int>"
)
TEXT = pa.struct([("digest", pa.binary()), *((m, pa.int64()) for m in MEASURES), ("groups", pa.string()), ("pairs", pa.int64())])
ALIGNED = f"digest binary, {', '.join(f'{m} long' for m in MEASURES)}, n_best long, count_sum long, groups string"


class Piece(NamedTuple):
    """The alignment of one piece of text."""

    groups: str  # ids of A, then of B, for each group
    links: bytes  # linked pairs as 64-bit numbers: marks of a new token (A: bit 62, B: bit 61), A's id from bit 32, B's id


def byte_spelling() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Aligner(dict):
    """Aligns texts; as a dictionary, it holds the pieces that it has seen, None for one that a tokenizer changes."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte = byte_spelling()
        self.bytes_a = [bytes(map(byte.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("\u2581", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.size_a = np.array([len(self.bytes_a[i]) for i in range(len(self.bytes_a))])
        self.size_b = np.array(list(map(len, self.bytes_b)))
        self.names = [f"{i}{after}" for i in range(max(len(self.size_a), len(self.size_b))) for after in ",|;\n"]

    def learn(self, pieces: list[str]) -> None:
        """Align pieces, each with a space before it."""
        found = self.a.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False)
        same: list[str] = []
        ids: tuple[list, list] = [], []
        for piece, in_a, b in zip(pieces, found, self.b.encode(pieces, num_threads=1)):
            a, whole = in_a.ids, b" " + piece.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                same.append(piece)
                ids[0].append(a)
                ids[1].append(b)
            else:
                self[piece] = None
        if same:
            self.update(zip(same, self.align(*ids)))

    def align(self, in_a: list[list[int]], in_b: list[list[int]]) -> Iterator[Piece]:
        """The alignment of each piece from its ids of A and of B, which stand for the same bytes."""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (in_a, in_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (in_a, in_b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Between two neighbouring ends, of whichever tokenizer, lies the overlap of one linked pair.
        ends = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        new_a, new_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        links = (new_a << 62 | new_b << 61 | a[at_a] << 32 | b[at_b]).tobytes()
        upto = np.searchsorted(ends, end_a[np.cumsum(n_a) - 1], side="right")
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        side = np.concatenate([2 * np.searchsorted(shared, end_a), 2 * np.searchsorted(shared, end_b) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        after = np.where(last, 1 + side % 2, 0)  # a comma, a bar after A's ids, and a semicolon after B's
        after[np.cumsum(n_a + n_b) - 1] = 3  # a line end after each piece
        names = map(self.names.__getitem__, (np.concatenate([a, b])[order] * 4 + after).tolist())
        groups = "".join(names).split("\n")
        cuts = [0, *(8 * upto).tolist()]
        return map(Piece, groups, (links[x:y] for x, y in zip(cuts, cuts[1:])))

    def align_texts(self, texts: list[str]) -> Iterator[Piece | None]:
        """The alignment of each whole text, which isn't empty; None if a tokenizer changes it."""
        if len(self) > REMEMBERED:
            self.clear()
        pieces = set().union(*map(BEFORE_SPACE.split, texts))
        self.learn([piece for piece in pieces if piece not in self])
        for text in texts:
            found = list(map(self.__getitem__, BEFORE_SPACE.split(text)))
            if None in found:
                yield None
                continue
            groups, links = zip(*found)
            yield Piece(";".join(groups), b"".join(links))


def align_texts(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """Blocks of aligned texts from rows of text and ``copies``, how often each text occurs."""
    aligner, number = Aligner(definition, model), TaskContext.get().partitionId() << 32
    texts: list[dict] = []
    pairs: list[np.ndarray] = []
    times: list[np.ndarray] = []
    copies: list[int] = []

    def block() -> pa.RecordBatch:
        pair, place = np.unique(np.concatenate(pairs), return_inverse=True)
        documents = np.bincount(place, np.repeat(copies, [len(p) for p in pairs])).astype(np.int64)
        row = {"block": pa.array([number]), "texts": pa.array([texts], pa.list_(TEXT))}
        lists = {"pair": pair, "documents": documents, "place": place.astype(np.int32), "times": np.concatenate(times)}
        row |= {name: pa.ListArray.from_arrays([0, len(values)], pa.array(values)) for name, values in lists.items()}
        return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

    for part in slices(batches):
        whole = part["text"].to_pylist()
        for text, n, found in zip(whole, part["copies"].to_pylist(), aligner.align_texts(whole)):
            if found is None:
                continue
            links = np.frombuffer(found.links, np.int64)
            pair, count = np.unique(links & IDS, return_counts=True)
            texts.append({
                "digest": hashlib.sha256(text.encode()).digest(), "n_a": int((links >> 62 & 1).sum()),
                "n_b": int((links >> 61 & 1).sum()), "n_groups": found.groups.count("|"), "n_links": len(links),
                "groups": hashlib.sha256(found.groups.encode()).hexdigest(), "pairs": len(pair),
            })
            pairs.append(pair)
            times.append(count.astype(np.int32))
            copies.append(n)
        if sum(map(len, pairs)) >= BLOCK_PAIRS:
            yield block()
            number, texts, pairs, times, copies = number + 1, [], [], [], []
    if texts:
        yield block()


def measure_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The figures of a block's texts; ``counts`` has n and best of each of its pairs at its place."""
    texts = pa.Table.from_struct_array(block["texts"].combine_chunks().flatten())
    order = np.argsort(counts["at"].to_numpy())
    n, best = (counts[name].to_numpy()[order] for name in ("n", "best"))
    place, times = (block[name].combine_chunks().flatten().to_numpy() for name in ("place", "times"))
    begin = np.cumsum(texts["pairs"].to_numpy()) - texts["pairs"].to_numpy()
    return pa.table({
        **{name: texts[name] for name in ("digest", *MEASURES)},
        "n_best": np.add.reduceat(times * (n == best)[place], begin).astype(np.int64),
        "count_sum": np.add.reduceat(times * n[place], begin),
        "groups": texts["groups"],
    })


def measure_alignment(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """For each row its doc_id and how the two tokenizers' ids are linked in its text.

    n_best counts links whose pair is the most frequent of its A id in the corpus,
    count_sum adds up the counts of all links, and groups_sha256 is the digest of the
    groups' ids ('' without tokens).
    """
    definition, model = Path(tokenizer_file).read_text(), Path(model_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # two vocabularies, fixed in size
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    blocks = store(texts.mapInArrow(lambda batches: align_texts(batches, *shared.value), BLOCKS), "aligned-texts")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pair", "documents")).alias("at", "own"))
    asked = asked.select(F.col("block").alias("asking"), "at", "own.pair", "own.documents")
    total = asked.groupBy("pair").agg(F.sum("documents").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as B has ids, at most
    counts = asked.drop("documents").join(total.withColumn("best", F.max("n").over(same_a)), "pair")
    measured = blocks.groupBy("block").cogroup(counts.groupBy("asking")).applyInArrow(measure_block, ALIGNED)
    rows = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).join(measured, "digest", "left")
    figures = [F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in (*MEASURES, "n_best", "count_sum")]
    return rows.select("doc_id", *figures, F.coalesce("groups", F.lit("")).alias("groups_sha256"))
