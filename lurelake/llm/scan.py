"""Whole texts as numpy arrays: the word scan that the text operators share.

Spark hands texts to Python tasks in Arrow batches. A batch is cut into slices
of about a megabyte, so a task's memory follows the longest text and not the
batch, and the words of a slice are found and hashed in a few array passes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_FACTOR = 0x9E3779B97F4A7C15
_UPPER = slice(ord("A"), ord("Z") + 1)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_FOLDED = _CODES.copy()
_FOLDED[_UPPER] = _CODES[ord("a") : ord("z") + 1]
_LOW_BITS = 12


def _power_tables(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``factor`` modulo 2**64: power n is high[n >> _LOW_BITS] * low[n modulo 2**_LOW_BITS], for n < ``size``."""
    tables = []
    for base, length in ((pow(factor, 1 << _LOW_BITS, 1 << 64), (size >> _LOW_BITS) + 1), (factor, 1 << _LOW_BITS)):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    return tables[0], tables[1]


_kept: dict[tuple[int, str], object] = {}


def keep(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns; a worker process keeps it from task to task until it works for another stage."""
    key = (TaskContext.get().stageId(), name)
    if key not in _kept:
        _forget_other_stages()
        _kept[key] = make()
    return _kept[key]


def _forget_other_stages() -> None:
    task = TaskContext.get()
    for key in [key for key in _kept if task is None or key[0] != task.stageId()]:
        del _kept[key]


def _hand_back_memory() -> None:
    """Give freed memory back to the system: worker processes stay for other tasks, and few of them are busy."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps what is freed
    if trim:
        trim(0)


class Words(NamedTuple):
    """The words of several texts, in order."""

    data: np.ndarray  # the bytes of all texts, a line end after each
    start: np.ndarray  # of each word in data
    stop: np.ndarray
    first: np.ndarray  # index of each text's first word, and at the end the number of words
    code: np.ndarray  # a 64-bit hash of each word


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a line end after each, and where each text begins (one more at the end)."""
    kind = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar("\n", kind))
    _, offsets, data = joined.buffers()
    begin = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[: begin[-1]] if data else np.empty(0, np.uint8), begin


def hash_spans(data: np.ndarray, start: np.ndarray, stop: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    high, low = _power_tables(_FACTOR, len(data))
    terms = np.multiply.outer(high, low).ravel()[: len(data)]
    terms *= (_FOLDED if fold_case else _CODES)[data]
    np.cumsum(terms, out=sums[1:])
    high, low = _power_tables(pow(_FACTOR, -1, 1 << 64), len(data) + 1)
    return _mix((sums[stop] - sums[start]) * high[start >> _LOW_BITS] * low[start & (1 << _LOW_BITS) - 1])


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True) -> Words:
    """Runs of bytes that are no separators; A-Z and a-z hash alike if ``fold_case``."""
    data, begin = text_bytes(texts)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~separators[data]
    step = np.diff(inside)
    start, stop = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    return Words(data, start, stop, np.searchsorted(start, begin), hash_spans(data, start, stop, fold_case))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text; a longer text comes alone or last."""
    _forget_other_stages()
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
    _hand_back_memory()


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    fields: list[T.StructField],
    carry: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from each slice of rows, without a shuffle.

    ``carry`` names the columns to keep (all by default). New columns replace
    those of ``docs`` with the same names.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new and (carry is None or f.name in carry)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            columns = [part[n] for n in names] + compute(part)
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *(f.name for f in fields)])

    return docs.mapInArrow(run, T.StructType(kept + fields))


def id_remainder(doc_id: str, parts: int):
    """crc32 of the id's text modulo ``parts``; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts
