"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again. A shard keeps the rules (the pair behind each new symbol) and how many
ids each new symbol stands for, so a range of ids can be found and decoded
without the rest. Symbols take 16 bits: ids below ``base``, then the rules.
"""

from __future__ import annotations

from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

TABLE_BITS = 18
LEAST_COUNT = 12  # a rarer pair doesn't pay for its rule
SHARED_ROUNDS = 4  # the first rounds share the free symbols; more follow while a pair is frequent and a symbol free


class Shard(NamedTuple):
    """Compressed ids; symbol ``base + k`` stands for ``rules[k]``, ``lengths[k]`` ids long."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _frequent_pairs(pairs: np.ndarray, free: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, and for each place the number of its pair among them (-1 if none).

    Pairs are counted in a hash table in which the last pair of a slot takes
    it. A frequent pair that loses its slot has another chance in the next
    round, where all pairs are new.
    """
    slot = (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
    owner = np.zeros(1 << TABLE_BITS, np.uint32)
    owner[slot] = pairs
    own = np.flatnonzero((owner[slot] == pairs) & free)
    count = np.bincount(slot[own], minlength=1 << TABLE_BITS)
    best = np.flatnonzero(count >= LEAST_COUNT)
    best = best[np.argsort(-count[best], kind="stable")[:most]]
    number = np.full(1 << TABLE_BITS, -1, np.int32)
    number[best] = np.arange(len(best))
    at = np.full(len(pairs), -1, np.int32)
    at[own] = number[slot[own]]
    return owner[best], at


def compress(ids: np.ndarray, ends: np.ndarray, base: int) -> tuple[Shard, np.ndarray]:
    """Compress ids below ``base``; also returns how many symbols stand before each of ``ends``.

    No rule spans an end (the number of ids up to the end of a document), so
    every document begins with a symbol of its own.
    """
    if len(ids) and int(ids.max()) >= base or base > 1 << 16:
        raise ValueError(f"ids must be below {base}, and that within 16 bits")
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    rules, room = [np.empty((0, 2), np.uint16)], (1 << 16) - base
    for left in chain(range(SHARED_ROUNDS, 0, -1), repeat(1)):
        taken = sum(map(len, rules))
        if len(symbols) < 2 or taken >= room:
            break
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        chosen, at = _frequent_pairs(pairs, ~last[:-1], -(-(room - taken) // left))
        place = np.flatnonzero(at >= 0)
        if not len(place):
            break
        # In a run of overlapping matches, every other one is replaced.
        run = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        order = np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))
        place = place[order % 2 == 0]
        symbols[place] = base + taken + at[place].astype(np.uint32)
        last[place] = last[place + 1]
        keep = np.ones(len(symbols), bool)
        keep[place + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1).astype(np.uint16))
    table = np.concatenate(rules)
    lengths = np.ones(base + len(table), np.int64)
    done = 0
    for part in rules:  # a rule refers to earlier rounds only
        lengths[base + done : base + done + len(part)] = lengths[part].sum(axis=1)
        done += len(part)
    before = np.searchsorted(np.cumsum(lengths[symbols]), ends, "left") + (ends > 0)
    return Shard(base, table, lengths[base:].astype(np.uint32), symbols.astype(np.uint16)), before


def _expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """Replace rule symbols by their pairs until only ids are left."""
    while (nested := symbols >= base).any():
        at = np.cumsum(1 + nested) - 1  # the last place of each symbol's expansion
        wider = np.empty(at[-1] + 1, np.uint16)
        wider[at] = symbols
        pair = rules[symbols[nested] - np.uint16(base)]
        wider[at[nested] - 1], wider[at[nested]] = pair[:, 0], pair[:, 1]
        symbols = wider
    return symbols


def decode(shard: Shard, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids behind symbols ``first`` to ``last`` (not included)."""
    symbols = shard.symbols[first:last]
    if not len(shard.rules):
        return symbols
    pool = np.concatenate([np.arange(shard.base, dtype=np.uint16), _expand(
        np.arange(shard.base, shard.base + len(shard.rules)).astype(np.uint16), shard.base, shard.rules)])
    lengths = np.concatenate([np.ones(shard.base, np.int64), shard.lengths])
    begin = np.cumsum(lengths) - lengths
    size = lengths[symbols]
    return pool[np.arange(size.sum()) + np.repeat(begin[symbols] - np.cumsum(size) + size, size)]


def decode_range(shard: Shard, begin: int, end: int) -> np.ndarray:
    """Ids ``begin`` to ``end`` (not included) of the shard; only the symbols that reach into them are decoded."""
    lengths = np.concatenate([np.ones(shard.base, np.int64), shard.lengths])[shard.symbols]
    stop = np.cumsum(lengths)
    end = min(end, int(stop[-1])) if len(stop) else 0
    if begin >= end:
        return np.empty(0, np.uint16)
    first, last = np.searchsorted(stop, begin, "right"), np.searchsorted(stop, end, "left") + 1
    skipped = int(stop[first] - lengths[first])
    return _expand(shard.symbols[first:last], shard.base, shard.rules)[begin - skipped : end - skipped]
