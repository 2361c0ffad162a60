"""Suffix sorting of byte strings by induction, in bulk, through queues that may wait on disk.

Suffixes that start a rising stretch of the text, right after a falling one,
split it into substrings. These are sorted and numbered, and the sequence of
their numbers (a text at most half as long) is sorted by ever longer stretches,
each made of two that are sorted already. The order of all other suffixes
follows: in order of the suffixes behind them, each enters the queue of its
first symbol. Falling suffixes follow upwards from the sorted ones, rising
suffixes downwards from the falling ones. A queue is taken as a whole, so the
work is a few array operations per symbol and repeat of a symbol.

Queues keep a bounded number of entries in memory and the others in an unnamed
temporary file of the task, which vanishes with it.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

IN_MEMORY = 4_000_000
SYMBOLS = 256


class SymbolQueues:
    """One queue of places per symbol; beyond ``limit`` places in all, those held so far wait on disk."""

    def __init__(self, limit: int = IN_MEMORY):
        self.limit, self.held, self.waiting, self.size, self.file = limit, defaultdict(list), defaultdict(list), 0, None

    def push(self, symbols: np.ndarray, places: np.ndarray) -> None:
        """Add each place to the queue of its symbol, in the given order."""
        if not len(places):
            return
        order = np.argsort(symbols, kind="stable")
        symbols, places = symbols[order], places[order]
        cuts = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(places)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            self.held[int(symbols[start])].append(places[start:end])
        self.size += len(places)
        if self.size > self.limit:
            self._to_disk()

    def _to_disk(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for symbol, parts in self.held.items():
            places = np.concatenate(parts)
            self.waiting[symbol].append((self.file.tell(), len(places)))
            self.file.write(places.tobytes())
        self.held, self.size = defaultdict(list), 0

    def pop(self, symbol: int) -> np.ndarray:
        """The whole queue of ``symbol``, which is empty afterwards."""
        parts = []
        for at, count in self.waiting.pop(symbol, []):
            self.file.seek(at)
            parts.append(np.frombuffer(self.file.read(8 * count), np.int64))
        held = self.held.pop(symbol, [])
        self.size -= sum(map(len, held))
        return np.concatenate([*parts, *held]) if parts or held else np.zeros(0, np.int64)


def _starts(text: np.ndarray) -> np.ndarray:
    """Starts of rising stretches that follow falling ones; the last symbol is one."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.append(np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1)), True)
    return np.flatnonzero(rising[1:] & ~rising[:-1]) + 1


def _refine(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Set members of ``tied`` with one rank apart by ``key`` (below 2**32); returns those that still share a rank.

    A rank is the number of smaller members.
    """
    both = rank[tied].astype(np.uint64) << np.uint64(32) | key.astype(np.uint64)
    order = np.argsort(both)
    tied, both = tied[order], both[order]
    old, place = both >> np.uint64(32), np.arange(len(tied))
    new = np.append(True, both[1:] != both[:-1])
    group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
    rank[tied] = old.astype(np.int64) + np.maximum.accumulate(np.where(new, place, 0)) - group
    return tied[~(new & np.append(new[1:], True))]


def _sorted_starts(text: np.ndarray) -> np.ndarray:
    """The starts of :func:`_starts` in the order of their suffixes."""
    starts = _starts(text)
    size = np.diff(starts, append=starts[-1]) + 1
    rank, tied, done = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    again = []
    while len(tied):
        key = np.zeros(len(tied), np.int64)
        for i in range(done, done + 4):
            # A substring that goes on beyond the end of another falls there, so the ended one is larger.
            inside = i < size[tied]
            key = key << 8 | np.where(inside, text[np.where(inside, starts[tied] + i, 0)], 255)
        done += 4
        tied = _refine(rank, tied, key)
        ended = size[tied] < done
        again.append(tied[ended])
        tied = tied[~ended]
    tied, span = np.concatenate(again), 1
    while len(tied):
        tied, span = _refine(rank, tied, rank[tied + span]), 2 * span
    order = np.empty_like(starts)
    order[rank] = starts
    return order


def _downwards(text: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """All suffixes but the last, largest first, in one or more arrays per first symbol."""
    starts = _sorted_starts(text)
    bounds = np.searchsorted(text[starts], np.arange(SYMBOLS + 1))
    queue, falling = SymbolQueues(limit), SymbolQueues(limit)
    for symbol in range(SYMBOLS):
        found = queue.pop(symbol)
        while len(found):
            falling.push(text[found], found)
            before = found[found > 0] - 1
            ahead = text[before]
            queue.push(ahead[ahead > symbol], before[ahead > symbol])
            found = before[ahead == symbol]
        before = starts[bounds[symbol]:bounds[symbol + 1]] - 1
        queue.push(text[before], before)

    queue = SymbolQueues(limit)
    for symbol in reversed(range(SYMBOLS)):
        found = queue.pop(symbol)
        while len(found):
            yield found
            before = found[found > 0] - 1
            ahead = text[before]
            queue.push(ahead[ahead < symbol], before[ahead < symbol])
            found = before[ahead == symbol]
        found = falling.pop(symbol)[::-1]
        if len(found):
            yield found
            before = found[found > 0] - 1
            before = before[text[before] < symbol]
            queue.push(text[before], before)


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, cap: int) -> np.ndarray:
    """Symbols shared by the suffixes at ``a`` and ``b``, up to ``cap``; ``words`` holds the 8 bytes from each place on."""
    shared, same = np.zeros(len(a), np.int64), np.arange(len(a))
    for done in range(0, cap, 8):
        differ = words[a[same] + done] ^ words[b[same] + done]
        shared[same] += np.bitwise_count(~differ & (differ - np.uint64(1))) // 8
        same = same[differ == 0]
        if not len(same):
            break
    return np.minimum(shared, cap)


def sorted_suffixes(text: bytes, cap: int, limit: int = IN_MEMORY) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of starts, and of symbols shared with the suffix before, of all suffixes but the last, largest first.

    ``text`` ends in a byte that is smaller than all others. Shared symbols are counted up to ``cap``.
    """
    if len(text) < 2:
        return
    padded = text + bytes(cap + 16)
    words = np.ndarray(len(text) + cap + 8, "<u8", padded, strides=(1,))
    last = None
    for found in _downwards(np.frombuffer(text, np.uint8), limit):
        before = np.append(found[0] if last is None else last, found[:-1])
        shared = _common(words, before, found, cap)
        if last is None:
            shared[0] = 0
        last = found[-1]
        yield found, shared


def suffixes_downwards(text: bytes, cap: int, limit: int = IN_MEMORY) -> Iterator[tuple[int, int]]:
    """The pairs of :func:`sorted_suffixes` one by one."""
    for found, shared in sorted_suffixes(text, cap, limit):
        yield from zip(found.tolist(), shared.tolist(), strict=True)
