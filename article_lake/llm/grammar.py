"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring ids are replaced by new symbols again and again, until a round no
longer pays. The rules, with the number of ids each one expands to, are stored beside the shortened
sequence, so any range of ids is decoded from the few symbols that cover it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair is replaced when it occurs at least this often in a block.
MIN_USES = 4
#: Rounds end when one shortens the sequence by less than this share.
MIN_GAIN = 0.02


@dataclass
class Grammar:
    """``sequence`` over ids below ``base`` and symbols ``base + i``, which stand for rule ``i``.

    ``left`` and ``right`` hold the rules, ``lengths`` the ids that each rule expands to.
    """

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _sorted_places(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of at most ``bits`` bits in order, and the place of each. Sorting numbers that end in their place
    takes a fraction of the time of sorting places."""
    room = len(key).bit_length()
    if bits + room > 64:
        order = np.argsort(key, kind="stable")
        return key[order], order
    both = np.sort((key << np.uint64(room)) | np.arange(len(key), dtype=np.uint64))
    return both >> np.uint64(room), (both & np.uint64((1 << room) - 1)).astype(np.int64)


def _frequent_pairs(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur often enough, and for each position its pair's rank by count (-1: none)."""
    ordered, places = _sorted_places(key, bits)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(first, append=len(ordered))
    often = np.flatnonzero(counts >= MIN_USES)
    order = often[np.argsort(-counts[often], kind="stable")]
    ranks = np.full(len(first), -1, np.int32)
    ranks[order] = np.arange(len(order))
    rank = np.empty(len(key), np.int32)
    rank[places] = np.repeat(ranks, counts)
    return ordered[first[order]], rank


def compress(ids: np.ndarray) -> Grammar:
    """The grammar of one block of ids. Each round replaces many pairs at once: where two overlap,
    the more frequent one, and in a run of equal pairs the first."""
    seq = np.ascontiguousarray(ids, np.uint32)
    base = int(seq.max()) + 1 if len(seq) else 0
    size = np.ones(base, np.int64)
    lefts, rights = [], []
    while len(seq) > 1:
        a, b = seq[:-1], seq[1:]
        width = len(size).bit_length()
        pairs, rank = _frequent_pairs((a.astype(np.uint64) << np.uint64(width)) | b, 2 * width)
        order = np.where(rank < 0, len(pairs), rank)
        wins = rank >= 0
        wins[1:] &= order[1:] < order[:-1]
        wins[:-1] &= order[:-1] <= order[1:]
        uses = np.bincount(rank[wins], minlength=len(pairs))
        paying = uses >= MIN_USES
        wins[wins] = paying[rank[wins]]
        at = np.flatnonzero(wins)
        if len(at) < MIN_GAIN * len(seq) or not len(at):
            break
        symbol = np.cumsum(paying) - 1 + len(size)
        pairs = pairs[paying]
        lefts.append((pairs >> np.uint64(width)).astype(np.uint32))
        rights.append((pairs & np.uint64((1 << width) - 1)).astype(np.uint32))
        size = np.concatenate([size, size[lefts[-1]] + size[rights[-1]]])
        shorter = seq.copy()
        shorter[at] = symbol[rank[at]]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = shorter[keep]
    none = [np.zeros(0, np.uint32)]
    return Grammar(base, np.concatenate(lefts or none), np.concatenate(rights or none), size[base:].astype(np.uint32), seq)


class Decoder:
    """Expands ranges of one block's ids."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        ends = np.cumsum(grammar.lengths, dtype=np.int64)
        self.first = ends - grammar.lengths
        self.flat = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
        self._fill()
        symbol_sizes = np.ones(len(grammar.sequence), np.int64)
        ruled = grammar.sequence >= grammar.base
        symbol_sizes[ruled] = grammar.lengths[grammar.sequence[ruled] - grammar.base]
        self.ends = np.cumsum(symbol_sizes)

    def _fill(self) -> None:
        """Write every rule's expansion. A rule's parts come from earlier rounds, so rules are filled
        in runs whose parts are all there already."""
        g = self.grammar
        newest = np.maximum(g.left, g.right).astype(np.int64) - g.base
        done = 0
        while done < len(g.left):
            late = np.flatnonzero(newest[done:] >= done)
            end = done + (int(late[0]) if len(late) else len(newest) - done)
            run = slice(done, end)
            left = np.where(g.left[run] < g.base, 1, g.lengths[np.maximum(g.left[run].astype(np.int64) - g.base, 0)])
            self._write(g.left[run], self.first[run])
            self._write(g.right[run], self.first[run] + left)
            done = end

    def _write(self, symbols: np.ndarray, at: np.ndarray) -> None:
        ids, sizes = self._expand(symbols)
        self.flat[np.repeat(at - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))] = ids

    def _expand(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        g = self.grammar
        sizes = np.ones(len(symbols), np.int64)
        ruled = symbols >= g.base
        rules = symbols[ruled].astype(np.int64) - g.base
        sizes[ruled] = g.lengths[rules]
        out = np.repeat(symbols, sizes)
        own = sizes[ruled]
        inside = np.repeat(self.first[rules] - (np.cumsum(own) - own), own) + np.arange(int(own.sum()))
        out[np.repeat(ruled, sizes)] = self.flat[inside]
        return out, sizes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        return self._expand(self.grammar.sequence[first : last + 1])[0][start - before : stop - before]
