"""Anchors: places that every copy of a string picks alike.

Of all runs of ``core`` symbols within a window, the one with the least hash is the window's
anchor. Equal windows pick the same anchor at the same distance from their start, wherever they
stand. So to find windows that repeat it is enough to bring together the anchors of equal cores,
each with the stretch of neighbouring windows that picked it.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 to n modulo 2**64, and their inverses."""
    if len(_powers[0]) <= n:
        size = max(n, 1 << 16) * 5 // 4 + 1
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of polynomial hashes, whose low bits are weak."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, the empty one first."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.multiply(symbols, powers(len(symbols))[0][:-1], out=out[1:])
    return np.cumsum(out, out=out)


def span_hashes(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the symbols from ``start`` to ``end``, equal for equal strings."""
    return (prefixes[end] - prefixes[start]) * powers(len(prefixes))[1][start]


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    padded = padded.reshape(rows, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(x) - width + 1], forward[width - 1:len(x)])


def anchors(symbols: np.ndarray, window: int, core: int) -> tuple[np.ndarray, ...]:
    """(first, last, anchor, core hash, context hash) of each stretch of windows that share an anchor.

    ``first`` and ``last`` are window starts; the context reaches from ``first`` to the end of the
    last window. Every window is in exactly one stretch.
    """
    if len(symbols) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefixes = prefix_hashes(symbols)
    hashes = mixed((prefixes[core:] - prefixes[:-core]) * powers(len(symbols))[1][:len(symbols) - core + 1])
    # High bits rank the cores, low bits name the place; of equal cores the leftmost wins.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_sliding_least(ranked, window - core + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
    last = np.append(first[1:], len(chosen)) - 1
    anchor = chosen[first]
    shape = ((anchor - first) * window + anchor - last).astype(np.uint64)
    context = mixed(span_hashes(prefixes, first, last + window) + mixed(shape + np.uint64(1)))
    return first, last, anchor, hashes[anchor], context
