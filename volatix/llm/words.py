"""Hashes of words and of runs of words, for whole texts at once.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D).
"""

from __future__ import annotations

import numpy as np

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE`` modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.concatenate([np.ones(1, np.uint64), np.full(2 * n, BASE)]).cumprod(dtype=np.uint64)
    return _POWERS[:n]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the first byte and the end of each word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    inside = ~SPACES[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    terms = (raw[inside].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(terms, firsts)), starts, ends


def run_hashes(units: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive units (hashes of words or bytes);
    none for fewer units. Runs are put together from runs of 1, 2, 4, ... units."""
    count = len(units) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, size, factors = np.zeros(count, np.uint64), 0, 1, powers(n + 1)
    while True:
        if n & size:
            total += units[done : done + count] * factors[done]
            done += size
        if done == n:
            return mixed(total)
        units = units[:-size] + units[size:] * factors[size]
        size *= 2
