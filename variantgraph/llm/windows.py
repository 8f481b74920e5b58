"""Hashes of all fixed-length windows of a byte string, and the runs they form.

A window's signature is the least hash of the short grams in it. Neighbouring windows mostly
share it, so a text falls into runs of windows with one signature. Signature and run depend on
the bytes alone: where two texts have a passage in common, they have the same runs inside it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

GRAM = 64
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_hashes(text: bytes) -> np.ndarray:
    """Running sums from which ``window_hashes`` gets the hash of any stretch."""
    data = np.frombuffer(text, np.uint8)
    size = 1 << max(12, (len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(BASE, size)[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of each stretch; equal bytes have equal hashes wherever they lie."""
    size = 1 << max(12, (len(sums) - 1).bit_length())
    hashes = (sums[ends] - sums[starts]) * _powers(BACK, size)[: len(sums)][starts]
    # The low bits of a sum of odd products mix little; fold the high ones in.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    n = len(sums) - length
    return stretch_hashes(sums, slice(0, n), slice(length, None))


def runs(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, signature, places)`` of each run of windows of ``length`` bytes.

    ``places`` says how often the signature's gram occurs as a least gram in the whole text; a
    run with one place holds no window twice.
    """
    grams = window_hashes(sums, GRAM)
    width = length - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    # A gram is a least gram if it equals the greatest signature of the windows that hold it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = grams[_sliding(padded, width, np.maximum) == grams]
    values, counts = np.unique(chosen, return_counts=True)
    signature = least[first]
    return first, last, signature, counts[np.searchsorted(values, signature)]
