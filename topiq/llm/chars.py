"""Texts as arrays of code points, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_CHARS = 1 << 20


def char_chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (index of the first, code points of all, start of each and the end).

    A run ends when it reaches ``CHUNK_CHARS``; null texts are empty.
    """
    first, chunk, size = 0, [], 0
    for i, text in enumerate(texts, 1):
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS or i == len(texts):
            codes = np.frombuffer("".join(chunk).encode("utf-32-le", "replace"), np.uint32)
            yield first, codes, np.cumsum([0, *map(len, chunk)])
            first, chunk, size = i, [], 0


# Polynomial hashes modulo 2 ** 64: any odd base has an inverse there.
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, CHUNK_CHARS * 2), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Spans:
    """Hashes of any spans of a text, each from two running sums."""

    def __init__(self, codes: np.ndarray):
        terms = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        terms ^= terms >> np.uint64(32)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(terms * _powers_of(_BASE, len(codes)), out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers_of(_BASE_INVERSE, len(self._sums))[starts]
        return (self._sums[ends] - self._sums[starts]) * shift


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spaced_chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``char_chunks``, with a space after each text so that no word crosses two."""
    return char_chunks([(text or "") + " " for text in texts])
