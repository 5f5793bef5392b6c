"""Vectorised work on Arrow text columns: tokens and hashes of byte ranges.

A text column is handled in slices of about a megabyte as one byte array with
the bounds of each text, so cost doesn't depend on the number of texts, and
memory depends only on the longest one. Hashes are polynomials over the bytes
modulo 2**64, computed for any range from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ASCII_SPACE = b"\t\n\x0b\x0c\r "


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def fold_ascii(codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Byte codes under which A-Z hash like a-z."""
    folded = codes.copy()
    folded[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return folded


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1; kept for the usual slice length."""
    return _powers(base, max(SLICE_BYTES + 1, 1 << (n - 1).bit_length() if n > 1 else 1))[:n]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``size`` bytes, or one longer row: first row, end row, bytes, bounds.

    NULL counts as an empty text. Row ``k`` of a run has the bytes
    ``bounds[k]`` to ``bounds[k + 1]``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


class RangeHashes:
    """Hashes of arbitrary byte ranges of one slice."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * powers(_BASE, n), out=self.sums[1:])
        self.inverse = powers(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by their start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.zeros(0, np.uint64)


def byte_classes(separators: bytes, symbols: bytes = b"") -> np.ndarray:
    """Class of each byte: 0 between tokens, 2 for ``symbols``, 1 for the rest."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(symbols)] = 2
    return classes


SPACED_WORDS = byte_classes(ASCII_SPACE)


def tokens(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one byte class, and each text's bounds among them."""
    kind = classes[data]
    changes = np.ones(len(kind) + 1, bool)
    if len(kind):
        np.not_equal(kind[1:], kind[:-1], out=changes[1:-1])
        changes[bounds] = True
    edges = np.flatnonzero(changes)
    used = kind[edges[:-1]] > 0
    starts = edges[:-1][used]
    return starts, edges[1:][used], np.searchsorted(starts, bounds)


def ngrams(hashes: np.ndarray, of_text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive tokens within a text, and each text's bounds among them."""
    count = np.maximum(np.diff(of_text) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(of_text[:-1] - bounds[:-1], count)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mix(out + hashes[at + k])
    return out, bounds


def hash_words(words: list[bytes], codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """The hashes that the given words have in any slice."""
    return np.array([RangeHashes(np.frombuffer(w, np.uint8), codes)(np.array([0]), np.array([len(w)]))[0] for w in words], np.uint64)
