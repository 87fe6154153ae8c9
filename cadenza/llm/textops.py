"""Vectorised helpers over columns of texts, used inside Spark tasks.

Texts stay in the flat UTF-8 buffer Arrow delivers them in. Hashes of words and
n-grams are computed for the whole buffer at once with numpy, so no Python loop
runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can be used as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(at: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, at least one text each."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def _power(base: int, n: int, remembered: int = 1 << 21) -> np.ndarray:
    if base not in _powers or n > remembered:
        steps = np.full(max(n, remembered), base, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps, dtype=np.uint64)
        if n > remembered:  # for one long text; the process lives on and shouldn't keep this
            return powers
        _powers[base] = powers
    return _powers[base][:n]


def word_hashes(data: np.ndarray, at: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (a run without ASCII white space) of each text, and where each text's words start.

    The hash of a word depends on its bytes only. ``lower`` folds A-Z first.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    word = ~SPACE[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = False, word[:-1]
    inner = at[1:-1]
    before[inner[inner < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = False, word[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data] if lower else data).astype(np.uint64) * _power(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words, A-Z in lower case.

    A text of fewer words has one hash for its whole sequence; a text without words has none.
    """
    found: list[np.ndarray] = []
    for first, last in slices(at):
        words, starts = word_hashes(data[at[first] : at[last]], at[first : last + 1] - at[first], True)
        runs = max(0, len(words) - width + 1)
        joined = np.zeros(runs, np.uint64)
        for i in range(width):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[i : i + runs]
        joined = mix(joined)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= width:
                found.append(np.unique(joined[a : b - width + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for word in words[a:b]:
                        whole = whole * np.uint64(0xA0761D6478BD642F) + word
                found.append(mix(np.array([whole])))
            else:
                found.append(np.zeros(0, np.uint64))
    return found


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (up to 8) bytes from each position on as one number; positions past the end read as zero bytes."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    words = np.ndarray((len(data),), np.dtype("<u8"), padded.data, strides=(1,)).copy()
    return words if size == 8 else words & np.uint64((1 << (8 * size)) - 1)
