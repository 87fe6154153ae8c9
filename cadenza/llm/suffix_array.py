"""Suffix arrays by induced sorting, written as a few numpy passes per character instead of a loop over suffixes."""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """For each position whether its suffix is smaller than the next one (S type); the end counts as smallest."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = (text[:-1] < text[1:]).astype(np.int8) - (text[:-1] > text[1:])
    step[-1] = -1
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _deal(at: np.ndarray, chars: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their characters, keeping their order."""
    if len(at):
        order = np.argsort(chars, kind="stable")
        at, chars = at[order], chars[order]
        cuts = np.flatnonzero(np.diff(chars)) + 1
        for char, part in zip(chars[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts)):
            buckets[char].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order: larger types left to right, then smaller ones back."""
    none = np.zeros(0, np.int64)

    def before(at: np.ndarray, kind: bool) -> np.ndarray:
        at = at[at > 0] - 1
        return at[smaller[at] == kind]

    def fill(char: int, buckets: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        """A bucket's entries; those that its own entries induce in the same bucket follow in waves."""
        done, wave = [], np.concatenate(buckets[char]) if buckets[char] else none
        while len(wave):
            done.append(wave)
            wave = before(wave, kind)
            same = text[wave] == char
            _deal(wave[~same], text[wave[~same]], buckets)
            wave = wave[same]
        return np.concatenate(done) if done else none

    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text[seeds], seeded)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    rest: list[list[np.ndarray]] = [[] for _ in range(256)]
    if not smaller[-1]:
        larger[text[-1]].append(np.array([len(text) - 1]))
    first = []
    for char in range(256):
        first.append(fill(char, larger, False))
        for part in seeded[char]:
            at = before(part, False)
            _deal(at, text[at], larger)
    order = []
    for char in range(255, -1, -1):
        order.append(fill(char, rest, True)[::-1])
        order.append(first[char])
        at = before(first[char][::-1], True)
        _deal(at, text[at], rest)
    return np.concatenate(order[::-1])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, first byte highest; zero past the end."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[: len(text)] = text
    return np.ndarray((len(text) + 1,), np.dtype(">u8"), padded.data, strides=(1,)).astype(np.uint64)


def _named(text: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal numbers for equal leftmost-smaller substrings, rising in their order. ``ends``: the substrings' last positions."""
    a, b = order[:-1], order[1:]
    size = ends[b] - b + 1
    new = (ends[a] - a + 1 != size) | (ends[a] == len(text)) | (ends[b] == len(text))
    words, todo, at = _words(text), np.flatnonzero(~new), 0
    mask = np.array([(0xFFFFFFFFFFFFFFFF << (64 - 8 * i)) & 0xFFFFFFFFFFFFFFFF for i in range(9)], np.uint64)
    while len(todo):
        keep = mask[np.minimum(size[todo] - at, 8)]
        differ = (words[a[todo] + at] ^ words[b[todo] + at]) & keep != 0
        new[todo[differ]] = True
        at += 8
        todo = todo[~differ & (size[todo] > at)]
    return np.concatenate(([0], np.cumsum(new)))


def _ranked(names: np.ndarray, step: int, depth: int | None) -> np.ndarray:
    """Ranks of the suffixes of a string of names: pairs of names become names, until all differ or ``depth`` is reached."""
    most = int(names.max())
    if most + 1 == len(names) or depth is not None and step >= depth:
        return names
    after = np.zeros(len(names), np.int64)
    after[:-step] = names[step:] + 1
    return _ranked(np.unique(names * (most + 2) + after, return_inverse=True)[1], 2 * step, depth)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of a byte string in order, a suffix before its extensions.

    With ``depth``, suffixes that agree in their first ``depth`` bytes may come in any order. An empty text has none.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost):
        order = _induce(text, smaller, leftmost)
        rank = np.full(len(text), -1)
        rank[leftmost] = np.arange(len(leftmost))
        order = order[rank[order] >= 0]
        ends = np.zeros(len(text) + 1, np.int64)
        ends[leftmost] = np.append(leftmost[1:], len(text))
        names = np.empty(len(leftmost), np.int64)
        names[rank[order]] = _named(text, order, ends)
        leftmost = leftmost[np.argsort(_ranked(names, 1, depth), kind="stable")]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Permuted common prefixes: for each position in text order, the bytes (up to ``most``) that its suffix shares
    with the suffix before it in ``order``. Positions missing in ``order`` and the first one have 0."""
    shared = np.zeros(len(text), np.int64)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    words = _words(text)
    limit = np.minimum(most, len(text) - np.maximum(at, before[at]))
    done = 0
    while len(at):
        x = words[np.minimum(at + done, len(text))] ^ words[np.minimum(before[at] + done, len(text))]
        same = np.full(len(x), 8)
        odd = np.flatnonzero(x)
        same[odd] = 7 - (np.frexp(x[odd].astype(np.float64))[1] - 1) // 8
        # A rounded-up power of two would read one byte too few; compare the byte itself.
        low = odd[(same[odd] < 7)]
        same[low] += (x[low] >> (np.uint64(56) - np.uint64(8) * np.maximum(same[low], 0).astype(np.uint64))) == 0
        shared[at] = np.minimum(done + same, limit)
        go = (same == 8) & (done + 8 < limit)
        at, limit, done = at[go], limit[go], done + 8
    return shared
