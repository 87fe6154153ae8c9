"""Removal of word passages that occur more than once, found by recompression.

A round of recompression gives every run of one symbol a name, then every pair of a left and a right symbol; which
symbols are left or right follows from their names. Names are hashes of what they stand for, so all tasks agree on them
without a common dictionary. Equal passages get equal symbols wherever they stand, except at their edges, where a run or
pair may reach outside. Two Spark rounds use this:

1. After a few rounds the symbols of all documents are counted. A passage with an inner symbol that occurs only once in
   the corpus can't be repeated, which settles nearly all of them.
2. The others are compressed until nothing is left. What goes at the edges, in order, names the passage: equal passages
   have equal names. Names are counted in the same way.

Documents are dealt to parts. A part sends each name once, so a passage that a third of all documents share reaches the
task that counts it once for each part.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.recurrence import FOUND, SENT, as_table, in_order, pack, repeated, sent, shared_names, unpack
from cadenza.llm.textops import flat, mix, word_hashes

#: Rounds before symbols are counted; they then stand for about three words.
FIRST_ROUNDS = 4
_PRIMES = [np.uint64(x) for x in (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _joined(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
    return mix((a * _PRIMES[0]) ^ mix(b * _PRIMES[1] + np.uint64(kind)))


class Windows:
    """Windows over the words of some texts, and the symbols that recompression has given those words so far.

    ``first`` and ``last`` bound the symbols that stand wholly inside each window and don't depend on what is around it.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, at: np.ndarray, width: int) -> None:
        self.symbols, self.rounds = words, 0
        self.opens = np.zeros(len(words) + 1, bool)
        self.opens[starts] = True
        self.first, self.last = at.copy(), at + width
        self.names = np.zeros(len(at), np.uint64)

    def _drop(self, which: np.ndarray, symbols: np.ndarray, counts: np.ndarray | int, kind: int) -> None:
        self.names[which] = _joined(self.names[which], symbols + np.uint64(counts) * _PRIMES[2], kind)

    def compress(self, naming: bool) -> None:
        """One round of runs and pairs. ``naming`` keeps what windows lose at their edges in their names."""
        symbols, opens = self.symbols, self.opens[:-1]
        new = opens.copy()
        new[1:] |= symbols[1:] != symbols[:-1]
        run, begins = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(symbols))
        # The runs at both edges may go on outside the window.
        open_ = np.flatnonzero(self.first < self.last)
        first, last = self.first[open_], self.last[open_]
        upto = np.minimum(begins[run[first] + 1], last)
        since = np.maximum(begins[run[last - 1]], upto)
        if naming:
            self._drop(open_, symbols[first], (upto - first).astype(np.uint64), 1)
            ends = last > since
            self._drop(open_[ends], symbols[last[ends] - 1], (last - since)[ends].astype(np.uint64), 2)
        left = upto < since
        self.first[open_] = self.last[open_] = 0
        open_, first, last = open_[left], run[upto[left]], run[since[left] - 1] + 1
        begins, sizes = begins[:-1], np.diff(begins)
        symbols, opens = symbols[begins].copy(), opens[begins]
        long = sizes > 1
        symbols[long] = _joined(symbols[long], sizes[long].astype(np.uint64), 3)
        # A right symbol at the start and a left one at the end may pair with what is outside.
        self.rounds += 1
        right = mix(symbols ^ _PRIMES[self.rounds % 3]) >> np.uint64(self.rounds % 60) & np.uint64(1) == 1
        goes = right[first]
        if naming:
            self._drop(open_[goes], symbols[first[goes]], 1, 4)
        first = first + goes
        goes = (first < last) & ~right[last - 1]
        if naming:
            self._drop(open_[goes], symbols[last[goes] - 1], 1, 5)
        last = last - goes
        pair = np.zeros(len(symbols), bool)
        pair[1:] = right[1:] & ~right[:-1] & ~opens[1:]
        second = np.flatnonzero(pair)
        symbols[second - 1] = _joined(symbols[second - 1], symbols[second], 6)
        place = np.cumsum(~pair) - 1
        left = first < last
        self.first[open_[left]], self.last[open_[left]] = place[first[left]], place[last[left] - 1] + 1
        self.symbols, self.opens = symbols[~pair], np.append(opens[~pair], True)


def _split(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, where each text's words start, and the first words of all windows."""
    words, starts = word_hashes(*flat(table["text"]), False)
    upto = np.repeat(starts[1:], np.diff(starts))
    return words, starts, np.flatnonzero(np.arange(len(words)) + width <= upto)


def without_repeated_passages(documents: DataFrame, width: int = 35, part_bytes: int = 4 << 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text without the passages that also stand elsewhere.

    A word goes when a window of ``width`` words of its text covers it that also starts at another place, in the same text
    or another one. Words are runs without ASCII white space, compared as they are; windows are judged on the input.
    ``kept`` has the other words, joined by one space. Null, empty and blank texts have no words. Rows of one doc_id count
    as different texts, so a repeated row loses its long passages. ``part_bytes`` bounds a task's memory.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, shards = max(1, math.ceil(total / part_bytes)), max(1, math.ceil(total / part_bytes / 4))
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))).groupBy("part")

    def symbols(words: np.ndarray, starts: np.ndarray, at: np.ndarray) -> Windows:
        windows = Windows(words, starts, at, width)
        for _ in range(FIRST_ROUNDS):
            windows.compress(False)
        return windows

    def send_symbols(table: pa.Table) -> pa.Table:
        return as_table(sent(symbols(*_split(table, width)).symbols, table["part"][0].as_py(), shards)[0], ["shard", "part", "base", "names"])

    def send_windows(table: pa.Table, found: pa.Table) -> pa.Table:
        table = in_order(table)
        (words, starts, at), part = _split(table, width), table["part"][0].as_py()
        counted = symbols(words, starts, at)
        alone = np.append(0, np.cumsum(~shared_names(found, sent(counted.symbols, part, shards)[1])))
        at = at[alone[counted.last] == alone[counted.first]]
        windows = Windows(words, starts, at, width)
        while (windows.first < windows.last).any():
            windows.compress(True)
        rows, which = sent(windows.names, part, shards)
        # The part's own windows travel along, so that they needn't be named again.
        rows += [(-1 - part, part, -1, pack(at)), (-1 - part, part, -2, which.astype("<u4").tobytes())]
        return as_table(rows, ["shard", "part", "base", "names"])

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        table = in_order(table)
        own = {base: packed for base, packed in zip(found["base"].to_pylist(), found["found"].to_pylist()) if base < 0}
        at = unpack(own[-1])[shared_names(found, np.frombuffer(own[-2], "<u4").astype(np.int64))]
        texts = [(text or "").encode().split() for text in table["text"].to_pylist()]
        ends = np.cumsum([len(words) for words in texts])
        edges = np.bincount(at, minlength=ends[-1] + 1) - np.bincount(at + width, minlength=ends[-1] + 1)
        kept, rows = np.cumsum(edges)[:-1] == 0, []
        for words, end in zip(texts, ends.tolist()):
            own_kept = kept[end - len(words) : end]
            rows.append((len(words), int(len(words) - own_kept.sum()), b" ".join(words if own_kept.all() else [words[i] for i in np.flatnonzero(own_kept).tolist()])))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        return pa.table([table["doc_id"], *columns[:2], columns[2].cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    shared = grouped.applyInArrow(send_symbols, SENT).groupBy("shard").applyInArrow(repeated, FOUND)
    shared = grouped.cogroup(shared.groupBy("part")).applyInArrow(send_windows, SENT).groupBy("shard").applyInArrow(repeated, FOUND)
    return grouped.cogroup(shared.groupBy("part")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def distinct_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that also stand elsewhere: counts of words, and a digest."""
    left = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
