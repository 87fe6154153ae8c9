"""Removal of long byte strings that also occur in an earlier document.

Every window of ``size`` bytes has a minimizer: the smallest hash among its 8-byte pieces. Neighbouring windows with the
same minimizer share a core of about 30 bytes around it. Documents are dealt to parts, and three Spark rounds follow:

1. Cores are counted. A window whose core occurs once in the corpus can't be repeated, which settles most of them.
2. Windows with the same other core travel as one snippet to the shard of that core, so equal windows meet in one shard
   whatever documents they come from. A shard builds a suffix array over its snippets; runs of common prefixes of ``size``
   bytes are the repeats, and their smallest document keeps them.
3. Each part removes what its shards found.

A part sends a core or snippet once, however many of its documents hold it. So a passage found in a third of all documents
reaches its shard once per part. Text that merely shares frequent words is gone before the second round, so the size of
a shard follows from repeated text only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.recurrence import FOUND, SENT, as_table, in_order, repeated, sent, shared_names
from cadenza.llm.suffix_array import common_prefixes, suffix_array
from cadenza.llm.textops import flat, grams, mix

PIECE = 8


def _minimizers(data: np.ndarray, size: int, step: int = 1 << 18) -> np.ndarray:
    """For each window of ``size`` bytes the position of its smallest hashed piece, the leftmost of equals."""
    width, windows = size - PIECE + 1, max(0, len(data) - size + 1)
    found = np.empty(windows, np.int64)
    for first in range(0, windows, step):
        last = min(first + step, windows)
        part = data[first : last + size - 1]
        pieces = len(part) - PIECE + 1
        least = (mix(grams(part, PIECE)[:pieces]) & np.uint64(0xFFFFFFFF00000000)) | np.arange(pieces, dtype=np.uint64)
        done = 1
        while done < width:
            more = min(done, width - done)
            least = np.minimum(least[: len(least) - more], least[more:])
            done += more
        found[first:last] = (least[: last - first] & np.uint64(0xFFFFFFFF)).astype(np.int64) + first
    return found


class _Runs:
    """The texts of a part, and the runs of neighbouring windows in them that have the same core.

    A window's core is its minimizer with the bytes after it, up to where the window surely still reaches, or with those
    before it if the minimizer stands in the window's later half. Equal windows have equal cores.
    """

    def __init__(self, table: pa.Table, size: int) -> None:
        table = in_order(table)
        self.size, self.ids = size, table["doc_id"].to_numpy()
        self.data, self.at = flat(table["text"])
        minimizers = _minimizers(self.data, size)
        of = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.at))[: len(minimizers)]
        inside = np.arange(size, size + len(minimizers)) <= self.at[1:][of]
        half = (size - PIECE) // 2
        early = minimizers - np.arange(len(minimizers)) <= half
        new = np.ones(len(minimizers), bool)
        new[1:] = (minimizers[1:] != minimizers[:-1]) | (of[1:] != of[:-1]) | (early[1:] != early[:-1]) | ~inside[:-1]
        self.first = np.flatnonzero(new & inside)
        last = np.ones(len(minimizers), bool)
        last[:-1] = new[1:] | ~inside[1:]
        self.windows = np.flatnonzero(last & inside) - self.first + 1
        self.anchor = minimizers[self.first] - self.first
        self.of = of[self.first].astype(np.int64)
        self.words, early = grams(self.data, PIECE), early[self.first]
        start = minimizers[self.first] - np.where(early, 0, half + 1)
        length = np.where(early, size - half, half + 1 + PIECE)
        self.core = early.astype(np.uint64)
        for at in range(0, max(size - half, half + 1 + PIECE), PIECE):
            self.core = mix(self.core * np.uint64(0x9FB21C651E98DF25) ^ self.words[start + np.minimum(at, length - PIECE)])

    def keep(self, which: np.ndarray) -> None:
        """Forget all other runs, and number the distinct snippets of those that stay as they come."""
        for name in ("first", "windows", "anchor", "of", "core"):
            setattr(self, name, getattr(self, name)[which])
        name, end = mix((self.windows * self.size + self.anchor).astype(np.uint64)), self.windows + self.size - 1
        for at in range(0, 2 * self.size, PIECE):
            name = mix(name * np.uint64(0x9FB21C651E98DF25) ^ self.words[self.first + np.minimum(at, end - PIECE)])
            if (end <= at + PIECE).all():
                break
        _, snippet, number = np.unique(name, return_index=True, return_inverse=True)
        order = np.argsort(snippet)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.snippet, self.number = snippet[order], rank[number]


def _pack(*arrays: np.ndarray) -> bytes:
    """Compressed arrays. All first bytes of their values come first, then all second ones: mostly zeros for small values."""
    return zstandard.compress(b"".join(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays), 3)


def _unpack(packed: pa.Scalar, count: int, *kinds: type) -> list[np.ndarray]:
    """``count`` values of each kind, and the bytes that follow them."""
    raw, at, found = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8), 0, []
    for kind in kinds:
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(raw[at : at + size * count].reshape(size, count).T).view(kind).ravel())
        at += size * count
    return [*found, raw[at:]]


def repeated_bytes(documents: DataFrame, size: int = 50, group_bytes: int = 4 << 20) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: each text without the bytes that an earlier document repeats.

    A byte goes when a string of ``size`` (16 or more) bytes covers it that also starts in a document with a smaller
    doc_id. Strings lie within one document and are judged on the input. ``spans`` are the removed runs, as start and
    end in bytes; ``kept`` is what is left, as bytes. A null text counts as empty. Rows of one doc_id don't remove
    each other's text; rows without doc_id count as the first document. ``group_bytes`` bounds a task's memory: it
    sizes the groups that documents are dealt to and the shards that compare them.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n, shards = max(1, math.ceil(total / group_bytes)), max(1, math.ceil(total / group_bytes / 4))
    placed = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n)))

    def send_cores(table: pa.Table) -> pa.Table:
        return as_table(sent(_Runs(table, size).core, table["part"][0].as_py(), shards)[0], ["shard", "part", "base", "names"])

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        group, part = _Runs(table, size), table["part"][0].as_py()
        group.keep(shared_names(found, sent(group.core, part, shards)[1]))
        at, number = group.snippet, np.arange(len(group.snippet))
        last = np.zeros(len(at), np.int64)
        np.maximum.at(last, group.number, group.of)
        shard = (mix(group.core[at]) % np.uint64(n)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(n + 1))
        # The part's own runs travel along, so that they needn't be found again.
        rows = [(-1 - part, part, -1 - len(group.first), _pack(group.first.astype(np.int32), group.number.astype(np.int32)))]
        for to in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[to] : cuts[to + 1]]
            runs = at[own]
            lengths = group.windows[runs] + size - 1
            ends = np.cumsum(lengths)
            place = np.arange(ends[-1]) + np.repeat(group.first[runs] - ends + lengths, lengths)
            rows.append((to, part, len(own), _pack(np.diff(number[own], prepend=0).astype(np.int32), np.diff(group.ids[group.of[runs]], prepend=0), group.ids[last[own]] - group.ids[group.of[runs]], lengths.astype(np.int16), group.anchor[runs].astype(np.int16), group.data[place])))
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["shard", "part", "n", "packed"])

    def compare(table: pa.Table) -> pa.Table:
        if table["shard"][0].as_py() < 0:
            return table.select(["part", "n", "packed"]).rename_columns(["part", "n", "found"])
        parts = table["part"].to_numpy()
        counts, columns = table["n"].to_pylist(), [[] for _ in range(6)]
        for count, packed in zip(counts, table["packed"]):
            number, first, later, lengths, anchor, data = _unpack(packed, count, np.int32, np.int64, np.int64, np.int16, np.int16)
            first = np.cumsum(first)
            for column, part in zip(columns, (np.cumsum(number), first, first + later, lengths, anchor, data)):
                column.append(part)
        number, first, last, lengths, anchor, data = map(np.concatenate, columns)
        del columns
        of, lengths, anchor = np.repeat(parts, counts), lengths.astype(np.int64), anchor.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        texts: dict[bytes, int] = {}
        whole = data.tobytes()
        text_of = np.array([texts.setdefault(whole[a:b], len(texts)) for a, b in zip(starts.tolist(), (starts + lengths).tolist())], np.int64)
        none = pa.table([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.binary())], ["part", "n", "found"])
        owner = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(owner, text_of, first)
        text = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes) - sizes
        at_text = np.repeat(np.arange(len(sizes)), sizes)
        order = suffix_array(text, size)
        order = order[order + size <= (begins + sizes)[at_text[order]]]
        new = common_prefixes(text, order, size)[order] < size
        least = np.minimum.reduceat(owner[at_text[order]], np.flatnonzero(new))
        earliest = np.empty(len(text), np.int64)
        earliest[order] = least[np.cumsum(new) - 1]
        # Runs of windows with the same earliest document, for each text, then for each snippet with that text.
        window = np.zeros(len(text), bool)
        window[order] = True
        place = np.flatnonzero(window)
        cut = np.ones(len(place), bool)
        cut[1:] = (at_text[place[1:]] != at_text[place[:-1]]) | (earliest[place[1:]] != earliest[place[:-1]])
        runs = np.flatnonzero(cut)
        run_text, run_from, run_doc = at_text[place[runs]], place[runs], earliest[place[runs]]
        run_size = np.diff(np.append(runs, len(place)))
        upto = np.searchsorted(run_text, np.arange(len(sizes) + 1))
        times = np.diff(upto)[text_of]
        pick = np.arange(times.sum()) + np.repeat(upto[text_of] - np.cumsum(times) + times, times)
        row = np.repeat(np.arange(len(text_of)), times)
        late = run_doc[pick] < last[row]
        pick, row = pick[late], row[late]
        order = np.argsort(of[row], kind="stable")
        pick, row = pick[order], row[order]
        cuts = np.flatnonzero(np.diff(of[row])) + 1
        out = []
        for p, r in zip(np.split(pick, cuts), np.split(row, cuts)):
            if len(r):
                out.append((int(of[r[0]]), len(r), _pack(number[r].astype(np.int32), (run_from[p] - begins[run_text[p]]).astype(np.int32), run_size[p].astype(np.int32), run_doc[p])))
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.binary()))], ["part", "n", "found"]) if out else none

    def remove(table: pa.Table, hits: pa.Table) -> pa.Table:
        table = in_order(table)
        ids, (data, at) = table["doc_id"].to_numpy(), flat(table["text"])
        runs = [np.zeros(0, np.int32)] * 2
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        for n, packed in zip(hits["n"].to_pylist(), hits["found"]):
            if n < 0:
                runs = _unpack(packed, -1 - n, np.int32, np.int32)[:2]
                continue
            for column, part in zip(parts, _unpack(packed, n, np.int32, np.int32, np.int32, np.int64)):
                column.append(part.astype(np.int64))
        first, own = (x.astype(np.int64) for x in runs)
        of = np.searchsorted(at, first, "right") - 1
        number, start, count, doc = map(np.concatenate, parts)
        order = np.argsort(number, kind="stable")
        held = np.argsort(own, kind="stable")
        upto = np.searchsorted(own[held], np.arange(own.max(initial=-1) + 2))
        times = np.diff(upto)[number[order]]
        which = held[np.arange(times.sum()) + np.repeat(upto[number[order]] - np.cumsum(times) + times, times)]
        hit = np.repeat(order, times)
        later = doc[hit] < ids[of[which]]
        which, hit = which[later], hit[later]
        begin = first[which] + start[hit]
        edge = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + count[hit] + size - 1, minlength=len(data) + 1)
        gone = np.cumsum(edge)[:-1] > 0
        flips = np.zeros(len(data) + 1, bool)
        flips[1:-1] = gone[1:] != gone[:-1]
        flips[0], flips[-1] = True, True
        flips[at] = True
        cuts = np.flatnonzero(flips)
        removed = gone[cuts[:-1]] if len(data) else np.zeros(0, bool)
        spans, ends = cuts[:-1][removed], cuts[1:][removed]
        of = np.searchsorted(at, spans, "right") - 1
        bounds = np.searchsorted(of, np.arange(len(ids) + 1)).astype(np.int32)
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        pairs = pa.StructArray.from_arrays([pa.array(spans - at[of]), pa.array(ends - at[of])], ["start", "end"])
        return pa.table([pa.array(ids), pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(bounds), pairs), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    grouped = placed.groupBy("part")
    cores = grouped.applyInArrow(send_cores, SENT).groupBy("shard").applyInArrow(repeated, FOUND)
    snippets = grouped.cogroup(cores.groupBy("part")).applyInArrow(send, "shard long, part long, n int, packed binary")
    found = snippets.groupBy("shard").applyInArrow(compare, "part long, n int, found binary")
    done = grouped.cogroup(found.groupBy("part")).applyInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return done.withColumn("doc_id", F.when(F.col("doc_id") > -(2**63), F.col("doc_id")))


def without_repeats(spark, sf_dir: str) -> DataFrame:
    """What earlier documents leave of every document: sizes, removed bytes and spans, and a digest of the rest."""
    left = repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
