"""Links between documents whose sets of word shingles are alike, and the groups those links form.

Documents with equal sets are joined first and go on as one. MinHash bands then bring together the sets that can
reach the threshold: by default a pair at the threshold shares no band with a probability below 1e-9. What hangs
together by bands is a family. Within a family, a signature tree decides every link exactly: its nodes hold the
OR of the token bitmaps below them and their range of sizes, and two trees are walked together, leaving out
node pairs whose largest possible overlap is too small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.graph import components, saved
from cadenza.llm.textops import flat, mix, shingle_sets

FANOUT = 8


def band_shape(percent: int, miss: float = 1e-9) -> tuple[int, int]:
    """Rows in a band and number of bands, so that a pair of that similarity shares no band with probability ``miss``."""
    like = percent / 100
    rows = max(1, min(5, round(math.log(0.5) / math.log(like)) if like < 1 else 5))
    return rows, 1 if like == 1 else math.ceil(math.log(miss) / math.log(1 - like**rows))


def band_keys(tokens: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """One key for each band of the MinHash signature of a set."""
    lanes = np.arange(1, rows * bands + 1, dtype=np.uint64)
    factor = (mix(lanes) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shift = mix(lanes + np.uint64(1 << 40)).astype(np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(rows * bands, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[i : i + 1024, None] * factor + shift).min(0), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for lane in least.reshape(bands, rows).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + lane)
    return keys.view(np.int64)


def alike_pairs(bits: np.ndarray, sizes: np.ndarray, percent: int, left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join every two sets connected by links of at least ``percent``, found by a walk over a signature tree.

    ``bits``: the sets' token bitmaps, one row of 64-bit words each; only tokens held by a single set may be missing.
    ``sizes``: the sets' full sizes. With ``left`` (booleans), only pairs of a marked and an unmarked set are compared.
    Sets that earlier links already connect aren't compared again.
    """
    order = np.lexsort((*bits.T[:2], sizes))
    levels = [(bits[order], sizes[order], sizes[order])]
    while len(levels[-1][1]) > 1:
        under, low, high = levels[-1]
        cut = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(under, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))

    root = np.arange(len(sizes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def may(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below the two nodes can reach the threshold; on the lowest level, whether they do."""
        marks, low, high = levels[level]
        fits = np.empty(len(a), bool)
        for i in range(0, len(a), 4096):
            x, y = a[i : i + 4096], b[i : i + 4096]
            most = np.minimum(np.minimum(high[x], high[y]), np.bitwise_count(marks[x] & marks[y]).sum(1, dtype=np.int64))
            fits[i : i + 4096] = (100 + percent) * most >= percent * (low[x] + low[y])
        return fits

    found: list[tuple[int, int]] = []
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if not level:
            apart = a < b
            if left is not None:
                apart &= left[order[a]] != left[order[b]]
            a, b = a[apart], b[apart]
            for i in range(0, len(a), 4096):
                x, y = a[i : i + 4096], b[i : i + 4096]
                new = np.array([top(p) != top(q) for p, q in zip(x.tolist(), y.tolist())], bool)
                x, y = x[new], y[new]
                hits = may(0, x, y)
                for p, q in zip(x[hits].tolist(), y[hits].tolist()):
                    if (r := top(p)) != (s := top(q)):
                        root[max(r, s)] = min(r, s)
                        found.append((int(order[p]), int(order[q])))
            continue
        keep = may(level, a, b)
        a, b = a[keep], b[keep]
        n, step = len(levels[level - 1][1]), np.arange(FANOUT)
        x = np.broadcast_to(a[:, None, None] * FANOUT + step[:, None], (len(a), FANOUT, FANOUT)).ravel()
        y = np.broadcast_to(b[:, None, None] * FANOUT + step, (len(a), FANOUT, FANOUT)).ravel()
        keep = (x < n) & (y < n) & (x <= y)
        x, y = x[keep], y[keep]
        todo += [(level - 1, x[i : i + 65536], y[i : i + 65536]) for i in range(0, len(x), 65536)][::-1]
    return found


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps over the tokens that at least two of the sets hold."""
    tokens, times = np.unique(np.concatenate(sets), return_counts=True)
    shared = tokens[times > 1]
    bits = np.zeros((len(sets), len(shared) // 64 + 1), np.uint64)
    for row, own in zip(bits, sets):
        if len(shared):
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            at = at[shared[at] == own]
            np.bitwise_or.at(row, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    return bits


def set_signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, key_a, key_b, bands)`` of each document; equal sets have equal keys."""
    rows, bands = band_shape(percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(*flat(batch.column(1)), width)
            marks = [mix(s ^ np.uint64(0x5851F42D4C957F2D)) for s in sets]
            keys = [band_keys(s, rows, bands) if len(s) else np.zeros(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([m.sum(dtype=np.uint64) for m in marks], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>")


def _links_of(rows: dict[str, list], width: int, percent: int) -> list[tuple[int, int]]:
    ids, marks = rows["doc_id"], rows["side"]
    if len(ids) < 2:
        return []
    sets = shingle_sets(*flat(pa.array(rows["text"], pa.large_string())), width)
    sizes = np.array([len(s) for s in sets], np.int64)
    left = np.array(marks, np.int64) == 0
    return [(ids[a], ids[b]) for a, b in alike_pairs(_bitmaps(sets), sizes, percent, None if left.all() else left)]


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, block: int = 1000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the group of each document by links of at least ``percent`` similarity.

    Two documents link when the Jaccard similarity of their sets of ``width``-word shingles (A-Z in lower case;
    fewer words count as one shingle) is at least ``percent`` / 100. ``component_id`` is the smallest doc_id that
    links reach, its own included. Null and empty texts have an empty set and link with nothing. Repeated rows and
    ids stay repeated. A family of more than ``block`` different sets is compared block by block, so no task holds
    more than two blocks.
    """
    documents = documents.select("doc_id", "text")
    signatures = saved(set_signatures(documents, width, percent))
    filled = signatures.where("n_shingles > 0")
    sets = filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("rep"))
    firsts = filled.join(sets.select(F.col("rep").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = firsts.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = saved(components(firsts.join(shared, "band").select(F.col("doc_id").alias("a"), "b")))

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = families.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = placed.select("*", other.alias("other")).select(
        F.col("id").alias("doc_id"), "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    work = documents.where("text is not null").join(pairs, "doc_id").select("component", "i", "j", "doc_id", "side", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: dict[str, list]) -> pa.RecordBatch:
            found = _links_of(rows, width, percent)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        group, rows = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                key = row["component"], row["i"], row["j"]
                if key != group:
                    if rows:
                        yield links(rows)
                    group, rows = key, {"doc_id": [], "side": [], "text": []}
                for name, values in rows.items():
                    values.append(row[name])
        if rows:
            yield links(rows)

    keys = ["component", "i", "j"]
    links = work.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "a long, b long")
    groups = components(links).withColumnRenamed("id", "rep")
    named = filled.select("doc_id", "key_a", "key_b").join(sets.join(groups, "rep", "left").select("key_a", "key_b", F.coalesce("component", "rep").alias("component_id")), ["key_a", "key_b"])
    named = named.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return signatures.select("doc_id", "n_shingles").join(named, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark, sf_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % similar sets of three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
