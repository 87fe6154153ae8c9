"""Fingerprints of texts made of closed syncmers, and how alike two fingerprints are.

A closed syncmer is a piece of ``PIECE`` bytes whose smallest hashed inner piece stands at its start or its end.
Whether a piece is one depends on the piece alone, so equal passages give equal anchors wherever they stand.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.textops import flat, grams, mix, slices

PIECE, INNER = 16, 6


#: Anchors with a smaller hash always count, one in 32. So long texts have more anchors, and a changed passage touches some.
ALWAYS = 1 << 27


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of all closed syncmers in a byte string."""
    count = len(data) - PIECE + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = grams(data, 8)
    inner = mix(words & np.uint64((1 << (8 * INNER)) - 1))
    least, width, done = inner[: len(data) - INNER + 1], PIECE - INNER + 1, 1
    while done < width:
        more = min(done, width - done)
        least = np.minimum(least[: len(least) - more], least[more:])
        done += more
    at = np.flatnonzero((least == inner[:count]) | (least == inner[width - 1 : width - 1 + count]))
    return at, mix(mix(words[at]) ^ words[at + 8]) >> np.uint64(32)


def fingerprints(texts: pa.Array, size: int) -> list[list[tuple[int, int]]]:
    """For each text its ``size`` smallest anchor hashes and all below ``ALWAYS``, with the place where each first stands, by hash.

    A text too short for an anchor has one for its whole; an empty text has none.
    """
    data, at = flat(texts)
    found = []
    for first, last in slices(at):
        part, cuts = data[at[first] : at[last]], at[first : last + 1] - at[first]
        places, hashes = anchors(part)
        of = np.searchsorted(places, cuts)
        # An anchor that runs into the next text isn't one.
        ends = np.searchsorted(places, np.maximum(cuts[1:] - PIECE + 1, cuts[:-1]))
        for a, b, start, end in zip(of[:-1].tolist(), ends.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            if b > a:
                own, where = np.unique(hashes[a:b], return_index=True)
                n = max(size, int(np.searchsorted(own, np.uint64(ALWAYS))))
                found.append(list(zip(own[:n].tolist(), (places[a:b][where[:n]] - start).tolist())))
            elif end > start:
                whole = np.zeros(1, np.uint64)
                for word in part[start:end].astype(np.uint64):
                    whole = mix(whole * np.uint64(257) + word)
                found.append([(int(whole[0] >> np.uint64(32)), 0)])
            else:
                found.append([])
    return found


def likeness(a: list[tuple[int, int]], b: list[tuple[int, int]], size: int) -> float:
    """Share of the smallest hashes of both texts that both have and in the same order, from 0 to 1. Two empty texts are alike."""
    if a == b:
        return 1.0
    first, second = dict(a), dict(b)
    union = sorted(first.keys() | second.keys())
    union = union[: max(size, bisect_left(union, ALWAYS))]
    places = sorted((first[h], second[h]) for h in union if h in first and h in second)
    rising: list[int] = []
    for _, place in places:
        at = bisect_left(rising, place)
        rising[at : at + 1] = [place]
    return len(rising) / len(union)


def written(fingerprint: list[tuple[int, int]]) -> str:
    """The fingerprint as text: hash and place of each anchor."""
    return " ".join(f"{h:08x}@{place}" for h, place in fingerprint)


def _with_next(documents: DataFrame) -> DataFrame:
    """Documents in ranges of doc_id, one after another, each range followed by the first row of the next (``guard``)."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = documents.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10000)).first()[0] or []
    # One literal, however many ranges there are.
    bounds = F.split(F.lit(",".join(str(m) for m in sorted(set(marks)))), ",").cast("array<long>")
    part = F.coalesce(F.size(F.filter(bounds, lambda m: m < F.col("doc_id"))), F.lit(0)) if marks else F.lit(0)
    placed = documents.withColumn("part", part)
    firsts = sorted((r["part"], r["low"]) for r in placed.groupBy("part").agg(F.min("doc_id").alias("low")).collect())
    before = [(own, low, firsts[i - 1][0]) for i, (own, low) in enumerate(firsts)]
    before = F.broadcast(documents.sparkSession.createDataFrame(before, "own int, low long, before int"))
    placed = placed.join(before, (F.col("part") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("low")), "left")
    copy = lambda part, guard: F.struct(F.col(part).alias("part"), F.lit(guard).alias("guard"))
    copies = F.when(F.col("before").isNull(), F.array(copy("part", 0))).otherwise(F.array(copy("part", 0), copy("before", 1)))
    return placed.withColumn("copy", F.explode(copies)).select(F.col("copy.part").alias("part"), F.col("copy.guard").alias("guard"), "doc_id", "text").repartitionById(parts, F.col("part")).sortWithinPartitions("part", "guard", "doc_id", "text")


def edited_likeness(documents: DataFrame, size: int = 64) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike the text is to that and to the next document.

    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next``. The edit replaces
    the last quarter of the code points by as many from the start of the next document in order of doc_id; the first
    follows the last. A null text is empty. Rows of one doc_id follow each other by text. At least ``size`` anchors
    make a fingerprint; a likeness is then off by about 0.06 (one standard error), less for long texts.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(ids: list, texts: list[str], follower: list[int]) -> pa.RecordBatch:
        own = fingerprints(pa.array(texts, pa.large_string()), size)
        edited = [t[: len(t) - len(t) // 4] + texts[n][: len(t) // 4] for t, n in zip(texts, follower) if n >= 0]
        after = fingerprints(pa.array(edited, pa.large_string()), size)
        at = [i for i, n in enumerate(follower) if n >= 0]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([ids[i] for i in at], pa.int64()),
                pa.array([len(texts[i]) for i in at], pa.int64()),
                pa.array(edited, pa.string()),
                pa.array([written(own[i]) for i in at], pa.string()),
                pa.array([written(x) for x in after], pa.string()),
                pa.array([likeness(own[i], x, size) for i, x in zip(at, after)], pa.float64()),
                pa.array([likeness(own[i], own[follower[i]], size) for i in at], pa.float64()),
            ],
            names,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, guards, held = [], [], [], 0
        for batch in batches:
            for guard, doc_id, text in zip(batch["guard"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                guards.append(guard)
                held += len(text)
                if held > 1 << 22 and len(ids) > 1:
                    yield compare(ids, texts, [-1 if guards[i] else i + 1 for i in range(len(ids) - 1)] + [-1])
                    ids, texts, guards, held = ids[-1:], texts[-1:], guards[-1:], len(text)
        if ids:
            yield compare(ids, texts, [-1 if guards[i] or i + 1 == len(ids) else i + 1 for i in range(len(ids))])

    kinds = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(documents).select("guard", "doc_id", "text").mapInArrow(read, kinds)


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, with a digest of the edited text."""
    found = edited_likeness(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
