"""A text classifier of hashed word and character n-gram vectors, averaged over the document."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.sampling import hash_sample
from cadenza.llm.textops import flat, grams, mix, slices, word_hashes

#: Characters of an n-gram, as bytes.
SIZE = 4
BITS = 18
#: Two more buckets, which no hash reaches: whether a word equals the one before it.
BUCKETS = (1 << BITS) + 2


def _within(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positions start ``size`` items that all lie in one text, and how many of them come before each text."""
    fits = np.ones(at[-1], bool)
    for back in range(1, size):
        last = at[1:] - back
        fits[last[last >= at[:-1]]] = False
    return fits, np.append(0, np.cumsum(fits))[at]


def _buckets(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the bucket of every occurrence, and where each text's occurrences start."""
    shift = np.uint64(64 - BITS)
    fits, starts = _within(at, SIZE)
    yield (mix(grams(data, SIZE)[fits]) >> shift).astype(np.int32), starts
    words, begins = word_hashes(data, at, False)
    yield (mix(words) >> shift).astype(np.int32), begins
    fits, starts = _within(begins, 2)
    again = np.append(words[1:] == words[:-1], False)[: len(words)]
    yield ((1 << BITS) + again[fits]).astype(np.int32), starts


class SubwordClassifier:
    """Learned vectors of hashed features, averaged per document, with a softmax over two classes."""

    def __init__(self, width: int = 8, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.vectors = ((draw.random((BUCKETS, width)) - 0.5) / width).astype(np.float32)
        self.output = np.zeros((width, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 12, rate: float = 0.5) -> SubwordClassifier:
        """Stochastic gradient descent, one document at a time. A document is its buckets and the share of each.

        The rate falls to zero over the epochs.
        """
        order, steps, done = np.random.default_rng(2), epochs * len(documents), 0
        for _ in range(epochs):
            for i in order.permutation(len(documents)).tolist():
                buckets, share = documents[i]
                own = self.vectors[buckets]
                mean = share @ own
                logits = mean @ self.output + self.bias
                chance = np.exp(logits - logits.max())
                chance /= chance.sum()
                chance[labels[i]] -= 1
                step = np.float32(rate * (1 - done / steps))
                back = self.output @ chance
                self.output -= step * np.outer(mean, chance)
                self.bias -= step * np.float32(0.1) * chance
                # Shares are small; scaling by the number of distinct features keeps the vectors learning.
                self.vectors[buckets] = own - step * np.minimum(share * len(buckets), 5)[:, None] * back / np.float32(4)
                done += 1
        return self

    def table(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log-odds of class 1, and the log-odds of a text without features.

        Averaging and the output layer are linear, so this gives the same scores as the vectors.
        """
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


def _shares(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = np.concatenate([buckets for buckets, _ in _buckets(data, np.array([0, len(data)]))])
    buckets, counts = np.unique(found, return_counts=True)
    return buckets.astype(np.int32), (counts / max(1, len(found))).astype(np.float32)


def quality_labels(labels: DataFrame, sample: int) -> DataFrame:
    """``(doc_id, quality)`` of about ``sample`` labelled documents."""
    return hash_sample(labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")), sample)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 6000, held_bytes: int = 256 << 20) -> SubwordClassifier:
    """A classifier of ``labels.quality``, learned from the whole texts of about ``sample`` labelled documents.

    The sample is drawn by a hash of doc_id. Of very long texts it takes fewer: the features held in the driving program
    stay within ``held_bytes``. Null labels and texts don't count. Without labels all scores are 0.5.
    """
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(quality_labels(labels, sample)), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column(2))
            rows = [_shares(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in (0, 1)]], ["key", "quality", "buckets", "shares"])

    held: list[tuple] = []
    size = 0
    for row in texts.select(F.xxhash64("doc_id"), "quality", "text").mapInArrow(read, "key long, quality int, buckets binary, shares binary").toLocalIterator():
        heappush(held, (-row["key"], bytes(row["buckets"]), bytes(row["shares"]), row["quality"]))
        size += 2 * len(row["buckets"])
        while size > held_bytes:
            size -= 2 * len(heappop(held)[1])
    held.sort()
    return SubwordClassifier().fit([(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for _, b, s, _ in held], [r[3] for r in held])


def _scores(column: pa.Array, table: np.ndarray, base: float) -> np.ndarray:
    """The chance of class 1 for each text; it depends on that text alone."""
    data, at = flat(column)
    scores = [np.zeros(0)]
    for first, last in slices(at):
        total, count = np.zeros(last - first), np.zeros(last - first)
        for buckets, starts in _buckets(data[at[first] : at[last]], at[first : last + 1] - at[first]):
            # Scores as whole numbers: their sums are exact, whatever texts come before.
            sums = np.append(0, np.cumsum(np.rint(table[buckets] * 2.0**32).astype(np.int64)))
            total += (sums[starts[1:]] - sums[starts[:-1]]) / 2.0**32
            count += np.diff(starts)
        scores.append(1 / (1 + np.exp(-base - total / np.maximum(count, 1))))
    return np.round(np.concatenate(scores), 9)


def score_quality(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``(doc_id, score)``: the chance of class 1 for each whole text. Null and empty texts get the score of no features."""
    table, base = model.table()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), table, base))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, score double")


def accepted(documents: DataFrame, model: SubwordClassifier, least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, as they are. Each row is judged by its own text, in one pass."""
    table, base = model.table()
    at = documents.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), table, base) >= least))

    return documents.mapInArrow(read, documents.schema)


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents, by a checksum of doc_id, is held out of learning."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
