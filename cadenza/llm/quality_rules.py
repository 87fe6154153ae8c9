"""Rules for the quality of texts: fixed limits, and boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.boosted_trees import BoostedTrees
from cadenza.llm.graph import saved
from cadenza.llm.subword_classifier import quality_labels
from cadenza.llm.textops import SPACE, flat, mix, slices, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks"]

_CLASSES = np.zeros((256, 5), np.int64)
_CLASSES[~SPACE, 0] = 1
_CLASSES[0x80:0xC0, 0] = 0
_CLASSES[list(b"#*$%&|<>"), 1] = 1
_CLASSES[65:91, 2] = 1
_CLASSES[48:58, 3] = 1
_CLASSES[list(b"!?;:~^=_@"), 4] = 1


def _counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text in a buffer."""
    found = np.zeros((len(at) - 1, len(COUNTS)), np.int64)
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    classes = np.bincount(of * 256 + data, minlength=256 * len(found)).reshape(-1, 256) @ _CLASSES
    found[:, [1, 2, 7, 8, 9]] = classes
    words, starts = word_hashes(data, at, False)
    found[:, 0] = np.diff(starts)
    runs = mix((words[:-2] * np.uint64(0xD6E8FEB86659FD93) + words[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + words[2:]) if len(words) > 2 else words[:0]
    for i, (a, b, start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), at[:-1].tolist(), at[1:].tolist())):
        own = runs[a : max(a, b - 2)]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            covered = np.zeros(b - a, bool)
            first = np.union1d(order[1:][same], order[:-1][same])
            covered[first] = covered[first + 1] = covered[first + 2] = True
            found[i, 4] = covered.sum()
        found[i, 6] = len(np.unique(words[a:b]))
        lines = [line for line in data[start:end].tobytes().split(b"\n") if line.strip()]
        found[i, 3], found[i, 5] = len(lines) - len(set(lines)), len(lines)
    return found


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and counts of words, characters, symbols and repeats in each whole text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words in three-word windows that stand in the text twice or more.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = flat(batch.column(1))
            found = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *[_counts(data[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in slices(at)]])
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in found.T]], ["doc_id", *COUNTS])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


#: Features of the trees: a name, and how the score may follow it.
FEATURES = {"length": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "line_words": 0, "distinct": 0, "upper": -1, "digits": -1, "marks": -1}


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features from rows of ``COUNTS``: shares and means, so that long and short texts compare."""
    n, chars, symbols, dup, repeat, lines, distinct, upper, digits, marks = np.maximum(counts, 0).astype(float).T
    words, letters = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(n), chars / words, symbols / letters, dup / np.maximum(lines, 1), repeat / words, n / np.maximum(lines, 1), distinct / np.sqrt(words), upper / letters, digits / letters, marks / letters], 1)


def fit_rules(statistics: DataFrame, labels: DataFrame, sample: int = 20000) -> BoostedTrees:
    """Trees that tell documents of quality 1 from those of quality 0, learned from about ``sample`` labelled documents.

    The sample is drawn by a hash of doc_id. Labels that are null don't count.
    """
    rows = statistics.join(quality_labels(labels, sample), "doc_id").select("quality", *COUNTS).collect()
    table = np.array(rows, np.int64).reshape(-1, len(COUNTS) + 1)
    table = table[np.lexsort(table.T)]
    return BoostedTrees(list(FEATURES.values())).fit(features(table[:, 1:]), table[:, 0].astype(float))


def apply_rules(statistics: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The statistics with the trees' ``score`` from 0 to 1."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], 1)
            scores = np.concatenate([np.zeros(0), *[trees.score(features(counts[i : i + 2000])) for i in range(0, len(counts), 2000)]])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    statistics = statistics.select("doc_id", *COUNTS)
    return statistics.mapInArrow(read, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")


def too_short_or_repetitive() -> Column:
    """The fixed limits: fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Which documents the fixed limits and the trees keep."""
    statistics = saved(document_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    scored = apply_rules(statistics, fit_rules(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    failed = too_short_or_repetitive()
    return scored.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & (F.col("score") >= 0.5)).alias("kept"), "score")
