"""Token sequences of a fixed length, filled with whole documents as tightly as best fit allows.

The plan is made over the histogram of lengths, never over documents: a step places all pieces of one length at
once. Documents then take planned slots by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from threading import Timer
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.graph import saved


class Encoder:
    """Token ids of texts as little-endian bytes. Words between white space are tokenized once and then remembered.

    For tokenizers that split at white space and drop it, a text's ids are those of its words in a row. The process may
    live on for other work, so the words are forgotten some seconds after the last text.
    """

    def __init__(self, path: str, remembered: int = 300_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remembered, self.ids, self.older = Tokenizer.from_file(path), remembered, {}, {}
        self.timer = Timer(0, self.forget)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        self.timer.cancel()
        words = [text.split() for text in texts]
        if len(self.ids) > self.remembered:
            self.ids, self.older = {}, self.ids
        ids, older = self.ids, self.older
        new = {word for own in words for word in own if word not in ids}
        ids.update((word, older[word]) for word in new if word in older)
        new = [word for word in new if word not in ids]
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            ids[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join([ids[word] for word in own]) for own in words]

    def rest(self, seconds: float = 5.0) -> None:
        """Forget the words unless a text comes within ``seconds``. A running ``encode`` keeps what it uses."""
        self.timer.cancel()
        self.timer = Timer(seconds, self.forget)
        self.timer.daemon = True
        self.timer.start()

    def forget(self) -> None:
        self.ids, self.older = {}, {}


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process; Spark's workers run many tasks, which then share the remembered words."""
    return Encoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut where longer than ``capacity``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_encoder, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), own_encoder.encode(pc.fill_null(part.column(1).cast(pa.binary()), b"").to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, crc32(own)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])
        own_encoder.rest()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths: ``(length, first_rank, end_rank, each, first_sequence, place)``.

    The pieces of a length with ranks from ``first_rank`` on take sequences from ``first_sequence`` on, ``each`` to a
    sequence, one after another from ``place``. The number of rows depends on ``capacity``, not on the counts.
    """
    free: dict[int, list[tuple[int, tuple]]] = {}
    sizes: list[int] = []

    def put(left: int, n: int, held: tuple) -> None:
        if left not in free:
            free[left] = []
            insort(sizes, left)
        free[left].append((n, held))

    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                left, n, held = capacity, count, ()
            else:
                left = sizes[at]
                n, held = free[left].pop()
                if not free[left]:
                    del free[left], sizes[at]
            each = min(left // length, count)
            used = min(n, count // each)
            put(left - each * length, used, (*held, (length, each)))
            if used < n and held:
                put(left, n - used, held)
            count -= used * each
    slots, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for left in sizes:
        for n, held in free[left]:
            place = 0
            for length, each in held:
                slots.append((length, ranks[length], ranks[length] + n * each, each, sequence, place))
                ranks[length] += n * each
                place += each * length
            sequence += n
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: where each of them goes. Sequences have no gaps before their end.

    Ranks within a length come from counts of its parts, so a length that many pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    names = "length long, _first long, _end long, _each long, _sequence long, _place long"
    slots = F.broadcast(spark.createDataFrame(plan_slots(histogram, capacity), names))
    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1).join(counts.drop("_n"), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(slots, "length").where("_rank >= _first and _rank < _end").withColumn("_rank", F.col("_rank") - F.col("_first"))
    sequence = F.col("_sequence") + F.floor(F.col("_rank") / F.col("_each"))
    return placed.withColumns({"sequence_id": sequence.cast("long"), "offset": F.col("_place") + F.col("_rank") % F.col("_each") * F.col("length")}).select(*[c for c in pieces.columns if c != "_part"], "sequence_id", "offset")


def packed_sequences(documents: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    ``tokenizer``: file of a tokenizer that drops white space; ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``
    if not given. Null and empty texts are the end id alone. Rows of one doc_id are packed each on its own.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(token_pieces(documents, path, capacity, end_id)), capacity)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
