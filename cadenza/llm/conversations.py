"""Repair of the turn structure of conversations, at the least cost.

After repair a conversation is empty, or an optional system turn and then user and assistant by turns. Faulty turns are
marked by Spark. Each conversation's marks, one letter a turn, then go through a depth-first branch-and-bound search for
the cheapest edits. Turns pass through the tasks in order, one batch at a time; of a long conversation a task holds only
the letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.graph import saved

DELETE, INSERT, REROLE = 3, 2, 2
#: After nothing, a system turn, a user turn, an assistant turn: what role may follow, and what stands after it.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DUE = "uuau"
_ROLES = {"u": "user", "a": "assistant"}


def suffix_bounds(turns: str, faults: str) -> list[tuple[float, float, float, float]]:
    """For each turn the least that it and the later ones can cost, after nothing, a system, a user and an assistant turn.

    It is what they do cost, but for one thing: the bound lets a conversation end after its system turn.
    """
    start, user, assistant = 0, 0, 2
    found = [(start, user, assistant, user)]
    for role, fault in zip(reversed(turns), reversed(faults)):
        keep = inf if fault in "bd" else int(fault == "t")
        start = min(DELETE + start, keep + (user if role == "s" else assistant if role == "u" else REROLE + assistant), keep + REROLE + assistant)
        user, assistant = min(DELETE + user, keep + assistant + REROLE * (role != "u")), min(DELETE + assistant, keep + user + REROLE * (role != "a"))
        user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
        start = min(start, INSERT + assistant)
        found.append((start, user, assistant, user))
    return found[::-1]


def cheapest_edits(turns: str, faults: str) -> tuple[int, str]:
    """The cheapest repair of a conversation and, of equals, the first in ASCII order: its cost, and a letter for each edit.

    ``turns`` has the first letter of each role, ``faults`` one of b(lank), d(uplicate), t(runcated) or ``-``. Edits are
    K(eep), R(erole), D(elete), which blank and duplicate turns need, and I(nsert). Prefixes are tried in ASCII order. One
    goes no further if, with the bound for the rest, it can't beat the cheapest repair so far, or if an earlier one was at
    the same turn with the same role before it for no more. The search is over when no prefix is left.
    """
    bounds = suffix_bounds(turns, faults)
    # Where the bound ends after a system turn, a user and an assistant turn still have to be inserted.
    best, best_edits = bounds[0][0] + 2 * INSERT + 1, ""
    tried: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, 0, 0, 0, "")]
    while stack:
        at, last, cost, depth, edit = stack.pop()
        edits[max(0, depth - 1) :] = edit
        if cost + bounds[at][last] >= best or tried.get((at, last), inf) <= cost:
            continue
        tried[at, last] = cost
        if at == len(turns) and last in (0, 3):
            best, best_edits = cost, "".join(edits)
            continue
        due = _NEXT[last][_DUE[last]]
        if at < len(turns):
            if faults[at] not in "bd":
                extra = int(faults[at] == "t")
                stack.append((at + 1, due, cost + REROLE + extra, depth + 1, "R"))
                if turns[at] in _NEXT[last]:
                    stack.append((at + 1, _NEXT[last][turns[at]], cost + extra, depth + 1, "K"))
        stack.append((at, due, cost + INSERT, depth + 1, "I"))
        if at < len(turns):
            stack.append((at + 1, last, cost + DELETE, depth + 1, "D"))
    return best, best_edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], f.type) for i, f in enumerate(schema)], schema=schema)
            held = []
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], f.type) for i, f in enumerate(schema)], schema=schema)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_plans(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` of each conversation in ``numbered_turns``."""
    spoken = turns.where("role is not null")
    first = spoken.groupBy("conv_id", "role", F.md5("text").alias("same")).agg(F.min(F.struct("turn", "row")).alias("first")).select("first.row", F.lit(True).alias("first"))
    blank, ends = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = turns.join(first, "row", "left").select(
        "conv_id", "turn", "row", F.substring("role", 1, 1).alias("role"),
        F.when(blank, "b").when(F.col("first").isNull(), "d").when(~ends, "t").otherwise("-").alias("fault"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                roles, faults, lowest, last, distinct = [], bytearray(), None, None, 0
                for _, turn, _, role, fault in own:
                    if role is None:
                        continue
                    roles.append(role or " ")
                    faults += fault.encode()
                    if turn is not None and turn != last:
                        lowest, last, distinct = turn if lowest is None else lowest, turn, distinct + 1
                letters, marks = "".join(roles), faults.decode()
                illegal = len(letters) - 1 - sum(a + b in ("su", "ua", "au") for a, b in zip(letters, letters[1:])) if letters else 0
                gaps = last - lowest + 1 - distinct if distinct else 0
                yield conv_id, gaps, *[marks.count(x) for x in "bdt"], illegal, *cheapest_edits(letters, marks)

        yield from _batches(plans(), pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string())]))

    kinds = ", ".join(f"{name} long" for name in ("conv_id", *_COUNTS))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "row").mapInArrow(read, f"{kinds}, audit string")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with a number, ``row``, that keeps turns of one place in the order of the table. Null texts are one space.

    So are null roles, but for ``lost`` rows, which keep none.
    """
    role = F.when(~F.coalesce("lost", F.lit(False)), F.coalesce("role", F.lit(" ")))
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.coalesce("text", F.lit(" ")).alias("text")]
    return saved(conversations.select(*columns, F.monotonically_increasing_id().alias("row")))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after repair, in order within their partition.

    Inserted turns have no text. Each conversation's edits come first, then its turns, so nothing is joined.
    """
    none = F.lit(None)
    edits = plans.select("conv_id", "audit", none.cast("long").alias("turn"), none.cast("long").alias("row"), none.cast("string").alias("role"), none.cast("string").alias("text"))
    both = edits.unionByName(turns.where("role is not null").withColumn("audit", none.cast("string")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                last = place = 0
                for edit in next(own)[1]:
                    if edit == "D":
                        next(own)
                        continue
                    role, text = _ROLES[_DUE[last]], ""
                    if edit != "I":
                        *_, old, text = next(own)
                        role = old if edit == "K" else role
                    yield conv_id, place, role, text
                    last, place = _NEXT[last][role[0]], place + 1

        yield from _batches(repaired(), pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    order = ("conv_id", F.col("audit").isNull(), "turn", "row")
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(read, "conv_id long, place long, role string, text string")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation's faults, the cost and the letters of its repair, and a digest of the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text`` and may have a boolean ``lost``: true on a row that
    stands for a turn known to be lost, so that a conversation without any other turn is still reported. Turns count by ``turn``, nulls first; those of one turn keep the order of
    the table. ``gaps`` are missing turn numbers, ``illegal`` neighbours that the structure forbids. The digest is the
    SHA-256 of ``role:text`` of the repaired turns, one a line, taken turn by turn, so that no conversation is held whole.
    """
    if "lost" not in conversations.columns:
        conversations = conversations.withColumn("lost", F.lit(False))
    turns = numbered_turns(conversations)
    plans = saved(repair_plans(turns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
                digest = hashlib.sha256()
                for _, place, role, text in own:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        yield from _batches(digests(), pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())]))

    digests = repaired_turns(turns, plans).mapInArrow(read, "of long, repaired_sha256 string")
    joined = plans.join(digests, plans["conv_id"].eqNullSafe(digests["of"]), "left")
    return joined.drop("of").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
