"""Merkle proofs, repeated passages and repaired conversations against plain versions. All rows are made up."""

import itertools
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.llm.conversations import cheapest_edits, repaired_conversations
from cadenza.llm.manifest import folded, row_digest, with_proofs
from cadenza.llm.passages import without_repeated_passages


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_every_row_has_a_proof_that_fails_once_the_row_is_changed(spark):
    sizes = {None: 4, "a": 1, "b": 2200, "é": 10}
    rows = [(source, i, f"{source}{i}", "kept") for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, id long, text string, size string").repartition(5)
    digest = lambda text: row_digest(F.col("id"), text)
    known = with_proofs(table.withColumns({"leaf": digest(F.col("text")), "changed": digest(F.concat("text", F.lit(" ")))}), "source", "id")
    found = known.select("*", folded(F.col("leaf"), F.col("path")).alias("same"), folded(F.col("changed"), F.col("path")).alias("other")).collect()
    leaf = lambda source, i: _digest(f"{len(str(i))}:{i}{len(f'{source}{i}'.encode())}:{source}{i}")
    roots = {source: _root([leaf(source, i) for i in range(n)]) for source, n in sizes.items()}
    root = _root(list(roots.values()))
    assert len(found) == len(rows) and {r["size"] for r in found} == {"kept"}
    assert all((r["leaf"], r["subroot"], r["root"], r["same"]) == (leaf(r["source"], r["id"]), roots[r["source"]], root, root) and r["other"] != root for r in found)


def test_manifest_of_nothing_and_of_repeated_and_missing_ids(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, None)], "source string, id long").withColumn("leaf", row_digest(F.col("id")))
    assert with_proofs(table.where("false"), "source", "id").count() == 0
    found = with_proofs(table, "source", "id").select("root", folded(F.col("leaf"), F.col("path")).alias("same")).collect()
    assert len(found) == 4 and all(r["root"] == r["same"] for r in found)


def _plain_passages(rows, width):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    times = Counter(tuple(words[i : i + width]) for words in texts for i in range(len(words) - width + 1))
    found = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {j for i in range(len(words) - width + 1) if times[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize(("width", "part_bytes"), [(35, 1 << 20), (5, 700)])
def test_repeated_passages_go_wherever_they_stand(spark, documents, nothing, rows, width, part_bytes):
    found = without_repeated_passages(documents, width, part_bytes).collect()
    assert sorted(map(tuple, found), key=str) == _plain_passages(rows, width)
    assert without_repeated_passages(nothing).count() == 0


def test_passages_of_documents_that_arrive_in_another_order_each_time(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(i // 2, f"{' '.join(f'w{i}x{j}' for j in range(i % 7))} {passage if i % 3 else ''} end{i}") for i in range(60)]

    def shuffled(batches):
        for batch in batches:
            order = list(range(batch.num_rows))
            random.SystemRandom().shuffle(order)
            yield batch.take(pa.array(order))

    schema = "doc_id long, text string"
    documents = spark.createDataFrame(rows, schema).coalesce(1).mapInArrow(shuffled, schema)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = without_repeated_passages(documents, 9, 900).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(map(tuple, found), key=str) == _plain_passages(rows, 9)


def test_passages_of_few_different_words(spark):
    draw = random.Random(2)
    rows = [(i % 50, " ".join(draw.choice("ab" if i % 2 else "abcdefgh") for _ in range(draw.randrange(60)))) for i in range(60)]
    for width in (2, 9, 20):
        found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), width, 900).collect()
        assert sorted(map(tuple, found), key=str) == _plain_passages(rows, width)


def _all_edits(turns, faults):
    """The best of all repairs of up to two inserted turns in one place, by trying them all."""
    found = []
    for edits in itertools.product(*[["D", "K", "R"]] * len(turns)):
        for inserted in itertools.product(range(3), repeat=len(turns) + 1):
            roles, cost, audit = "", 2 * sum(inserted), ""
            for turn, fault, edit, more in zip([*turns, ""], [*faults, ""], [*edits, ""], inserted):
                audit += "I" * more + edit
                roles += "?" * more + {"D": "", "K": turn, "R": "?"}.get(edit, "")
                cost += {"D": 3, "K": 0, "R": 2, "": 0}[edit] + (edit in ("K", "R") and {"t": 1, "b": 99, "d": 99}.get(fault, 0))
            if re.fullmatch(r"(s?([u?][a?])+)?", roles):
                found.append((cost, audit))
    return min(found)


def test_repairs_are_the_cheapest_and_first_of_equals():
    draw = random.Random(3)
    for _ in range(150):
        turns = "".join(draw.choice("suax" if draw.random() < 0.3 else "ua") for _ in range(draw.randrange(5)))
        faults = "".join(draw.choice("--tbd") for _ in turns)
        assert cheapest_edits(turns, faults) == _all_edits(turns, faults)
    assert cheapest_edits("ua" * 20_000, "-" * 40_000) == (0, "K" * 40_000)


def test_conversations_with_missing_and_repeated_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (1, 3, "user", "Hi."), (2, None, None, None), (None, 5, "user", "So?"), (None, None, "system", "Be kind.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repaired_conversations(table).collect()}
    assert found == {
        1: (2, 0, 1, 1, 0, 4, "KKD", _digest("user:Hi.\nassistant:Yes")),
        2: (0, 1, 0, 0, 0, 3, "D", _digest("")),
        None: (0, 0, 0, 0, 0, 2, "KKI", _digest("system:Be kind.\nuser:So?\nassistant:")),
    }
    lost = table.limit(1).select("conv_id", F.lit(None).cast("long").alias("turn"), "role", "text", F.lit(True).alias("lost"))
    assert [tuple(r) for r in repaired_conversations(lost).collect()] == [(1, 0, 0, 0, 0, 0, 0, "", _digest(""))]
    assert repaired_conversations(table.where("false")).count() == 0
