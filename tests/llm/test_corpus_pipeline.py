"""Stages of the corpus on documents whose ids are repeated or missing. All texts are made up."""

import random

import corpus_pipeline
from corpus_pipeline import distinct_documents, documents_without_secrets, good_documents, mixed_documents

KINDS = "doc_id long, text string, n_chars int"


def _texts(rows):
    return sorted((str(r["doc_id"]), r["text"]) for r in rows.collect())


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, a, 0), (1, a, 0), (1, a, 0), (5, b, 0), (None, a, 0), (None, c, 0), (None, c, 0), (7, None, 0)]
    found = distinct_documents(spark, spark.createDataFrame(rows, KINDS).repartition(3), str(tmp_path))
    assert _texts(found) == [("1", a), ("5", b), ("7", None), ("None", c)]


def test_mixing_keeps_documents_without_id(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "one", 3), (None, "two", 3), (None, "three", 5), (None, None, None)], KINDS)
    assert _texts(mixed_documents(spark, docs.where("text is not null"), str(tmp_path))) == [("1", "one"), ("None", "three"), ("None", "two")]
    assert mixed_documents(spark, docs, str(tmp_path)).count() == 4


def _prose(draw, words=60):
    return " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randrange(2, 9))) for _ in range(words)) + "."


def _corpus(spark, folder):
    """Made-up prose, symbols shouted instead of it, a repeated id and a missing one, and columns named like helpers."""
    draw = random.Random(7)
    rows = [(i, _prose(draw) if i % 3 else " ".join("#$%!" for _ in range(60)), 0, "r", "d") for i in range(90)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(60)]
    rows += [(1, rows[0][1], 0, "r", "d"), (None, _prose(draw) + ' password = "Zk3qT9xVb2Lm"', 0, "r", "d"), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row string, doc string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows, spark.read.parquet(f"{folder}/documents.parquet")


def test_a_poor_row_goes_and_a_good_one_of_its_id_stays(spark, tmp_path):
    rows, docs = _corpus(spark, tmp_path)
    kept = good_documents(spark, docs, str(tmp_path))
    wanted = sorted((str(i), t) for i, t, *_ in rows if t and "#$%!" not in t)
    assert _texts(kept.where("text is not null")) == wanted and kept.columns == docs.columns


def test_secrets_are_masked_with_or_without_lengths(spark, tmp_path):
    _, docs = _corpus(spark, tmp_path)
    for own in (docs, docs.drop("n_chars")):
        found = documents_without_secrets(spark, own, str(tmp_path))
        assert found.columns == own.columns and found.count() == own.count()
        (masked,) = found.where("text like '%[secret]%'").collect()
        assert "Zk3q" not in masked["text"] and masked.asDict().get("n_chars", len(masked["text"])) == len(masked["text"])


def test_every_stage_takes_what_the_one_before_leaves(spark, tmp_path):
    _, docs = _corpus(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r["doc_id"] for r in packed}) > 50
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
