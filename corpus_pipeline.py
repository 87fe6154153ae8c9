"""From raw documents to packed training sequences: the stages of a corpus, one after another.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the folder of the source
tables. All but the last return documents with the same columns. ``run`` applies the stages to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.packing import packed_sequences
from cadenza.llm.secrets import find_secrets, fit_ratios, labelled_strings, mask_secrets
from cadenza.llm.shingle_join import similar_documents
from cadenza.llm.source_mixing import label_domains, mixing_rates, times_used
from cadenza.llm.subword_classifier import accepted, fit_quality
from cadenza.session import job_dir


def _labels(spark, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def good_documents(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject. Each row goes by its own text, whatever its doc_id."""
    return accepted(docs, fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), _labels(spark, sf_dir)))


def distinct_documents(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of near duplicates. Texts without words all stay.

    Rows are told apart by a number, as a doc_id can be null or stand on several rows. The numbers are written with the
    rows, because a second reading could number them in another way.
    """
    folder = job_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def documents_without_secrets(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask where a secret stood. ``n_chars``, if there, follows the text."""
    rows = docs.select("text", F.struct("*").alias("doc"))
    masked = mask_secrets(find_secrets(rows, fit_ratios(labelled_strings(docs))))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return masked.select(*[new.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def mixed_documents(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target shares of the domains ask for: some go, some come more than once.

    Documents without doc_id go by a hash of their text, made negative to stay apart from usual ids.
    """
    name = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(2**63))))
    rows = docs.select(name.alias("name"), F.struct("*").alias("doc"))
    rates = mixing_rates(rows.select(F.col("name").alias("doc_id"), "doc.text"), label_domains(_labels(spark, sf_dir)))
    uses = rates.groupBy(F.col("doc_id").alias("name")).agg(F.max(times_used(rates)).alias("uses"))
    return rows.join(uses, "name").select("doc", F.explode(F.array_repeat(F.lit(1), F.col("uses")))).select("doc.*")


def training_sequences(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the packed sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("packing", training_sequences),
]


def run(spark, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage's result is written to the shared folder and read by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
