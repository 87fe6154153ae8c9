"""Secrets in texts, found by their format or by how random their characters look.

Everything here is DataFrame expressions. Two character Markov models, one of random strings and one of ordinary
identifiers, score each long token; their log-likelihood ratio tells which of the two it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ASSIGN = r"""(?=[apstAPST])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and the least length of a match. What stands before a run of characters is looked at so that a short
#: run is tried once, not from each of its characters.
FORMATS = (("assign", ASSIGN, 6), ("access", "AKIA[A-Z0-9]{16,}", 20), ("hex", "(?<![0-9a-f])[0-9a-f]{24,}", 24))
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Characters of a token lie between + and z.
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1


def _places(text: Column, pattern: str, kind: str, order: int, group: int, least: int) -> Column:
    """Matches as ``(start, place, end, kind, value)``. The gaps between matches, cut out by the same pattern, give their places."""
    regex = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"), F.regexp_extract_all(text, regex, F.lit(group)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.expr("array()").cast("array<struct<start:int,place:int,end:int,kind:string,value:string>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.char_length(match["gap"])
        end = start + F.coalesce(F.char_length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"))
        fits = F.coalesce(F.char_length(match["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def labelled_strings(documents: DataFrame, sample: int = 5000) -> DataFrame:
    """``(value, random)``: strings known to be random, and words of about ``sample`` documents as ordinary identifiers.

    The random strings are digests in hexadecimal, Base64 and upper-case form. Words next to a known secret format
    are left out. The sample is drawn by a hash of the text, so it is the same for the same documents.
    """
    total = documents.count()
    chosen = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(max(1, total))) < sample)
    words = chosen.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("value"))
    formats = "|".join(pattern for _, pattern, _ in FORMATS[1:])
    plain = words.where(~F.col("value").rlike(formats)).select("value", F.lit(False).alias("random"))
    digest = F.sha2(F.concat(F.lit("random string "), F.col("id").cast("string")), 256)
    kinds = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 40)))
    return plain.union(documents.sparkSession.range(2000).select(F.explode(kinds), F.lit(True)))


def _pairs(value: Column) -> Column:
    """A number for each character of a token with the one after it."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * CODES + b)


def fit_ratios(strings: DataFrame) -> list[float]:
    """For each pair of characters the log of how much likelier random strings continue the first with the second.

    ``strings``: ``(value, random)``. A pair that was seen rarely counts by how common its second
    character is; with no strings at all every ratio is 0.
    """
    pairs = strings.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    seen = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    logs = {}
    for kind in (False, True):
        table = [[seen.get((kind, first * CODES + second), 0) for second in range(CODES)] for first in range(CODES)]
        overall = [sum(column) + 0.5 for column in zip(*table)]
        for first, row in enumerate(table):
            for second, n in enumerate(row):
                logs[kind, first * CODES + second] = math.log((n + 5 * overall[second] / sum(overall)) / (sum(row) + 5))
    return [logs[True, i] - logs[False, i] for i in range(CODES * CODES)]


def find_secrets(documents: DataFrame, ratios: list[float], least: float = 12.0) -> DataFrame:
    """The documents with ``secrets``: spans ``(start, place, end, kind, value)`` in code points, by start and kind.

    Kinds ``assign``, ``access`` and ``hex`` are formats. ``random`` is a token of 20 or more characters, with a
    letter and a digit, whose log-likelihood ratio is at least ``least``, where no format matches. A null or empty
    text has no spans. All columns of the documents stay; one named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    model = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    known = F.concat(*[_places(text, pattern, kind, i, 2 if kind == "assign" else 0, size) for i, (kind, pattern, size) in enumerate(FORMATS)])

    def random(span: Column) -> Column:
        value = span["value"]
        ratio = F.aggregate(_pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(model, pair))
        clear = ~F.exists("_known", lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & clear & (ratio >= least)

    tokens = documents.drop("secrets").withColumns({"_known": known, "_tokens": _places(text, TOKEN, "random", len(FORMATS), 0, 20)})
    return tokens.withColumn("secrets", F.array_sort(F.concat("_known", F.filter("_tokens", random)))).drop("_known", "_tokens")


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every span of ``secrets`` replaced by the mask; overlapping spans share one. A null text stays null."""
    text = F.col("text")

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(done["text"], piece)).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each format, and where all of them stand."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, fit_ratios(labelled_strings(documents))).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
