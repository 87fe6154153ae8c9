"""How often to use each document, so that the corpus holds given shares of soft domains.

Everything here is DataFrame expressions; only sums over all documents, a few numbers for each domain, reach the
program that drives the job.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.graph import saved
from cadenza.llm.sampling import hash_sample

#: Shares of the tokens that each domain is to have.
TARGETS = {"clean": 0.97, "toxic": 0.01, "poor": 0.02}


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` of labelled documents: toxic, or else clean or poor by their quality. Unlabelled rows go."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def _terms(text: Column) -> Column:
    """The distinct terms of a text: its words in lower case, and marks for how many symbols, capitals and repeats it has."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    per_word = lambda pattern: F.least(F.lit(9), F.floor(8 * F.regexp_count(text, F.lit(pattern)) / F.size(words)))
    fresh = F.floor(10 * F.size(F.array_distinct(words)) / F.size(words))
    marks = [F.concat(F.lit(name), value.cast("string")) for name, value in (("#symbols", per_word(r"[#*$%&|<>!]+")), ("#capitals", per_word(r"\p{Lu}{2,}")), ("#distinct", fresh))]
    return F.array_union(words, F.array(*marks))


def fit_domains(documents: DataFrame, domains: DataFrame, sample: int = 6000, least: float = 40.0) -> tuple[dict[str, float], list[tuple]]:
    """A naive Bayes classifier over which terms a text has and lacks.

    Returns for each domain the log-likelihood of a text with none of the terms, and for each term what having it
    adds in each domain. Learned from the whole texts of about ``sample`` labelled documents, drawn by a hash of
    doc_id. Terms count that are at least three times as common in some domain as overall and depend on the domain by a
    chi-squared sum of at least ``least``.
    """
    chosen = F.broadcast(hash_sample(domains, sample))
    known = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    totals = {r["domain"]: r["n"] for r in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return {}, []
    names, everyone = sorted(totals), sum(totals.values())
    counts = known.select("domain", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"), *[F.count_if(F.col("domain") == name).alias(f"n{i}") for i, name in enumerate(names)])
    off, lift = [], [F.col(f"n{i}") * everyone / (F.col("n") * totals[name]) for i, name in enumerate(names)]
    for i, name in enumerate(names):
        wanted = F.col("n") * (totals[name] / everyone)
        off.append(F.pow(F.col(f"n{i}") - wanted, F.lit(2)) * (1 / wanted + 1 / (totals[name] - wanted + 1)))
    rows = counts.withColumn("off", sum(off[1:], off[0])).where((F.col("off") >= least) & (F.greatest(*lift, F.lit(0.0)) >= 3)).orderBy("term").collect()
    bases, found = {name: math.log(totals[name] / everyone) for name in names}, []
    for row in rows:
        chances = [(row[f"n{i}"] + 0.5) / (totals[name] + 1.0) for i, name in enumerate(names)]
        found.append((row["term"], *[math.log(c / (1 - c)) for c in chances]))
        for name, chance in zip(names, chances):
            bases[name] += math.log(1 - chance)
    return bases, found


def domain_posteriors(documents: DataFrame, bases: dict[str, float], terms: list[tuple]) -> DataFrame:
    """``(row, doc_id, tokens, domains)``: words of each text, and its chance of each domain in the order of ``bases``.

    ``row`` numbers the rows, so that repeated ids stay apart. A null or empty text has no tokens and the chances of a text without terms.
    """
    text = F.coalesce("text", F.lit(""))
    names = list(bases)
    known = F.array(F.lit("")) if not terms else F.split(F.lit(" ".join(t[0] for t in terms)), " ")
    tokens = F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""))
    read = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), tokens.alias("tokens"), F.array_intersect(_terms(text), known).alias("terms"))
    spark = documents.sparkSession
    table = spark.createDataFrame(terms or [("", *[0.0] * len(names))], "term string, " + ", ".join(f"c{i} double" for i in range(len(names))))
    hits = read.select("doc_id", "row", "tokens", F.explode_outer("terms").alias("term")).join(F.broadcast(table), "term", "left")
    sums = hits.groupBy("row", "doc_id", "tokens").agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(len(names))])
    logs = [F.col(f"s{i}") + bases[name] for i, name in enumerate(names)]
    most = F.greatest(*logs, F.lit(-1e300))
    powers = [F.exp(log - most) for log in logs]
    return sums.select("row", "doc_id", F.col("tokens").cast("long").alias("tokens"), F.array(*[p / sum(powers[1:], powers[0]) for p in powers]).alias("domains"))


def fit_rates(posteriors: DataFrame, targets: list[float], most: float = 4.0, rounds: int = 20, near: float = 1e-3) -> Column:
    """The rate of each document as a column of ``(tokens, domains)``: the fit of expected domain tokens to the targets.

    Projected gradient descent on the squared difference, from rates of 1: a round sums the expected tokens of each
    domain over all documents, steps every rate against its gradient, and projects it between 0 and ``most``. All steps add up
    before the projection, so a rate that was cut off can return, and rates stay as near to 1 as the targets allow.
    Steps are scaled by the spread of the domains among documents in use, and halved when one went too far.
    It ends when every domain is within ``near`` of the total, or after ``rounds``.
    """
    free, rate, sums, last, step = F.lit(1.0), F.lit(1.0), np.zeros(len(targets)), math.inf, np.zeros(len(targets))
    share = [F.get("domains", F.lit(i)) for i in range(len(targets))]
    for _ in range(rounds):
        used = F.col("tokens") * F.when((rate > 0) & (rate < most), 1.0).otherwise(0.0)
        pairs = [(i, j) for i in range(len(share)) for j in range(i + 1)]
        row = posteriors.agg(F.sum("tokens"), F.sum(F.col("tokens") * rate * (free - rate / 2)), *[F.sum(F.col("tokens") * rate * s) for s in share], *[F.sum(used * share[i] * share[j]) for i, j in pairs]).first()
        total = row[0] or 0
        if not total:
            return F.lit(1.0)
        over = np.array(row[2 : len(share) + 2], float) - total * np.array(targets)
        if np.abs(over).max() <= near * total:
            break
        cost = row[1] + total * float(sums @ targets)
        if cost > last:
            step = step / 2
            sums = sums - step
        else:
            spread = np.zeros((len(share), len(share)))
            for (i, j), value in zip(pairs, row[len(share) + 2 :]):
                spread[i, j] = spread[j, i] = value
            step, last = np.linalg.solve(spread + np.eye(len(share)) * total * 1e-6, over), cost
            sums = sums + step
        free = 1 - sum((s * float(x) for s, x in zip(share[1:], sums[1:])), share[0] * float(sums[0]))
        rate = F.least(F.lit(most), F.greatest(F.lit(0.0), free))
    return rate


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``(row, doc_id, tokens, domains, rate)``: how many times each document is to be used, on average.

    ``labels``: ``(doc_id, domain)``. ``targets``: the share of all tokens wanted for each domain; domains without a
    labelled document are left out and the others keep their proportions. The expected tokens of all domains add up
    to those of the documents. Without labels or tokens every rate is 1.
    """
    targets = TARGETS if targets is None else targets
    bases, terms = fit_domains(documents, labels.where(F.col("domain").isin(list(targets))))
    bases = bases or {"any": 0.0}
    wanted = [targets.get(name, 1.0) for name in bases]
    posteriors = saved(domain_posteriors(documents, bases, terms))
    return posteriors.withColumn("rate", fit_rates(posteriors, [w / sum(wanted) for w in wanted])).withColumn("domains", F.map_from_arrays(F.array(*[F.lit(n) for n in bases]), "domains"))


def times_used(rates: DataFrame) -> Column:
    """A whole number of uses whose mean is the rate, drawn by a hash of the document."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("use")), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rates["rate"] + draw).cast("int")


def mixed_sources(spark, sf_dir: str) -> DataFrame:
    """The domains of every document and how often to use it to meet the target shares."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    rates = mixing_rates(documents, label_domains(labels))
    return rates.select("doc_id", "tokens", "domains", "rate", times_used(rates).alias("uses"))
