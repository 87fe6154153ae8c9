"""Data-quality, history and reconciliation checks.

Each check returns the offending rows, so an empty result means clean;
``reconcile_counts`` always returns its one row. ``constraint_violations``
counts every declared key, not-null, length, range and reference rule of the
clean and star tables, so that a load can be blocked before it writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAIN = ["event_id", "started_at"]


def check_grain(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def check_foreign_keys(fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose user, content or date key has no dimension row; a NULL key counts as missing."""
    rows = fact.select("event_id", "user_sk", "content_sk", "date_key")
    users = dim_user.select("user_sk", F.lit(True).alias("_u")).dropDuplicates(["user_sk"])
    content = dim_content.select("content_sk", F.lit(True).alias("_c")).dropDuplicates(["content_sk"])
    dates = F.broadcast(dim_date.select("date_key", F.lit(True).alias("_d")).dropDuplicates(["date_key"]))
    joined = rows.join(users, "user_sk", "left").join(content, "content_sk", "left").join(dates, "date_key", "left")
    return joined.filter(F.col("_u").isNull() | F.col("_c").isNull() | F.col("_d").isNull()).select("event_id")


def check_ranges(fact: DataFrame) -> DataFrame:
    negative = (F.col("minutes_played") < 0) | (F.col("play_count") < 0) | (F.col("completed_plays") < 0)
    return fact.filter(F.coalesce(negative, F.lit(False))).select("event_id")


def check_freshness(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """One row when the newest start in silver differs from the newest in the fact (none if either is empty)."""
    one = silver.sparkSession.range(1)
    both = one.select(
        silver.agg(F.max("started_at")).scalar().alias("silver_max"),
        fact.agg(F.max("started_at")).scalar().alias("fact_max"),
    )
    return both.filter(F.col("silver_max") != F.col("fact_max"))


def check_required(fact: DataFrame) -> DataFrame:
    missing = F.lit(False)
    for c in ("user_sk", "content_sk", "date_key", "started_at", "minutes_played"):
        missing = missing | F.col(c).isNull()
    return fact.filter(missing).select("event_id")


def check_one_current(history: DataFrame) -> DataFrame:
    return (
        history.groupBy("user_id")
        .agg(F.count_if(F.col("is_current")).alias("current_rows"))
        .filter(F.col("current_rows") != 1)
    )


def check_overlaps(history: DataFrame) -> DataFrame:
    """Every ordered pair (a, b) of one user's versions with a.valid_from < b.valid_from that overlap.

    a overlaps b when a is open or ends after b starts. This is an equi-join on
    user_id with an inequality residual: its cost per user is versions squared,
    and users hold only a handful of versions.
    """
    a = history.select("user_id", F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    b = history.select("user_id", F.col("valid_from").alias("b_from"))
    cond = (F.col("a_from") < F.col("b_from")) & (F.col("a_to").isNull() | (F.col("a_to") > F.col("b_from")))
    return a.join(b, "user_id").filter(cond).select("user_id", "a_from", "b_from")


def check_fact_coverage(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Fact rows outside the validity interval of the version their user key points to."""
    versions = dim_user.select("user_sk", "valid_from", "valid_to")
    outside = (F.col("started_at") < F.col("valid_from")) | (
        F.col("valid_to").isNotNull() & (F.col("started_at") >= F.col("valid_to"))
    )
    return fact.select("event_id", "started_at", "user_sk").join(versions, "user_sk").filter(outside).select(
        "event_id", "started_at"
    )


def reconcile_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    one = silver.sparkSession.range(1)
    both = one.select(
        silver.agg(F.count(F.lit(1))).scalar().alias("silver_rows"),
        fact.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
    )
    return both.withColumn("difference", F.col("silver_rows") - F.col("fact_rows"))


def missing_events(silver: DataFrame, fact: DataFrame) -> DataFrame:
    return silver.select("event_id", "user_id", "started_at").join(fact.select("event_id"), "event_id", "left_anti")


# ---------------------------------------------------------------- declared constraints
class Contract:
    """Declared rules of one table: key columns, nullable columns, text lengths, checks."""

    def __init__(
        self,
        name: str,
        key: list[str],
        nullable: Iterable[str] = (),
        lengths: dict[str, int] | None = None,
        checks: dict[str, Callable[[], Column]] | None = None,
    ):
        self.name = name
        self.key = key
        self.nullable = set(nullable)
        self.lengths = lengths or {}
        self.checks = checks or {}


CONTRACTS = {
    "silver": Contract(
        "silver",
        ["event_id"],
        nullable=["device_id", "silver_loaded_at"],
        lengths={"source": 20},
        checks={"ms_played": lambda: F.col("ms_played") >= 0},
    ),
    "history": Contract(
        "history",
        ["user_id", "valid_from"],
        nullable=["country", "valid_to"],
        lengths={"country": 2, "plan_code": 30},
        checks={"valid_to": lambda: F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))},
    ),
    "dim_user": Contract("dim_user", ["user_sk"], nullable=["country", "valid_to"]),
    "dim_content": Contract(
        "dim_content",
        ["content_sk"],
        nullable=["artist_name"],
        lengths={"title": 300, "content_type": 20, "artist_name": 200},
        checks={"duration_seconds": lambda: F.col("duration_seconds") > 0},
    ),
    "dim_device": Contract(
        "dim_device", ["device_sk"], nullable=["os_version"], lengths={"device_type": 20, "os_version": 50}
    ),
    "dim_date": Contract("dim_date", ["date_key"]),
    "fact": Contract("fact", ["event_id", "started_at"], nullable=["device_sk"]),
}


def row_rule_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Counts of not-null, length and check violations of one table, in a single aggregate pass."""
    required = [c for c in df.columns if c not in contract.nullable and c != "month_key"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count_if(any_null).alias(f"{contract.name}.not_null")]
    for c, limit in contract.lengths.items():
        aggs.append(F.count_if(F.coalesce(F.char_length(c) > limit, F.lit(False))).alias(f"{contract.name}.{c}.length"))
    for c, ok in contract.checks.items():
        aggs.append(F.count_if(~F.coalesce(ok(), F.lit(True))).alias(f"{contract.name}.{c}.check"))
    wide = df.agg(*aggs)
    names = [f"`{a}`" for a in wide.columns]
    stack = ", ".join(f"'{n[1:-1]}', {n}" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)")


def key_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows whose key value occurs more than once (NULL keys group together)."""
    dup = df.groupBy(*contract.key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(f"{contract.name}.pk").alias("rule"), "violations"
    )


def reference_violations(fact: DataFrame, dim: DataFrame, key: str, rule: str, *, skip_null: bool = False) -> DataFrame:
    keys = dim.select(key).distinct()
    rows = fact.select(key)
    if skip_null:
        rows = rows.filter(F.col(key).isNotNull())
    missing = rows.join(keys, key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its number of offending rows (0 when clean).

    ``tables`` maps silver, history, dim_user, dim_content, dim_device,
    dim_date and fact to DataFrames; missing tables are skipped.
    """
    parts = []
    for name, contract in CONTRACTS.items():
        if name not in tables:
            continue
        df = tables[name]
        parts.append(key_violations(df, contract))
        parts.append(row_rule_counts(df, contract))
    if "fact" in tables:
        fact = tables["fact"]
        for dim, key, skip in (
            ("dim_user", "user_sk", False),
            ("dim_content", "content_sk", False),
            ("dim_date", "date_key", False),
            ("dim_device", "device_sk", True),
        ):
            if dim in tables:
                parts.append(reference_violations(fact, tables[dim], key, f"fact.fk.{dim}", skip_null=skip))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("rule").cast("string"), F.col("violations").cast("long"))
