"""Queries whose output has open values (ids, load times) or is approximate.

Each is checked by an exact round trip, by the reference SQL on its
deterministic columns, or against a brute-force computation.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cadenza.plans import queries as q
from cadenza.plans import queries_sql as sql
from cadenza.streaming import jobs as streaming
from oracle import diff, duck_with_warehouse, rows_of_duck

SILVER_COLUMNS = "event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source, is_late, ingested_at"


@pytest.fixture(scope="module")
def con(spark, small_dir):
    return duck_with_warehouse(spark, small_dir)


def test_landing_round_trips_every_play(spark, small_dir):
    bronze = q.land_playback_batch(spark, small_dir)
    source = spark.read.parquet(f"{small_dir}/playback_events.parquet")
    assert bronze.count() == source.count()
    assert bronze.select("bronze_id").distinct().count() == bronze.count()
    back = bronze.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("content_id").cast("long").alias("content_id"),
        F.col("device_id").cast("long").alias("device_id"),
        "session_id",
        F.col("started_at").cast("timestamp").alias("started_at"),
        F.col("ms_played").cast("int").alias("ms_played"),
        (F.col("completed") == "true").alias("completed"),
        "source",
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
    row = bronze.filter(F.col("raw_payload").isNotNull()).first()
    payload = json.loads(row["raw_payload"])
    assert set(payload) == {"event_id", "user_id", "content_id", "started_at", "ms_played"}
    assert payload["event_id"] == int(row["event_id"])
    assert row["source_system"] == "mobile_app" and row["source_file"].startswith("plays_")
    delays = bronze.select((F.unix_micros("ingested_at") - F.unix_micros(F.col("started_at").cast("timestamp"))).alias("d"))
    assert {r["d"] for r in delays.distinct().collect()} == {3_600_000_000}


def test_raw_append_keeps_everything_and_numbers_in_delivery_order(spark, small_dir):
    from cadenza.plans import warehouse as W
    from cadenza.sources.readers import Sources

    sources = Sources(spark, small_dir)
    store = q.fresh_store(spark, "append-test")
    W.land_playback(store, sources.playback_events)
    landed = {r[0] for r in store.read("bronze").select("bronze_id").collect()}
    parts = W.append_deliveries(store, sources.raw_deliveries)
    appended = store.read_parts("bronze", parts).select("bronze_id", "event_id", "ingested_at").collect()
    raw = sources.raw_deliveries.orderBy("delivery_id").select("event_id", "ingested_at").collect()
    assert store.read("bronze").count() == len(landed) + len(raw)
    by_id = sorted(appended, key=lambda r: r["bronze_id"])
    assert min(r["bronze_id"] for r in appended) > max(landed)
    assert [(r["event_id"], r["ingested_at"]) for r in by_id] == [(r["event_id"], r["ingested_at"]) for r in raw]
    assert len({r["bronze_id"] for r in appended}) == len(appended)
    assert q.append_raw_deliveries(spark, small_dir).count() == len(landed) + len(raw)


@pytest.mark.parametrize("name", ["silver_load", "merge_insert_only", "silver_load_rerun"])
def test_silver_loads_match_the_reference_apart_from_load_time(spark, small_dir, con, name):
    result = getattr(q, name)(spark, small_dir).drop("silver_loaded_at")
    assert result.filter(F.col("event_id").isNull()).count() == 0
    if name == "silver_load":
        statement = "WITH " + sql.SILVER_CTES + f"\nSELECT {SILVER_COLUMNS} FROM silver"
    else:
        statement = "WITH " + sql.TWO_LOAD_SILVER_CTES + f"\nSELECT {SILVER_COLUMNS} FROM silver2"
    assert diff(result.select(*[c.strip() for c in SILVER_COLUMNS.split(",")]), con, statement) is None


def test_streamed_silver_equals_the_second_load(spark, small_dir, con):
    result = streaming.streaming_silver_ingest(spark, small_dir).select(*[c.strip() for c in SILVER_COLUMNS.split(",")])
    statement = "WITH " + sql.TWO_LOAD_SILVER_CTES + f"\nSELECT {SILVER_COLUMNS} FROM silver2"
    assert diff(result, con, statement) is None


def test_gate_cast_and_flag_keep_every_gated_row(spark, small_dir, con):
    gated = q.quality_gate(spark, small_dir)
    cast = q.cast_events(spark, small_dir)
    flagged = q.flag_late(spark, small_dir)
    n = rows_of_duck(con, "WITH " + sql._CANDIDATES[1:] + "\nSELECT count(*) FROM candidates")[0][0][1]
    assert gated.count() == cast.count() == flagged.count() == int(n)
    statement = "WITH " + sql._CANDIDATES[1:] + """
SELECT event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source, ingested_at,
       epoch_us(ingested_at) - epoch_us(started_at) > 86400000000 AS is_late FROM candidates"""
    assert diff(flagged.drop("bronze_id"), con, statement) is None


def test_applied_plan_changes_match_the_reference_apart_from_new_ids(spark, small_dir, con):
    applied = q.apply_plan_changes(spark, small_dir)
    ids = [r[0] for r in applied.select("subscription_id").collect()]
    assert len(ids) == len(set(ids))
    statement = "WITH " + sql.APPLIED_SUBSCRIPTIONS_CTES + "\nSELECT user_id, plan_id, started_at, ended_at, status FROM applied"
    assert diff(applied.drop("subscription_id"), con, statement) is None


def test_approximate_listeners_are_within_five_percent(spark, small_dir, con):
    approx = {(r["plan_code"], r["year"], r["month"]): (r["listeners_approx"], r["plays"]) for r in q.approx_listeners_by_tier(spark, small_dir).collect()}
    exact = con.execute(
        """SELECT du.plan_code, dt.year, dt.month, count(DISTINCT du.user_id), sum(f.play_count)
             FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk JOIN dim_date dt ON dt.date_key = f.date_key GROUP BY 1, 2, 3"""
    ).fetchall()
    assert len(exact) == len(approx)
    for code, year, month, listeners, plays in exact:
        got, got_plays = approx[(code, int(year), int(month))]
        assert abs(got - listeners) <= 0.05 * listeners and got_plays == plays


def test_play_length_quantiles_are_order_statistics_within_tolerance(spark, small_dir, con):
    got = {r["plan_code"]: r for r in q.approx_play_length_quantiles(spark, small_dir).collect()}
    values = con.execute(
        "SELECT du.plan_code, list(f.minutes_played ORDER BY f.minutes_played) FROM fact f JOIN dim_user du ON du.user_sk = f.user_sk GROUP BY 1"
    ).fetchall()
    for code, sorted_values in values:
        n = len(sorted_values)
        row = got[code]
        assert row["plays"] == n
        for label, quant in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = row[label]
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
            assert ranks, (code, label)
            target = quant * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def test_top_content_counts_are_exact_and_complete(spark, small_dir, con):
    got = q.approx_top_content(spark, small_dir).collect()
    exact = con.execute(
        "SELECT dc.content_id, count(*) AS n FROM fact f JOIN dim_content dc ON dc.content_sk = f.content_sk GROUP BY 1 ORDER BY n DESC, 1"
    ).fetchall()
    counts = dict(exact)
    assert len(got) == min(20, len(exact))
    assert all(counts[r["content_id"]] == r["plays_approx"] for r in got)
    twentieth = exact[min(20, len(exact)) - 1][1]
    listed = {r["content_id"] for r in got}
    assert all(cid in listed for cid, n in exact if n > twentieth)


def test_constraint_counts_are_clean_on_keys_and_fire_on_damage(spark, small_dir):
    from cadenza.operators.quality import constraint_violations

    rules = {r["rule"]: r["violations"] for r in q.check_constraints(spark, small_dir).collect()}
    for key_rule in ("silver.pk", "history.pk", "dim_user.pk", "dim_content.pk", "dim_device.pk", "dim_date.pk", "fact.pk"):
        assert rules[key_rule] == 0
    for fk in ("fact.fk.dim_user", "fact.fk.dim_content", "fact.fk.dim_date", "fact.fk.dim_device"):
        assert rules[fk] == 0
    store = q.warehouse(spark, small_dir)
    fact = store.read("fact")
    damaged = fact.unionByName(fact.limit(3)).unionByName(fact.limit(2).withColumn("user_sk", F.lit(None).cast("int")))
    fired = {r["rule"]: r["violations"] for r in constraint_violations({"fact": damaged, "dim_user": store.read("dim_user")}).collect()}
    assert fired["fact.pk"] >= 6 and fired["fact.not_null"] == 2 and fired["fact.fk.dim_user"] == 2


def test_quality_suite_summarises_each_check(spark, small_dir):
    summary = {r["check_name"]: (r["failures"], r["passed"]) for r in q.data_quality_suite(spark, small_dir).collect()}
    assert set(summary) == set(q.DQ_CHECKS)
    assert summary["missing_events"][0] == q.missing_events(spark, small_dir).count()
    assert summary["check_grain"] == (0, True)
    recon = q.reconcile_counts(spark, small_dir).first()
    assert summary["reconcile_counts"][0] == abs(recon["difference"])
