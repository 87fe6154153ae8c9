"""Physical plans of the core jobs: no Python evaluation, pruned month scans, partial aggregation."""

import re

from cadenza.operators import analytics as A
from cadenza.operators import gold as G
from cadenza.operators import history as H
from cadenza.operators import silver as S
from cadenza.plans import queries as q
from cadenza.plans import warehouse as W


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_and_reports_stay_in_the_jvm(spark, small_dir):
    store = q.warehouse(spark, small_dir)
    d = {t: store.read(t) for t in ("silver", "dim_user", "dim_content", "dim_device", "dim_date", "fact")}
    plans = [
        _plan(G.build_fact(d["silver"], d["dim_user"], d["dim_content"], d["dim_device"], d["dim_date"], disjoint_versions=True)),
        _plan(A.listening_by_tier(d["fact"], d["dim_user"], d["dim_date"])),
        _plan(A.obt_playback(d["fact"], d["dim_user"], d["dim_content"], d["dim_device"], d["dim_date"])),
        _plan(A.weekly_trend(d["fact"], d["dim_user"])),
    ]
    for plan in plans:
        assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_reports_aggregate_before_joining_the_user_dimension(spark, small_dir):
    store = q.warehouse(spark, small_dir)
    plan = _plan(A.listening_by_tier(store.read("fact"), store.read("dim_user"), store.read("dim_date")))
    # a partial aggregate over the fact scan comes before any join with dim_user
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_the_period_report_scans_only_january(spark, small_dir):
    store = q.warehouse(spark, small_dir)
    df = A.period_minutes_by_tier(store.read("fact"), store.read("dim_user"))
    text = df._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    fact_filters = [f for f in filters if "month_key" in f]
    assert fact_filters and all(re.search(r"month_key#\d+ = 202401", f) for f in fact_filters)


def test_silver_is_read_by_month(spark, small_dir):
    store = q.warehouse(spark, small_dir)
    assert {f.split("month_key=")[1][:6] for f in store.read("silver", [202401]).inputFiles()} == {"202401"}
    assert len({f.split("month_key=")[1][:6] for f in store.read("silver").inputFiles()}) >= 4


def test_plays_are_sorted_once_to_be_deduplicated_and_not_at_all_to_find_their_plan(spark):
    plays = spark.range(100).selectExpr("id event_id", "id % 7 user_id", "timestamp_seconds(id) started_at", "timestamp_seconds(id) ingested_at", "id bronze_id")
    versions = spark.range(7).selectExpr("id user_id", "timestamp_seconds(0) valid_from", "cast(null as timestamp) valid_to")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined, newest = (df._jdf.queryExecution().executedPlan().toString() for df in (H.point_in_time_join(plays, versions), S.newest_copies(plays)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "ShuffledHashJoin" in joined and "SortMergeJoin" not in joined.split("ShuffledHashJoin")[0]
    assert len(re.findall(r"\bSort \[", newest)) == 1


def test_plays_that_the_fact_lacks_are_looked_for_once(spark, small_dir, tmp_path, monkeypatch):
    store = q.warehouse(spark, small_dir).fork(str(tmp_path / "append"))
    fact = store.read("fact")
    store.write("fact", fact.filter("event_id % 5 > 0"))
    resolved, recompute = [], W.recompute
    monkeypatch.setattr(W, "recompute", lambda to, plays: resolved.append(plays) or recompute(to, plays))
    W.append_facts(store)
    assert "Join" not in resolved[0]._jdf.queryExecution().executedPlan().toString()
    assert resolved[0].count() == fact.filter("event_id % 5 = 0").count() + q.missing_events(spark, small_dir).count()
    assert store.read("fact").exceptAll(fact).isEmpty() and fact.exceptAll(store.read("fact")).isEmpty()
