"""Each data check finds the damage made for it here, and nothing else."""

import datetime as dt
from decimal import Decimal

import pytest

from cadenza.functions.skew import hot_keys
from cadenza.operators import gold as G
from cadenza.operators import history as H
from cadenza.operators import quality as Q
from cadenza.plans import queries as q
from cadenza.plans import warehouse as W
from cadenza.sources.readers import Sources
from cadenza.sources.schemas import FACT_WITH_MONTH, HISTORY
from cadenza.sources.store import Change

UTC = dt.timezone.utc


def day(d, month=1):
    return dt.datetime(2024, month, d, tzinfo=UTC)


def play(event_id, started=day(5), user=1, content=1, date=20240105, minutes="1.00", plays=1, completed=1):
    return event_id, started, user, content, None, date, minutes and Decimal(minutes), plays, completed, 202401


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, day(1), day(10)), (2, day(10), None)], "user_sk int, valid_from timestamp, valid_to timestamp")


def facts(spark, *rows):
    return spark.createDataFrame(rows, FACT_WITH_MONTH)


def ids(rows):
    return sorted(r["event_id"] for r in rows.collect())


def test_grain_finds_only_a_repeated_event_and_start(spark):
    found = Q.check_grain(facts(spark, play(1), play(1), play(2), play(2, day(6)))).collect()
    assert [(r["event_id"], r["count"]) for r in found] == [(1, 2)]


def test_foreign_keys_find_unknown_and_missing_keys(spark, users):
    content = spark.createDataFrame([(1,)], "content_sk int")
    rows = facts(spark, play(1), play(2, user=9), play(3, content=9), play(4, date=20250101), play(5, user=None))
    assert ids(Q.check_foreign_keys(rows, users, content, G.dim_date(spark))) == [2, 3, 4, 5]


def test_ranges_find_each_negative_measure(spark):
    rows = facts(spark, play(1), play(2, minutes="-0.01"), play(3, plays=-1), play(4, completed=-1), play(5, minutes="0.00"))
    assert ids(Q.check_ranges(rows)) == [2, 3, 4]


def test_required_finds_each_missing_value(spark):
    rows = facts(spark, play(1), play(2, started=None), play(3, user=None), play(4, content=None), play(5, date=None), play(6, minutes=None))
    assert ids(Q.check_required(rows)) == [2, 3, 4, 5, 6]


def test_one_current_finds_none_and_several(spark):
    versions = [(1, False), (1, True), (2, False), (3, True), (3, True)]
    rows = spark.createDataFrame([(u, None, "free", None, day(i + 1), None, c) for i, (u, c) in enumerate(versions)], HISTORY)
    assert sorted((r["user_id"], r["current_rows"]) for r in Q.check_one_current(rows).collect()) == [(2, 0), (3, 2)]


def test_coverage_finds_plays_outside_their_version(spark, users):
    rows = facts(spark, play(1), play(2, day(10)), play(3, day(9), user=2), play(4, day(10), user=2))
    assert ids(Q.check_fact_coverage(rows, users)) == [2, 3]


def test_replaying_changes_day_by_day_ends_like_applying_them_at_once(spark, small_dir):
    sources, store = Sources(spark, small_dir), q.fresh_store(spark, "short-replay")
    changes = sources.plan_changes.orderBy("changed_at", "change_id").limit(4)
    days = W.replay_plan_changes(store, sources, changes)
    whole = H.build_history(H.apply_plan_changes(sources.subscriptions, changes), sources.plans, sources.accounts)
    got = sorted(map(str, store.read("history").collect()))
    assert days and got == sorted(map(str, whole.collect()))


def test_a_second_load_reads_only_new_bronze_and_a_purge_keeps_that(spark, small_dir):
    store, _ = q._landed(spark, small_dir, "new-parts", with_raw=False)
    W.load_silver(store)
    some = store.read("silver").select("event_id").orderBy("event_id").limit(2)
    W.purge_events(store, spark.createDataFrame(some.collect()))
    assert all(p.note == W.LOADED for p in store.parts("bronze") if p.path)
    added = W.append_deliveries(store, Sources(spark, small_dir).raw_deliveries)
    assert [p for p in store.parts("bronze") if p.path and p.note != W.LOADED] == added


def test_a_fact_with_an_empty_key_is_refused_and_nothing_changes(spark, small_dir):
    store = q.warehouse(spark, small_dir).fork(q.job_dir(spark, "refused"))
    users = store.read("dim_user")
    store.commit({"dim_user": Change(store.stage("dim_user", users.selectExpr("cast(null as int) as user_sk", *[c for c in users.columns if c != "user_sk"])), "replace")})
    version = store.version
    with pytest.raises(W.LoadRejected):
        W.refresh_window(store)
    assert store.version == version


def test_reports_read_a_stored_warehouse(spark, small_dir):
    built = q.warehouse(spark, small_dir)
    assert q.warehouse(spark, built.root).parts() == built.parts()
    assert q.paying_users(spark, built.root).count() == q.paying_users(spark, small_dir).count() > 0


def test_all_chart_titles_are_split_at_200_partitions(spark, small_dir):
    plays = Sources(spark, small_dir).playback_events
    top = {r["content_id"] for r in plays.groupBy("content_id").count().orderBy("count", ascending=False).limit(20).collect()}
    assert top <= {r["content_id"] for r in hot_keys(plays, "content_id", 800).collect()}
