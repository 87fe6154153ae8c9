"""Multi-step jobs: refresh windows across months, repeated purges."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from cadenza.plans import queries as q
from cadenza.plans import warehouse as W
from cadenza.sources.readers import Sources
from oracle import rows_of_spark

UTC = dt.timezone.utc


def test_a_refresh_spanning_two_months_rewrites_only_those_months(spark, small_dir):
    store = q._incremental_start(spark, small_dir, "two-month-refresh")
    before = {p.path for p in store.parts("fact") if p.month_key in (202403, 202404)}
    base = store.read("fact")
    start, end = dt.datetime(2024, 1, 31, tzinfo=UTC), dt.datetime(2024, 2, 2, tzinfo=UTC)
    W.refresh_window(store, start, end)
    after = {p.path for p in store.parts("fact") if p.month_key in (202403, 202404)}
    assert before == after
    rebuilt = store.fork(q.job_dir(spark, "rebuilt"))
    W.rebuild_star(rebuilt, Sources(spark, small_dir))
    inside = (F.col("started_at") >= F.lit(start)) & (F.col("started_at") < F.lit(end))
    expected = rows_of_spark(rebuilt.read("fact").filter(inside))
    untouched = rows_of_spark(base.filter(~inside))
    assert sorted(rows_of_spark(store.read("fact"))) == sorted(expected + untouched)
    W.refresh_window(store, start, end)
    assert sorted(rows_of_spark(store.read("fact"))) == sorted(expected + untouched)


def test_repeating_a_purge_removes_nothing_more(spark, small_dir):
    sources = Sources(spark, small_dir)
    store = q.warehouse(spark, small_dir).fork(q.job_dir(spark, "purge-twice"))
    first = W.purge_events(store, W.purge_ids(sources.purge_requests))
    second = W.purge_events(store, W.purge_ids(sources.purge_requests))
    assert all(after == second[t][0] == second[t][1] for t, (_, after) in first.items())


def _ids(table):
    return {r[0] for r in table.select("event_id").collect()}


def test_a_purge_between_stop_and_restart_of_a_refresh_stays(spark, small_dir):
    store = q.warehouse(spark, small_dir).fork(q.job_dir(spark, "stale-refresh"))
    start, end = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    with pytest.raises(W.Interrupted):
        W.refresh_window(store, start, end, stop_after="staged")
    gone = store.read("fact").filter(F.col("started_at") < F.lit(end)).select("event_id").orderBy("event_id").limit(3)
    erased = _ids(gone)
    W.purge_events(store, spark.createDataFrame([(i,) for i in erased], "event_id long"))
    W.refresh_window(store, start, end)
    assert erased and not erased & _ids(store.read("fact"))


def test_a_backfill_after_a_second_rebuild_fills_the_fact_again(spark, small_dir):
    store, sources = q.warehouse(spark, small_dir).fork(q.job_dir(spark, "backfill-twice")), Sources(spark, small_dir)
    whole = store.read("fact").count()
    for _ in range(2):
        W.rebuild_star(store, sources, with_fact=False)
        W.monthly_backfill(store)
        assert store.read("fact").count() == whole


def test_a_purge_works_in_a_folder_with_spaces(spark, small_dir):
    store = q.warehouse(spark, small_dir).fork(f"{tempfile.mkdtemp(prefix='with space ')}/store of plays")
    W.refresh_window(store)
    W.rebuild_star(store, Sources(spark, small_dir))
    erased = _ids(store.read("fact").orderBy("event_id").limit(2))
    W.purge_events(store, spark.createDataFrame([(i,) for i in erased], "event_id long"))
    assert len(erased) == 2 and not erased & _ids(store.read("fact"))
