"""The committed store: visibility, month replacement and pruned month reads."""

import datetime as dt
import tempfile
from decimal import Decimal

from cadenza.operators.analytics import in_window
from cadenza.sources.schemas import FACT_WITH_MONTH
from cadenza.sources.store import Change, Store

UTC = dt.timezone.utc


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        [(i, t, 1, 1, None, int(t.strftime("%Y%m%d")), Decimal("1.00"), 1, 0, t.year * 100 + t.month) for i, t in rows],
        FACT_WITH_MONTH,
    )


def test_staged_rows_stay_invisible_until_committed(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    parts = store.stage("fact", _fact_rows(spark, [(1, dt.datetime(2024, 1, 5, tzinfo=UTC))]))
    assert store.read("fact").count() == 0
    store.commit({"fact": Change(parts, "append")})
    assert Store(spark, store.root).read("fact").count() == 1


def test_replacing_a_month_with_nothing_drops_it_and_keeps_others(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    rows = [(1, dt.datetime(2024, 1, 5, tzinfo=UTC)), (2, dt.datetime(2024, 2, 5, tzinfo=UTC))]
    store.write("fact", _fact_rows(spark, rows))
    store.commit({"fact": Change([], "replace_months", [202401])})
    assert [r["event_id"] for r in store.read("fact").collect()] == [2]
    assert {p.month_key for p in store.parts("fact")} == {202402}


def test_a_one_month_window_reads_only_that_month(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    rows = [(i, dt.datetime(2024, m, 3, tzinfo=UTC)) for i, m in enumerate((1, 2, 3, 4))]
    store.write("fact", _fact_rows(spark, rows))
    one = in_window(store.read("fact"), "2024-02-01", "2024-03-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "month_key" in plan and "202402" in plan
    assert [r["event_id"] for r in one.collect()] == [1]
    assert all("month_key=202402" in f for f in store.read("fact", [202402]).inputFiles())


def test_a_fork_shares_files_but_not_commits(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("fact", _fact_rows(spark, [(1, dt.datetime(2024, 1, 5, tzinfo=UTC))]))
    fork = store.fork(tempfile.mkdtemp(prefix="fork-") + "/w")
    fork.write("fact", _fact_rows(spark, [(2, dt.datetime(2024, 1, 6, tzinfo=UTC))]), mode="append")
    assert sorted(r["event_id"] for r in fork.read("fact").collect()) == [1, 2]
    assert [r["event_id"] for r in store.read("fact").collect()] == [1]


def test_a_staged_table_with_a_repeated_key_is_not_published(spark):
    import pytest

    from cadenza.plans.warehouse import LoadRejected, check_staged

    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    dims = spark.createDataFrame([(1, 10, "phone", None), (1, 11, "tv", "v1")], "device_sk int, device_id long, device_type string, os_version string")
    parts = store.stage("dim_device", dims)
    with pytest.raises(LoadRejected, match="dim_device.pk=2"):
        check_staged(store, {"dim_device": parts})
    assert store.read("dim_device").count() == 0
