"""Each query against its reference SQL (DuckDB over the same Parquet tables)."""

import pytest

from cadenza.plans import queries as q
from cadenza.plans import queries_sql as sql
from cadenza.streaming import jobs as streaming
from oracle import diff, duck_with_warehouse

REPORTS = [
    "listening_by_tier",
    "period_minutes_by_tier",
    "user_tier_split",
    "late_events_by_day",
    "event_arrival_audit",
    "dim_content_load",
    "dim_device_load",
    "dim_date_build",
    "read_sources",
    "daily_active_listeners",
]

JOBS = [
    "dedup_latest",
    "quarantine_rejected_rows",
    "bronze_landing_audit",
    "duplicate_delivery_report",
    "load_once",
    "revert_plan_changes",
]

STREAMS = ["streaming_quarantine", "streaming_weekly_minutes", "streaming_tier_minutes_daily"]


def _statement(name: str) -> str:
    return getattr(sql, name.upper() + "_SQL")


@pytest.fixture(scope="module")
def con(spark, small_dir):
    return duck_with_warehouse(spark, small_dir)


@pytest.mark.parametrize("name", REPORTS + JOBS)
def test_query_matches_reference(spark, small_dir, con, name):
    result = getattr(q, name)(spark, small_dir)
    assert diff(result, con, _statement(name)) is None


@pytest.fixture(scope="module")
def odd_con(spark, odd_dir):
    return duck_with_warehouse(spark, odd_dir)


@pytest.mark.parametrize("name", REPORTS + ["dedup_latest", "quarantine_rejected_rows", "duplicate_delivery_report"])
def test_query_matches_reference_on_odd_rows(spark, odd_dir, odd_con, name):
    result = getattr(q, name)(spark, odd_dir)
    assert diff(result, odd_con, _statement(name)) is None


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference(spark, small_dir, con, name):
    result = getattr(streaming, name)(spark, small_dir)
    assert diff(result, con, _statement(name)) is None


def test_flagship_is_not_empty_and_shares_sum_near_100(spark, small_dir):
    rows = q.listening_by_tier(spark, small_dir).collect()
    assert rows
    assert abs(sum(r["pct_of_total"] for r in rows) - 100) < 0.05 * len(rows) + 0.1
