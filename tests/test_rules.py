"""Warehouse rules on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.functions.columns import date_key, minutes_from_ms, month_key, parse_instant, week_start_utc
from cadenza.functions.skew import spread_join
from cadenza.operators import analytics as A
from cadenza.operators import gold as G
from cadenza.operators import history as H
from cadenza.operators import quality as Q
from cadenza.operators import silver as S
from cadenza.operators.keys import dense_key
from cadenza.sources.schemas import BRONZE, PLANS, SUBSCRIPTIONS

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


SESSION = "AbCdEf01-2345-6789-abcd-ef0123456789"


def bronze_row(bid, event_id="1", ms="1000", session=SESSION, user="5", content="9", device="3",
               started="2024-01-01 10:00:00+00", completed="true", ingested=ts(2024, 1, 1, 11)):
    return (bid, event_id, user, content, device, session, started, ms, completed, "radio", "app", "f", None, ingested)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_gate_drops_malformed_ids_durations_and_sessions(spark):
    rows = [
        bronze_row(1, event_id="x1"),
        bronze_row(2, event_id=""),
        bronze_row(3, event_id=None),
        bronze_row(4, event_id="12\n"),
        bronze_row(5, ms="-5"),
        bronze_row(6, ms="1.5"),
        bronze_row(7, session=""),
        bronze_row(8, session=None),
        bronze_row(9, event_id="0012"),
        bronze_row(10, event_id=" 12"),
    ]
    kept = S.quality_gate(bronze(spark, rows)).select("bronze_id").collect()
    assert [r[0] for r in kept] == [9]
    reasons = {r["event_id"]: r["reason"] for r in S.rejected_rows(bronze(spark, rows[:6])).collect() if r["event_id"]}
    assert reasons["x1"] == "bad_event_id" and reasons["12\n"] == "bad_event_id"


def test_session_of_spaces_passes_the_gate(spark):
    assert S.quality_gate(bronze(spark, [bronze_row(1, session="  ")])).count() == 1


def test_cast_rules_completed_device_session_and_offsets(spark):
    rows = [
        bronze_row(1, event_id="007", completed="TRUE", device="", started="2024-01-01 14:25:18.476985+01"),
        bronze_row(2, event_id="8", completed="t", device=None, started="2024-01-01T06:04:24Z"),
        bronze_row(3, event_id="9", completed="true", started="2024-01-02 19:32:33+00:00"),
    ]
    out = {r["event_id"]: r for r in S.cast_events(bronze(spark, rows)).collect()}
    assert out[7]["completed"] is False and out[7]["device_id"] is None
    assert out[7]["started_at"] == dt.datetime(2024, 1, 1, 13, 25, 18, 476985)
    assert out[8]["completed"] is False and out[9]["completed"] is True
    assert out[7]["session_id"] == SESSION.lower()


@pytest.mark.parametrize(
    "bad",
    [
        {"user": "abc"},
        {"device": "abc"},
        {"ms": "2147483648"},
        {"session": "nope"},
        {"completed": None},
        {"user": None},
        {"started": "yesterday"},
    ],
)
def test_cast_fails_the_whole_load_on_bad_text(spark, bad):
    rows = [bronze_row(1), bronze_row(2, event_id="2", **bad)]
    with pytest.raises(PySparkException):
        S.cast_events(bronze(spark, rows)).collect()


def test_dedup_equates_leading_zeros_prefers_newest_valid_copy_and_breaks_ties_by_id(spark):
    rows = [
        bronze_row(1, event_id="7", ms="100", ingested=ts(2024, 1, 1, 11)),
        bronze_row(2, event_id="007", ms="200", ingested=ts(2024, 1, 1, 12)),
        bronze_row(3, event_id="x7", ms="300", ingested=ts(2024, 1, 1, 13)),
        bronze_row(4, event_id="5", ms="1", ingested=ts(2024, 1, 1, 12)),
        bronze_row(5, event_id="5", ms="2", ingested=ts(2024, 1, 1, 12)),
    ]
    out = {r["event_id"]: r["ms_played"] for r in S.clean_events(bronze(spark, rows)).collect()}
    assert out == {7: 200, 5: 2}


def test_late_flag_is_strictly_more_than_24_hours(spark):
    start = ts(2024, 1, 1, 10)
    rows = [
        bronze_row(1, event_id="1", ingested=start + dt.timedelta(hours=24)),
        bronze_row(2, event_id="2", ingested=start + dt.timedelta(hours=24, microseconds=1)),
        bronze_row(3, event_id="3", ingested=start - dt.timedelta(hours=1)),
    ]
    out = {r["event_id"]: r["is_late"] for r in S.clean_events(bronze(spark, rows)).collect()}
    assert out == {1: False, 2: True, 3: False}


def test_insert_only_merge_never_updates(spark):
    rows = [bronze_row(1, event_id="1", ms="100")]
    first = S.insert_unseen(spark.createDataFrame([], "event_id long"), S.clean_events(bronze(spark, rows)))
    later = S.clean_events(bronze(spark, [bronze_row(2, event_id="1", ms="999", ingested=ts(2024, 1, 5)), bronze_row(3, event_id="2")]))
    added = S.insert_unseen(first, later).collect()
    assert [r["event_id"] for r in added] == [2]


def test_minutes_round_half_up_per_event(spark):
    df = spark.createDataFrame([(299,), (300,), (1500,), (60300,), (0,)], "ms int")
    got = [r[0] for r in df.select(minutes_from_ms("ms")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("0.03"), Decimal("1.01"), Decimal("0.00")]


def test_calendar_keys_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(ts(2024, 1, 31, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
        r = df.select(date_key("t"), month_key("t"), week_start_utc("t").alias("w")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r[0] == 20240131 and r[1] == 202401
    assert r["w"] == dt.datetime(2024, 1, 29)


def test_dim_date_year_is_calendar_and_week_is_iso(spark):
    row = G.dim_date(spark, dt.date(2024, 12, 30), dt.date(2024, 12, 30)).collect()[0]
    assert (row["year"], row["iso_week"], row["weekday"], row["date_key"]) == (2024, 1, "Monday", 20241230)


def _plans(spark):
    return spark.createDataFrame(
        [(1, "free", Decimal("0.00")), (2, "premium_individual", Decimal("7.99")), (3, "premium_individual", Decimal("9.99")), (4, "family", Decimal("15.99"))],
        PLANS,
    )


def _accounts(spark, users=(1, 2, 3)):
    return spark.createDataFrame([(u, "se", ts(2020, 1, 1)) for u in users], "user_id long, country string, signup_at timestamp")


def test_history_bridges_gaps_and_keeps_cancelled_last_period_current(spark):
    subs = spark.createDataFrame(
        [
            (10, 1, 2, ts(2023, 1, 1), ts(2023, 3, 1), "expired"),
            (11, 1, 3, ts(2023, 6, 1), ts(2023, 9, 1), "cancelled"),
            (12, 2, 99, ts(2023, 1, 1), None, "active"),
            (13, 7, 1, ts(2023, 1, 1), None, "active"),
        ],
        SUBSCRIPTIONS,
    )
    hist = H.build_history(subs, _plans(spark), _accounts(spark)).orderBy("valid_from").collect()
    assert [(r["user_id"], r["valid_to"], r["is_current"]) for r in hist] == [
        (1, dt.datetime(2023, 6, 1), False),
        (1, None, True),
    ]


def test_history_rejects_equal_starts(spark):
    subs = spark.createDataFrame(
        [(10, 1, 2, ts(2023, 1, 1), None, "active"), (11, 1, 3, ts(2023, 1, 1), None, "active")], SUBSCRIPTIONS
    )
    with pytest.raises(PySparkException):
        H.build_history(subs, _plans(spark), _accounts(spark)).collect()


def test_history_never_sends_all_accounts_through_the_driver(spark):
    subs = spark.createDataFrame([(10, 1, 2, ts(2023, 1, 1), None, "active")], SUBSCRIPTIONS)
    accounts = spark.range(5).selectExpr("id AS user_id", "'se' AS country")  # known to be small, so Spark would broadcast it
    hist = H.build_history(subs, _plans(spark), accounts)
    assert "Broadcast" not in hist._jdf.queryExecution().executedPlan().toString()
    assert [r["user_id"] for r in hist.collect()] == [1]


def test_apply_then_revert_restores_subscriptions_even_with_a_repeated_plan(spark):
    subs = spark.createDataFrame(
        [
            (10, 1, 2, ts(2023, 1, 1), ts(2023, 6, 1), "expired"),
            (11, 1, 2, ts(2023, 6, 1), None, "active"),
            (12, 2, 4, ts(2023, 1, 1), None, "active"),
            (13, 1, 3, ts(2023, 2, 1), ts(2024, 1, 1, 7), "expired"),  # ends exactly at a change
            (14, 1, 4, ts(2024, 1, 1, 7), ts(2024, 1, 2), "cancelled"),  # a change's user, plan and start
            (15, 1, 3, ts(2023, 3, 1), None, "expired"),  # open in spite of its status
        ],
        SUBSCRIPTIONS,
    )
    changes = spark.createDataFrame(
        [(1, 1, 4, ts(2024, 1, 1, 7)), (1, 1, 4, ts(2024, 1, 1, 7)), (2, 1, 2, ts(2024, 2, 1))],
        "change_id long, user_id long, plan_id int, changed_at timestamp",
    )
    applied = H.apply_plan_changes(subs, changes)
    rows = sorted((r["user_id"], r["plan_id"], r["started_at"], r["ended_at"], r["status"]) for r in applied.collect())
    assert (1, 2, dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 1, 7), "expired") in rows
    assert (1, 4, dt.datetime(2024, 1, 1, 7), dt.datetime(2024, 2, 1), "expired") in rows
    assert (1, 2, dt.datetime(2024, 2, 1), None, "active") in rows
    assert len(rows) == 8
    ids = [r["subscription_id"] for r in applied.collect()]
    assert len(set(ids)) == len(ids)
    reverted = sorted(tuple(r) for r in H.revert_plan_changes(applied, H.change_record(subs, changes)).collect())
    assert reverted == sorted(tuple(r) for r in subs.collect())


def test_point_in_time_boundary_belongs_to_the_version_starting_there(spark):
    versions = spark.createDataFrame(
        [(1, 1, ts(2023, 1, 1), ts(2024, 1, 1, 7), "a"), (1, 2, ts(2024, 1, 1, 7), None, "b")],
        "user_id long, user_sk int, valid_from timestamp, valid_to timestamp, plan_code string",
    )
    events = spark.createDataFrame(
        [(1, 1, ts(2024, 1, 1, 7)), (2, 1, ts(2024, 1, 1, 6, 59)), (3, 1, ts(2022, 1, 1))],
        "event_id long, user_id long, started_at timestamp",
    )
    got = {r["event_id"]: r["plan_code"] for r in H.point_in_time_join(events, versions).collect()}
    assert got == {1: "b", 2: "a"}


def test_spread_join_equals_a_plain_join_with_a_hot_key(spark):
    big = spark.range(0, 3000).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k")
    )
    small = spark.range(0, 60).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    got = sorted(tuple(r) for r in spread_join(big, small, "k", salt_from="event_id", pieces=20).collect())
    want = sorted(tuple(r) for r in big.join(small, "k").select("event_id", "k", "v").collect())
    assert got == want
    left = sorted(tuple(r) for r in spread_join(big, small.filter("k < 20"), "k", how="left", pieces=20).collect())
    assert left == sorted(tuple(r) for r in big.join(small.filter("k < 20"), "k", "left").select("event_id", "k", "v").collect())


def test_dense_key_equals_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 37 % 4999).alias("a"), (F.col("id") % 3).alias("b")).distinct()
    got = dense_key(df, "sk", ["a", "b"], buckets=13)
    want = df.withColumn("sk", F.row_number().over(Window.orderBy("a", "b")).cast("int"))
    assert sorted(tuple(r) for r in got.select("a", "b", "sk").collect()) == sorted(tuple(r) for r in want.collect())


def test_one_far_off_id_leaves_numbering_balanced(spark):
    df = spark.range(0, 5000).select("id").union(spark.createDataFrame([(2**62,), (-(2**62),)], "id long"))
    got = dense_key(df, "sk", ["id"], buckets=10)
    assert [r["sk"] for r in got.orderBy("id").collect()] == list(range(1, 5003))
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000 and dense_key(df.filter("false"), "sk", ["id"]).isEmpty()


def _star_for_ranks(spark, minutes):
    fact = spark.createDataFrame(
        [(i, ts(2024, 1, 1), sk, 1, None, 20240101, Decimal(m), 1, 0) for i, (sk, m) in enumerate(minutes)],
        "event_id long, started_at timestamp, user_sk int, content_sk int, device_sk int, date_key int, minutes_played decimal(10,2), play_count int, completed_plays int",
    )
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "user_sk int, plan_code string")
    return fact, users, G.dim_date(spark)


def test_tier_ranks_share_ties_and_zero_total_gives_null_share(spark):
    fact, users, cal = _star_for_ranks(spark, [(1, "5.00"), (2, "5.00"), (3, "1.00")])
    rows = {r["plan_code"]: (r["tier_rank"], r["pct_of_total"]) for r in A.listening_by_tier(fact, users, cal).collect()}
    assert rows == {"a": (1, 45.5), "b": (1, 45.5), "c": (3, 9.1)}
    fact0, users0, cal0 = _star_for_ranks(spark, [(1, "0.00")])
    assert A.listening_by_tier(fact0, users0, cal0).collect()[0]["pct_of_total"] is None


def test_churn_needs_every_comparison_to_decline(spark):
    weeks = [ts(2024, 1, 1), ts(2024, 1, 8), ts(2024, 1, 15), ts(2024, 1, 22)]
    series = {1: [10, 6], 2: [10, 6, 6], 3: [5, 10, 6, 3], 4: [10, None, 6, 3]}
    rows = []
    for user, mins in series.items():
        prev = None
        for w, m in zip(weeks, mins):
            if m is None:
                continue
            rows.append((user, w, Decimal(m), prev))
            prev = Decimal(m)
    trend = spark.createDataFrame(rows, "user_id long, week timestamp, minutes decimal(20,2), prev_minutes decimal(20,2)")
    assert [tuple(r) for r in A.churn_risk(trend).collect()] == [(4, 2, 2)]


def test_inactivity_bound_is_inclusive(spark):
    anchor = ts(2024, 4, 30, 12)
    fact = spark.createDataFrame(
        [(1, anchor, 1), (2, anchor - dt.timedelta(days=30), 2), (3, anchor - dt.timedelta(days=30, microseconds=1), 3)],
        "event_id long, started_at timestamp, user_sk int",
    )
    dim_user = spark.createDataFrame(
        [(1, 1, "family", True), (2, 2, "family", True), (3, 3, "family", True), (4, 4, "family", True), (5, 5, "free", True)],
        "user_sk int, user_id long, plan_code string, is_current boolean",
    )
    assert [r[0] for r in A.inactive_paying_users(fact, dim_user).collect()] == [3, 4]
    empty = fact.limit(0)
    assert [r[0] for r in A.inactive_paying_users(empty, dim_user).collect()] == [1, 2, 3, 4]


def test_overlap_check_sees_non_adjacent_pairs_and_lets_touching_ones_pass(spark):
    hist = spark.createDataFrame(
        [(1, ts(2023, 1, 1), None), (1, ts(2023, 2, 1), ts(2023, 3, 1)), (1, ts(2023, 3, 1), None), (2, ts(2023, 1, 1), ts(2023, 2, 1)), (2, ts(2023, 2, 1), None)],
        "user_id long, valid_from timestamp, valid_to timestamp",
    )
    pairs = sorted((r["user_id"], r["a_from"], r["b_from"]) for r in Q.check_overlaps(hist).collect())
    assert pairs == [(1, dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)), (1, dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 1))]


def test_fact_keeps_one_row_per_grain_when_versions_overlap(spark):
    silver = spark.createDataFrame(
        [(1, 1, 9, None, ts(2024, 1, 5), 60000, True)],
        "event_id long, user_id long, content_id long, device_id long, started_at timestamp, ms_played int, completed boolean",
    )
    dim_user = spark.createDataFrame(
        [(1, 1, ts(2023, 1, 1), None), (2, 1, ts(2023, 6, 1), None)], "user_sk int, user_id long, valid_from timestamp, valid_to timestamp"
    )
    dim_content = spark.createDataFrame([(4, 9)], "content_sk int, content_id long")
    dim_device = spark.createDataFrame([], "device_sk int, device_id long")
    rows = G.build_fact(silver, dim_user, dim_content, dim_device, G.dim_date(spark)).collect()
    assert len(rows) == 1 and rows[0]["user_sk"] == 1 and rows[0]["device_sk"] is None
    assert rows[0]["minutes_played"] == Decimal("1.00") and rows[0]["completed_plays"] == 1


def test_left_join_keep_nulls_equals_a_plain_left_join(spark):
    from cadenza.functions.skew import left_join_keep_nulls

    big = spark.range(0, 500).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise(F.col("id") % 30).alias("k")
    )
    small = spark.range(0, 20).select(F.col("id").alias("k"), F.col("id").cast("string").alias("name"))
    got = sorted(tuple(r) for r in left_join_keep_nulls(big, small, "k").select("event_id", "k", "name").collect())
    want = sorted(tuple(r) for r in big.join(small, "k", "left").select("event_id", "k", "name").collect())
    assert got == want


def test_a_key_with_a_third_of_the_rows_is_spread_over_tasks(spark):
    big = spark.range(0, 30000).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997).alias("k")
    )
    small = spark.range(0, 997).select(F.col("id").alias("k"), F.col("id").alias("v"))
    keys = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        joined = spread_join(big, small, "k", salt_from="event_id")
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
        plain = big.join(small, "k")
        plain_sizes = [r["n"] for r in plain.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 30000
    assert max(plain_sizes) > 10000
    assert max(sizes) < 0.25 * 30000


def test_dates_without_a_time_are_utc_midnight_in_any_session_zone(spark):
    texts = ["2024-01-05", "2024-1-5", "2024-01-05 00:00:00", "2024-01-05T02:00:00+02", "2024-01-05 00:00:00Z"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = spark.createDataFrame([(t,) for t in [*texts, "2024-13-05"]], "t string").select(F.unix_micros(parse_instant("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in micros] == [1_704_412_800_000_000] * len(texts) + [None]
