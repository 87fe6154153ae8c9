"""Whole reports and jobs over a few hand-made plays, with every expected row written out."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from cadenza.operators import churn_checks as C
from cadenza.operators import gold as G
from cadenza.operators import simultaneous, survival
from cadenza.operators import subscriber_reports as R
from cadenza.plans import queries as q
from cadenza.sources.schemas import DIM_USER, FACT_WITH_MONTH, HISTORY, SILVER, SOURCES

SESSION = "00000000-0000-0000-0000-00000000000a"


def at(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def _play(event, user, started, ms, device=5):
    return event, user, 10, device, SESSION, started, ms, True, "radio"


def _delivery(number, event, started, ms, arrived):
    return number, event, "1", "10", "", SESSION, started, ms, "false", "radio", "gateway", "batch", None, arrived


TABLES = {
    "plans": [(1, "free", Decimal("0.00")), (2, "premium", Decimal("9.99")), (3, "premium", Decimal("12.99")), (4, "family", Decimal("15.99"))],
    "accounts": [(1, "DE", at(2023, 1, 1)), (2, "US", at(2023, 1, 1)), (3, None, at(2023, 1, 1))],
    "subscriptions": [
        (1, 1, 2, at(2023, 12, 1), at(2024, 2, 1), "expired"),
        (2, 1, 4, at(2024, 2, 1), None, "active"),
        (3, 2, 1, at(2023, 12, 1), None, "active"),
        (4, 3, 2, at(2023, 12, 15), at(2024, 2, 20), "cancelled"),
    ],
    "media": [(10, 7, "Song", "track", 200, dt.date(2020, 1, 1), None)],
    "artists": [(7, "Ann")],
    "devices": [(5, "phone", None)],
    "playback_events": [
        _play(1, 1, at(2024, 1, 10, 10), 600_000),
        _play(2, 1, at(2024, 1, 31, 23, 59, 59), 300_000),
        _play(3, 1, at(2024, 2, 1), 60_300, None),
        _play(4, 2, at(2024, 1, 10), 120_000),
        _play(5, 3, at(2024, 1, 16), 1_800_000),
        _play(6, 3, at(2024, 1, 23), 1_200_000),
        _play(7, 3, at(2024, 1, 30), 600_000),
        _play(8, 2, at(2024, 4, 1), 60_000),
    ],
    # A late play, and a play delivered again with another length after it was to be erased.
    "raw_deliveries": [_delivery(1, "10", "2024-02-10 12:00:00+00", "300000", at(2024, 3, 2)), _delivery(2, "2", "2024-01-31 23:59:59+00", "900000", at(2024, 3, 5))],
    "purge_requests": [(1, 2, at(2024, 2, 20), None)],
    "plan_changes": [(1, 2, 4, at(2024, 3, 10))],
    # User 1: asked twice, after it took effect. User 2: once in time, once for an unknown plan.
    "plan_switches": [
        (4, 1, 2, at(2024, 2, 4), at(2024, 1, 20)),
        (1, 1, 3, at(2024, 2, 5), at(2024, 1, 20)),
        (2, 2, 2, at(2024, 1, 1), at(2024, 3, 1)),
        (3, 2, 99, at(2024, 2, 1), at(2024, 1, 5)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sources"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(df, *columns):
    return sorted((tuple(str(v) for v in r) for r in (df.select(*columns) if columns else df).collect()))


def test_every_play_counts_under_the_version_at_its_time(spark, folder):
    flat = q.obt_playback(spark, folder)
    assert _rows(flat, "event_id", "user_id", "plan_code", "minutes_played", "full_date") == sorted([
        ("1", "1", "premium", "10.00", "2024-01-10"), ("2", "1", "premium", "15.00", "2024-01-31"), ("3", "1", "family", "1.01", "2024-02-01"),
        ("4", "2", "free", "2.00", "2024-01-10"), ("5", "3", "premium", "30.00", "2024-01-16"), ("6", "3", "premium", "20.00", "2024-01-23"),
        ("7", "3", "premium", "10.00", "2024-01-30"), ("8", "2", "free", "1.00", "2024-04-01"), ("10", "1", "family", "5.00", "2024-02-10"),
    ])
    row = flat.where("event_id = 3").first().asDict()
    wanted = {"country": "DE", "monthly_price": Decimal("15.99"), "title": "Song", "artist_name": "Ann", "device_type": None, "iso_week": 5, "weekday": "Thursday", "completed_plays": 1}
    assert {k: row[k] for k in wanted} == wanted
    assert [r["event_id"] for r in q.obt_preview(spark, folder).collect()] == [4, 1, 5, 6, 7, 2, 3, 10, 8]
    assert _rows(q.obt_device_mix(spark, folder), "device_type", "plays", "minutes", "completed") == [("None", "3", "21.01", "1"), ("phone", "6", "73.00", "6")]
    assert ("DE", "family", "2024", "2", "2", "1", "6.01") in _rows(q.obt_minutes_by_country_tier(spark, folder), "country", "plan_code", "year", "month", "plays", "listeners", "minutes")


def test_payers_who_listen_less_or_not_at_all(spark, folder):
    assert _rows(q.paying_users(spark, folder)) == [("1", "family"), ("3", "premium")]
    assert _rows(q.weekly_trend(spark, folder)) == [
        ("1", "2024-01-08 00:00:00", "10.00", "None"), ("1", "2024-01-29 00:00:00", "16.01", "10.00"), ("1", "2024-02-05 00:00:00", "5.00", "16.01"),
        ("3", "2024-01-15 00:00:00", "30.00", "None"), ("3", "2024-01-22 00:00:00", "20.00", "30.00"), ("3", "2024-01-29 00:00:00", "10.00", "20.00"),
    ]
    assert _rows(q.churn_risk(spark, folder)) == [("3", "2", "2")]
    assert _rows(q.inactive_paying_users(spark, folder)) == [("1", "family"), ("3", "premium")]
    assert _rows(q.churn_then_inactive(spark, folder)) == [("1", "family", "False", "True"), ("3", "premium", "True", "True")]
    assert _rows(q.pit_vs_current(spark, folder)) == [("family", "6.01", "31.01", "-25.00"), ("free", "3.00", "3.00", "0.00"), ("premium", "85.00", "60.00", "25.00")]
    assert _rows(q.stored_warehouse_scorecard(spark, folder)) == [("family", "6.01", "2", "1", "0", "1", "1"), ("free", "3.00", "2", "1", "0", "0", "0"), ("premium", "85.00", "5", "1", "1", "1", "1")]


def test_statements_revenue_and_switches(spark, folder):
    columns = ("user_id", "plan_code", "plays", "minutes")
    assert _rows(q.user_plan_statement(spark, folder), *columns) == [("1", "premium", "2", "25.00"), ("2", "free", "1", "2.00"), ("3", "premium", "3", "60.00")]
    assert _rows(q.user_plan_statement(spark, folder, [1, 1, 99], None, None), *columns) == [("1", "family", "2", "6.01"), ("1", "premium", "2", "25.00")]
    revenue = {(r["plan_code"], r["month"]): (r["subscribers"], round(r["revenue"], 6), str(r["minutes"]), r["revenue_per_hour"]) for r in q.tier_revenue_monthly(spark, folder).collect()}
    assert revenue["premium", 1][:3] == (2, 19.98, "85.00") and revenue["premium", 2] == (1, 9.99, "0.00", None) and revenue["family", 2][:3] == (1, 15.99, "6.01")
    assert len(revenue) == 11 and revenue["free", 4] == (1, 0.0, "1.00", 0.0)
    assert _rows(q.plan_switch_impact(spark, folder)) == [("premium", "family", "1", "1", "25.00", "6.01", "1")]


def test_a_play_between_two_switches_counts_for_both(spark):
    starts = [at(2023, 12, 1), at(2024, 2, 1), at(2024, 2, 10)]
    history = [(1, None, plan, Decimal("1.00"), a, b, b is None) for plan, a, b in zip("abc", starts, [*starts[1:], None])]
    dims = G.dim_user(spark.createDataFrame(history, HISTORY))
    fact = [(i, t, sk, 1, None, 0, Decimal(m), 1, 1, t.year * 100 + t.month) for i, (t, sk, m) in enumerate([(at(2024, 1, 20), 1, 7), (at(2024, 2, 5), 2, 3), (at(2024, 3, 8, 23, 59, 59), 3, 1), (at(2024, 3, 9), 3, 2)])]
    found = R.plan_switch_impact(spark.createDataFrame(fact, FACT_WITH_MONTH), dims)
    assert _rows(found) == [("a", "b", "1", "1", "7.00", "3.00", "1"), ("b", "c", "1", "1", "10.00", "1.00", "1")]


def test_signals_use_only_what_came_before_the_cutoff(spark, folder):
    assert _rows(q.churn_signal_backtest(spark, folder)) == [
        ("2024-02-05 00:00:00", "False", "False", "1", "0", "0.0"),
        ("2024-02-05 00:00:00", "True", "False", "1", "1", "1.0"),
        ("2024-03-04 00:00:00", "False", "False", "1", "0", "0.0"),
        ("2024-04-01 00:00:00", "False", "True", "1", "0", "0.0"),
    ]


def test_quality_of_scores_matches_all_pairs(spark):
    rows = [(i, "ab"[i % 2], (i * 7 % 10) / 10, i % 3 == 0) for i in range(60)] + [(99, "c", 1.0, True)]
    found = {r["plan_code"]: r for r in C.score_quality_by_tier(spark.createDataFrame(rows, "user_id long, plan_code string, score double, positive boolean")).collect()}
    for plan in "ab":
        ups, downs = ([r[2] for r in rows if r[1] == plan and r[3] == up] for up in (True, False))
        pairs = [(u > d) + (u == d) / 2 for u in ups for d in downs]
        assert found[plan]["auc"] == pytest.approx(sum(pairs) / len(pairs)) and found[plan]["positives"] == len(ups)
    assert found["c"]["auc"] is None and found["c"]["calibration_error"] == 0


def test_a_users_own_outcome_does_not_change_their_score(spark, small_dir):
    store = q.warehouse(spark, small_dir)
    fact, users = store.read("fact"), store.read("dim_user")
    scores = {r["user_id"]: r["score"] for r in C.held_out_scores(fact, users).collect()}
    judged = min(scores)
    own = users.where(f"user_id = {judged}").select("user_sk")
    newest = fact.agg({"started_at": "max"}).first()[0]
    quiet = fact.where(f"started_at < timestamp'{newest - dt.timedelta(days=21)}' or started_at = timestamp'{newest}'").join(own, "user_sk", "left_semi").unionByName(fact.join(own, "user_sk", "left_anti"))
    again = {r["user_id"]: r["score"] for r in C.held_out_scores(quiet, users).collect()}
    assert again[judged] == scores[judged] and all(0 <= s <= 1 for s in scores.values())


def test_revenue_follows_what_each_user_played(spark, folder):
    found = {(r["month"], r["artist_id"]): (r["artist_name"], r["listeners"], str(r["minutes"]), round(r["payout"], 6)) for r in q.artist_payouts(spark, folder).collect()}
    assert found[1, 7] == ("Ann", 3, "87.00", 19.98) and found[1, None] == (None, 0, "0.00", 0.0)
    assert found[2, 7] == ("Ann", 1, "6.01", 15.99) and found[2, None] == (None, 0, "0.00", 9.99)  # user 3 paid and played nothing
    assert found[4, 7] == ("Ann", 1, "1.00", 0.0) and len(found) == 7


def test_payouts_add_up_to_each_months_revenue(spark, small_dir):
    charged, paid = Counter(), Counter()
    for r in q.tier_revenue_monthly(spark, small_dir).collect():
        charged[r["month"]] += r["revenue"]
    rows = q.artist_payouts(spark, small_dir).collect()
    for r in rows:
        paid[r["month"]] += r["payout"]
    assert len({(r["month"], r["artist_id"]) for r in rows}) == len(rows)
    assert {m: pytest.approx(v) for m, v in charged.items()} == paid and len(paid) == 4


def test_overlaps_match_a_count_of_every_instant(spark):
    # Two users, the first on one plan code at two prices; lengths from nothing to five hours, many of them touching.
    dice = random.Random(5)
    plays = [(i, dice.choice([1, 1, 2, 3]), dice.randrange(0, 240) * 10, dice.choice([0, 10, 10, 20, 300])) for i in range(160)] + [(900, 4, 0, 60), (901, 4, 60, 60)]
    users = [(1, 1, None, "a", Decimal(1), at(2023, 1, 1), at(2023, 6, 1), False), (2, 1, None, "a", Decimal(2), at(2023, 6, 1), at(2023, 7, 1), False),
             (3, 2, None, "b", Decimal(1), at(2023, 1, 1), None, True), (4, 3, None, "b", Decimal(1), at(2023, 1, 1), None, True)]
    start = lambda minute: at(2024, 1, 31, 12) + dt.timedelta(minutes=minute)
    fact = [(i, start(m), sk, 1, None, 0, Decimal(0), 1, 1, 202401) for i, sk, m, _ in plays]
    silver = [(i, 0, 0, None, None, start(m), n * 60_000, True, None, False, start(m), start(m)) for i, _, m, n in plays]
    frames = (spark.createDataFrame(rows, schema) for rows, schema in ((fact, FACT_WITH_MONTH), (silver, SILVER), (users, DIM_USER)))
    wanted = []
    for user, plan, keys in ((1, "a", (1, 2)), (2, "b", (3,))):
        own = [(m, n) for _, sk, m, n in plays if sk in keys]
        running = Counter(minute for m, n in own for minute in range(m, m + n))
        wanted.append((user, plan, len(own), float(sum(n for _, n in own)), float(len(running)), max(running.values())))
    assert sorted(tuple(r) for r in simultaneous.simultaneous_listening(*frames).collect()) == wanted


def test_paid_spells_join_what_touches_and_keep_what_goes_on(spark):
    day = lambda n: at(2024, 1, 1) + dt.timedelta(days=n)
    rows = [
        (1, 1, 2, day(0), day(10), "expired"), (2, 1, 4, day(10), day(20), "expired"), (3, 1, 2, day(21), day(26), "expired"),  # a gap of a day
        (5, 2, 2, day(0), day(30), "expired"), (4, 2, 4, day(0), day(5), "expired"), (6, 2, 2, day(7), day(20), "expired"),  # one inside another
        (7, 3, 2, day(0), None, "active"), (8, 4, 2, day(0), day(200), "active"), (9, 5, 1, day(0), day(9), "expired"), (10, 6, 2, day(5), day(5), "expired"), (11, 99, 2, day(0), day(5), "expired"),
        (12, 6, 2, day(121), None, "active"), (13, 7, 2, day(101), day(121), "expired"),  # from and to the end of observation
    ]
    plans = spark.createDataFrame(TABLES["plans"], SOURCES["plans"])
    accounts = spark.createDataFrame([(u, None, at(2023, 1, 1)) for u in range(1, 8)], SOURCES["accounts"])
    subscriptions = spark.createDataFrame(rows, SOURCES["subscriptions"])
    assert _rows(survival.paid_spells(subscriptions, plans, accounts)) == sorted([
        ("1", "premium", "20", "True"), ("1", "premium", "5", "True"), ("2", "family", "30", "True"), ("3", "premium", "121", "False"), ("4", "premium", "121", "False"), ("7", "premium", "20", "True"),
    ])
    found = {(r["plan_code"], r["days"]): (r["at_risk"], r["ended"], round(r["survival"], 9)) for r in survival.paid_plan_survival(subscriptions, plans, accounts).collect()}
    assert found == {("premium", 5): (5, 1, 0.8), ("premium", 20): (4, 2, 0.4), ("family", 30): (1, 1, 0.0)}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_every_landed_row_has_one_fate(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    store, fates = q.warehouse(spark, source_dir), Counter()
    rows = q.delivery_reconciliation(spark, source_dir).collect()
    for r in rows:
        fates[r["fate"]] += r["rows"]
    assert len({r[:3] for r in rows}) == len(rows) and sum(fates.values()) == store.read("bronze").count()
    assert fates["in_fact"] == store.read("fact").count() and fates["not_loaded"] == 0
    assert fates["no_plan_version"] + fates["unknown_content"] + fates["outside_calendar"] == q.missing_events(spark, source_dir).count()


def test_fates_by_file(spark, folder):
    found = {(r["source_file"], r["fate"]): r["rows"] for r in q.delivery_reconciliation(spark, folder).collect()}
    assert found["plays_20240131.jsonl", "superseded"] == 1 and found["batch", "in_fact"] == 2 and ("batch", "superseded") not in found
