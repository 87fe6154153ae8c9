"""Named queries: each function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the operational tables as ``<name>.parquet``. Reports
run over a warehouse built once per Spark application and source folder
(land, append raw deliveries, one silver load, star rebuild), stored under
the session's shared folder (``spark.checkpoint.dir``). Queries that exercise a
particular load sequence (reruns, refreshes, purges, plan changes) build their
own fresh warehouse, so they never disturb the shared one.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import to_instant, week_start_utc
from cadenza.operators import analytics as A
from cadenza.operators import audits as U
from cadenza.operators import bronze as B
from cadenza.operators import churn_checks as C
from cadenza.operators import history as H
from cadenza.operators import quality as Q
from cadenza.operators import silver as S
from cadenza.operators import simultaneous, survival
from cadenza.operators import subscriber_reports as R
from cadenza.plans import warehouse as W
from cadenza.session import job_dir
from cadenza.sources.readers import Sources, source_profile
from cadenza.sources.schemas import FACT, HISTORY, names
from cadenza.sources.store import Store

_BUILT: dict[tuple[str, str], Store] = {}
_LOCK = threading.Lock()


def fresh_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, job_dir(spark, name), new=True)


def full_build(store: Store, sources: Sources) -> Store:
    """Land plays, append raw deliveries, one silver load, rebuild the star."""
    W.ensure_layers(store)
    W.land_playback(store, sources.playback_events)
    W.append_deliveries(store, sources.raw_deliveries)
    W.load_silver(store)
    W.rebuild_star(store, sources)
    return store


def warehouse(spark: SparkSession, source_dir: str) -> Store:
    """The warehouse that ``source_dir`` holds, or else one built from the sources there.

    A stored warehouse is read as it is. One built from sources is built on first
    use and then shared within this application.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    with _LOCK:
        store = _BUILT.get(key)
        if store is None:
            store = Store(spark, source_dir)
            if store.version is not None:
                return store
            store = full_build(fresh_store(spark, "warehouse"), Sources(spark, source_dir))
            _BUILT[key] = store
    return store


_SETUPS: dict[tuple[str, str, str], Store] = {}


def _from_setup(spark: SparkSession, source_dir: str, setup: str, build, name: str) -> Store:
    """A private fork of a setup state built once per application and source folder.

    Scenario queries change the warehouse (refresh, purge, append); each gets
    its own fork, so they never see one another's changes, while the shared
    starting state is built only once.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), setup)
    with _LOCK:
        base = _SETUPS.get(key)
        if base is None:
            base = build()
            _SETUPS[key] = base
    return base.fork(job_dir(spark, name))


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    store = warehouse(spark, source_dir)
    return {t: store.read(t) for t in ("silver", "history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ analytics
def listening_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.listening_by_tier(s["fact"], s["dim_user"], s["dim_date"])


def paying_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.paying_users(_star(spark, source_dir)["dim_user"])


def weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.weekly_trend(s["fact"], s["dim_user"])


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.churn_risk(A.weekly_trend(s["fact"], s["dim_user"]))


def inactive_paying_users(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.inactive_paying_users(s["fact"], s["dim_user"])


def pit_vs_current(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.pit_vs_current(s["fact"], s["dim_user"])


def period_minutes_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.period_minutes_by_tier(s["fact"], s["dim_user"])


def obt(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.obt_playback(s["fact"], s["dim_user"], s["dim_content"], s["dim_device"], s["dim_date"])


def obt_playback(spark: SparkSession, source_dir: str, view_name: str = "obt_playback") -> DataFrame:
    """The flat table, also registered as a temporary view named ``view_name``."""
    flat = obt(spark, source_dir)
    flat.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def obt_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.obt_preview(s["fact"], s["dim_user"], s["dim_content"], s["dim_device"], s["dim_date"])


def user_tier_split(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.user_tier_split(s["fact"], s["dim_user"])


def obt_minutes_by_country_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.obt_minutes_by_country_tier(obt(spark, source_dir))


def obt_device_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.obt_device_mix(obt(spark, source_dir))


def churn_then_inactive(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.churn_then_inactive(
        A.churn_risk(A.weekly_trend(s["fact"], s["dim_user"])),
        A.inactive_paying_users(s["fact"], s["dim_user"]),
        A.paying_users(s["dim_user"]),
    )


def plan_tier_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly moves between plan codes in the plan history."""
    return A.plan_tier_migration(_star(spark, source_dir)["history"])


def daily_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listeners, plays and minutes per day and tier at play time."""
    s = _star(spark, source_dir)
    return A.daily_active_listeners(s["fact"], s["dim_user"], s["dim_date"])


def approx_listeners_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.approx_listeners_by_tier(s["fact"], s["dim_user"], s["dim_date"])


def approx_play_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.play_length_quantiles(s["fact"], s["dim_user"])


def approx_top_content(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.top_content(s["fact"], s["dim_content"])


# ------------------------------------------------------------------ subscribers
def user_plan_statement(spark: SparkSession, source_dir: str, users=None, start=A.PERIOD_START, end=A.PERIOD_END) -> DataFrame:
    """Plan versions of the chosen users in a period, and what they played on each."""
    s = _star(spark, source_dir)
    return R.user_plan_statement(s["fact"], s["dim_user"], users, start, end)


def tier_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription revenue per tier and month beside the listening done on it."""
    s = _star(spark, source_dir)
    return R.tier_revenue_monthly(s["fact"], s["dim_user"])


def plan_switch_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening four weeks before and after users moved between plans."""
    s = _star(spark, source_dir)
    return R.plan_switch_impact(s["fact"], s["dim_user"])


def artist_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue shared among artists by what every subscriber played."""
    s, sources = _star(spark, source_dir), Sources(spark, source_dir)
    return R.artist_payouts(s["fact"], s["dim_user"], s["dim_content"], sources.media, sources.artists)


def simultaneous_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that play several things at once, and how much listening time is counted twice."""
    s = _star(spark, source_dir)
    return simultaneous.simultaneous_listening(s["fact"], s["silver"], s["dim_user"])


def paid_plan_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long users keep paying, by the plan they began on."""
    sources = Sources(spark, source_dir)
    return survival.paid_plan_survival(sources.subscriptions, sources.plans, sources.accounts)


def churn_signal_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often falling or absent listening came before a cancellation."""
    s, sources = _star(spark, source_dir), Sources(spark, source_dir)
    return C.churn_signal_backtest(s["fact"], s["dim_user"], sources.subscriptions, sources.plans, sources.accounts)


def churn_propensity_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well churn scores rank and match what held-out users did; the scores are written first."""
    s, folder = _star(spark, source_dir), job_dir(spark, "held-out-scores")
    C.held_out_scores(s["fact"], s["dim_user"]).write.parquet(folder)
    return C.score_quality_by_tier(spark.read.parquet(folder))


def stored_warehouse_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening and churn signals per tier from one version of the stored warehouse.

    The reports behind it are written beside each other from the same version: a store reads its manifest once, so a
    commit during the run doesn't mix two states.
    """
    store, folder = Store(spark, warehouse(spark, source_dir).root), job_dir(spark, "scorecard")
    fact, dim_user = store.read("fact"), store.read("dim_user")
    reports = {
        "listening_by_tier": A.listening_by_tier(fact, dim_user, store.read("dim_date")),
        "churn_risk": A.churn_risk(A.weekly_trend(fact, dim_user)),
        "inactive_paying_users": A.inactive_paying_users(fact, dim_user),
        "pit_vs_current": A.pit_vs_current(fact, dim_user),
    }
    for name, rows in reports.items():
        rows.write.parquet(f"{folder}/{name}")
    declining, inactive = (spark.read.parquet(f"{folder}/{name}") for name in ("churn_risk", "inactive_paying_users"))
    return R.tier_scorecard(fact, dim_user, declining, inactive)


# ------------------------------------------------------------------ checks
def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_grain(_star(spark, source_dir)["fact"])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.check_foreign_keys(s["fact"], s["dim_user"], s["dim_content"], s["dim_date"])


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_ranges(_star(spark, source_dir)["fact"])


def check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.check_freshness(s["silver"], s["fact"])


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_required(_star(spark, source_dir)["fact"])


def check_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_one_current(_star(spark, source_dir)["history"])


def check_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_overlaps(_star(spark, source_dir)["history"])


def check_fact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.check_fact_coverage(s["fact"], s["dim_user"])


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.reconcile_counts(s["silver"], s["fact"])


def missing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.missing_events(s["silver"], s["fact"])


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return Q.constraint_violations({t: s[t] for t in ("silver", "history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")})


DQ_CHECKS = (
    "check_grain",
    "check_foreign_keys",
    "check_ranges",
    "check_freshness",
    "check_required",
    "check_one_current",
    "check_overlaps",
    "check_fact_coverage",
    "reconcile_counts",
    "missing_events",
    "check_constraints",
)


def data_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every check, write each one's offending rows, then summarise from what was written."""
    out = job_dir(spark, "data-quality")
    runners = {name: globals()[name] for name in DQ_CHECKS}
    summaries = []
    for name, run in runners.items():
        path = f"{out}/{name}"
        run(spark, source_dir).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        if name == "reconcile_counts":
            failures = written.agg(F.coalesce(F.sum(F.abs("difference")), F.lit(0)).cast("long").alias("failures"))
        elif name == "check_constraints":
            failures = written.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("failures"))
        else:
            failures = written.agg(F.count(F.lit(1)).cast("long").alias("failures"))
        summaries.append(failures.select(F.lit(name).alias("check_name"), "failures"))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary = summary.withColumn("passed", F.col("failures") == 0)
    summary.write.mode("errorifexists").parquet(f"{out}/_summary")
    return spark.read.parquet(f"{out}/_summary")


# ------------------------------------------------------------------ bronze and silver
def read_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_profile(Sources(spark, source_dir))


def _landed(spark: SparkSession, source_dir: str, name: str, with_raw: bool = True) -> tuple[Store, Sources]:
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, name)
    W.land_playback(store, sources.playback_events)
    if with_raw:
        W.append_deliveries(store, sources.raw_deliveries)
    return store, sources


def land_playback_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the play table into an empty bronze; a second landing adds nothing."""
    store, sources = _landed(spark, source_dir, "landing", with_raw=False)
    W.land_playback(store, sources.playback_events)
    return store.read("bronze")


def load_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two guarded landings: the play batch into empty bronze, then raw deliveries (refused)."""
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "load-once")
    first = W.land_playback(store, sources.playback_events, report=True)
    raw_rows = B.raw_as_bronze(sources.raw_deliveries).drop("delivery_id")
    second = W.land_batch(store, raw_rows, report=True)
    rows = [(1, first.rows_offered, first.rows_landed, first.bronze_rows), (2, second.rows_offered, second.rows_landed, second.bronze_rows)]
    return _rows(spark, rows, "attempt int, rows_offered bigint, rows_landed bigint, bronze_rows bigint")


def append_raw_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "append-raw")
    return store.read("bronze")


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "gate")
    return S.quality_gate(store.read("bronze"))


def cast_events(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "cast")
    return S.cast_events(S.quality_gate(store.read("bronze")))


def flag_late(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "late")
    return S.flag_late(S.cast_events(S.quality_gate(store.read("bronze"))))


def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "dedup")
    return S.clean_events(store.read("bronze"))


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "silver-load")
    W.load_silver(store)
    return store.read("silver")


def _two_loads(spark: SparkSession, source_dir: str, name: str, *, star_after_first: bool = False) -> tuple[Store, Sources]:
    """Load 1 over the landed batch only, then raw deliveries and load 2.

    With ``star_after_first`` the star (dimensions and fact F0) is rebuilt
    between the two loads, as the starting point of the incremental jobs.
    """
    store, sources = _landed(spark, source_dir, name, with_raw=False)
    W.load_silver(store)
    if star_after_first:
        W.rebuild_star(store, sources)
    W.append_deliveries(store, sources.raw_deliveries)
    W.load_silver(store)
    return store, sources


def _incremental_start(spark: SparkSession, source_dir: str, name: str) -> Store:
    """Star over load 1, then raw deliveries appended and load 2 (the start of the refresh jobs)."""
    return _from_setup(
        spark, source_dir, "incremental-start", lambda: _two_loads(spark, source_dir, "incremental-start", star_after_first=True)[0], name
    )


def merge_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _two_loads(spark, source_dir, "merge")
    return store.read("silver")


def silver_load_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load 1, load 2, then load 2 again after a stop before its commit, then once more."""
    store, _ = _two_loads(spark, source_dir, "silver-rerun")
    try:
        W.load_silver(store, stop_before_commit=True)
    except W.Interrupted:
        pass
    W.load_silver(store)
    return store.read("silver")


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "quarantine")
    store.write("quarantine", S.rejected_rows(store.read("bronze")), mode="append")
    return store.read("quarantine")


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "duplicates")
    return U.duplicate_delivery_report(store.read("bronze"))


def bronze_landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _landed(spark, source_dir, "landing-audit")
    return U.bronze_landing_audit(store.read("bronze"))


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: how many rows reached the fact, and why the others did not."""
    tables = ("bronze", "silver", "dim_user", "dim_content", "dim_date", "fact")
    store = warehouse(spark, source_dir)
    return U.delivery_reconciliation(*[store.read(t) for t in tables])


def late_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.late_events_by_day(_star(spark, source_dir)["silver"])


def event_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _star(spark, source_dir)["silver"]
    return U.event_arrival(silver, Sources(spark, source_dir).purge_requests)


# ------------------------------------------------------------------ history and plan changes
def user_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["history"]


def apply_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "plan-changes")
    W.change_plans(store, sources.subscriptions, sources.plan_changes)
    return store.read("subscriptions")


def revert_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "plan-revert")
    W.change_plans(store, sources.subscriptions, sources.plan_changes)
    store.write("subscriptions", H.revert_plan_changes(store.read("subscriptions"), store.read("subscription_changes")))
    return store.read("subscriptions")


def user_history_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of users with plan changes: before, after applying the changes, after reverting them."""
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "timeline")
    users = sources.plan_changes.select("user_id").distinct()
    subs = sources.subscriptions
    W.change_plans(store, subs, sources.plan_changes)
    applied = store.read("subscriptions")
    reverted = H.revert_plan_changes(applied, store.read("subscription_changes"))
    phases = []
    for label, s in (("before", subs), ("after change", applied), ("after revert", reverted)):
        hist = H.build_history(s, sources.plans, sources.accounts).join(users, "user_id", "left_semi")
        phases.append(hist.select(F.lit(label).alias("phase"), *[c for c in names(HISTORY) if c != "country"]))
    out = phases[0].unionByName(phases[1]).unionByName(phases[2])
    return out.orderBy("phase", "user_id", "valid_from")


def plan_change_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "replay")
    W.replay_plan_changes(store, sources, sources.plan_changes)
    return store.read("history")


def plan_change_reattribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply plan switches, rebuild the star over them, and split each user's plays by tier."""
    sources = Sources(spark, source_dir)
    store, _ = _landed(spark, source_dir, "reattribution")
    W.load_silver(store)
    store.write("subscriptions", H.apply_plan_changes(sources.subscriptions, sources.plan_changes))
    W.rebuild_star(store, sources, subscriptions=store.read("subscriptions"))
    return A.user_tier_split(store.read("fact"), store.read("dim_user"))


# ------------------------------------------------------------------ star
def dim_user_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_user"]


def dim_content_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_content"]


def dim_device_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_device"]


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_date"]


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    events = s["silver"].select("event_id", "user_id", "started_at")
    versions = s["history"].select("user_id", "valid_from", "valid_to", "plan_code", "monthly_price")
    return H.point_in_time_join(events, versions).select(
        "event_id", "user_id", "started_at", "valid_from", "plan_code", "monthly_price"
    )


def fact_playback_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["fact"].select(*names(FACT))


def fact_monthly_write(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir)["fact"]
    return fact.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("minutes_played").cast("decimal(20,2)").alias("minutes"),
        F.min("started_at").alias("first_play"),
        F.max("started_at").alias("last_play"),
    )


def star_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star over one silver load; rebuilding twice gives the same rows."""
    store, sources = _landed(spark, source_dir, "star-rebuild")
    W.load_silver(store)
    W.rebuild_star(store, sources)
    W.rebuild_star(store, sources)
    return store.read("fact")


def warehouse_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer from empty and report each table's row count."""
    store = full_build(fresh_store(spark, "full-build"), Sources(spark, source_dir))
    silver, fact = store.read("silver"), store.read("fact")
    counts = [
        ("bronze", store.read("bronze").count()),
        ("silver", silver.count()),
        ("silver_late", silver.filter("is_late").count()),
    ]
    counts += [(t, store.read(t).count()) for t in ("history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")]
    counts = [("dim_user_hist" if t == "history" else t, n) for t, n in counts]
    counts.append(("missing", Q.missing_events(silver, fact).count()))
    return _rows(spark, counts, "table_name string, rows bigint")


def fact_append_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact of load 1, then new grains of the fact over load 2 appended (twice; the second adds nothing)."""
    store = _incremental_start(spark, source_dir, "fact-append")
    for _ in range(2):
        W.append_facts(store)
    return store.read("fact").select(*names(FACT))


def refresh_window(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _incremental_start(spark, source_dir, "refresh")
    W.refresh_window(store)
    return store.read("fact")


def refresh_window_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after staging, then run again: it resumes from the staged copy."""
    store = _incremental_start(spark, source_dir, "refresh-restart")
    try:
        W.refresh_window(store, stop_after="staged")
    except W.Interrupted:
        pass
    W.refresh_window(store)
    return store.read("fact")


def window_play_count(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _incremental_start(spark, source_dir, "window-count")
    start, end = W.DEFAULT_REFRESH_START, W.DEFAULT_REFRESH_END

    def plays() -> int:
        return A.in_window(store.read("fact"), start, end).count()

    before = plays()
    W.refresh_window(store, start, end)
    after = plays()
    W.refresh_window(store, start, end)
    repeat = plays()
    return _rows(spark, [("before", before), ("after refresh", after), ("after repeat", repeat)], "phase string, plays bigint")


def incremental_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append raw deliveries, load silver incrementally and refresh each day the new events touch."""
    store, sources = _landed(spark, source_dir, "incremental", with_raw=False)
    W.load_silver(store)
    W.rebuild_star(store, sources)
    W.daily_load(store, sources.raw_deliveries)
    return store.read("fact")


def monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions beside an empty fact, then one refresh per month, January to April 2024."""
    store, sources = _landed(spark, source_dir, "backfill")
    W.load_silver(store)
    W.rebuild_star(store, sources, with_fact=False)
    try:
        W.monthly_backfill(store, stop_after_months=2)
    except W.Interrupted:
        pass
    W.monthly_backfill(store)
    return store.read("fact")


def purge_events(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    store = warehouse(spark, source_dir).fork(job_dir(spark, "purge"))
    counts = W.purge_events(store, W.purge_ids(sources.purge_requests))
    return _rows(spark, [(t, b, a) for t, (b, a) in counts.items()], "layer string, rows_before bigint, rows_after bigint")
