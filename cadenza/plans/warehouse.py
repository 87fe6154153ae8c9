"""Warehouse jobs: the multi-step loads that read and publish stored tables.

Each job reads committed tables from a ``Store``, stages its output in fresh
folders and publishes it with one commit, so a job that fails or is stopped
before its commit leaves the warehouse exactly as it was.

Jobs, in the order a full build runs them:

``ensure_layers``        create the layers if absent (idempotent)
``land_batch``           land operational plays into bronze, only if bronze is empty
``append_deliveries``    append raw deliveries to bronze with increasing ids
``load_silver``          gate, type, deduplicate and insert unseen events into silver
``rebuild_star``         history, four dimensions and the fact, published together
``refresh_window``       replace the fact rows of a time window by a recomputation
``purge_events``         erase plays from fact, silver and bronze
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import half_open, month_keys_between, to_instant, utc_date
from cadenza.operators import bronze as B
from cadenza.operators import gold as G
from cadenza.operators import history as H
from cadenza.operators import quality as Q
from cadenza.operators import silver as S
from cadenza.sources.readers import Sources
from cadenza.sources.store import Change, Part, Store

LAYER_TABLES = ("bronze", "silver", "history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")
STAR_TABLES = ("history", "dim_user", "dim_content", "dim_device", "dim_date", "fact")
DEFAULT_REFRESH_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_REFRESH_END = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


class Interrupted(RuntimeError):
    """Raised by a job asked to stop at a given point (used to exercise restarts)."""


class LoadRejected(RuntimeError):
    """A staged result broke a key or not-null rule; nothing was published."""


# ---------------------------------------------------------------- bronze
def ensure_layers(store: Store) -> None:
    """Create the layers if the store has never been committed; a no-op otherwise."""
    if store.version is None:
        store.commit({t: Change([Part(t, None, None, "created")], "append") for t in LAYER_TABLES})


@dataclass
class Landing:
    rows_offered: int
    rows_landed: int
    bronze_rows: int


def land_batch(store: Store, batch: DataFrame, *, report: bool = False) -> Landing | None:
    """Append a batch of bronze rows only when bronze holds no row at all.

    ``batch`` carries the bronze text columns (see ``bronze.land_events``);
    ids are assigned here. Run against a non-empty bronze it adds nothing.
    With ``report`` the offered, landed and resulting bronze row counts are
    returned (three extra counting passes).
    """
    ensure_layers(store)
    bronze = store.read("bronze")
    if not bronze.isEmpty():
        return Landing(batch.count(), 0, bronze.count()) if report else None
    parts = store.stage("bronze", B.number_rows(batch, bronze))
    store.commit({"bronze": Change(parts, "append")})
    if not report:
        return None
    landed = store.read_parts("bronze", parts).count()
    return Landing(landed, landed, store.read("bronze").count())


def land_playback(store: Store, events: DataFrame, *, report: bool = False, **kwargs) -> Landing | None:
    """Land operational plays as text with provenance, once."""
    return land_batch(store, B.land_events(events, **kwargs), report=report)


def append_batch(store: Store, batch: DataFrame) -> list[Part]:
    """Append bronze text rows, such as ``bronze.land_events`` gives, with ids above every existing one."""
    ensure_layers(store)
    parts = store.stage("bronze", B.number_rows(batch, store.read("bronze")))
    store.commit({"bronze": Change(parts, "append")})
    return parts


def append_deliveries(store: Store, raw: DataFrame, *, now=None) -> list[Part]:
    """Append raw deliveries unchecked; ids grow with ``delivery_id`` above every existing id.

    Returns the committed bronze parts holding the appended rows.
    """
    ensure_layers(store)
    bronze = store.read("bronze")
    rows = B.number_rows(B.raw_as_bronze(raw, now=now), bronze, order_by="delivery_id")
    parts = store.stage("bronze", rows)
    store.commit({"bronze": Change(parts, "append")})
    return parts


# ---------------------------------------------------------------- silver
#: Note on bronze parts whose events silver already has.
LOADED = "in silver"


def load_silver(
    store: Store,
    *,
    late_after: dt.timedelta = S.LATE_AFTER,
    loaded_at: dt.datetime | None = None,
    stop_before_commit: bool = False,
    validate: bool = True,
) -> list[Part]:
    """One silver load: insert the newest valid copy of every event id silver lacks.

    Only bronze parts added since the last load are read: every valid id of the
    older ones is in silver already. The commit that publishes the new rows also
    notes which parts they came from, so a load stopped before it reads them again.

    Fails without publishing if any gated row cannot be typed, or if the
    staged rows break the silver key or leave a required column empty. Returns
    the committed silver parts holding the inserted rows.
    """
    ensure_layers(store)
    stamp = F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    candidates = S.clean_events(store.read_parts("bronze", [p for p in store.parts("bronze") if p.note != LOADED]), late_after)
    fresh = S.insert_unseen(store.read("silver"), candidates, stamp)
    parts = store.stage("silver", fresh)
    if validate:
        check_staged(store, {"silver": parts})
    if stop_before_commit:
        raise Interrupted("silver load stopped before its commit")
    bronze = [replace(p, note=LOADED) if p.path else p for p in store.parts("bronze")]
    store.commit({"silver": Change(parts, "append"), "bronze": Change(bronze, "replace")})
    return parts


# ---------------------------------------------------------------- gold
# Columns copied from catalogue or delivery as they are: a NULL there is reported by ``constraint_violations`` but
# doesn't stop a load. Every other key or not-null rule does.
NULL_ALLOWED = {"silver": {"source": ""}, "dim_content": {"is_explicit": False}}


def check_staged(store: Store, staged: dict[str, list[Part]]) -> None:
    """Raise ``LoadRejected`` if staged parts break a key or leave a required column empty."""
    frames = {t: store.read_parts(t, parts) for t, parts in staged.items() if t in Q.CONTRACTS}
    frames = {t: df.fillna(NULL_ALLOWED[t]) if t in NULL_ALLOWED else df for t, df in frames.items()}
    if not frames:
        return
    counts = Q.constraint_violations(frames).collect()
    broken = [f"{r['rule']}={r['violations']}" for r in counts if r["violations"] and r["rule"].endswith((".pk", ".not_null"))]
    if broken:
        raise LoadRejected("load blocked by constraint violations: " + ", ".join(broken))


def rebuild_star(
    store: Store,
    sources: Sources,
    *,
    subscriptions: DataFrame | None = None,
    validate: bool = True,
    with_fact: bool = True,
) -> int:
    """Rebuild history, the four dimensions and the fact; publish all six tables in one commit.

    Dimensions are staged first and the fact is built from the staged
    dimensions, so every play counts under exactly the published versions.
    ``with_fact=False`` publishes the dimensions beside an empty fact (the
    start of a backfill).
    """
    ensure_layers(store)
    spark = store.spark
    subs = subscriptions if subscriptions is not None else sources.subscriptions
    independent = {
        "history": lambda: store.stage("history", H.build_history(subs, sources.plans, sources.accounts)),
        "dim_content": lambda: store.stage("dim_content", G.dim_content(sources.media, sources.artists)),
        "dim_device": lambda: store.stage("dim_device", G.dim_device(sources.devices)),
        "dim_date": lambda: store.stage("dim_date", G.dim_date(spark)),
    }
    # The four stages do not depend on one another; submitting them together
    # lets the scheduler overlap their (small, latency-bound) jobs.
    with ThreadPoolExecutor(max_workers=len(independent)) as pool:
        futures = {t: pool.submit(fn) for t, fn in independent.items()}
        staged: dict[str, list[Part]] = {t: f.result() for t, f in futures.items()}
    staged["dim_user"] = store.stage("dim_user", G.dim_user(store.read_parts("history", staged["history"])))
    dims = {t: store.read_parts(t, p) for t, p in staged.items()}
    if not with_fact:
        staged["fact"] = []
        if validate:
            check_staged(store, staged)
        return store.commit({**{t: Change(p, "replace") for t, p in staged.items()}, BACKFILL: Change([], "replace")})
    fact = G.with_month_key(
        G.build_fact(
            store.read("silver"), dims["dim_user"], dims["dim_content"], dims["dim_device"], dims["dim_date"],
            disjoint_versions=True,
        )
    )
    staged["fact"] = store.stage("fact", fact)
    if validate:
        check_staged(store, staged)
    return store.commit({t: Change(p, "replace") for t, p in staged.items()})


def recompute(store: Store, silver: DataFrame) -> DataFrame:
    """The fact rows of silver events under the published dimensions."""
    dims = {t: store.read(t) for t in ("dim_user", "dim_content", "dim_device", "dim_date")}
    return G.with_month_key(G.build_fact(silver, dims["dim_user"], dims["dim_content"], dims["dim_device"], dims["dim_date"], disjoint_versions=True))


def _window_key(start, end) -> str:
    return f"{to_instant(start).isoformat()}/{to_instant(end).isoformat()}"


PENDING = "_pending_refresh"


def _replace_rows(
    store: Store, key: str, months: list[int], inside, stop_after: str | None, extra: dict[str, Change] | None = None
) -> int:
    """Shared core of the refreshes: swap the rows matched by ``inside`` in ``months``.

    ``inside(df)`` marks rows of a DataFrame with ``started_at`` that belong to
    the refreshed span. The staged months are checked for keys and empty columns and
    recorded in a pending note before the switch, so a stopped run resumes
    from its staged copy instead of recomputing. A copy staged before any other
    commit (a purge, a load, a rebuild) is out of date and is staged anew.
    """
    tag = key + "@"
    pending = [p for p in store.parts(PENDING) if p.note == f"{tag}{(store.version or 0) - 1}"]
    if pending:
        staged = [Part("fact", p.path, p.month_key) for p in pending if p.path is not None]
    else:
        touched = [p for p in store.parts("fact") if p.month_key in months]
        staged = store.stage_rest("fact", touched, lambda fact: fact.filter(~inside))
        staged += store.stage("fact", recompute(store, store.read("silver", months).filter(inside)))
        check_staged(store, {"fact": staged})
        note = f"{tag}{store.version}"
        marks = [Part(PENDING, p.path, p.month_key, note) for p in staged] + [Part(PENDING, None, None, note)]
        store.commit({PENDING: Change(marks, "append")})
    if stop_after == "staged":
        raise Interrupted(f"refresh {key} stopped after staging")
    remaining = [p for p in store.parts(PENDING) if not (p.note and p.note.startswith(tag))]
    changes = {"fact": Change(staged, "replace_months", months), PENDING: Change(remaining, "replace")}
    return store.commit({**changes, **(extra or {})})


def refresh_window(store: Store, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END, *, stop_after: str | None = None) -> int:
    """Replace the fact rows of ``[start, end)`` with a recomputation from current silver.

    Only the months the window touches are rewritten: their rows outside the
    window are kept, rows inside are recomputed (late events enter, purged
    events leave), and a month left empty is dropped. A run stopped after
    staging (``stop_after="staged"``) resumes from the staged copy. Repeating a
    refresh changes nothing. Valid while the dimensions are unchanged.
    """
    months = month_keys_between(start, end)
    if months is None:
        raise ValueError("refresh_window needs both bounds")
    return _replace_rows(store, _window_key(start, end), months, half_open("started_at", start, end), stop_after)


def refresh_days(
    store: Store, days: list[dt.date], *, stop_after: str | None = None, extra: dict[str, Change] | None = None
) -> int | None:
    """Refresh every UTC day in ``days`` as ``[d, d + 1 day)``, all in one staged commit.

    Equivalent to one ``refresh_window`` per day, but each touched month is
    rewritten once. The day list is bounded by the calendar span.
    """
    days = sorted(set(days))
    if not days:
        return store.commit(extra) if extra else None
    months = sorted({d.year * 100 + d.month for d in days})
    key = "days:" + ",".join(d.isoformat() for d in days)
    inside = utc_date("started_at").isin(days)
    return _replace_rows(store, key, months, inside, stop_after, extra)


def append_facts(store: Store) -> int:
    """Append the fact rows of silver events that the fact lacks; rows it has stay as they are.

    Only those events are resolved to dimension keys. They are written first, as
    resolving them reads them several times, and finding them compares all of silver
    with the fact. Rows that break a key or not-null rule stop the append before
    anything is published.
    """
    fact, folder = store.read("fact"), store.new_batch_dir("unseen")
    unseen = store.read("silver").select(*G.EVENT_COLUMNS).join(fact.select(*Q.GRAIN), Q.GRAIN, "left_anti")
    unseen.write.parquet(folder)
    parts = store.stage("fact", G.new_grains(fact, recompute(store, store.spark.read.schema(unseen.schema).parquet(folder))))
    check_staged(store, {"fact": parts})
    return store.commit({"fact": Change(parts, "append")})


def daily_load(store: Store, raw: DataFrame) -> None:
    """Absorb raw deliveries: append them, load silver, refresh each day the new events touch, compare row counts.

    The counts of silver and fact are appended to the ``reconciliation`` table.
    """
    append_deliveries(store, raw)
    new = store.read_parts("silver", load_silver(store))
    refresh_days(store, [r["day"] for r in new.select(utc_date("started_at").alias("day")).distinct().collect()])
    store.write("reconciliation", Q.reconcile_counts(store.read("silver"), store.read("fact")), mode="append")


def change_plans(store: Store, subscriptions: DataFrame, changes: DataFrame) -> int:
    """Publish the subscriptions after the plan changes, with the record that undoes them."""
    parts = {"subscriptions": H.apply_plan_changes(subscriptions, changes), "subscription_changes": H.change_record(subscriptions, changes)}
    return store.commit({table: Change(store.stage(table, rows), "replace") for table, rows in parts.items()})


def month_windows(first: dt.date, last: dt.date) -> list[tuple[dt.datetime, dt.datetime]]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((dt.datetime(y, m, 1, tzinfo=dt.timezone.utc), dt.datetime(ny, nm, 1, tzinfo=dt.timezone.utc)))
        y, m = ny, nm
    return out


BACKFILL = "_backfill_done"


def monthly_backfill(store: Store, first: dt.date = G.CALENDAR_START, last: dt.date = G.CALENDAR_END, *, stop_after_months: int | None = None) -> list[int]:
    """Fill the fact one calendar month per step by window refreshes.

    Each step publishes its month together with a note that the month is done,
    so a restarted backfill skips finished months. Returns the months filled
    by this run.
    """
    done = {p.month_key for p in store.notes(BACKFILL)}
    filled = []
    for start, end in month_windows(first, last):
        key = start.year * 100 + start.month
        if key in done:
            continue
        if stop_after_months is not None and len(filled) >= stop_after_months:
            raise Interrupted(f"backfill stopped before {key}")
        done_note = {BACKFILL: Change([Part(BACKFILL, None, key, "done")], "append")}
        _replace_rows(store, _window_key(start, end), [key], half_open("started_at", start, end), None, done_note)
        filled.append(key)
    return filled


def purge_ids(purge_requests: DataFrame) -> DataFrame:
    return purge_requests.select("event_id").distinct()


def _rewrite_without(store: Store, table: str, doomed: DataFrame, match) -> Change | None:
    """Rewrite only the parts of ``table`` holding rows that ``match`` pairs with ``doomed``."""
    parts = [p for p in store.parts(table) if p.path is not None]
    if not parts:
        return None
    df = store.read_parts(table, parts, with_file=True)
    hits = {r["_file"] for r in match(df, doomed).select("_file").distinct().collect()}
    if not hits:
        return None
    batches = {_batch(h) for h in hits}
    affected = [p for p in parts if _batch(p.path) in batches]
    missing = batches - {_batch(p.path) for p in affected}
    if missing:
        raise LoadRejected(f"{table}: rows to erase stand in files of no known part: {sorted(missing)}")
    staged = []
    for note in {p.note for p in affected}:  # rewritten parts keep what is noted on them
        survivors = store.stage_rest(table, [p for p in affected if p.note == note], lambda rows: match(rows, doomed, anti=True))
        staged += [replace(p, note=note) for p in survivors]
    return Change(staged, "replace_parts", dropped=affected)


def _batch(path: str) -> str:
    """The unique batch (and month, if any) that a part or one of its files belongs to, however the path is written."""
    names = path.split("/")
    at = next(i for i, name in enumerate(names) if name.startswith("batch="))
    return "/".join(n for n in names[at : at + 2] if n.startswith(("batch=", "month_key=")))


def purge_events(store: Store, ids: DataFrame) -> dict[str, tuple[int, int]]:
    """Erase the given event ids and report each layer's rows before and after; see ``erase_events``."""
    before = {t: store.read(t).count() for t in ("bronze", "silver", "fact")}
    erase_events(store, ids)
    return {t: (n, store.read(t).count()) for t, n in before.items()}


def erase_events(store: Store, ids: DataFrame, tables: tuple[str, ...] = ("fact", "silver", "bronze")) -> None:
    """Erase the given event ids from the tables; one commit for all of them.

    Bronze rows match when their event id text is the id in plain decimal, so
    copies written with leading zeros, spaces or letters stay. Only the parts
    (per load or per month) that hold a purged row are rewritten.
    """
    ids = ids.select(F.col("event_id").cast("long").alias("_purge_id")).distinct()

    def by_number(df, doomed, anti=False):
        return df.join(doomed, df["event_id"] == doomed["_purge_id"], "left_anti" if anti else "left_semi")

    def by_text(df, doomed, anti=False):
        text_ids = doomed.select(F.col("_purge_id").cast("string").alias("_purge_text"))
        return df.join(text_ids, df["event_id"] == text_ids["_purge_text"], "left_anti" if anti else "left_semi")

    changes = {}
    for table in tables:
        change = _rewrite_without(store, table, ids, by_text if table == "bronze" else by_number)
        if change is not None:
            changes[table] = change
    if changes:
        store.commit(changes)


def replay_plan_changes(store: Store, sources: Sources, changes: DataFrame) -> list[dt.date]:
    """Apply plan changes one UTC day at a time, rewriting subscriptions and history after each day.

    Re-sent changes count once. The end state equals applying all changes at
    once, because each day's changes close exactly the rows the previous days
    left open. Returns the replayed days.
    """
    ensure_layers(store)
    # the per-(user, day) chain is computed once; each step only filters it
    dated = changes.withColumn("_day", utc_date("changed_at"))
    store.write("replay_changes", H.change_chain(dated, by=("user_id", "_day")))
    chain = store.read("replay_changes")
    days = [r["_day"] for r in chain.select("_day").distinct().orderBy("_day").collect()]
    if not store.has("subscriptions"):
        store.write("subscriptions", sources.subscriptions)
    for day in days:
        todays = chain.filter(F.col("_day") == F.lit(day))
        subs_parts = store.stage("subscriptions", H.apply_change_chain(store.read("subscriptions"), todays))
        subs = store.read_parts("subscriptions", subs_parts)
        hist_parts = store.stage("history", H.build_history(subs, sources.plans, sources.accounts))
        store.commit({"subscriptions": Change(subs_parts, "replace"), "history": Change(hist_parts, "replace")})
    return days
