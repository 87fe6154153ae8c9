"""A whole warehouse kept current by one stream of plays, plan switches and erasure requests.

The three sources are read as one stream, so each micro-batch publishes all that it changes in one commit: bronze, silver,
the plan history, the dimensions and the fact. The tables end up the same whatever order the rows come in and however
they are cut into micro-batches:

* a play counts by its newest valid copy, also when an older one arrives later
* all requests to erase are kept, so an erased play that is delivered afterwards stays out
* all switches are kept, and the history follows from the whole set of them

A micro-batch without switches touches only the plays it brings. One with switches builds the star anew, because new
versions of a user's plan renumber the others and can move any older play.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import bronze as B
from cadenza.operators import silver as S
from cadenza.operators import switches as X
from cadenza.plans import closing
from cadenza.plans import warehouse as W
from cadenza.session import job_dir
from cadenza.sources import schemas as SC
from cadenza.sources.readers import Sources
from cadenza.sources.store import Change, Store
from cadenza.streaming import jobs as J

#: Silver with the id of the bronze row each play came from, which ranks copies that arrived at the same moment.
TRACED_SILVER = SC._schema(*[(f.name, f.dataType) for f in SC.SILVER], ("bronze_id", SC.LONG))
TABLES = {**SC.WAREHOUSE_TABLES, "silver": TRACED_SILVER, "switches": SC.PLAN_SWITCHES}

#: Delivered rows are numbered from here by ``delivery_id``, above every landed play, in whatever order they come.
FIRST_DELIVERY = 2**62


def change_stream(deliveries: DataFrame, switches: DataFrame, requests: DataFrame) -> DataFrame:
    """The three sources as one, each row in the column of its kind: ``delivery``, ``switch`` or ``request``."""
    kinds = {"delivery": deliveries, "switch": switches, "request": requests}
    first, *others = (rows.select(F.struct("*").alias(kind)) for kind, rows in kinds.items())
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def _of_kind(changes: DataFrame, kind: str) -> DataFrame:
    return changes.filter(F.col(kind).isNotNull()).select(f"{kind}.*")


def _better_copies(store: Store) -> DataFrame:
    """Silver rows for plays in bronze parts not loaded yet, where silver has no copy or an older one."""
    waiting = store.read_parts("bronze", [p for p in store.parts("bronze") if p.note != W.LOADED])
    newest = S.newest_copies(S.flag_late(S.cast_events(S.quality_gate(waiting)))).join(store.read("erased"), "event_id", "left_anti")
    rank = F.struct("ingested_at", "bronze_id")
    known = store.read("silver").select("event_id", rank.alias("known"))
    better = newest.join(known, "event_id", "left").filter(F.col("known").isNull() | (rank > F.col("known")))
    return better.drop("known").withColumn("silver_loaded_at", F.current_timestamp())


def _load_waiting(store: Store) -> None:
    """Take the plays of new bronze parts into silver and the fact."""
    fresh = store.stage("silver", _better_copies(store))
    if fresh:
        closing.put_plays(store, fresh)
    loaded = [replace(p, note=W.LOADED) if p.path else p for p in store.parts("bronze")]
    store.commit({"bronze": Change(loaded, "replace")})


def _build_star(store: Store, sources: Sources) -> None:
    W.rebuild_star(store, sources, subscriptions=X.with_switches(sources.subscriptions, sources.plans, store.read("switches")))


def absorb_changes(store: Store, sources: Sources, changes: DataFrame) -> None:
    """Take one batch of changes (see ``change_stream``) into every table it concerns."""
    requested = _of_kind(changes, "request").select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    new = store.stage("erased", requested.join(store.read("erased"), "event_id", "left_anti"))
    store.commit({"erased": Change(new, "append")})
    W.erase_events(store, store.read_parts("erased", new))

    arrived = B.raw_as_bronze(_of_kind(changes, "delivery")).withColumn("bronze_id", F.col("delivery_id") + FIRST_DELIVERY)
    erased = store.read("erased").select(F.col("event_id").cast("string"))
    store.write("bronze", arrived.join(erased, "event_id", "left_anti"), mode="append")
    _load_waiting(store)

    switches = store.stage("switches", _of_kind(changes, "switch"))
    if not store.read_parts("switches", switches).isEmpty():
        store.commit({"switches": Change(switches, "append")})
        _build_star(store, sources)


def _publish(store: Store, work: Store, extra: dict[str, Change] | None = None) -> None:
    """Publish in one commit what was done on a fork of the store."""
    tables = {p.table for p in store.parts() + work.parts()} - {J.STREAMS}
    store.commit({**{t: Change(work.parts(t), "replace") for t in tables}, **(extra or {})})


def _fork(store: Store) -> Store:
    return store.fork(f"{store.root}/_steps/{uuid.uuid4().hex}")


def start_warehouse(store: Store, sources: Sources) -> None:
    """Land the operational plays and build the first star, all in one commit; does nothing where there is one."""
    if store.has("dim_user"):
        return
    W.ensure_layers(store)
    work = _fork(store)
    W.land_playback(work, sources.playback_events)
    _load_waiting(work)
    _build_star(work, sources)
    _publish(store, work)


def keep_current(store: Store, sources: Sources, changes: DataFrame, checkpoint: str):
    """Start taking in a stream of changes (see ``change_stream``); returns the running query.

    It ends when the sources are used up. Started again with the same checkpoint, it goes on with what came since. A
    micro-batch stopped halfway leaves nothing behind, and one that was committed isn't taken in twice.
    """

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if J._done(store, checkpoint, epoch):
            return
        work = _fork(store)
        absorb_changes(work, sources, batch)
        _publish(store, work, J._epoch_note(store, checkpoint, epoch))

    return changes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def plays_with_plans(store: Store) -> DataFrame:
    """Each play of the fact with the plan and price its user had at that time."""
    versions = store.read("dim_user").select("user_sk", "user_id", "plan_code", "monthly_price")
    return store.read("fact").join(versions, "user_sk").select("event_id", "started_at", "user_id", "plan_code", "monthly_price", "minutes_played")


def follow(store: Store, source_dir: str) -> None:
    """Take in all that the source folder holds, or has got since the last call."""
    sources = Sources(store.spark, source_dir)
    start_warehouse(store, sources)
    streams = [J.source_stream(store.spark, source_dir, name, SC.SOURCES[name]) for name in ("raw_deliveries", "plan_switches", "purge_requests")]
    J._drain(keep_current(store, sources, change_stream(*streams), f"{store.root}/_checkpoints/changes"))


def continuous_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play with its plan and price, once all deliveries, switches and erasure requests have streamed in."""
    store = Store(spark, job_dir(spark, "continuous"), TABLES, new=True)
    follow(store, source_dir)
    return plays_with_plans(store)
