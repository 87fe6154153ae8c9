"""Structured Streaming jobs over the warehouse store.

Each stream writes through ``foreachBatch``. A micro-batch publishes all of
its table changes together with a note naming the stream and the epoch in one
store commit; a replayed epoch (after a failure between the commit and
Spark's own progress record) finds its note and does nothing. Together with
the stream's checkpoint this gives exactly-once results across restarts.

No stream deduplicates under a watermark: late plays are kept and counted in
their own week or day, as the batch jobs do.

Consumers of silver or the fact read a change feed: after a micro-batch (or a
batch load) commits, the rows it added are written to
``<store>/feeds/<table>/epoch=<n>``, a folder a file stream can follow. Only
committed rows ever reach a feed.
"""

from __future__ import annotations

from dataclasses import replace
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import minutes_from_ms, utc_date, week_start_utc
from cadenza.operators import bronze as B
from cadenza.operators import silver as S
from cadenza.plans import warehouse as W
from cadenza.session import job_dir
from cadenza.sources.readers import Sources
from cadenza.sources.schemas import FACT_WITH_MONTH, RAW_DELIVERIES, SILVER, names
from cadenza.sources.store import Change, Part, Store
from cadenza.sources import schemas as SC

STREAMS = "_stream_epochs"


def _done(store: Store, stream: str, epoch: int) -> bool:
    """Whether this stream (identified by its checkpoint folder) already committed ``epoch``."""
    return any(int(p.note.rpartition("#")[2]) >= epoch for p in store.notes(STREAMS) if p.note.rpartition("#")[0] == stream)


def _epoch_note(store: Store, stream: str, epoch: int, parts: list[Part] = ()) -> dict[str, Change]:
    """The change that records an epoch as committed, with the parts it added.

    It takes the place of the stream's last note, as only the newest epoch can be replayed; so notes don't pile up.
    """
    note = f"{stream}#{epoch}"
    others = [p for p in store.parts(STREAMS) if p.note.rpartition("#")[0] != stream]
    added = [Part(STREAMS, p.path, p.month_key, note) for p in parts]
    return {STREAMS: Change([*others, *added, Part(STREAMS, None, None, note)], "replace")}


def feed_dir(store: Store, table: str) -> str:
    return f"{store.root}/feeds/{table}"


def publish_feed(store: Store, table: str, rows: DataFrame, epoch: int, stream: str = "") -> None:
    """Write committed rows of ``table`` as the feed of one epoch of a stream, unless that feed is already whole."""
    folder = f"{feed_dir(store, table)}/epoch={crc32(stream.encode()) * 10**9 + epoch:d}"
    jvm = store.spark._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(store.spark._jsc.hadoopConfiguration()).exists(done):
        rows.write.mode("overwrite").parquet(folder)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None, name_glob: str | None = None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(path)


def source_stream(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A source table read as a stream, whether ``<name>.parquet`` is one file or a folder of files."""
    path = f"{source_dir}/{name}.parquet"
    if all(f.endswith(f"/{name}.parquet") for f in spark.read.schema(schema).parquet(path).inputFiles()):
        return _stream(spark, schema, source_dir, name_glob=f"{name}.parquet")
    return _stream(spark, schema, path)


# ------------------------------------------------------------------ silver ingestion
def ingest_raw_stream(store: Store, raw_stream: DataFrame, checkpoint: str, stream: str | None = None):
    """Start the continuous silver ingestion of a raw-delivery stream; returns the running query.

    Per micro-batch: bronze rows are numbered after every existing id, the
    batch's valid copies are gated, typed and deduplicated, unseen ids are
    inserted into silver, and bronze, silver and the epoch note are committed
    together. The inserted rows are then published to the silver feed.
    """

    stream = stream or checkpoint

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if _done(store, stream, epoch):
            added = [Part("silver", p.path, p.month_key) for p in store.parts(STREAMS) if p.path and p.note == f"{stream}#{epoch}"]
            if added:  # stopped after the commit: consumers still wait for these rows
                publish_feed(store, "silver", store.read_parts("silver", added), epoch, stream)
            return
        rows = B.number_rows(B.raw_as_bronze(batch), store.read("bronze"), order_by="delivery_id")
        bronze_parts = store.stage("bronze", rows)
        fresh = S.insert_unseen(store.read("silver"), S.clean_events(store.read_parts("bronze", bronze_parts)))
        silver_parts = store.stage("silver", fresh)
        W.check_staged(store, {"silver": silver_parts})
        # A later batch load must not read these rows again: an erased play would come back.
        bronze_parts = [replace(p, note=W.LOADED) for p in bronze_parts]
        store.commit(
            {"bronze": Change(bronze_parts, "append"), "silver": Change(silver_parts, "append"), **_epoch_note(store, stream, epoch, silver_parts)}
        )
        publish_feed(store, "silver", store.read_parts("silver", silver_parts), epoch, stream)

    return (
        raw_stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _silver_after_load_one(spark: SparkSession, source_dir: str, name: str) -> tuple[Store, Sources]:
    sources = Sources(spark, source_dir)
    store = Store(spark, job_dir(spark, name), new=True)
    W.land_playback(store, sources.playback_events)
    W.load_silver(store)
    return store, sources


def streaming_silver_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver after streaming every raw delivery through the micro-batch silver load."""
    store, _ = _silver_after_load_one(spark, source_dir, "stream-silver")
    raw = source_stream(spark, source_dir, "raw_deliveries", RAW_DELIVERIES)
    _drain(ingest_raw_stream(store, raw, f"{store.root}/_checkpoints/silver_ingest"))
    return store.read("silver")


# ------------------------------------------------------------------ fact maintenance
def maintain_fact_stream(store: Store, silver_changes: DataFrame, checkpoint: str, stream: str | None = None):
    """Refresh, per micro-batch of new silver rows, every UTC day they touch (one commit per batch)."""

    stream = stream or checkpoint

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if _done(store, stream, epoch):
            return
        days = [r["d"] for r in batch.select(utc_date("started_at").alias("d")).distinct().collect()]
        W.refresh_days(store, days, extra=_epoch_note(store, stream, epoch))

    return (
        silver_changes.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_fact_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current while raw deliveries stream into silver; equals a build over the final silver.

    A micro-batch takes all silver rows that wait, however many files they stand in, because each one rewrites the months
    it touches.
    """
    store, sources = _silver_after_load_one(spark, source_dir, "stream-fact")
    W.rebuild_star(store, sources)
    raw = source_stream(spark, source_dir, "raw_deliveries", RAW_DELIVERIES)
    _drain(ingest_raw_stream(store, raw, f"{store.root}/_checkpoints/silver_ingest"))
    changes = _stream(spark, SILVER, feed_dir(store, "silver"))
    _drain(maintain_fact_stream(store, changes, f"{store.root}/_checkpoints/fact_maintenance"))
    return store.read("fact")


# ------------------------------------------------------------------ running aggregates
def _add_totals(store: Store, table: str, added: DataFrame, keys: list[str], stream: str, epoch: int) -> None:
    """Add the plays and minutes of one micro-batch to the running totals per ``keys``, and note the epoch.

    The totals stand in the table alone. A stream that kept them as its own state would load and save every piece of it
    in each micro-batch, however few keys there are.
    """
    totals = store.read(table).unionByName(added.select(*keys, "plays", "minutes")).groupBy(*keys).agg(F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"))
    store.commit({table: Change(store.stage(table, totals), "replace"), **_epoch_note(store, stream, epoch)})


WEEKLY = SC._schema(("user_id", SC.LONG), ("week", SC.TS), ("plays", SC.LONG), ("minutes", SC.T.DecimalType(20, 2)))
TIER_DAILY = SC._schema(("plan_code", SC.STR), ("full_date", SC.DATE), ("plays", SC.LONG), ("minutes", SC.T.DecimalType(20, 2)))


def weekly_minutes_stream(store: Store, silver_stream: DataFrame, checkpoint: str, stream: str | None = None):
    """Running plays and minutes per (user, UTC week); late events update their own week."""

    stream = stream or checkpoint

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if _done(store, stream, epoch):
            return
        added = batch.groupBy("user_id", week_start_utc("started_at").alias("week")).agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(minutes_from_ms("ms_played")).cast("decimal(20,2)").alias("minutes"),
        )
        _add_totals(store, "weekly_minutes", added, ["user_id", "week"], stream, epoch)

    return (
        silver_stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_weekly_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly plays and minutes per user from silver read as a stream (one feed epoch per silver load)."""
    sources = Sources(spark, source_dir)
    store = Store(spark, job_dir(spark, "stream-weekly"), {**SC.WAREHOUSE_TABLES, "weekly_minutes": WEEKLY}, new=True)
    W.land_playback(store, sources.playback_events)
    W.append_deliveries(store, sources.raw_deliveries)
    W.load_silver(store)
    publish_feed(store, "silver", store.read("silver"), 0)
    changes = _stream(spark, SILVER, feed_dir(store, "silver"), files_per_batch=1)
    _drain(weekly_minutes_stream(store, changes, f"{store.root}/_checkpoints/weekly"))
    return store.read("weekly_minutes")


def tier_minutes_daily_stream(store: Store, fact_stream: DataFrame, checkpoint: str, stream: str | None = None):
    """Running plays and minutes per (plan_code, day) of a fact stream joined to the dimensions.

    Plays are summed per user version and day first, so a hot account reaches the join as a handful of rows.
    """
    users = store.read("dim_user").select("user_sk", "plan_code")
    days = F.broadcast(store.read("dim_date").select("date_key", "full_date"))

    stream = stream or checkpoint

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if _done(store, stream, epoch):
            return
        added = batch.groupBy("user_sk", "date_key").agg(
            F.sum("play_count").cast("long").alias("plays"), F.sum("minutes_played").cast("decimal(20,2)").alias("minutes")
        )
        _add_totals(store, "tier_daily", added.join(users, "user_sk").join(days, "date_key"), ["plan_code", "full_date"], stream, epoch)

    return (
        fact_stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_tier_minutes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and minutes per tier and day from the star's fact read as a stream, one month per micro-batch."""
    sources = Sources(spark, source_dir)
    store = Store(spark, job_dir(spark, "stream-tier-daily"), {**SC.WAREHOUSE_TABLES, "tier_daily": TIER_DAILY}, new=True)
    W.land_playback(store, sources.playback_events)
    W.append_deliveries(store, sources.raw_deliveries)
    W.load_silver(store)
    W.rebuild_star(store, sources)
    for i, part in enumerate(store.parts("fact")):
        publish_feed(store, "fact", store.read_parts("fact", [part]), i)
    changes = _stream(spark, FACT_WITH_MONTH, feed_dir(store, "fact"), files_per_batch=1)
    _drain(tier_minutes_daily_stream(store, changes, f"{store.root}/_checkpoints/tier_daily"))
    return store.read("tier_daily")


# ------------------------------------------------------------------ quarantine
STREAM_QUARANTINE = SC._schema(
    ("delivery_id", SC.LONG),
    ("event_id", SC.STR),
    ("ms_played", SC.STR),
    ("session_id", SC.STR),
    ("ingested_at", SC.TS),
    ("reason", SC.STR),
)


def quarantine_stream(store: Store, raw_stream: DataFrame, checkpoint: str, stream: str | None = None):
    """Append every raw delivery that fails the quality gate, with its first failing reason."""
    rejected = S.rejected_rows(raw_stream, keep=("delivery_id", "event_id", "ms_played", "session_id", "ingested_at"))

    stream = stream or checkpoint

    def per_batch(batch: DataFrame, epoch: int) -> None:
        store.refresh()
        if not _done(store, stream, epoch):
            store.commit({"stream_quarantine": Change(store.stage("stream_quarantine", batch), "append"), **_epoch_note(store, stream, epoch)})

    return (
        rejected.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    store = Store(spark, job_dir(spark, "stream-quarantine"), {**SC.WAREHOUSE_TABLES, "stream_quarantine": STREAM_QUARANTINE}, new=True)
    raw = source_stream(spark, source_dir, "raw_deliveries", RAW_DELIVERIES)
    _drain(quarantine_stream(store, raw, f"{store.root}/_checkpoints/quarantine"))
    return store.read("stream_quarantine").select(*names(STREAM_QUARANTINE))
