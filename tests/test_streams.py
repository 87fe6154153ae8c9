"""Streams: exactly-once across restarts and replayed micro-batches."""

import shutil
import tempfile

from pyspark.sql import functions as F

from cadenza.plans import warehouse as W
from cadenza.sources.schemas import RAW_DELIVERIES, SILVER, WAREHOUSE_TABLES
from cadenza.sources.store import Store
from cadenza.streaming import jobs as J


def _raw_folder(spark, small_dir, pieces=3):
    """The small raw deliveries split into several files, one micro-batch each."""
    pieces_dir = tempfile.mkdtemp(prefix="raw-pieces-")
    folder = tempfile.mkdtemp(prefix="raw-")
    raw = spark.read.parquet(f"{small_dir}/raw_deliveries.parquet")
    for i in range(pieces):
        raw.filter(F.col("delivery_id") % pieces == i).coalesce(1).write.parquet(f"{pieces_dir}/{i}")
        written = spark.read.parquet(f"{pieces_dir}/{i}").inputFiles()[0]
        shutil.copy(written.split(":", 1)[-1].replace("///", "/"), f"{folder}/raw_deliveries_{i}.parquet")
    return folder, raw


def _quarantine_store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="q-"), {**WAREHOUSE_TABLES, "stream_quarantine": J.STREAM_QUARANTINE})


def test_quarantine_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    folder, raw = _raw_folder(spark, small_dir)
    store = _quarantine_store(spark)
    checkpoint = f"{store.root}/_checkpoints/q"
    source = J._stream(spark, RAW_DELIVERIES, folder, files_per_batch=1, name_glob="raw_deliveries_*.parquet")
    J._drain(J.quarantine_stream(store, source, checkpoint))
    first = sorted(r["delivery_id"] for r in store.read("stream_quarantine").collect())
    J._drain(J.quarantine_stream(store, source, checkpoint))
    again = sorted(r["delivery_id"] for r in store.read("stream_quarantine").collect())
    assert first == again
    from cadenza.operators.silver import gate_condition

    expected = sorted(r["delivery_id"] for r in raw.filter(~gate_condition()).collect())
    assert first == expected and len(set(first)) == len(first)


def test_a_replayed_epoch_is_skipped(spark, small_dir):
    store = _quarantine_store(spark)
    store.commit(J._epoch_note(store, "some-checkpoint", 0))
    assert J._done(store, "some-checkpoint", 0)
    assert not J._done(store, "some-checkpoint", 1)
    assert not J._done(store, "other-checkpoint", 0)


def test_a_stream_keeps_one_note(spark):
    store = _quarantine_store(spark)
    for epoch in range(3):
        store.commit(J._epoch_note(store, "a", epoch))
    store.commit(J._epoch_note(store, "b", 0))
    assert len(store.notes(J.STREAMS)) == 2
    assert J._done(store, "a", 2) and not J._done(store, "a", 3) and not J._done(store, "b", 1)


def test_a_source_may_be_a_file_or_a_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="layout-")
    spark.read.parquet(f"{small_dir}/raw_deliveries.parquet").repartition(3).write.parquet(f"{folder}/raw_deliveries.parquet")
    whole, counts = spark.read.parquet(f"{small_dir}/raw_deliveries.parquet").count(), []
    for source in (small_dir, folder):
        seen = []
        stream = J.source_stream(spark, source, "raw_deliveries", RAW_DELIVERIES)
        J._drain(stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).option("checkpointLocation", tempfile.mkdtemp(prefix="c-")).trigger(availableNow=True).start())
        counts.append(sum(seen))
    assert counts == [whole, whole]


def test_running_totals_stand_in_the_table_alone(spark, tmp_path):
    """Two micro-batches add up, also for a week both of them hold, and the stream keeps no state of its own beside the table."""
    store = Store(spark, f"{tmp_path}/store", {**WAREHOUSE_TABLES, "weekly_minutes": J.WEEKLY}, new=True)
    for epoch, ms in enumerate((60000, 120000)):
        play = spark.range(1).selectExpr("7L AS user_id", "timestamp'2024-01-03 10:00:00' AS started_at", f"{ms} AS ms_played")
        rows = play.select(*[F.col(f.name) if f.name in play.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER.fields])
        J.publish_feed(store, "silver", rows, epoch)
        changes = J._stream(spark, SILVER, J.feed_dir(store, "silver"), files_per_batch=1)
        J._drain(J.weekly_minutes_stream(store, changes, f"{tmp_path}/checkpoint"))
    assert [(r["user_id"], r["plays"], float(r["minutes"])) for r in store.read("weekly_minutes").collect()] == [(7, 2, 3.0)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_waiting_silver_rows_refresh_the_fact_once(spark, small_dir, monkeypatch):
    refreshed, refresh = [], W.refresh_days
    monkeypatch.setattr(W, "refresh_days", lambda store, days, **more: refreshed.append(days) or refresh(store, days, **more))
    J.streaming_fact_maintenance(spark, small_dir)
    assert len(refreshed) == 1
