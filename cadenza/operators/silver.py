"""Silver: gate, type, late-flag and deduplicate bronze plays.

The steps run in this order, each a DataFrame -> DataFrame function:

1. ``quality_gate``   keep rows whose event id and duration are all digits and whose session is present
2. ``cast_events``    text -> types; any uncastable value or missing required value fails the load
3. ``flag_late``      arrival more than a threshold after the play
4. ``dedup_latest``   one row per numeric event id, the newest arrival winning
5. ``insert_unseen``  only ids silver lacks are inserted; loaded rows are never updated

Deduplication runs after the gate and on the numeric id, so ``007`` equals
``7`` and a newer broken copy never beats an older valid one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import UUID_PATTERN, all_digits, parse_instant, present_text
from cadenza.sources.schemas import SILVER, TYPED_EVENTS, names

LATE_AFTER = dt.timedelta(hours=24)


def gate_condition() -> Column:
    return all_digits("event_id") & all_digits("ms_played") & present_text("session_id")


def quality_gate(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the gate, unchanged; failures are dropped silently."""
    return bronze.filter(gate_condition())


def gate_failure_reason() -> Column:
    """First failing gate test, or NULL for a passing row."""
    return (
        F.when(~all_digits("event_id"), F.lit("bad_event_id"))
        .when(~all_digits("ms_played"), F.lit("bad_ms_played"))
        .when(~present_text("session_id"), F.lit("missing_session"))
    )


def rejected_rows(bronze: DataFrame, keep=("event_id", "ms_played", "session_id", "source_file", "ingested_at")) -> DataFrame:
    """Every row the gate drops, with the first reason it fails; repeats kept."""
    reason = gate_failure_reason()
    return bronze.filter(reason.isNotNull()).select(*keep, reason.alias("reason"))


def _typed_columns() -> dict[str, Column]:
    device_text = F.nullif(F.col("device_id"), F.lit(""))
    return {
        "event_id": F.col("event_id").try_cast("bigint"),
        "user_id": F.col("user_id").try_cast("bigint"),
        "content_id": F.col("content_id").try_cast("bigint"),
        "device_id": device_text.try_cast("bigint"),
        "session_id": F.when(F.col("session_id").rlike(UUID_PATTERN), F.lower(F.col("session_id"))),
        "started_at": parse_instant("started_at"),
        "ms_played": F.col("ms_played").try_cast("int"),
        "completed": F.col("completed") == F.lit("true"),
    }


def _load_problem(typed: dict[str, Column]) -> Column:
    """Why a gated row cannot be loaded, or NULL when it can."""
    raw_device = F.nullif(F.col("device_id"), F.lit(""))
    problem = None
    checks = [
        (F.col("event_id").isNotNull() & typed["event_id"].isNull(), "event_id is not a bigint"),
        (F.col("user_id").isNull(), "user_id is missing"),
        (typed["user_id"].isNull(), "user_id is not a bigint"),
        (F.col("content_id").isNull(), "content_id is missing"),
        (typed["content_id"].isNull(), "content_id is not a bigint"),
        (raw_device.isNotNull() & typed["device_id"].isNull(), "device_id is not a bigint"),
        (F.col("session_id").isNotNull() & typed["session_id"].isNull(), "session_id is not a UUID"),
        (F.col("started_at").isNull(), "started_at is missing"),
        (typed["started_at"].isNull(), "started_at is not a timestamp"),
        (F.col("ms_played").isNotNull() & typed["ms_played"].isNull(), "ms_played is not an int"),
        (F.col("completed").isNull(), "completed is missing"),
        (F.col("ingested_at").isNull(), "ingested_at is missing"),
    ]
    for cond, message in checks:
        problem = F.when(cond, F.lit(message)) if problem is None else problem.when(cond, F.lit(message))
    return problem


def cast_events(gated: DataFrame) -> DataFrame:
    """Typed event rows from gated bronze text; one row per input row.

    The load fails (the Spark job raises) if any row holds non-NULL text that
    cannot be cast, or lacks user, content, start or completion. The check is a
    filter, so column pruning can never drop it from a plan.
    """
    typed = _typed_columns()
    problem = _load_problem(typed)
    failure = F.concat(F.lit("cannot load play "), F.coalesce(F.col("event_id"), F.lit("?")), F.lit(": "), problem)
    checked = gated.filter(F.when(problem.isNotNull(), F.raise_error(failure)).otherwise(F.lit(True)))
    return checked.select(
        "bronze_id",
        *[typed[c].alias(c) for c in ("event_id", "user_id", "content_id", "device_id", "session_id", "started_at", "ms_played", "completed")],
        "source",
        "ingested_at",
    ).select(*names(TYPED_EVENTS))


def flag_late(typed: DataFrame, threshold: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Add ``is_late``: arrival strictly more than ``threshold`` after the play, at microsecond precision."""
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    delay = F.unix_micros("ingested_at") - F.unix_micros("started_at")
    return typed.withColumn("is_late", delay > F.lit(limit_us))


def newest_copies(flagged: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the copy with the latest ``ingested_at``, ties to the greater ``bronze_id``.

    Rows are dealt by ``key`` first, so that they are sorted once, in pieces that the number of shuffle partitions
    bounds. Left to itself, Spark also sorts each input split before the shuffle, though few events have several copies.
    """
    w = Window.partitionBy(key).orderBy(F.col("ingested_at").desc(), F.col("bronze_id").desc())
    return flagged.repartition(key).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_latest(flagged: DataFrame, key: str = "event_id") -> DataFrame:
    """The newest copy per ``key``, without its ``bronze_id``."""
    return newest_copies(flagged, key).drop("bronze_id")


def clean_events(bronze: DataFrame, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Gate, cast, late-flag and deduplicate bronze: one candidate silver row per event."""
    return dedup_latest(flag_late(cast_events(quality_gate(bronze)), late_after))


def insert_unseen(silver: DataFrame, candidates: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Candidate rows whose event id silver lacks, stamped with the load time.

    Existing rows are never updated, even by a newer copy. The anti join reads
    only silver's ``event_id`` column.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    fresh = candidates.join(silver.select("event_id"), "event_id", "left_anti")
    return fresh.withColumn("silver_loaded_at", stamp).select(*names(SILVER))
