"""Audits of the raw and clean layers: provenance, duplicates, lateness and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import date_key, utc_date
from cadenza.functions.skew import spread_join
from cadenza.operators.history import point_in_time_join
from cadenza.operators.silver import cast_events, flag_late, gate_condition, gate_failure_reason, quality_gate


def late_events_by_day(silver: DataFrame) -> DataFrame:
    """Per UTC day of play: events, late arrivals and the largest delay in seconds (fractions kept)."""
    delay_s = (F.unix_micros("ingested_at") - F.unix_micros("started_at")).cast("double") / F.lit(1_000_000.0)
    return silver.groupBy(utc_date("started_at").alias("play_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_late")).alias("late_events"),
        F.max(delay_s).alias("max_delay_seconds"),
    )


def bronze_landing_audit(bronze: DataFrame) -> DataFrame:
    """Per (source_system, source_file): rows, gate passes, distinct valid event ids, arrival range.

    The distinct count is computed as a second aggregation over (group, id)
    pairs of passing rows, so no single task holds a group's id set.
    """
    keys = ["source_system", "source_file"]
    passed = gate_condition()
    totals = bronze.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(passed).alias("passed"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    distinct_ids = (
        bronze.filter(passed)
        .select(*keys, F.col("event_id").try_cast("bigint").alias("_id"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count("_id").alias("distinct_events"))
    )
    return totals.join(distinct_ids, [totals[k].eqNullSafe(distinct_ids[k]) for k in keys], "left").select(
        *[totals[k] for k in keys],
        "rows",
        "passed",
        F.coalesce(F.col("distinct_events"), F.lit(0)).cast("long").alias("distinct_events"),
        "first_ingested_at",
        "last_ingested_at",
    )


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Per numeric event id with two or more passing copies: copies, distinct versions, arrival range, winner.

    The winner is the copy the deduplication keeps (latest arrival, then
    greatest bronze id). Copies are typed exactly as the silver load types them.
    """
    typed = flag_late(cast_events(quality_gate(bronze)))
    version_cols = ["user_id", "content_id", "device_id", "session_id", "started_at", "ms_played", "completed"]
    by_event = Window.partitionBy("event_id")
    newest = Window.partitionBy("event_id").orderBy(F.col("ingested_at").desc(), F.col("bronze_id").desc())
    ranked = (
        typed.withColumn("_copies", F.count(F.lit(1)).over(by_event))
        .filter(F.col("_copies") >= 2)
        .withColumn("_rank", F.row_number().over(newest))
    )
    versions = (
        ranked.select("event_id", F.struct(*version_cols).alias("_v"))
        .distinct()
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    summary = ranked.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("ms_played"))).alias("winner_ms_played"),
    )
    return summary.join(versions, "event_id").select(
        "event_id", "copies", "distinct_versions", "first_ingested_at", "last_ingested_at", "winner_ms_played"
    )


def event_arrival(silver: DataFrame, event_ids: DataFrame) -> DataFrame:
    """When chosen events happened and arrived, and whether they were late; ids missing from silver give no row."""
    chosen = event_ids.select("event_id").distinct()
    return silver.join(chosen, "event_id", "left_semi").select("event_id", "started_at", "ingested_at", "is_late")


def delivery_reconciliation(bronze: DataFrame, silver: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (source_system, source_file): how many landed rows reached the fact, and why the others did not.

    Each row has one fate, the first that applies: a gate failure; ``superseded`` by the copy that silver keeps of the
    event; ``no_plan_version``, ``unknown_content`` or ``outside_calendar``; ``in_fact``; or ``not_loaded`` for a silver
    event that the fact could take but hasn't yet. Rows that pass the gate are counted per file, and the one kept copy of
    each event is taken off again, so repeated deliveries never meet row by row.
    """
    keys = ["source_system", "source_file"]
    landed = bronze.groupBy(*keys, F.coalesce(gate_failure_reason(), F.lit("superseded")).alias("fate")).agg(F.count("*").alias("rows"))
    copies = bronze.filter(gate_condition()).groupBy(F.col("event_id").try_cast("bigint").alias("event_id"), "ingested_at").agg(F.max_by(F.struct(*keys), "bronze_id").alias("origin"))
    kept = silver.select("event_id", "ingested_at", "user_id", "content_id", "started_at").join(copies, ["event_id", "ingested_at"]).drop("ingested_at")

    loaded = fact.select("event_id")
    missing = kept.join(loaded, "event_id", "left_anti")
    covered = point_in_time_join(missing.select("event_id", "user_id", "started_at"), dim_user.select("user_id", "valid_from", "valid_to")).select("event_id").distinct()
    known = dim_content.select("content_id", F.lit(True).alias("known"))
    dated = dim_date.select("date_key", F.lit(True).alias("dated"))
    why = F.when(F.col("covered").isNull(), "no_plan_version").when(F.col("known").isNull(), "unknown_content").when(F.col("dated").isNull(), "outside_calendar").otherwise("not_loaded")
    explained = spread_join(missing, known, "content_id", how="left", salt_from="event_id").withColumn("date_key", date_key("started_at"))
    explained = explained.join(covered.withColumn("covered", F.lit(True)), "event_id", "left").join(F.broadcast(dated), "date_key", "left").select("origin", why.alias("fate"))
    reached = kept.join(loaded, "event_id", "left_semi").select("origin", F.lit("in_fact").alias("fate"))

    fates = reached.unionByName(explained).groupBy("origin", "fate").agg(F.count("*").alias("rows")).select("origin.*", "fate", "rows")
    taken_off = fates.select(*keys, F.lit("superseded").alias("fate"), (-F.col("rows")).alias("rows"))
    return landed.unionByName(fates).unionByName(taken_off).groupBy(*keys, "fate").agg(F.sum("rows").alias("rows")).filter("rows > 0")
