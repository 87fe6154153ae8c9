"""Accounts that play several things at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.skew import spread_join

SLICE_MICROS = 3_600_000_000


def simultaneous_listening(fact: DataFrame, silver: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per user and plan code with overlapping plays: minutes as counted, minutes that really passed, most plays at once.

    A play runs for its ``ms_played``, its end excluded. Plays are cut at every full hour, and each hour of a user is
    swept by itself: an instant lies in one hour only, so elapsed time adds up over hours and the peak is their largest.
    An account with many plays is thereby spread over as many tasks as it has hours.
    """
    lengths = silver.select("event_id", F.col("ms_played").cast("long").alias("ms"))
    timed = fact.select("event_id", "user_sk", F.unix_micros("started_at").alias("first")).join(lengths, "event_id")
    versions = dim_user.select("user_sk", "user_id", "plan_code")
    tier = ["user_id", "plan_code"]
    plays = spread_join(timed, versions, "user_sk", salt_from="event_id", hot_from=fact).select(*tier, "ms", "first", (F.col("first") + F.col("ms") * 1000).alias("last"))
    counted = plays.groupBy(*tier).agg(F.count("*").alias("plays"), F.sum("ms").alias("ms"))

    hour = lambda column: F.floor(F.col(column) / SLICE_MICROS)
    cut = plays.filter("ms > 0").select(*tier, "first", "last", F.explode(F.sequence(hour("first"), F.floor((F.col("last") - 1) / SLICE_MICROS))).alias("slice"))
    begins, ends = F.greatest("first", F.col("slice") * SLICE_MICROS), F.least("last", (F.col("slice") + 1) * SLICE_MICROS)
    turns = cut.select(*tier, "slice", F.explode(F.array(F.struct(begins.alias("at"), F.lit(1).alias("step")), F.struct(ends.alias("at"), F.lit(-1).alias("step")))).alias("turn"))
    turns = turns.groupBy(*tier, "slice", "turn.at").agg(F.sum("turn.step").alias("step"))
    in_order = Window.partitionBy(*tier, "slice").orderBy("at")
    running = turns.select(*tier, F.sum("step").over(in_order).alias("running"), (F.lead("at").over(in_order) - F.col("at")).alias("lasts"))
    elapsed = running.filter("running > 0").groupBy(*tier).agg(F.sum("lasts").alias("micros"), F.max("running").alias("peak_plays"))
    return counted.join(elapsed.filter("peak_plays > 1"), tier).select(
        *tier, "plays", (F.col("ms") / 60_000).alias("minutes_counted"), (F.col("micros") / 60_000_000).alias("minutes_elapsed"), "peak_plays"
    )
