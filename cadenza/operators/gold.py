"""Gold: the star schema of plays.

* ``dim_user``     every plan-history version, keyed 1..N by (user_id, valid_from)
* ``dim_content``  the catalogue with the artist name folded in, keyed by content_id
* ``dim_device``   devices keyed by device_id
* ``dim_date``     a generated calendar, 2024-01-01 to 2024-04-30 by default
* ``build_fact``   one row per play resolved to the version held at play time

Surrogate keys are positions, so any new version renumbers later ones; the
star is therefore rebuilt as a whole when history changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import date_key, minutes_from_ms, month_key
from cadenza.functions.skew import left_join_keep_nulls, spread_join
from cadenza.operators.history import point_in_time_join
from cadenza.operators.keys import dense_key
from cadenza.sources.schemas import DIM_CONTENT, DIM_DATE, DIM_DEVICE, DIM_USER, FACT, FACT_WITH_MONTH, names

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 4, 30)

#: The columns of silver that the fact is built from.
EVENT_COLUMNS = ("event_id", "user_id", "content_id", "device_id", "started_at", "ms_played", "completed")


def dim_user(history: DataFrame) -> DataFrame:
    return dense_key(history, "user_sk", ["user_id", "valid_from"]).select(*names(DIM_USER))


def dim_content(media: DataFrame, artists: DataFrame) -> DataFrame:
    """Catalogue rows unchanged, with ``artist_name`` (NULL for a missing or unknown artist)."""
    named = media.join(artists.select("artist_id", "artist_name"), "artist_id", "left")
    return dense_key(named, "content_sk", ["content_id"]).select(*names(DIM_CONTENT))


def dim_device(devices: DataFrame) -> DataFrame:
    return dense_key(devices.select("device_id", "device_type", "os_version"), "device_sk", ["device_id"]).select(
        *names(DIM_DEVICE)
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of ``[start, end]``: key yyyymmdd, calendar year and month, ISO week, weekday name.

    ``year`` is the calendar year while ``iso_week`` is the ISO week, so
    2024-12-30 is year 2024, week 1.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.month("full_date").cast("int").alias("month"),
        F.weekofyear("full_date").cast("int").alias("iso_week"),
        F.date_format("full_date", "EEEE").alias("weekday"),
    ).select(*names(DIM_DATE))


def build_fact(
    silver: DataFrame,
    dim_user_df: DataFrame,
    dim_content_df: DataFrame,
    dim_device_df: DataFrame,
    dim_date_df: DataFrame,
    *,
    disjoint_versions: bool = False,
) -> DataFrame:
    """Fact rows: each silver event resolved to user version, content, device and date keys.

    Events without a covering version, with unknown content, or dated outside
    the calendar drop out; an unknown or NULL device gives a NULL key. Minutes
    are rounded per event; plays count 1; completed plays 1 or 0. If
    overlapping versions fan an event out, one row per (event_id, started_at)
    is kept, the one with the smallest user key.

    Hot users and hot titles are spread over several tasks in the two big
    joins; the calendar is broadcast (its size is fixed by its bounds).
    ``disjoint_versions=True`` states that no two versions of a user overlap
    (true of ``build_history`` output, whose intervals chain end to start), so
    no event can fan out and the per-grain pick, a full shuffle of the fact, is
    skipped.
    """
    events = silver.select(
        "event_id",
        "user_id",
        "content_id",
        "device_id",
        "started_at",
        date_key("started_at").alias("date_key"),
        minutes_from_ms("ms_played").alias("minutes_played"),
        F.lit(1).alias("play_count"),
        F.when(F.col("completed"), F.lit(1)).otherwise(F.lit(0)).alias("completed_plays"),
    )
    in_calendar = events.join(F.broadcast(dim_date_df.select("date_key")), "date_key", "left_semi")
    versions = dim_user_df.select("user_id", "user_sk", "valid_from", "valid_to")
    with_user = point_in_time_join(in_calendar, versions).drop("user_id", "valid_from", "valid_to")
    with_content = spread_join(
        with_user,
        dim_content_df.select("content_id", "content_sk"),
        "content_id",
        how="inner",
        salt_from="event_id",
        hot_from=in_calendar,
        hashed=True,
    ).drop("content_id")
    with_device = left_join_keep_nulls(with_content, dim_device_df.select("device_id", "device_sk"), "device_id").drop(
        "device_id"
    )
    if disjoint_versions:
        return with_device.select(*names(FACT))
    one_per_grain = Window.partitionBy("event_id", "started_at").orderBy("user_sk", "content_sk")
    return (
        with_device.withColumn("_rn", F.row_number().over(one_per_grain))
        .filter(F.col("_rn") == 1)
        .select(*names(FACT))
    )


def with_month_key(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month_key", month_key("started_at")).select(*names(FACT_WITH_MONTH))


def new_grains(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate fact rows whose (event_id, started_at) the fact lacks; one row per grain.

    Existing rows win whatever their values. Duplicate candidates for one grain
    insert one row, chosen deterministically (smallest keys).
    """
    grain = ["event_id", "started_at"]
    w = Window.partitionBy(*grain).orderBy("user_sk", "content_sk", "device_sk", "minutes_played")
    unique = candidates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return unique.join(fact.select(*grain), grain, "left_anti")
