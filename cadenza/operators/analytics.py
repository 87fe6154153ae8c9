"""Reports over the star.

Every report that needs a user attribute first aggregates the fact per
``(user_sk, date_key)`` (a partial, map-side aggregate), and only then joins
``dim_user``. A hot account therefore reaches the join as one row per day and
version instead of one row per play, and the join's input shrinks by orders of
magnitude. The calendar is broadcast; its size is fixed by its bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import half_open, month_key, month_keys_between, to_instant, week_start_utc
from cadenza.functions.skew import left_join_keep_nulls, spread_join

FREE_PLAN = "free"
PERIOD_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def _sum_decimal(col: str, alias: str, precision: int = 20) -> Column:
    return F.sum(col).cast(f"decimal({precision},2)").alias(alias)


def user_days(fact: DataFrame) -> DataFrame:
    """Fact totals per (user_sk, date_key): minutes, plays, completed plays, fact rows."""
    return fact.groupBy("user_sk", "date_key").agg(
        F.sum("minutes_played").alias("minutes"),
        F.sum("play_count").alias("plays"),
        F.sum("completed_plays").alias("completed"),
        F.count(F.lit(1)).alias("rows"),
    )


def listening_by_tier(fact: DataFrame, dim_user: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Minutes and plays per (plan_code, year, month) under the tier held at play time.

    ``pct_of_total`` is the share of the grand total over all output rows,
    rounded half up to one decimal (NULL for a zero total); ``tier_rank`` ranks
    all rows by minutes, ties sharing a rank (1, 1, 3). Most minutes first.
    The two windows run over the aggregated tier-months only.
    """
    per_day = user_days(fact)
    tiers = dim_user.select("user_sk", "plan_code")
    cal = F.broadcast(dim_date.select("date_key", "year", "month"))
    grouped = (
        per_day.join(tiers, "user_sk").join(cal, "date_key")
        .groupBy("plan_code", "year", "month")
        .agg(_sum_decimal("minutes", "minutes"), F.sum("plays").cast("long").alias("plays"))
    )
    everything = Window.partitionBy()
    total = F.sum("minutes").over(everything)
    return (
        grouped.withColumn("_c", (F.col("minutes") * 100).cast("decimal(38,0)"))
        .withColumn("_t", (total * 100).cast("decimal(38,0)"))
        .withColumn(
            "pct_of_total",
            F.when(
                F.col("_t") != 0,
                F.expr("(_c * 2000 + _t) div (_t * 2)").cast("double") / F.lit(10.0),
            ),
        )
        .withColumn("tier_rank", F.rank().over(Window.orderBy(F.col("minutes").desc())).cast("int"))
        .select("plan_code", "year", "month", "minutes", "plays", "pct_of_total", "tier_rank")
        .orderBy(F.col("minutes").desc(), "plan_code", "year", "month")
    )


def paying_users(dim_user: DataFrame, free_plan: str = FREE_PLAN) -> DataFrame:
    """Distinct (user_id, plan_code) of current versions whose code is not the free plan."""
    return (
        dim_user.filter(F.col("is_current") & (F.col("plan_code") != F.lit(free_plan)))
        .select("user_id", "plan_code")
        .distinct()
    )


def weekly_trend(fact: DataFrame, dim_user: DataFrame, free_plan: str = FREE_PLAN) -> DataFrame:
    """Minutes per paying user and Monday-based UTC week, beside the previous week that had plays.

    Plays under any of the user's versions count, free ones included. Weeks
    without plays are skipped, not zero.
    """
    payers = paying_users(dim_user, free_plan).select("user_id")
    per_version_week = fact.groupBy("user_sk", week_start_utc("started_at").alias("week")).agg(
        F.sum("minutes_played").alias("minutes")
    )
    weekly = (
        per_version_week.join(dim_user.select("user_sk", "user_id"), "user_sk")
        .join(payers, "user_id", "left_semi")
        .groupBy("user_id", "week")
        .agg(_sum_decimal("minutes", "minutes"))
    )
    by_user = Window.partitionBy("user_id").orderBy("week")
    return weekly.withColumn("prev_minutes", F.lag("minutes").over(by_user)).select(
        "user_id", "week", "minutes", "prev_minutes"
    )


def churn_risk(trend: DataFrame, min_comparisons: int = 2) -> DataFrame:
    """Users with at least ``min_comparisons`` week-to-week comparisons, every one a strict decline."""
    return (
        trend.groupBy("user_id")
        .agg(
            F.count_if(F.col("prev_minutes").isNotNull()).alias("weeks_compared"),
            F.count_if(F.col("minutes") < F.col("prev_minutes")).alias("weeks_declined"),
        )
        .filter((F.col("weeks_compared") >= min_comparisons) & (F.col("weeks_declined") == F.col("weeks_compared")))
    )


def inactive_paying_users(fact: DataFrame, dim_user: DataFrame, days: int = 30, free_plan: str = FREE_PLAN) -> DataFrame:
    """Paying users with no play in the ``days`` days up to the newest fact (bound inclusive).

    Users are matched by user_id, so plays under any version count. With an
    empty fact every paying user is returned. Ordered by user_id.
    """
    anchor = fact.agg(F.max("started_at")).scalar()
    since = F.timestamp_micros(F.unix_micros(anchor) - F.lit(days * 86_400_000_000))
    recent = F.col("started_at") >= since
    if "month_key" in fact.columns:
        recent = (F.col("month_key") >= month_key(since)) & recent
    recent_versions = fact.filter(recent).select("user_sk").distinct()
    active = recent_versions.join(dim_user.select("user_sk", "user_id"), "user_sk").select("user_id")
    return paying_users(dim_user, free_plan).join(active, "user_id", "left_anti").orderBy("user_id")


def pit_vs_current(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Minutes per tier by the version at play time against the user's current version.

    A side without the tier is NULL but counts as 0 in ``difference``. Plays of
    users with no current version are left out of the current side.
    """
    per_version = fact.groupBy("user_sk").agg(F.sum("minutes_played").alias("minutes"))
    versions = dim_user.select("user_sk", "user_id", "plan_code")
    at_play = (
        per_version.join(versions, "user_sk")
        .groupBy("plan_code")
        .agg(_sum_decimal("minutes", "minutes_point_in_time"))
    )
    current = dim_user.filter("is_current").select("user_id", F.col("plan_code").alias("current_code"))
    naive = (
        per_version.join(versions, "user_sk")
        .join(current, "user_id")
        .groupBy(F.col("current_code").alias("plan_code"))
        .agg(_sum_decimal("minutes", "minutes_naive_current"))
    )
    return (
        at_play.join(naive, "plan_code", "full")
        .withColumn(
            "difference",
            (
                F.coalesce(F.col("minutes_point_in_time"), F.lit(0).cast("decimal(20,2)"))
                - F.coalesce(F.col("minutes_naive_current"), F.lit(0).cast("decimal(20,2)"))
            ).cast("decimal(21,2)"),
        )
        .select("plan_code", "minutes_point_in_time", "minutes_naive_current", "difference")
        .orderBy("plan_code")
    )


def in_window(fact: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Fact rows with ``start <= started_at < end``.

    The month keys the window touches are added as a filter on the partition
    column, so a month-partitioned fact only lists and reads those months.
    """
    cond = half_open("started_at", start, end)
    months = month_keys_between(start, end)
    if months is not None and "month_key" in fact.columns:
        cond = F.col("month_key").isin(months) & cond
    elif "month_key" in fact.columns:
        if start is not None:
            s = to_instant(start).astimezone(dt.timezone.utc)
            cond = (F.col("month_key") >= F.lit(s.year * 100 + s.month)) & cond
        if end is not None:
            e = (to_instant(end) - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc)
            cond = (F.col("month_key") <= F.lit(e.year * 100 + e.month)) & cond
    return fact.filter(cond)


def period_minutes_by_tier(fact: DataFrame, dim_user: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Minutes per tier for plays in ``[start, end)``; either bound may be None (open)."""
    per_version = in_window(fact, start, end).groupBy("user_sk").agg(F.sum("minutes_played").alias("minutes"))
    return (
        per_version.join(dim_user.select("user_sk", "plan_code"), "user_sk")
        .groupBy("plan_code")
        .agg(_sum_decimal("minutes", "minutes"))
    )


OBT_COLUMNS = [
    "event_id",
    "started_at",
    "user_id",
    "plan_code",
    "monthly_price",
    "country",
    "title",
    "artist_name",
    "content_type",
    "is_explicit",
    "device_type",
    "os_version",
    "full_date",
    "year",
    "month",
    "iso_week",
    "weekday",
    "minutes_played",
    "play_count",
    "completed_plays",
]


def obt_playback(fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_device: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One flat row per fact row with user, tier, content, device and date attributes.

    Plays without a device keep NULL device attributes. The row-level joins to
    the user and content dimensions spread hot keys over several tasks.
    """
    users = dim_user.select("user_sk", "user_id", "plan_code", "monthly_price", "country")
    content = dim_content.select("content_sk", "title", "artist_name", "content_type", "is_explicit")
    devices = dim_device.select("device_sk", "device_type", "os_version")
    cal = F.broadcast(dim_date.select("date_key", "full_date", "year", "month", "iso_week", "weekday"))
    rows = spread_join(fact, users, "user_sk", salt_from="event_id")
    rows = spread_join(rows, content, "content_sk", salt_from="event_id", hot_from=fact)
    rows = left_join_keep_nulls(rows, devices, "device_sk").join(cal, "date_key")
    return rows.select(*OBT_COLUMNS)


def obt_preview(fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_device: DataFrame, dim_date: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest plays of the flat table, ties by event_id: a top-k of the fact, and only those rows are joined."""
    rows = F.broadcast(fact.orderBy("started_at", "event_id").limit(n))
    rows = dim_user.join(rows, "user_sk").join(dim_date, "date_key")
    rows = dim_content.join(F.broadcast(rows), "content_sk").join(dim_device, "device_sk", "left")
    return rows.select(*OBT_COLUMNS).orderBy("started_at", "event_id")


def user_tier_split(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per (user_id, plan_code): first and last play, plays and minutes. Ordered by user, then first play."""
    per_version = fact.groupBy("user_sk").agg(
        F.min("started_at").alias("first_play"),
        F.max("started_at").alias("last_play"),
        F.sum("play_count").alias("plays"),
        F.sum("minutes_played").alias("minutes"),
    )
    return (
        per_version.join(dim_user.select("user_sk", "user_id", "plan_code"), "user_sk")
        .groupBy("user_id", "plan_code")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").cast("long").alias("plays"),
            _sum_decimal("minutes", "minutes"),
        )
        .orderBy("user_id", "first_play", "plan_code")
    )


def obt_minutes_by_country_tier(obt: DataFrame) -> DataFrame:
    """Plays, distinct listeners and minutes per (country, plan_code, year, month), values as stored."""
    return obt.groupBy("country", "plan_code", "year", "month").agg(
        F.sum("play_count").cast("long").alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        _sum_decimal("minutes_played", "minutes"),
    )


def obt_device_mix(obt: DataFrame) -> DataFrame:
    """Plays, minutes, completed plays and completion rate per (device_type, content_type)."""
    return (
        obt.groupBy("device_type", "content_type")
        .agg(
            F.sum("play_count").cast("long").alias("plays"),
            _sum_decimal("minutes_played", "minutes"),
            F.sum("completed_plays").cast("long").alias("completed"),
        )
        .withColumn("completion_rate", F.col("completed").cast("double") / F.col("plays").cast("double"))
    )


def churn_then_inactive(churning: DataFrame, inactive: DataFrame, payers: DataFrame) -> DataFrame:
    """One retention list: users declining weekly or inactive, with their current plan and both flags."""
    flags = (
        churning.select("user_id", F.lit(True).alias("declining"))
        .join(inactive.select("user_id", F.lit(True).alias("inactive")), "user_id", "full")
        .select(
            "user_id",
            F.coalesce("declining", F.lit(False)).alias("declining"),
            F.coalesce("inactive", F.lit(False)).alias("inactive"),
        )
    )
    return flags.join(payers.select("user_id", "plan_code"), "user_id", "left").select(
        "user_id", "plan_code", "declining", "inactive"
    )


def approx_listeners_by_tier(fact: DataFrame, dim_user: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners (HyperLogLog++) and exact plays per tier and month."""
    per_day = user_days(fact)
    cal = F.broadcast(dim_date.select("date_key", "year", "month"))
    return (
        per_day.join(dim_user.select("user_sk", "user_id", "plan_code"), "user_sk")
        .join(cal, "date_key")
        .groupBy("plan_code", "year", "month")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_approx"),
            F.sum("plays").cast("long").alias("plays"),
        )
    )


def play_length_quantiles(fact: DataFrame, dim_user: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per tier: plays and the quantiles of minutes per play.

    The fact is first reduced to counts per (version, minutes value), so the
    work per tier is bounded by the number of distinct minute values, not by
    plays. Each quantile q is the smallest value whose cumulative count reaches
    ``ceil(q * n)``, i.e. an exact order statistic.
    """
    counts = fact.groupBy("user_sk", "minutes_played").agg(F.count(F.lit(1)).alias("n"))
    per_tier_value = (
        counts.join(dim_user.select("user_sk", "plan_code"), "user_sk")
        .groupBy("plan_code", "minutes_played")
        .agg(F.sum("n").alias("n"))
    )
    ordered = Window.partitionBy("plan_code").orderBy("minutes_played").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("plan_code")
    cum = per_tier_value.withColumn("cum", F.sum("n").over(ordered)).withColumn("total", F.sum("n").over(whole))
    aggs = [F.first("total").cast("long").alias("plays")]
    for q in quantiles:
        label = f"p{int(round(q * 100))}"
        target = F.greatest(F.lit(1), F.ceil(F.col("total") * F.lit(q)))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("minutes_played"))).cast("decimal(10,2)").alias(label))
    return cum.groupBy("plan_code").agg(*aggs)


def top_content(fact: DataFrame, dim_content: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played titles with their play counts (ties by content_id).

    Counting is a partial aggregate per title, so chart titles never travel
    through the shuffle row by row; only one row per title reaches the top-k.
    """
    plays = fact.groupBy("content_sk").agg(F.count(F.lit(1)).alias("plays_approx"))
    return (
        plays.join(dim_content.select("content_sk", "content_id", "title"), "content_sk")
        .select("content_id", "title", "plays_approx")
        .orderBy(F.col("plays_approx").desc(), "content_id")
        .limit(n)
    )


def plan_tier_migration(history: DataFrame) -> DataFrame:
    """Per UTC month: how many users moved from one plan code to another.

    A move is a version whose previous version (same user, by start) has a
    different plan code; a price change within one code is no move. The window
    runs per user over plan versions, which are few per user.
    """
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    moves = history.select(
        "user_id",
        "valid_from",
        F.lag("plan_code").over(by_user).alias("from_plan"),
        F.col("plan_code").alias("to_plan"),
    ).filter(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("to_plan")))
    return moves.groupBy(month_key("valid_from").alias("month_key"), "from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("users")
    )


def daily_active_listeners(fact: DataFrame, dim_user: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per day and tier at play time: distinct listeners, plays and minutes, exactly.

    The fact is reduced to one row per (version, day) first, so distinct users
    are counted over that small set rather than over plays.
    """
    per_day = user_days(fact)
    cal = F.broadcast(dim_date.select("date_key", "full_date"))
    return (
        per_day.join(dim_user.select("user_sk", "user_id", "plan_code"), "user_sk")
        .join(cal, "date_key")
        .groupBy("full_date", "plan_code")
        .agg(
            F.countDistinct("user_id").alias("listeners"),
            F.sum("plays").cast("long").alias("plays"),
            _sum_decimal("minutes", "minutes"),
        )
    )
