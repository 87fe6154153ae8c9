"""Reports that set what users pay beside what they play, over the star schema.

Plays are summed for each plan version before they meet ``dim_user``, so an account with a large share of all plays
reaches the joins as a few rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import half_open, month_keys_between, to_instant
from cadenza.functions.skew import spread_join
from cadenza.operators import analytics as A

YEAR_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
YEAR_END = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _minutes(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast("decimal(20,2)")


def user_plan_statement(fact: DataFrame, dim_user: DataFrame, users: Iterable[int] | None = None, start=A.PERIOD_START, end=A.PERIOD_END) -> DataFrame:
    """Every plan version that the users held at some time in ``[start, end)``, with what they played on it then.

    ``users``: ids, all users if None; a missing bound leaves its side open. Versions come whole, not cut to the period,
    and also without plays.
    """
    held = F.lit(True)
    if end is not None:
        held = held & (F.col("valid_from") < F.lit(to_instant(end)))
    if start is not None:
        held = held & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(to_instant(start))))
    versions = dim_user.filter(held)
    if users is not None:
        chosen = dim_user.sparkSession.createDataFrame([(int(u),) for u in set(users)], "user_id long")
        versions = versions.join(chosen, "user_id", "left_semi")
    plays = A.in_window(fact, start, end).groupBy("user_sk").agg(F.sum("play_count").alias("plays"), F.sum("minutes_played").alias("minutes"))
    return versions.join(plays, "user_sk", "left").select(
        "user_id", "valid_from", "valid_to", "plan_code", "monthly_price", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"), _minutes(F.col("minutes")).alias("minutes")
    )


def monthly_charges(dim_user: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """``(user_id, plan_code, month_key, charge)``: what each plan version adds to the UTC months of ``[start, end)``.

    A version adds its price for the part of the month that it is valid, an open one to the month's end; so a user on one
    version all month adds exactly its price.
    """
    micros = lambda t: int(t.timestamp()) * 1_000_000
    keys = month_keys_between(start, end)
    firsts = [dt.datetime(k // 100, k % 100, 1, tzinfo=dt.timezone.utc) for k in keys]
    lasts = [(first + dt.timedelta(days=32)).replace(day=1) for first in firsts]
    months = F.array(*[F.struct(F.lit(k).alias("month_key"), F.lit(micros(a)).alias("first"), F.lit(micros(b)).alias("last")) for k, a, b in zip(keys, firsts, lasts)])
    cut = dim_user.select("user_id", "plan_code", "monthly_price", F.unix_micros("valid_from").alias("_from"), F.unix_micros("valid_to").alias("_to"), F.explode(months).alias("m"))
    held = F.least("_to", "m.last") - F.greatest("_from", "m.first")
    charge = F.col("monthly_price").cast("double") * (held / (F.col("m.last") - F.col("m.first")))
    return cut.filter(held > 0).select("user_id", "plan_code", "m.month_key", charge.alias("charge"))


def tier_revenue_monthly(fact: DataFrame, dim_user: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Revenue and listening per tier and UTC month of ``[start, end)``; see ``monthly_charges``."""
    keys = month_keys_between(start, end)
    revenue = monthly_charges(dim_user, start, end).groupBy("plan_code", "month_key").agg(F.count_distinct("user_id").alias("subscribers"), F.sum("charge").alias("revenue"))
    played = fact.filter(F.col("month_key").isin(keys)).groupBy("user_sk", "month_key").agg(F.sum("minutes_played").alias("minutes"))
    played = played.join(dim_user.select("user_sk", "plan_code"), "user_sk").groupBy("plan_code", "month_key").agg(F.sum("minutes").alias("minutes"))
    minutes = _minutes(F.col("minutes"))
    return revenue.join(played, ["plan_code", "month_key"], "left").select(
        "plan_code",
        F.floor(F.col("month_key") / 100).cast("int").alias("year"),
        (F.col("month_key") % 100).cast("int").alias("month"),
        "subscribers",
        "revenue",
        minutes.alias("minutes"),
        F.when(minutes > 0, F.col("revenue") / (minutes.cast("double") / 60)).alias("revenue_per_hour"),
    )


def artist_payouts(fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, media: DataFrame, artists: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Each month's subscription revenue, shared among artists by what each subscriber played.

    What a user pays in a month goes to the artists they played in it, in proportion to minutes. A row without an artist,
    there in every month, takes plays of titles without one and what users without any minutes paid. Plays are summed per
    version and title first; hot titles and versions are then split over tasks.
    """
    keys = month_keys_between(start, end)
    played = fact.filter(F.col("month_key").isin(keys)).groupBy("month_key", "user_sk", "content_sk").agg(F.sum("minutes_played").alias("minutes"))
    titles = dim_content.select("content_sk", "content_id").join(media.select("content_id", "artist_id"), "content_id").select("content_sk", "artist_id")
    by_version = spread_join(played, titles, "content_sk", salt_from="user_sk").groupBy("month_key", "user_sk", "artist_id").agg(F.sum("minutes").alias("minutes"))

    versions = dim_user.select("user_sk", "user_id")
    totals = played.groupBy("month_key", "user_sk").agg(F.sum("minutes").alias("minutes")).join(versions, "user_sk")
    paid = monthly_charges(dim_user, start, end).groupBy("month_key", "user_id").agg(F.sum("charge").alias("charge"))
    users = totals.groupBy("month_key", "user_id").agg(F.sum("minutes").alias("total")).join(paid, ["month_key", "user_id"], "full")
    # One key for version and month, by which the plays of a hot account can be split.
    version_month = (F.col("user_sk").cast("long") * 1_000_000 + F.col("month_key")).alias("version_month")
    rates = totals.select("month_key", "user_id", version_month).join(users, ["month_key", "user_id"]).select(
        "version_month", "user_id", F.when(F.col("total") > 0, F.coalesce("charge", F.lit(0.0)) / F.col("total").cast("double")).otherwise(0.0).alias("rate")
    )
    shares = spread_join(by_version.select("month_key", "artist_id", "minutes", version_month), rates, "version_month", salt_from="artist_id")
    shares = shares.groupBy("month_key", "artist_id", "user_id").agg(F.sum("minutes").alias("minutes"), F.sum(F.col("minutes").cast("double") * F.col("rate")).alias("payout"))
    shares = shares.groupBy("month_key", "artist_id").agg(F.count("*").alias("listeners"), F.sum("minutes").alias("minutes"), F.sum("payout").alias("payout"))

    unplayed = users.filter(F.coalesce(F.col("total") <= 0, F.lit(True))).groupBy("month_key").agg(F.sum("charge").alias("payout"))
    every_month = fact.sparkSession.createDataFrame([(k,) for k in keys], "month_key int").join(unplayed, "month_key", "left")
    rest = every_month.select("month_key", F.lit(None).cast("long").alias("artist_id"), F.lit(0).cast("long").alias("listeners"), _minutes(F.lit(None)).alias("minutes"), "payout")
    rows = shares.unionByName(rest).groupBy("month_key", "artist_id").agg(F.sum("listeners").alias("listeners"), F.sum("minutes").alias("minutes"), F.sum("payout").alias("payout"))
    return rows.join(artists.select("artist_id", "artist_name"), "artist_id", "left").select(
        F.floor(F.col("month_key") / 100).cast("int").alias("year"),
        (F.col("month_key") % 100).cast("int").alias("month"),
        "artist_id", "artist_name", "listeners", _minutes(F.col("minutes")).alias("minutes"), F.coalesce("payout", F.lit(0.0)).alias("payout"),
    )


def plan_switch_impact(fact: DataFrame, dim_user: DataFrame, days: int = 28, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Listening in the ``days`` before and after users moved from one plan code to another.

    A switch counts if both spans lie within ``[start, end)`` and the user had a version for all of the first one. The
    spans of a user's switches may overlap. They are cut at all their bounds, each play is added to the one piece that it
    lies in, and a span sums its pieces: a play counts for every span around it but is read once.
    """
    span = dt.timedelta(days=days)
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    at = F.col("valid_from")
    switches = dim_user.select(
        "user_id", "valid_from", F.lag("plan_code").over(by_user).alias("from_plan"), F.col("plan_code").alias("to_plan"), F.min("valid_from").over(Window.partitionBy("user_id")).alias("since")
    ).filter((F.col("from_plan") != F.col("to_plan")) & (F.col("since") <= at - span) & half_open(at, to_instant(start) + span, to_instant(end) - span + dt.timedelta(microseconds=1)))
    switches = switches.select("user_id", "from_plan", "to_plan", (at - span).alias("before"), at.alias("at"), (at + span).alias("after"))
    cuts = switches.groupBy("user_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("before", "at", "after"))))).alias("cuts"))
    versions = dim_user.select("user_sk", "user_id").join(cuts, "user_id")
    plays = A.in_window(fact, start, end).select("event_id", "user_sk", "started_at", "minutes_played")
    piece = F.size(F.filter("cuts", lambda cut: cut <= F.col("started_at")))
    pieces = spread_join(plays, versions, "user_sk", salt_from="event_id").groupBy("user_id", piece.alias("piece")).agg(F.sum("minutes_played").alias("minutes"))
    place = lambda name: F.array_position("cuts", F.col(name))
    placed = switches.join(cuts, "user_id").select("user_id", "from_plan", "to_plan", "at", place("before").alias("_before"), place("at").alias("_at"), place("after").alias("_after"))
    earlier = F.col("piece") < F.col("_at")
    each = placed.join(pieces.withColumnRenamed("user_id", "_user"), (F.col("user_id") == F.col("_user")) & (F.col("piece") >= F.col("_before")) & (F.col("piece") < F.col("_after")), "left")
    each = each.groupBy("user_id", "from_plan", "to_plan", "at").agg(_minutes(F.sum(F.when(earlier, F.col("minutes")))).alias("before"), _minutes(F.sum(F.when(~earlier, F.col("minutes")))).alias("after"))
    return each.groupBy("from_plan", "to_plan").agg(
        F.count("*").alias("switches"),
        F.count_distinct("user_id").alias("users"),
        _minutes(F.sum("before")).alias("minutes_before"),
        _minutes(F.sum("after")).alias("minutes_after"),
        F.count_if(F.col("after") < F.col("before")).alias("listened_less"),
    )


def tier_scorecard(fact: DataFrame, dim_user: DataFrame, declining: DataFrame, inactive: DataFrame) -> DataFrame:
    """Per plan code: listening while on it, and how many of its current users are declining, inactive or either.

    ``declining`` and ``inactive`` are the rows of ``churn_risk`` and ``inactive_paying_users``.
    """
    played = fact.groupBy("user_sk").agg(F.sum("minutes_played").alias("minutes"), F.sum("play_count").alias("plays"))
    played = dim_user.join(played, "user_sk", "left").groupBy("plan_code").agg(_minutes(F.sum("minutes")).alias("minutes"), F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays"))
    marks = [rows.select("user_id").distinct().withColumn(name, F.lit(True)) for rows, name in ((declining, "declining"), (inactive, "inactive"))]
    current = dim_user.filter("is_current").select("plan_code", "user_id").distinct().join(marks[0], "user_id", "left").join(marks[1], "user_id", "left")
    paying = F.col("plan_code") != A.FREE_PLAN
    counts = current.groupBy("plan_code").agg(
        F.count("*").alias("current_users"),
        F.count_if(paying & F.col("declining")).alias("declining_users"),
        F.count_if(paying & F.col("inactive")).alias("inactive_users"),
        F.count_if(paying & F.coalesce("declining", "inactive")).alias("at_risk_users"),
    )
    return played.join(counts, "plan_code", "left").fillna(0)
