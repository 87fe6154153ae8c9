"""How long users keep paying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import MICROS_PER_DAY, to_instant
from cadenza.operators.analytics import FREE_PLAN

OBSERVED_UNTIL = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def paid_spells(subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame, until=OBSERVED_UNTIL) -> DataFrame:
    """``(user_id, plan_code, days, ended)``: each unbroken time of a known user on paid plans.

    Subscriptions that touch or overlap are one spell, on the plan of the earliest. A spell that goes on after ``until``
    is cut there and hasn't ended. Rows that end before they begin, or begin at ``until`` or later, are left out.
    """
    end = F.lit(to_instant(until))
    paid = subscriptions.join(plans.filter(F.col("plan_code") != FREE_PLAN).select("plan_id", "plan_code"), "plan_id").join(accounts.select("user_id"), "user_id", "left_semi")
    paid = paid.filter((F.col("started_at") < end) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at"))))
    # An open end is as good as any after the end of observation: every row starts before that.
    paid = paid.select("user_id", "subscription_id", "plan_code", "started_at", F.coalesce("ended_at", end + F.expr("interval 1 day")).alias("ended_at"))
    in_order = Window.partitionBy("user_id").orderBy("started_at", "subscription_id")
    paid_until = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = paid.withColumn("begins", F.coalesce(F.col("started_at") > paid_until, F.lit(True)).cast("int"))
    spells = begins.withColumn("spell", F.sum("begins").over(in_order)).groupBy("user_id", "spell").agg(
        F.min_by("plan_code", F.struct("started_at", "subscription_id")).alias("plan_code"), F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    length = F.unix_micros(F.least("last", end)) - F.unix_micros("first")
    return spells.select("user_id", "plan_code", F.floor(length / MICROS_PER_DAY).cast("int").alias("days"), (F.col("last") <= end).alias("ended"))


def paid_plan_survival(subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame, until=OBSERVED_UNTIL) -> DataFrame:
    """Kaplan-Meier estimate per plan code: the share of users who still pay after so many days.

    Spells that haven't ended count as long as they were seen. Windows run over counts per day, not over users.
    """
    per_day = paid_spells(subscriptions, plans, accounts, until).groupBy("plan_code", "days").agg(F.count("*").alias("spells"), F.count_if("ended").alias("ended"))
    longest_first, shortest_first = Window.partitionBy("plan_code").orderBy(F.desc("days")), Window.partitionBy("plan_code").orderBy("days")
    steps = per_day.withColumn("at_risk", F.sum("spells").over(longest_first)).filter("ended > 0")
    return steps.select("plan_code", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first).alias("survival"))
