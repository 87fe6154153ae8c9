"""Plan history: each user's subscriptions as half-open validity intervals.

A version is valid on ``[valid_from, valid_to)``; a NULL ``valid_to`` is still
open and marks the current version. Versions come from subscription rows in
start order, each ending where the next one starts: ``ended_at`` and
``status`` are deliberately ignored, so gaps are bridged and a cancelled last
period stays current. Country and price are today's values, copied to every
version.

Plan switches are applied to the subscriptions themselves
(``apply_plan_changes``) and can be undone exactly (``revert_plan_changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.skew import spread_join
from cadenza.sources.schemas import HISTORY, SUBSCRIPTIONS, names


def build_history(subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """One version per subscription row with a known plan and account.

    Two remaining rows of one user with the same start would make the key
    ``(user_id, valid_from)`` ambiguous; the build then fails (the job raises).
    The window is partitioned by user, and users hold only a handful of
    subscription rows, so no partition grows with the data's skew.
    """
    rows = (
        subscriptions.select("user_id", "plan_id", "started_at")
        .join(plans.select("plan_id", "plan_code", "monthly_price"), "plan_id", "inner")
        # by user, as the window below needs it; broadcast, every account would pass through the driver at each build
        .join(accounts.select("user_id", "country").hint("merge"), "user_id", "inner")
    )
    by_user = Window.partitionBy("user_id").orderBy("started_at")
    versions = rows.withColumn("valid_to", F.lead("started_at").over(by_user))
    clash = F.concat(
        F.lit("plan history: two subscriptions of user "), F.col("user_id").cast("string"), F.lit(" start at the same instant")
    )
    checked = versions.filter(
        F.when(F.col("valid_to") == F.col("started_at"), F.raise_error(clash)).otherwise(F.lit(True))
    )
    return checked.select(
        "user_id",
        "country",
        "plan_code",
        "monthly_price",
        F.col("started_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    ).select(*names(HISTORY))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Plan changes with re-sent copies (same ``change_id``) counted once."""
    return changes.dropDuplicates(["change_id"])


def change_chain(changes: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Distinct changes with, per ``by`` group in (changed_at, change_id) order, the next
    change's time (``_next_at``) and whether the change is the group's first (``_first``)."""
    extra = [c for c in by if c != "user_id"]
    ch = distinct_changes(changes).select("change_id", "user_id", "plan_id", "changed_at", *extra)
    order = Window.partitionBy(*by).orderBy("changed_at", "change_id")
    return ch.withColumn("_next_at", F.lead("changed_at").over(order)).withColumn("_first", F.row_number().over(order) == 1)


def _opened_rows(subscriptions: DataFrame, chain: DataFrame) -> DataFrame:
    """The subscription rows that the changes open, with ids above every existing one."""
    # scalar subqueries: computed once, no join
    max_id = subscriptions.agg(F.coalesce(F.max("subscription_id"), F.lit(0).cast("long"))).scalar()
    min_change = chain.agg(F.min("change_id")).scalar()
    return chain.select(
        (max_id + F.lit(1) + F.col("change_id") - min_change).alias("subscription_id"),
        "user_id",
        "plan_id",
        F.col("changed_at").alias("started_at"),
        F.col("_next_at").alias("ended_at"),
        F.when(F.col("_next_at").isNull(), F.lit("active")).otherwise(F.lit("expired")).alias("status"),
    )


def change_record(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """What ``apply_plan_changes`` does to which row: ``(subscription_id, opened, status)``.

    Rows it closes come with the status they had; rows it opens are marked. Kept
    beside the changed subscriptions, it lets the changes be undone exactly.
    """
    chain = change_chain(changes)
    closed = subscriptions.filter(F.col("ended_at").isNull()).join(chain.filter("_first").select("user_id"), "user_id", "left_semi")
    opened = _opened_rows(subscriptions, chain).select("subscription_id", F.lit(True).alias("opened"), F.lit(None).cast("string").alias("status"))
    return closed.select("subscription_id", F.lit(False).alias("opened"), "status").unionByName(opened)


def apply_change_chain(subscriptions: DataFrame, chain: DataFrame) -> DataFrame:
    """Apply the changes of a ``change_chain`` (one group per user) to subscriptions."""
    first_at = chain.filter("_first").select("user_id", F.col("changed_at").alias("_close_at"))
    # only rows still open before the user's first change are closed by it
    closed = (
        subscriptions.join(first_at, "user_id", "left")
        .withColumn("_closing", F.col("ended_at").isNull() & F.col("_close_at").isNotNull())
        .withColumn("ended_at", F.when(F.col("_closing"), F.col("_close_at")).otherwise(F.col("ended_at")))
        .withColumn("status", F.when(F.col("_closing"), F.lit("expired")).otherwise(F.col("status")))
        .select(*names(SUBSCRIPTIONS))
    )
    return closed.unionByName(_opened_rows(subscriptions, chain))


def apply_plan_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscriptions after applying every plan change, one at a time in time order.

    A change ``(user, plan, at)`` closes the user's open rows at ``at`` as
    ``expired`` and opens an ``active`` row on the new plan. Applied in
    ``(changed_at, change_id)`` order, each change closes the row the previous
    one opened, so the new rows form a chain: each ends where the user's next
    change starts and the last stays open. Original rows keep their ids; new
    rows get ids above every existing id, derived from ``change_id``.
    """
    return apply_change_chain(subscriptions, change_chain(changes))


def revert_plan_changes(applied: DataFrame, record: DataFrame) -> DataFrame:
    """Undo ``apply_plan_changes`` by its ``change_record``.

    Rows the changes opened go; rows they closed get back a NULL end and the
    status they had. No other row is touched, whatever its plan, start or end.
    """
    kept = applied.join(record.filter("opened").select("subscription_id"), "subscription_id", "left_anti")
    closed = record.filter(~F.col("opened")).select("subscription_id", F.lit(True).alias("_closed"), F.col("status").alias("_status"))
    return (
        kept.join(closed, "subscription_id", "left")
        .withColumn("ended_at", F.when(F.col("_closed"), F.lit(None).cast("timestamp")).otherwise(F.col("ended_at")))
        .withColumn("status", F.when(F.col("_closed"), F.col("_status")).otherwise(F.col("status")))
        .select(*names(SUBSCRIPTIONS))
    )


def point_in_time_join(events: DataFrame, versions: DataFrame, *, key: str = "user_id", ts: str = "started_at") -> DataFrame:
    """Each event beside the version of its ``key`` valid at ``ts``.

    Matches ``valid_from <= ts`` and (``valid_to`` NULL or ``ts < valid_to``),
    so an event exactly at a boundary belongs to the version starting there.
    Uncovered events drop out. The equality stays a hash/sort-merge key and the
    range a residual; hot users are spread over several tasks.
    """
    cond = (F.col(ts) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    salt_from = "event_id" if "event_id" in events.columns else None
    return spread_join(events, versions, key, how="inner", condition=cond, salt_from=salt_from, hashed=True)
