"""How far the churn signals and the churn score can be trusted, judged by what happened later."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import half_open, to_instant, week_start_utc
from cadenza.operators.analytics import FREE_PLAN, churn_risk
from cadenza.operators.propensity import FEATURES, week_features

CUTOFFS = tuple(dt.datetime(2024, m, d, tzinfo=dt.timezone.utc) for m, d in ((2, 5), (3, 4), (4, 1)))


def weekly_minutes(fact: DataFrame, dim_user: DataFrame, *extra) -> DataFrame:
    """Minutes and latest play per user and Monday-based week, under any version; ``extra`` columns of the plays split weeks further."""
    per_version = fact.groupBy("user_sk", week_start_utc("started_at").alias("week"), *extra).agg(F.sum("minutes_played").alias("minutes"), F.max("started_at").alias("latest"))
    keys = [c for c in per_version.columns if c not in ("user_sk", "minutes", "latest")]
    return per_version.join(dim_user.select("user_sk", "user_id"), "user_sk").groupBy("user_id", *keys).agg(F.sum("minutes").alias("minutes"), F.max("latest").alias("latest"))


def _with_previous(weekly: DataFrame, *by: str) -> DataFrame:
    return weekly.withColumn("prev_minutes", F.lag("minutes").over(Window.partitionBy(*by).orderBy("week")))


def churn_signal_backtest(
    fact: DataFrame, dim_user: DataFrame, subscriptions: DataFrame, plans: DataFrame, accounts: DataFrame, cutoffs: Sequence = CUTOFFS, days: int = 30, min_comparisons: int = 2
) -> DataFrame:
    """How many subscribers cancelled within ``days`` of each cutoff, by whether their listening had fallen or stopped.

    Plays are read once: each is added to its user's week, and to the first cutoff after it; a cutoff then sums what came
    before it. So no later play enters a signal, and a cutoff may lie within a week. Users who never played are inactive.
    """
    cutoffs = sorted(to_instant(c) for c in cutoffs)
    moments = F.array(*[F.struct(F.lit(i).alias("number"), F.lit(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    seen_at = sum((F.when(F.col("started_at") >= F.lit(c), 1).otherwise(0) for c in cutoffs), F.lit(0))
    weekly = weekly_minutes(fact, dim_user, seen_at.alias("seen"))
    known = weekly.select("*", F.explode(moments).alias("m")).filter(F.col("seen") <= F.col("m.number"))
    known = known.groupBy("m.cutoff", "user_id", "week").agg(F.sum("minutes").alias("minutes"), F.max("latest").alias("latest"))
    falls = F.count_if(F.col("minutes") < F.col("prev_minutes"))
    signals = _with_previous(known, "cutoff", "user_id").groupBy("cutoff", "user_id").agg(
        ((F.count("prev_minutes") >= min_comparisons) & (falls == F.count("prev_minutes"))).alias("declining"), F.max("latest").alias("latest")
    )
    paid = subscriptions.join(plans.filter(F.col("plan_code") != FREE_PLAN).select("plan_id"), "plan_id", "left_semi").join(accounts, "user_id", "left_semi")
    held = paid.select("user_id", "started_at", "ended_at", "status", F.explode(moments).alias("m")).select("*", "m.cutoff")
    held = held.filter((F.col("started_at") <= F.col("cutoff")) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("cutoff"))))
    window = dt.timedelta(days=days)
    left = F.coalesce((F.col("status") == "cancelled") & (F.col("ended_at") <= F.col("cutoff") + window), F.lit(False))
    subscribers = held.groupBy("cutoff", "user_id").agg(F.max(left).alias("left"))
    marked = subscribers.join(signals, ["cutoff", "user_id"], "left").select(
        "cutoff", "left", F.coalesce("declining", F.lit(False)).alias("declining"), (F.col("latest").isNull() | (F.col("latest") < F.col("cutoff") - window)).alias("inactive")
    )
    counts = marked.groupBy("cutoff", "declining", "inactive").agg(F.count("*").alias("subscribers"), F.count_if("left").alias("cancelled"))
    return counts.withColumn("cancel_rate", F.col("cancelled") / F.col("subscribers"))


def _declined(weekly: DataFrame, start, end) -> DataFrame:
    """Users whose minutes fell from week to week throughout ``[start, end)``."""
    return churn_risk(_with_previous(weekly.filter(half_open("week", start, end)), "user_id")).select("user_id", F.lit(1.0).alias("label"))


def held_out_scores(fact: DataFrame, dim_user: DataFrame, weeks: int = 4, folds: int = 3) -> DataFrame:
    """``(user_id, plan_code, score, positive)``: a churn score for each paying listener, and whether they declined after it.

    Outcomes are those of the last ``weeks`` full weeks before the newest play's week. A score follows from plays before them. It comes
    from a logistic regression fitted on users of the other ``folds`` and on the ``weeks`` before, so that neither the
    user nor the time judged was seen. Scores have six decimals.
    """
    newest = fact.agg(week_start_utc(F.max("started_at")).alias("end")).first()["end"]
    if newest is None:
        return dim_user.filter("false").select("user_id", "plan_code", F.lit(0.0).alias("score"), F.lit(False).alias("positive"))
    end = to_instant(newest)
    start, before = end - dt.timedelta(weeks=weeks), end - dt.timedelta(weeks=2 * weeks)
    weekly = weekly_minutes(fact, dim_user)
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds)).alias("fold")
    at = F.lit(start)
    payers = dim_user.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)) & (F.col("plan_code") != FREE_PLAN)).select("user_id", "plan_code")

    def features(until) -> DataFrame:
        return week_features(_with_previous(weekly.filter(half_open("week", None, until)), "user_id"), until)

    lessons = features(before).join(_declined(weekly, before, start), "user_id", "left").fillna(0.0, ["label"]).select("*", fold)
    asked = features(start).join(payers, "user_id").join(_declined(weekly, start, end), "user_id", "left").select("*", fold)
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True), LogisticRegression(regParam=0.01, maxIter=50)]
    scored = []
    for own in range(folds):
        others = lessons.filter(F.col("fold") != own)
        judged = asked.filter(F.col("fold") == own)
        if others.isEmpty():  # nothing to learn from: everyone scores the same
            scored.append(judged.withColumn("score", F.lit(0.5)))
        else:
            chance = F.element_at(vector_to_array("probability"), 2)
            scored.append(Pipeline(stages=steps).fit(others).transform(judged.drop("label")).withColumn("score", F.round(chance, 6)).join(judged.select("user_id", "label"), "user_id"))
    columns = ("user_id", "plan_code", "score", F.col("label").isNotNull().alias("positive"))
    out = scored[0].select(*columns)
    for more in scored[1:]:
        out = out.unionByName(more.select(*columns))
    return out


def score_quality_by_tier(scores: DataFrame) -> DataFrame:
    """Per plan code of ``held_out_scores``: how well scores rank users (``auc``) and match how often they declined.

    ``auc`` is the share of positive-negative pairs in which the positive scores higher, ties counting half. It follows
    from counts per score, and scores have six decimals, so no pair is formed and no task holds all users of a tier.
    """
    counts = scores.groupBy("plan_code", "score").agg(F.count_if("positive").alias("up"), F.count_if(~F.col("positive")).alias("down"))
    below = Window.partitionBy("plan_code").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("down").over(below), F.lit(0)))
    auc = ranked.groupBy("plan_code").agg((F.sum(F.col("up") * (F.col("below") + F.col("down") / 2)) / F.nullif(F.sum("up") * F.sum("down"), F.lit(0))).alias("auc"))
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).alias("band")
    bands = scores.groupBy("plan_code", band).agg(F.count("*").alias("n"), F.sum("score").alias("total"), F.count_if("positive").alias("up"))
    quality = bands.groupBy("plan_code").agg(
        F.sum("n").alias("users"),
        F.sum("up").alias("positives"),
        (F.sum("up") / F.sum("n")).alias("observed_rate"),
        (F.sum("total") / F.sum("n")).alias("mean_score"),
        (F.sum(F.abs(F.col("total") - F.col("up"))) / F.sum("n")).alias("calibration_error"),
    )
    return quality.join(auc, "plan_code").select("plan_code", "users", "positives", "observed_rate", "mean_score", "auc", "calibration_error")
