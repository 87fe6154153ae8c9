"""Dense surrogate keys 1..N in natural-key order without a single-partition sort.

``ROW_NUMBER() OVER (ORDER BY k)`` over a whole table moves every row into one
task. Instead rows are cut into buckets of consecutive natural keys, each bucket
is counted, running offsets are taken over the few per-bucket counts, and rows
are numbered inside their bucket. The result equals the global numbering.

The bounds between buckets are quantiles of the key, so buckets hold about
equally many rows however the ids are spread. They need not be exact: any
bounds give the same numbers. Their count is fixed, so they and the offsets stay
small; the offsets are broadcast back.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def dense_key(df: DataFrame, key_name: str, order_by: list[str], *, buckets: int = BUCKETS) -> DataFrame:
    """``df`` plus ``key_name`` (int): the row's 1-based position when ordered by ``order_by``.

    ``order_by`` must identify rows uniquely and its first column must be integral.
    Finding the bounds reads that column once, when this is called.
    """
    lead = order_by[0]
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(lead).cast("double"), cuts).alias("b")).first()["b"] or [0.0]
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=lead, outputCol="_bucket").transform(df)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce(F.col("_offset"), F.lit(0).cast("long")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_offset")
    )
