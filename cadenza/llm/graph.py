"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir


def saved(table: DataFrame) -> DataFrame:
    """The table, written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    shared_dir(table.sparkSession)
    return table.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; a component is named by its smallest id.

    Each round hangs the neighbours of every node on the smallest one, first those above the node, then those
    below it. A long chain takes about log n rounds. Minima are combined before they are shuffled, and joins
    back to the links are plain equi-joins, whose hot keys Spark splits.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(large.union(least.where("node <> low").select("node", "low")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = links.join(least, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.union(least.select("node", "low")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
