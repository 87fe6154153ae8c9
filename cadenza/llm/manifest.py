"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each group of rows (such as a source) has a tree of its own, and a tree over the groups' roots gives one root for the
dataset. Three neighbouring nodes have one parent. Trees are built in blocks of ``3 ** LEVELS`` leaves: within a block
every level reads its neighbours by lag and lead at fixed offsets, and the tops of the blocks are the leaves of the next
round. So a group that holds a third of all rows is spread over many tasks, and each round has 729 times fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.graph import saved

LEVELS = 6
BLOCK = 3**LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256, in hex, of a row's values in this order: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``position``, from 0, within their group, and ``size``, the number of rows of the group.

    Rows are dealt out by ranges of group and order, so no task holds a whole large group. Equal rows take any order.
    """
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()))
    rows = saved(rows.repartitionByRange(group, *order, "_row").withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    counts = counts.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"))
    own = Window.partitionBy(group, "_part").orderBy(*order, "_row")
    ranked = rows.withColumn("position", F.row_number().over(own) - 1).join(counts, [group, "_part"])
    return ranked.withColumn("position", F.col("position") + F.col("_before")).drop("_part", "_before", "_row")


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes with ``path``, their siblings up to the top of their block, and ``top`` on each block's first row.

    A node of a level stands on the row of its first leaf; the others of its rows take its siblings from there.
    """
    block = Window.partitionBy("tree", "block").orderBy("position")
    nodes = nodes.withColumns({"block": F.floor(F.col("position") / BLOCK), "top": F.col("node")})
    for level in range(LEVELS):
        step = 3**level
        slot, first = F.floor(F.col("position") / step) % 3, F.col("position") % step == 0
        near = {k: F.coalesce((F.lag if k < 0 else F.lead)("top", abs(k) * step).over(block), F.lit("")) for k in (-2, -1, 1, 2)}
        nodes = nodes.withColumns({f"_near{k}": column for k, column in near.items()})
        before = F.concat(F.when(slot == 2, F.col("_near-2")).otherwise(""), F.when(slot > 0, F.col("_near-1")).otherwise(""))
        after = F.concat(F.when(slot < 2, F.col("_near1")).otherwise(""), F.when(slot == 0, F.col("_near2")).otherwise(""))
        # A single node of a tree is its root: it has no parent.
        paired = F.col("size") > step
        siblings = F.when(first & paired, F.struct(before.alias("before"), after.alias("after")))
        parent = F.when(paired, F.sha2(F.concat("top", after), 256)).otherwise(F.col("top"))
        nodes = nodes.withColumns({f"_level{level}": siblings, "top": F.when(first & (slot == 0), parent)}).drop(*[f"_near{k}" for k in near])
    latest = block.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*[F.last(f"_level{level}", ignorenulls=True).over(latest) for level in range(LEVELS)]))
    return nodes.withColumn("path", path).drop(*[f"_level{level}" for level in range(LEVELS)])


def _proofs(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with their whole ``path`` and what ``finish`` adds to the one node left of each tree."""
    inner = _within_blocks(nodes)
    tops = inner.where(F.col("position") % BLOCK == 0).select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
    tops = saved(tops)
    upper = (finish(tops) if largest <= BLOCK else _proofs(tops, math.ceil(largest / BLOCK), finish)).drop("node", "size")
    upper = upper.withColumnsRenamed({"position": "block", "path": "_rest"})
    return inner.drop("top").join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "_rest")).drop("block", "_rest")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """The rows with ``path``, ``subroot`` and ``root``.

    ``leaf`` names a column of digests in hex, such as ``row_digest`` gives. Leaves stand in ascending ``order`` within
    their ``group``; the groups' roots, ``subroot``, stand in the order of the groups as bytes. Nulls come first, and rows
    equal in both keep any order. ``path`` has the siblings before and after each node from the leaf up to ``root``; see
    ``folded``. An empty table stays empty. All other columns are kept.
    """
    own = {name: f"_own_{i}" for i, name in enumerate(leaves.columns)}
    tree = F.coalesce(F.concat(F.lit("="), F.col(own[group]).cast("string")), F.lit("")).alias("tree")
    nodes = positions(leaves.withColumnsRenamed(own).select("*", tree, F.col(own[leaf]).alias("node")), "tree", [own[order]])

    def over_groups(roots: DataFrame) -> DataFrame:
        ranked = positions(roots.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), F.col("node").alias("subroot"), "node"), "tree", ["_group"])
        kind = "array<struct<before:string,after:string>>"
        whole = _proofs(ranked, _largest(ranked), lambda top: top.withColumns({"path": F.array().cast(kind), "root": F.col("node")}))
        return whole.select(F.col("_group").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "subroot", "root", "node", "size")

    whole = _proofs(nodes, _largest(nodes), over_groups)
    return whole.select(*[F.col(new).alias(name) for name, new in own.items()], "path", "subroot", "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the true one if the row was changed."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
