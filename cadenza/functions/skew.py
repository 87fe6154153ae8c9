"""Joins that stay balanced when one key holds a large share of the rows.

One account can own a tenth of all plays and twenty chart titles a third of
them. A plain shuffle join on such a key sends all of its rows to one task.
``spread_join`` counts the keys (pre-aggregated), splits every key that would
fill a good part of a task into sub-keys of about equal size, and copies the
small side's rows of that key to each of its sub-keys. All other keys join as
before.

What counts as hot follows from the number of shuffle partitions, so keys are
split further as a cluster grows. At most ``pieces`` keys can hold a share of
``1 / pieces`` each, which bounds both the broadcast list and the copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_spread_salt"
SUBKEYS = "_spread_subkeys"


def hot_keys(df: DataFrame, key: str, pieces: int) -> DataFrame:
    """Keys holding at least one ``pieces``-th of the rows, and into how many sub-keys to split each.

    The per-key count is a partial (map-side) aggregate, so the hot key itself
    never travels through the shuffle row by row.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_rows") * F.lit(pieces) / counts.agg(F.sum("_rows")).scalar()
    return counts.select(key, F.ceil(share).cast("int").alias(SUBKEYS), share.alias("_share")).filter("_share >= 1").drop("_share")


def spread_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    *,
    how: str = "inner",
    condition: Column | None = None,
    salt_from: str | Column | None = None,
    pieces: int | None = None,
    hot_from: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` (plus an optional residual ``condition``).

    ``condition`` may refer to columns of both sides by name; the two inputs must
    not share column names other than ``key``. ``salt_from`` picks the big-side
    column that spreads a hot key's rows (default: a hash of the whole row).
    ``pieces``: a sub-key holds about one ``pieces``-th of the rows at most; by
    default a quarter of an even share of one shuffle partition. ``hot_from`` is
    a cheaper DataFrame with the same key distribution to count hot keys on (for
    example the scan ``big`` was derived from), so an expensive ``big`` is not
    evaluated twice. ``hashed``: each task keeps its share of ``small`` in a hash table,
    which spares a sort of ``big`` (it would spill where memory is short); only for a
    ``small`` whose share fits in memory. Supported ``how``: inner and left.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"spread_join supports inner and left joins, not {how!r}")
    pieces = pieces or 4 * int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys((big if hot_from is None else hot_from).select(key), key, pieces))
    spread_by = F.xxhash64(*big.columns) if salt_from is None else F.xxhash64(salt_from)
    subkey = F.when(F.col(SUBKEYS).isNotNull(), F.pmod(spread_by, F.col(SUBKEYS))).otherwise(0).cast("int")
    big_s = big.join(hot, key, "left").withColumn(SALT, subkey).drop(SUBKEYS)
    subkeys = F.sequence(F.lit(0), F.coalesce(F.col(SUBKEYS), F.lit(1)) - 1)
    small_s = small.join(hot, key, "left").withColumn(SALT, F.explode(subkeys)).drop(SUBKEYS)
    on = (big_s[key] == small_s[key]) & (big_s[SALT] == small_s[SALT])
    if condition is not None:
        on = on & condition
    joined = big_s.join(small_s.hint("shuffle_hash") if hashed else small_s, on, how)
    return joined.select(*[big_s[c] for c in big.columns], *[small_s[c] for c in small.columns if c != key])


def left_join_keep_nulls(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """``big`` left-joined to ``small`` on ``key``, with NULL-key rows spread over all tasks.

    A NULL key can never match, but hash partitioning sends every NULL-key row
    to the same task; when many rows lack the key (plays without a device)
    that task holds them all. A second join key, a hash of the row where the
    key is NULL and 0 elsewhere, spreads them.
    """
    left = big.withColumn(SALT, F.when(F.col(key).isNull(), F.xxhash64(*big.columns)).otherwise(0))
    # Always 0, but computed from the key: a constant would be folded away and leave one join key.
    right = small.withColumn(SALT, F.pmod(F.xxhash64(key), F.lit(1)))
    joined = left.join(right, (left[key] == right[key]) & (left[SALT] == right[SALT]), "left")
    return joined.select(*[left[c] for c in big.columns], *[right[c] for c in small.columns if c != key])
