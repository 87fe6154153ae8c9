"""Bounded samples of labelled rows, for models that learn in the driving program."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(labels: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer.

    A range of doc_id's hash decides, so that the sample is always the same and no task sends more than its share of it.
    """
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= math.ceil((size << 30) / max(1, labels.count())))
