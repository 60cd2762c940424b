"""Joins of a large table against a small, request-derived side.

A batch of requests names far fewer keys than a lending table holds. While the
request side is small, the large table should only be scanned and streamed past
a broadcast copy of it, never shuffled. Adaptive execution learns the size of a
side only once both are being shuffled, so the side is marked beforehand if the
planner's estimate of its bytes is small; otherwise the join is left to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side sent whole to every executor, in estimated bytes. Estimates go by
# the size of compressed files, so that in memory it may be a few times as large.
BROADCAST_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The planner's estimate of the size of ``df``, from the files it reads."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_for_broadcast(small: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for broadcast if it is estimated at ``max_bytes`` or less."""
    return F.broadcast(small) if estimated_bytes(small) <= max_bytes else small


def present_keys(big: DataFrame, big_key: str, keys: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``keys[key]`` that occur as ``big[big_key]``.

    Planned as ``big`` joined to the (broadcast, when small) key table, so the
    large table is scanned rather than shuffled; the matches are then made
    distinct, which touches only matched keys.
    """
    wanted = sized_for_broadcast(keys.select(F.col(key).alias("_k")).distinct())
    return big.select(F.col(big_key).alias("_k")).join(wanted, "_k", "inner") \
        .select(F.col("_k").alias(key)).distinct()
