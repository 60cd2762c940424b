"""Shards of ascending key ranges without a global sort.

Range partitioning samples its input, which would run an expensive upstream
stage twice. The bounds are instead taken from the key column alone, each row
computes its shard number, and the rows are then shuffled once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(rows: DataFrame, key: str, shards: int) -> list[int]:
    """Ascending lower bounds of the second and later shards, of about equal rows."""
    if shards < 2:
        return []
    # Relative rank error 1/accuracy: a tenth of a shard.
    steps = [i / shards for i in range(1, shards)]
    found = rows.agg(F.percentile_approx(key, steps, max(10_000, 10 * shards))).first()[0]
    return sorted(set(found or []))


def shard_count(rows: int, rows_per_shard: int) -> int:
    return max(1, math.ceil(rows / rows_per_shard))


def shard_of(key: Column, bounds: list[int]) -> Column:
    """Number of the shard a key falls in; null keys are in the first."""

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right").astype("int32"))

    return shard(F.coalesce(key, F.lit(-(1 << 63) + 1))) if bounds else F.lit(0)
