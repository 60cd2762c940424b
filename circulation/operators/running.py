"""Running totals and look-ups over a long log, without one task that sees it all.

A log is cut into ranges, and ranges into ranges of ranges. Each window runs
inside one of them, and what came before is carried in from the level above,
so the rows of a window are bounded however long or sparse the log is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges in a range of ranges. With ranges of 2 ** 16 positions, a 64-bit
# position leaves at most 2 ** 23 of these for the last window.
RANGES_WIDTH = 1 << 24
MINUTE_US = 60_000_000


def carried_in(ranges: DataFrame, fine: str, coarse: Column, value: str, out: str,
               combine: Callable[[Column], Column],
               merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``ranges`` with ``out``: ``value`` combined over all earlier ranges, or NULL.

    ``ranges`` has one row per value of ``fine``; ``coarse`` never decreases
    while ``fine`` rises. ``combine`` is an aggregate such as
    ``F.max`` and ``merge`` the same for two values, such as ``F.greatest``.
    """
    grouped = ranges.withColumn("_coarse", coarse)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tops = grouped.groupBy("_coarse").agg(combine(F.col(value)).alias("_top")).select(
        "_coarse", combine(F.col("_top")).over(before.orderBy("_coarse")).alias("_above"))
    inside = grouped.withColumn("_inside", combine(F.col(value)).over(
        before.partitionBy("_coarse").orderBy(fine)))
    return inside.join(tops, "_coarse").withColumn(
        out, F.when(F.col("_above").isNull(), F.col("_inside"))
        .when(F.col("_inside").isNull(), F.col("_above"))
        .otherwise(merge(F.col("_above"), F.col("_inside")))).select(*ranges.columns, out)


def first_reaching(moments: DataFrame, at: str, requests: DataFrame) -> DataFrame:
    """``moments`` with ``reached_by``: the first request at or after each moment.

    That is the smallest ``seq`` among ``requests(seq, ts)`` with ``ts`` not before
    ``at``, which is also the request that brings the greatest ``ts`` so far up to
    it; NULL if there is none. Moments and requests meet per minute, and the
    later minutes contribute one row each.
    """
    first, low, high = requests.agg(F.min("seq"), F.min("ts"), F.max("ts")).first() or (None,) * 3
    nothing = F.lit(None).cast("long")
    if first is None:
        return moments.withColumn("reached_by", nothing)
    # Moments outside the time of the requests need no search.
    outside = moments.where((F.col(at) <= F.lit(low)) | (F.col(at) > F.lit(high))).withColumn(
        "reached_by", F.when(F.col(at) <= F.lit(low), F.lit(first).cast("long")))
    inside = moments.where((F.col(at) > F.lit(low)) & (F.col(at) <= F.lit(high)))
    item = F.struct(*moments.columns)
    item_type = inside.select(item.alias("i")).schema["i"].dataType
    rows = requests.select(F.col("ts").alias("_at"), "seq", F.lit(None).cast(item_type).alias("_item")) \
        .unionByName(inside.select(F.col(at).alias("_at"), nothing.alias("seq"), item.alias("_item"))) \
        .withColumn("_minute", F.floor(F.unix_micros("_at") / MINUTE_US))
    later = rows.groupBy("_minute").agg(F.min("seq").alias("_least")).select(
        "_minute", F.min("_least").over(Window.orderBy(F.desc("_minute")).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_later"))
    within = Window.partitionBy("_minute").orderBy(
        F.desc("_at"), F.col("_item").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_near", F.min("seq").over(within)).where(F.col("_item").isNotNull()) \
        .join(later, "_minute").select("_item.*", F.least("_near", "_later").alias("reached_by"))
    return outside.unionByName(found)
