"""Request logs: one row per request, in arrival order.

A request log may deliver a request twice; copies share ``seq`` and are equal
in every column. Different ``seq`` values are different requests even when
every other column agrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulation.operators.running import RANGES_WIDTH, carried_in


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Copies are equal in every column, so this is a plain ``distinct``: a hash
    aggregate with a map-side partial step. Even a request delivered a huge
    number of times collapses before the shuffle.
    """
    return log.distinct()


def late_requests(log: DataFrame) -> DataFrame:
    """Requests received earlier than some request that arrived before them.

    A request is late when its ``ts`` is strictly earlier than the greatest
    ``ts`` among requests with a smaller ``seq``; ``behind_us`` is that gap
    in microseconds. The running maximum is computed per range of ``seq``
    (bounded partitions) plus a carried-in maximum of all earlier ranges, so
    no window runs over the whole log on one task.
    """
    reqs = distinct_requests(log).select("seq", "ts", "op")
    ranged = reqs.withColumn("_range", F.floor(F.col("seq") / F.lit(SEQ_RANGE)))
    # Greatest ts of each range, then the greatest of all earlier ranges.
    per_range = ranged.groupBy("_range").agg(F.max("ts").alias("_range_max"))
    carried = carried_in(per_range, "_range", F.floor(F.col("_range") / F.lit(RANGES_WIDTH)),
                         "_range_max", "_carried", F.max, F.greatest).drop("_range_max")
    within = Window.partitionBy("_range").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = ranged.join(carried, "_range").withColumn(
        "_prior", F.greatest(F.max("ts").over(within), F.col("_carried")))
    behind = F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("ts"))
    return prior.filter(F.col("_prior") > F.col("ts")).select(
        "seq", "ts", "op", behind.alias("behind_us"))


# Width of a ``seq`` range handled by one window partition.
SEQ_RANGE = 1 << 16
