"""Consecutive ids in arrival order, without a global sort on one task.

Accepted rows get ``last_id + 1, + 2, ...`` in ascending order of their
position. Positions are cut into ranges; accepted counts per range give each
range's starting offset (summed in two levels, see ``running``), and a window
partitioned by range numbers the rows inside it. The result equals a global
``row_number``, but the rows of every window are bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.operators.running import RANGES_WIDTH, carried_in

RANGE_WIDTH = 1 << 16


def assign_ids(rows: DataFrame, accepted: Column, last_id, order: str = "seq",
               out: str = "id", range_col: Column | None = None,
               coarse: Column | None = None) -> DataFrame:
    """Add ``out``: consecutive ids for rows where ``accepted`` is true.

    ``order`` must be unique among rows. ``last_id`` is a Column or number:
    the greatest id used before. ``range_col`` may override how positions are
    cut into ranges; it must be non-decreasing in ``order``, and ``coarse`` then
    says how those ranges (``_range``) are grouped. Rejected rows get NULL.
    """
    rng = range_col if range_col is not None else F.floor(F.col(order) / F.lit(RANGE_WIDTH))
    flagged = rows.withColumn("_ok", F.coalesce(accepted, F.lit(False))) \
        .withColumn("_range", rng)
    counts = flagged.groupBy("_range").agg(
        F.sum(F.col("_ok").cast("long")).alias("_n"))
    if coarse is None:
        coarse = F.floor(F.col("_range") / F.lit(RANGES_WIDTH))
    offsets = carried_in(counts, "_range", coarse, "_n", "_offset", F.sum,
                         lambda a, b: a + b).select(
        "_range", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    running = F.sum(F.col("_ok").cast("long")).over(
        Window.partitionBy("_range").orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow))
    base = last_id if isinstance(last_id, Column) else F.lit(last_id).cast("long")
    numbered = flagged.join(offsets, "_range").withColumn(
        out, F.when(F.col("_ok"), base + F.col("_offset") + running))
    return numbered.drop("_ok", "_range", "_offset")
