"""Approximate lending statistics with bounded error and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions import timecalc as tc


def approx_distinct_titles_per_month(loans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact titles borrowed per UTC month.

    ``rsd`` is the relative standard deviation of each estimate.
    """
    return loans.groupBy(tc.month_start("borrowed_book").alias("month")).agg(
        F.approx_count_distinct("book_title", rsd).cast("double").alias("est_titles"))


def approx_duration_quantiles(loans: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of hours held by returned loans (returns before the
    borrow excluded); the rank error is at most ``1 / accuracy`` of the count."""
    kept = loans.filter(F.col("returned_date").isNotNull()
                        & (F.col("returned_date") >= F.col("borrowed_book")))
    hours = (F.unix_micros("returned_date") - F.unix_micros("borrowed_book")) / F.lit(tc.HOUR_US)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = kept.agg(F.percentile_approx(hours, qs, accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("hours")))
                         .alias("z")).select(F.col("z.q").alias("q"),
                                             F.col("z.hours").cast("double").alias("hours"))


def approx_top_titles(loans: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Titles holding at least ``share`` of all loans, with estimated counts.

    A frequent-items sketch tracks so many titles that each estimate is within
    half of ``slack`` of all loans. Titles estimated at ``share - slack / 2`` or
    more are reported, which keeps every title at ``share`` and drops every
    title below ``share - slack``.
    """
    tracked = int(10 / slack)
    # No more titles than this can reach the reported share.
    most = int(1 / (share - slack)) + 1
    found = loans.agg(F.expr(f"approx_top_k(book_title, {most}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("n"))
    return found.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.lit(share - slack / 2) * F.col("n")).select(
        F.col("t.item").alias("book_title"), F.col("t.count").cast("double").alias("est_loans"))
