"""Alerts for loans that become overdue while requests arrive.

There is no timer: the clock is the greatest receipt time so far, so each loan's
overdue moment is matched with the first request that brings the clock to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.timecalc import DAY_US, LOAN_DAYS
from circulation.operators.running import first_reaching

# A loan counts as overdue from one whole day past due.
OVERDUE_DAYS = LOAN_DAYS + 1


def overdue_alerts(loans: DataFrame, created: DataFrame, returns: DataFrame, requests: DataFrame,
                   clock: int | None) -> DataFrame:
    """Alerts that a batch of requests sets off, one row per loan.

    ``loans`` is the table before the batch; ``created(id, name, roll_no,
    book_title, ts, seq)`` and ``returns(id, seq)`` are its successful requests,
    and ``requests(seq, ts)`` all of them. ``clock`` is the greatest receipt time
    of all earlier batches in microseconds, or None.

    A loan returned before its request gets no alert. One created when the
    clock is already past its overdue moment gets it from the request that
    created it. Loans that an earlier batch brought to their moment are left out.
    """
    names = ["id", "name", "roll_no", "book_title"]
    wait = OVERDUE_DAYS * DAY_US
    latest = requests.agg(F.max(F.unix_micros("ts"))).first()[0]
    # The bounds are put on the stored column, so that they reach the files.
    waiting = loans.where(F.col("returned_date").isNull())
    if latest is not None:
        waiting = waiting.where(F.col("borrowed_book") <= F.timestamp_micros(F.lit(latest - wait)))
    if clock is not None:
        waiting = waiting.where(F.col("borrowed_book") > F.timestamp_micros(F.lit(clock - wait)))
    nothing = F.lit(None).cast("long")
    both = waiting.select(*names, "borrowed_book", nothing.alias("created_seq")).unionByName(
        created.select(*names, F.col("ts").alias("borrowed_book"), F.col("seq").alias("created_seq")))
    moments = both.select(*names, "created_seq", F.timestamp_micros(
        F.unix_micros("borrowed_book") + F.lit(wait)).alias("overdue_from"))
    reached = first_reaching(moments, "overdue_from", requests)
    if clock is not None:
        already = F.unix_micros("overdue_from") <= F.lit(clock)
        reached = reached.withColumn("reached_by", F.when(already, F.col("created_seq"))
                                     .otherwise(F.col("reached_by")))
    first_returns = returns.groupBy("id").agg(F.min("seq").alias("returned_seq"))
    return reached.where("reached_by is not null").withColumn(
        "alert_seq", F.greatest("reached_by", "created_seq")).join(
        first_returns, "id", "left").where(
        "returned_seq is null or returned_seq >= alert_seq").select(
        *names, "overdue_from", "alert_seq")
