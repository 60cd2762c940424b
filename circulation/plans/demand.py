"""How many loans were out, how many copies that took, and how soon they came back.

The reports turn loans into marks on a time line and add the marks up, instead
of expanding a loan into a row for every day it was out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions.textkeys import with_title_key
from circulation.functions.timecalc import DAY_US, LOAN_DAYS, whole_periods


def _ever_out(loans: DataFrame) -> DataFrame:
    """Loans that were out for some time: not returned at or before their borrow time."""
    return loans.where("returned_date is null or returned_date > borrowed_book")


def overdue_trend(loans: DataFrame, last_day: str) -> DataFrame:
    """Per UTC date, loans out and loans overdue at the midnight that ends it.

    One row for every date from the first borrow to ``last_day``. A loan is
    overdue from one whole day past due. Each loan adds at most four marks,
    which are added up per date before any shuffle.
    """

    def end_of(micros: Column) -> Column:
        """The date that ends at the first midnight not before an instant."""
        midnight = micros + F.pmod(-micros, F.lit(DAY_US))
        return F.date_sub(F.to_date(F.timestamp_micros(midnight)), 1)

    borrowed, returned = F.unix_micros("borrowed_book"), F.unix_micros("returned_date")
    late = borrowed + F.lit((LOAN_DAYS + 1) * DAY_US)
    was_late = F.col("returned_date").isNull() | (returned > late)
    none, one = F.lit(0), F.lit(1)
    marks = F.array(
        F.struct(end_of(borrowed).alias("day"), one.alias("out"), none.alias("late")),
        F.struct(end_of(returned).alias("day"), (-one).alias("out"),
                 F.when(was_late, -1).otherwise(0).alias("late")),
        F.struct(F.when(was_late, end_of(late)).alias("day"), none.alias("out"), one.alias("late")))
    per_day = _ever_out(loans).select(F.inline(marks)).where("day is not null").groupBy("day").agg(
        F.sum("out").alias("out"), F.sum("late").alias("late"))
    # A loan made at midnight already counts for the date before.
    calendar = loans.agg(F.min(F.to_date("borrowed_book")).alias("first")).where(
        F.col("first") <= F.lit(last_day).cast("date")).select(
        "first", F.explode(F.sequence(F.date_sub("first", 1), F.lit(last_day).cast("date"))).alias("day"))
    # One row per date: the calendar bounds this window, not the loans.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "day", "left").select(
        "first", "day", F.coalesce(F.sum("out").over(upto), F.lit(0)).alias("loans_out"),
        F.coalesce(F.sum("late").over(upto), F.lit(0)).alias("overdue")).where(
        "day >= first").drop("first")


def peak_title_demand(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per title key of the catalogue, the most loans out at once and when.

    A sweep over each title's borrows and returns, cut into days: every day
    yields its balance and its highest point, which are all that the days
    before and after need. A title with a large share of the loans is thus
    spread over as many tasks as it has days. Nearly every move has an instant
    of its own, so none are added up before the sweep: tables of them would
    fill the memory of the tasks and hardly shrink the data.
    """
    copies = with_title_key(books.select("title"), "title", "title_key") \
        .where("title_key is not null").groupBy("title_key").agg(F.count("*").alias("copies"))
    out = _ever_out(loans).select("book_title", "borrowed_book", "returned_date")
    moves = with_title_key(out, "book_title", "title_key").where("title_key is not null").select(
        "title_key", F.inline(F.array(
            F.struct(F.col("borrowed_book").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("returned_date").alias("at"), F.lit(-1).alias("change"))))) \
        .where("at is not null").withColumn("day", F.to_date("at"))
    # A range, not rows: all that happens at one instant counts as one.
    inside = Window.partitionBy("title_key", "day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)

    def highest(level: Column, at: str) -> Column:
        return F.max(F.struct(level.alias("loans"), (-F.unix_micros(at)).alias("earliness")))

    days = moves.withColumn("level", F.sum("change").over(inside)).groupBy("title_key", "day").agg(
        F.sum("change").alias("change"), highest(F.col("level"), "at").alias("top"))
    before = Window.partitionBy("title_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("top.loans")
    peaks = days.select("title_key", level.alias("loans"), "top.earliness").groupBy(
        "title_key").agg(F.max(F.struct("loans", "earliness")).alias("peak")).where("peak.loans > 0")
    most = F.coalesce("peak.loans", F.lit(0))
    return copies.join(peaks, "title_key", "left").select(
        "title_key", "copies", most.alias("peak_loans"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        F.greatest(most - F.col("copies"), F.lit(0)).alias("missing_copies"))


def return_curve(loans: DataFrame, as_of: Column) -> DataFrame:
    """Per title key and day, the share of loans still out that many days after the borrow.

    The Kaplan-Meier estimate: loans still out at ``as_of`` count as at risk for as
    long as they have been out, so recent loans do not make returns look quick. Days
    are whole 24-hour periods, and a return before its borrow counts as day 0. Loans
    are counted per title and day before the shuffle, so a title's windows hold at
    most one row for each day since lending began.
    """
    back = F.coalesce(F.col("returned_date") <= as_of, F.lit(False))
    end = F.when(back, F.col("returned_date")).otherwise(as_of)
    per_text = loans.where(F.col("borrowed_book") <= as_of).select(
        F.col("book_title").alias("title"), back.cast("long").alias("back"),
        F.greatest(whole_periods("borrowed_book", end), F.lit(0)).alias("day")) \
        .groupBy("title", "day").agg(F.count("*").alias("ended"), F.sum("back").alias("returned"))
    keys = with_title_key(loans.select(F.col("book_title").alias("title")).distinct(),
                          "title", "title_key")
    days = per_text.join(keys, "title").groupBy("title_key", "day").agg(
        F.sum("ended").alias("ended"), F.sum("returned").alias("returned"))
    by_day = Window.partitionBy("title_key").orderBy("day")
    left = days.withColumn("at_risk", F.sum("ended").over(
        by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("title_key", "day", "at_risk", "returned", stayed.alias("still_out"))
