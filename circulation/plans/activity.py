"""Lending statistics: lateness, activity over time, popular titles.

All are aggregations with map-side partial aggregation, so a title holding a
large share of the loans is combined before the shuffle. Windows run only
over small aggregated tables (one row per day or per month and title).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions import timecalc as tc
from circulation.plans.reports import is_open


def _late_days(loans_as_of: Column) -> Column:
    """Whole days past due (NULL when not at least one day late)."""
    due = tc.due_date("borrowed_book")
    end = tc.effective_end("returned_date", loans_as_of)
    days = tc.overdue_days(due, end)
    return F.when(days >= 1, days)


def overdue_notices(loans: DataFrame, as_of: Column) -> DataFrame:
    """Open loans at least one whole day past due at ``as_of``."""
    due = tc.due_date("borrowed_book")
    days = tc.overdue_days(due, as_of)
    return loans.filter(is_open()).select(
        "id", "name", "roll_no", "book_title", due.alias("due_date"),
        days.alias("days_overdue")).filter(F.col("days_overdue") >= 1)


AGING_BUCKETS = [(1, 7, "1-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, 365, "91-365")]


def overdue_aging(loans: DataFrame, as_of: Column) -> DataFrame:
    """Overdue open loans per lateness bucket, with the oldest borrow time."""
    due = tc.due_date("borrowed_book")
    days = tc.overdue_days(due, as_of)
    bucket = F.lit("366+")
    for low, high, name in reversed(AGING_BUCKETS):
        bucket = F.when(days.between(low, high), F.lit(name)).otherwise(bucket)
    late = loans.filter(is_open()).select("borrowed_book", days.alias("_days"), bucket.alias("bucket")) \
        .filter(F.col("_days") >= 1)
    return late.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.min("borrowed_book").alias("oldest_borrowed"))


def overdue_by_title(loans: DataFrame, as_of: Column) -> DataFrame:
    """Per exact title: loans, open, late, and total and worst days overdue."""
    days = _late_days(as_of)
    per = loans.select("book_title", is_open().alias("_open"), days.alias("_days"))
    return per.groupBy("book_title").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("_open").cast("long")).alias("open_loans"),
        F.count("_days").alias("late_loans"),
        F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("days_overdue_sum"),
        F.max("_days").alias("max_days_overdue"))


def monthly_loan_activity(loans: DataFrame) -> DataFrame:
    """Per month of borrowing: loans, returned, returned a whole day late, open."""
    held = F.unix_micros(F.col("returned_date")) - F.unix_micros(F.col("borrowed_book"))
    late = F.col("returned_date").isNotNull() & (held >= F.lit((tc.LOAN_DAYS + 1) * tc.DAY_US))
    return loans.groupBy(tc.month_start("borrowed_book").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("returned_date").alias("returned"),
        F.sum(late.cast("long")).alias("returned_late"),
        F.sum(is_open().cast("long")).alias("still_open"))


def daily_borrow_returns(loans: DataFrame) -> DataFrame:
    """Per UTC date: loans borrowed and loans returned on it."""
    borrowed = loans.select(tc.utc_date("borrowed_book").alias("day"),
                            F.lit(1).alias("b"), F.lit(0).alias("r"))
    returned = loans.filter(F.col("returned_date").isNotNull()).select(
        tc.utc_date("returned_date").alias("day"), F.lit(0).alias("b"), F.lit(1).alias("r"))
    return borrowed.unionByName(returned).groupBy("day").agg(
        F.sum("b").cast("long").alias("borrowed"), F.sum("r").cast("long").alias("returned"))


def rolling_7day_borrows(loans: DataFrame) -> DataFrame:
    """Every date of the borrowing period with its count and trailing 7-day total.

    The calendar is generated from the first and last borrow date, so dates
    without loans appear with 0. The window runs over one row per day.
    """
    per_day = loans.groupBy(tc.utc_date("borrowed_book").alias("day")).agg(
        F.count(F.lit(1)).alias("borrowed"))
    calendar = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = calendar.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("borrowed"), F.lit(0)).cast("long").alias("borrowed"))
    week = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("borrowed_7d", F.sum("borrowed").over(week).cast("long"))


def top_titles_per_month(loans: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most borrowed exact titles of each month (ties: title order).

    The ``row_number <= k`` filter lets Spark cut each month to its top ``k``
    inside every partition before the window's shuffle.
    """
    counts = loans.groupBy(tc.month_start("borrowed_book").alias("month"), "book_title") \
        .agg(F.count(F.lit(1)).alias("loans"))
    order = Window.partitionBy("month").orderBy(F.desc("loans"), F.asc("book_title"))
    return counts.withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= k).select("month", "rank", "book_title", "loans")


def title_availability(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per catalogue title: copies, open loans of that exact title, and the rest."""
    copies = books.groupBy("title").agg(F.count(F.lit(1)).alias("copies"))
    out = loans.filter(is_open()).groupBy(F.col("book_title").alias("title")) \
        .agg(F.count(F.lit(1)).alias("open_loans"))
    joined = copies.join(out, "title", "left").select(
        "title", "copies", F.coalesce(F.col("open_loans"), F.lit(0)).alias("open_loans"))
    return joined.withColumn("available", F.col("copies") - F.col("open_loans"))


def author_catalog_summary(books: DataFrame) -> DataFrame:
    """Per author: entries, least, greatest, total and mean price."""
    return books.groupBy("author").agg(
        F.count(F.lit(1)).alias("books"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").cast("decimal(18,2)").alias("total_price"),
    ).withColumn("avg_price", (F.col("total_price") / F.col("books")).cast("double"))


def loan_duration_histogram(loans: DataFrame) -> DataFrame:
    """Returned loans per whole days held (returns before the borrow excluded)."""
    kept = loans.filter(F.col("returned_date").isNotNull()
                        & (F.col("returned_date") >= F.col("borrowed_book")))
    return kept.groupBy(tc.whole_periods("borrowed_book", "returned_date").alias("days_held")) \
        .agg(F.count(F.lit(1)).alias("loans"))
