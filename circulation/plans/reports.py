"""The screens of the lending application, as whole-table reports.

Each report is a narrow projection (no shuffle) unless it needs an ordering
or a lookup; none filters rows beyond what the screen shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions import timecalc as tc
from circulation.functions.forms import display_label, price_label

DUE_REPORT_COLUMNS = [
    "id", "book_title", "borrower_name", "student_id",
    "borrowed_date", "due_date", "returned_date", "days_overdue",
]


def due_report(loans: DataFrame, as_of: Column, loan_days: int = tc.LOAN_DAYS) -> DataFrame:
    """Due date, return status and whole days overdue of every loan.

    ``as_of`` stands in for the clock: an open loan's lateness is measured up
    to it, a returned loan's up to its return time (even one before the
    borrow or after ``as_of``). Lateness under 24 hours shows as ``N/A``.
    One row per input row; a single projection, no shuffle.
    """
    due = tc.due_date("borrowed_book", loan_days)
    late = tc.overdue_days(due, tc.effective_end("returned_date", as_of))
    return loans.select(
        F.col("id"),
        F.col("book_title"),
        F.col("name").alias("borrower_name"),
        F.col("roll_no").alias("student_id"),
        tc.format_time("borrowed_book").alias("borrowed_date"),
        tc.format_time(due).alias("due_date"),
        tc.return_status("returned_date").alias("returned_date"),
        tc.overdue_label(late).alias("days_overdue"),
    )


def book_catalog(books: DataFrame) -> DataFrame:
    """Every book with its price printed as a dollar label."""
    return books.select("id", "title", "author", price_label("price").alias("price_label"))


def is_open(returned="returned_date") -> Column:
    """A loan can still be returned while it has no return time."""
    return (F.col(returned) if isinstance(returned, str) else returned).isNull()


def open_loans(loans: DataFrame) -> DataFrame:
    """Loans without a return time (any return time, even an odd one, closes)."""
    return loans.filter(is_open()).select(
        "id", "name", "roll_no", "book_title", "borrowed_book")


def count_books(books: DataFrame) -> DataFrame:
    """Number of catalogue rows, every row counted."""
    return books.agg(F.count(F.lit(1)).alias("n"))


def book_page(books: DataFrame, page: int, size: int = 100) -> DataFrame:
    """One page of the admin list: newest id first, ``size`` books per page.

    The limit is the feature here: a global top-(page x size) by id, which
    Spark runs as a per-partition top-k followed by a merge of those small
    lists, never a full sort.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first = (page - 1) * size
    top = books.select("id", "title").orderBy(F.desc("id")).limit(page * size)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("id"))).cast("long").alias("position"),
        "id", F.col("title").alias("label"))
    return ranked.filter(F.col("position") > first)


def display_labels(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Label of every book (its title) and every loan (``name - book_title``)."""
    return books.select(F.lit("book").alias("kind"), "id", F.col("title").alias("label")) \
        .unionByName(loans.select(F.lit("loan").alias("kind"), "id",
                                  display_label("name", "book_title").alias("label")))
