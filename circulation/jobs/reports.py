"""Jobs for the application's screens: due report, catalogue, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation import schemas
from circulation.jobs.common import SNAPSHOT_AS_OF, Tables, as_of_column
from circulation.plans import reports
from circulation.session import new_folder
from circulation.sources.sinks import write_table


def due_report(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Due report of every stored loan (both schemas) at ``as_of``."""
    t = Tables(spark, tables_dir)
    return reports.due_report(t.all_loans, as_of_column(as_of))


def book_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book with its dollar price label."""
    return reports.book_catalog(Tables(spark, tables_dir).books)


def open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of both schemas that have no return time."""
    return reports.open_loans(Tables(spark, tables_dir).all_loans)


def count_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of books, as shown with the admin list."""
    return reports.count_books(Tables(spark, tables_dir).books)


def admin_book_page(spark: SparkSession, tables_dir: str, page: int = 2,
                    size: int = 100) -> DataFrame:
    """Page ``page`` of the admin book list, newest id first."""
    return reports.book_page(Tables(spark, tables_dir).books, page, size)


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every book and every loan."""
    t = Tables(spark, tables_dir)
    return reports.display_labels(t.books, t.all_loans)


def upgrade_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of both schemas written as one table in the current schema.

    Both the current and the older files are read with the current schema,
    so older rows come back with a NULL return time (open loans).
    """
    folder = new_folder(spark, "loans_upgraded")
    write_table(Tables(spark, tables_dir).all_loans, folder)
    return spark.read.schema(schemas.LOANS).parquet(folder)
