"""Jobs for lending statistics and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation.jobs.common import SNAPSHOT_AS_OF, Tables, as_of_column
from circulation.operators.requests import distinct_requests, late_requests as _late
from circulation.plans import activity, demand, quality
from circulation.session import new_folder
from circulation.sources.sinks import write_table


def overdue_notices(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Reminder list: open loans at least a whole day past due."""
    return activity.overdue_notices(Tables(spark, tables_dir).all_loans, as_of_column(as_of))


def overdue_aging(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Overdue open loans per lateness bucket."""
    return activity.overdue_aging(Tables(spark, tables_dir).all_loans, as_of_column(as_of))


def overdue_by_title(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Per title: loans, open, late, and days overdue."""
    return activity.overdue_by_title(Tables(spark, tables_dir).all_loans, as_of_column(as_of))


def monthly_loan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of borrowing: loans made, returned, returned late, open."""
    return activity.monthly_loan_activity(Tables(spark, tables_dir).all_loans)


def daily_borrow_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: books borrowed and returned."""
    return activity.daily_borrow_returns(Tables(spark, tables_dir).all_loans)


def rolling_7day_borrows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily borrows with a trailing seven-day total."""
    return activity.rolling_7day_borrows(Tables(spark, tables_dir).all_loans)


def top_titles_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most borrowed titles of each month."""
    return activity.top_titles_per_month(Tables(spark, tables_dir).all_loans)


def title_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies owned, out on loan and on the shelf, per catalogue title."""
    t = Tables(spark, tables_dir)
    return activity.title_availability(t.books, t.all_loans)


def overdue_trend(spark: SparkSession, tables_dir: str, last_day: str = "2026-06-30") -> DataFrame:
    """Loans out and overdue at the end of every day."""
    return demand.overdue_trend(Tables(spark, tables_dir).all_loans, last_day)


def peak_title_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most loans out at once per catalogue title, and the copies that lacked."""
    t = Tables(spark, tables_dir)
    return demand.peak_title_demand(t.books, t.all_loans)


def return_curve_by_title(spark: SparkSession, tables_dir: str,
                          as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Per title, the share of loans still out after so many days."""
    return demand.return_curve(Tables(spark, tables_dir).all_loans, as_of_column(as_of))


def author_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: catalogue entries and price statistics."""
    return activity.author_catalog_summary(Tables(spark, tables_dir).books)


def loan_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned loans of the current table per whole days held."""
    return activity.loan_duration_histogram(Tables(spark, tables_dir).loans)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = write_table(df, new_folder(spark, name))
    return spark.read.parquet(path)


def validate_loans_table(spark: SparkSession, tables_dir: str,
                         as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Constraint and time-anomaly violations of stored loans, written out."""
    from circulation.sources.sinks import Scratch

    folder = new_folder(spark, "loan_violations")
    with Scratch(spark, f"{folder}-scratch") as tmp:
        violations = quality.validate_loans(Tables(spark, tables_dir).all_loans,
                                            as_of_column(as_of), stage=tmp.materialize)
        write_table(violations, folder)
    return spark.read.parquet(folder)


def validate_books_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint and form-rule violations of the catalogue, written out."""
    return _written(spark, "book_violations", quality.validate_books(Tables(spark, tables_dir).books))


def duplicate_catalogue_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows repeating a title and author under different ids."""
    return quality.duplicate_catalogue_entries(Tables(spark, tables_dir).books)


def unknown_loan_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan titles missing from the catalogue, with loan counts."""
    t = Tables(spark, tables_dir)
    return quality.unknown_loan_titles(t.books, t.all_loans)


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that differ only in case, spacing or Unicode form."""
    t = Tables(spark, tables_dir)
    return quality.title_variants(t.books, t.all_loans)


def match_loans_to_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: catalogue books with its exact title and with its title key."""
    t = Tables(spark, tables_dir)
    return quality.match_loans_to_catalogue(t.books, t.all_loans)


def roll_no_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student numbers written several ways that count as one."""
    t = Tables(spark, tables_dir)
    return quality.roll_no_variants(t.all_loans, t.loan_requests)


def find_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every book id named by the delete requests."""
    t = Tables(spark, tables_dir)
    return quality.find_books(t.books, t.delete_requests)


def find_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every record id text of the return requests."""
    t = Tables(spark, tables_dir)
    return quality.find_loans(t.all_loans, t.return_requests)


def price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each typed price of the add-book requests."""
    return quality.price_labels(Tables(spark, tables_dir).book_requests)


def dedupe_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed request log with each request exactly once."""
    return distinct_requests(Tables(spark, tables_dir).commands)


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests received earlier than a request that arrived before them."""
    return _late(Tables(spark, tables_dir).commands)


def approx_distinct_titles_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles borrowed per month."""
    from circulation.plans import approx
    return approx.approx_distinct_titles_per_month(Tables(spark, tables_dir).all_loans)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours held."""
    from circulation.plans import approx
    return approx.approx_duration_quantiles(Tables(spark, tables_dir).loans)


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles holding at least one percent of all loans, estimated."""
    from circulation.plans import approx
    return approx.approx_top_titles(Tables(spark, tables_dir).all_loans)


def late_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-return probability of every open loan, learned from returned loans."""
    from circulation.plans import models
    from circulation.sources.sinks import Scratch

    folder = new_folder(spark, "late_return_scores")
    with Scratch(spark, f"{folder}-scratch") as tmp:
        write_table(models.late_return_scores(Tables(spark, tables_dir).all_loans,
                                              stage=tmp.materialize), folder)
    return spark.read.parquet(folder)


def borrow_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily borrow forecast per title for the four weeks after the last borrow."""
    from circulation.plans import models
    return models.borrow_demand_forecast(Tables(spark, tables_dir).all_loans)


def _matched_titles(spark: SparkSession, tables_dir: str, loans: DataFrame) -> DataFrame:
    from circulation.plans import matching
    from circulation.sources.sinks import Scratch

    folder = new_folder(spark, "title_matches")
    with Scratch(spark, f"{folder}-scratch") as tmp:
        write_table(matching.match_titles(Tables(spark, tables_dir).books, loans,
                                          stage=tmp.materialize), folder)
    return spark.read.parquet(folder)


def fuzzy_title_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue title each distinct loan title most likely means, written out."""
    return _matched_titles(spark, tables_dir, Tables(spark, tables_dir).all_loans)


def match_loan_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue title each title on a paper slip most likely means, written out."""
    return _matched_titles(spark, tables_dir, Tables(spark, tables_dir).loan_slips)
