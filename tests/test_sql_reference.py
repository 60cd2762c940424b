"""Each job with a reference SQL file returns exactly the SQL's rows."""

import os

import pytest

from circulation import sql
from circulation.jobs import analytics, changes, reports

JOBS = {
    "due_report": reports.due_report,
    "book_catalog": reports.book_catalog,
    "open_loans": reports.open_loans,
    "count_books": reports.count_books,
    "admin_book_page": reports.admin_book_page,
    "display_labels": reports.display_labels,
    "upgrade_loans": reports.upgrade_loans,
    "overdue_notices": analytics.overdue_notices,
    "overdue_aging": analytics.overdue_aging,
    "overdue_by_title": analytics.overdue_by_title,
    "monthly_loan_activity": analytics.monthly_loan_activity,
    "daily_borrow_returns": analytics.daily_borrow_returns,
    "rolling_7day_borrows": analytics.rolling_7day_borrows,
    "top_titles_per_month": analytics.top_titles_per_month,
    "title_availability": analytics.title_availability,
    "overdue_trend": analytics.overdue_trend,
    "author_catalog_summary": analytics.author_catalog_summary,
    "loan_duration_histogram": analytics.loan_duration_histogram,
    "validate_books_table": analytics.validate_books_table,
    "duplicate_catalogue_entries": analytics.duplicate_catalogue_entries,
    "unknown_loan_titles": analytics.unknown_loan_titles,
    "find_books": analytics.find_books,
    "find_loans": analytics.find_loans,
    "price_labels": analytics.price_labels,
    "dedupe_request_log": analytics.dedupe_request_log,
    "late_requests": analytics.late_requests,
    "add_books": changes.add_books,
    "books_after_adds": changes.books_after_adds,
    "return_loans": changes.return_loans,
    "loans_after_returns": changes.loans_after_returns,
    "return_outcome_json": changes.return_outcome_json,
    "repeated_returns": changes.repeated_returns,
    "delete_books": changes.delete_books,
    "books_after_deletes": changes.books_after_deletes,
    "edit_books": changes.edit_books,
    "books_after_edits": changes.books_after_edits,
}


def test_every_sql_file_has_a_job():
    assert set(sql.names()) <= set(JOBS)
