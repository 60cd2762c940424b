"""Physical plans have the shape the design relies on."""

import os
import re

import pytest

from circulation.jobs import analytics, reports
from circulation.jobs.common import Tables
from circulation.operators import changes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [reports.due_report, reports.book_catalog, reports.open_loans,
                                 reports.display_labels])
def test_screens_need_no_shuffle(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "Exchange" not in plan
    assert "*(1)" in plan or "WholeStageCodegen" in plan


def test_due_report_reads_only_used_columns_and_pushes_filters(spark, folder):
    plan = _plan(reports.open_loans(spark, folder))
    assert "PushedFilters: [IsNull(returned_date)]" in plan
    catalog = _plan(reports.book_catalog(spark, folder))
    assert "ReadSchema: struct<id:bigint,title:string,author:string,price:decimal(6,2)>" in catalog
    count = _plan(reports.count_books(spark, folder))
    assert "ReadSchema: struct<>" in count


@pytest.mark.parametrize("job", [analytics.overdue_by_title, analytics.title_variants,
                                 analytics.match_loans_to_catalogue, analytics.roll_no_variants,
                                 analytics.unknown_loan_titles, analytics.top_titles_per_month])
def test_no_row_at_a_time_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BatchEvalPython" not in plan


def test_top_titles_cut_before_the_shuffle(spark, folder):
    df = analytics.top_titles_per_month(spark, folder)
    df._jdf.queryExecution().optimizedPlan()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_small_return_batch_streams_the_loans_table(spark, folder):
    t = Tables(spark, folder)
    new_loans, _ = changes.return_loans(t.all_loans, t.return_requests)
    plan = _plan(new_loans)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = _plan(analytics.overdue_by_title(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_peak_demand_keeps_no_table_of_instants(spark, folder):
    """Hash tables with an entry for each borrow and return would grow with the loans."""
    plan = _plan(analytics.peak_title_demand(spark, folder))
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)", plan)
    assert keys and not [k for k in keys if re.search(r"\bat#", k)]
