"""Approximate statistics against exact brute-force answers."""

import os

import pytest
from pyspark.sql import functions as F

from circulation.jobs.common import Tables
from circulation.plans import approx
from circulation.functions import timecalc as tc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loans(request, spark, data_root):
    return Tables(spark, os.path.join(data_root, request.param)).all_loans


def test_distinct_titles_within_five_percent(loans):
    exact = {r[0]: r[1] for r in loans.groupBy(tc.month_start("borrowed_book")).agg(
        F.countDistinct("book_title")).collect()}
    est = {r["month"]: r["est_titles"] for r in approx.approx_distinct_titles_per_month(loans).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(loans):
    kept = loans.filter(F.col("returned_date").isNotNull()
                        & (F.col("returned_date") >= F.col("borrowed_book")))
    hours = sorted(r[0] for r in kept.select(
        (F.unix_micros("returned_date") - F.unix_micros("borrowed_book")) / F.lit(3.6e9)).collect())
    n = len(hours)
    for row in approx.approx_duration_quantiles(loans).collect():
        lo = sum(1 for h in hours if h < row["hours"])
        hi = sum(1 for h in hours if h <= row["hours"])
        target = row["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_titles_bounds(loans):
    n = loans.count()
    exact = {r[0]: r[1] for r in loans.groupBy("book_title").count().collect()}
    got = {r["book_title"]: r["est_loans"] for r in approx.approx_top_titles(loans).collect()}
    for title, c in exact.items():
        if c >= 0.01 * n:
            assert title in got
        if c < 0.009 * n:
            assert title not in got
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.001 * n


def test_top_titles_guarantee_with_a_dominant_title(spark):
    # Made-up titles for the test: one holds a third of the rows, twenty hold a
    # hundredth or a little less, and the rest occur once.
    titles = ["hot"] * 33_000 + [f"v{i}" for i in range(10) for _ in range(1000)] \
        + [f"w{i}" for i in range(10) for _ in range(890)]
    titles += [f"once{i}" for i in range(100_000 - len(titles))]
    frame = spark.createDataFrame([(t,) for t in titles], "book_title string").repartition(7)
    found = {r.book_title: r.est_loans for r in approx.approx_top_titles(frame).collect()}
    assert found.keys() == {"hot", *(f"v{i}" for i in range(10))}
    assert all(abs(found[t] - (33_000 if t == "hot" else 1000)) <= 100 for t in found)
