"""Learned reports: held-out accuracy on made-up data with a known answer,
and sanity on the stored tables."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from circulation import schemas
from circulation.jobs.common import Tables
from circulation.plans import matching, models

UTC = dt.timezone.utc


def _synthetic_loans(spark, n=4000, seed=3):
    # Made-up loans for the test: students of program "LATE" keep books 12
    # days, everyone else 3 days; a tenth of the loans are still open.
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        program = rnd.choice(["LATE", "CS", "ME", "BIO"])
        borrowed = start + dt.timedelta(hours=rnd.randrange(24 * 300))
        kept = dt.timedelta(days=12 if program == "LATE" else 3, hours=rnd.randrange(24))
        returned = None if i % 10 == 0 else borrowed + kept
        rows.append((i + 1, f"Name {i}", f"{program}{20 + i % 5}-{i:06d}", f"Title {i % 50}",
                     borrowed, returned))
    return spark.createDataFrame(rows, schemas.LOANS)


def test_late_model_learns_a_planted_signal(spark):
    loans = _synthetic_loans(spark)
    history = loans.filter(F.col("returned_date").isNotNull())
    train = history.filter(F.col("id") % 5 != 0)
    held_out = history.filter(F.col("id") % 5 == 0)
    model = models.fit_late_model(train)
    scored = model.transform(models.loan_features(held_out).withColumn("label", models.late_label()))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.95
    open_scores = models.late_return_scores(loans)
    assert open_scores.count() == loans.filter(F.col("returned_date").isNull()).count()
    late = open_scores.filter(F.col("roll_no").startswith("LATE")).agg(F.avg("late_probability")).first()[0]
    other = open_scores.filter(~F.col("roll_no").startswith("LATE")).agg(F.avg("late_probability")).first()[0]
    assert late > 0.8 and other < 0.2


def test_late_model_is_calibrated_on_stored_loans(spark, data_root):
    loans = Tables(spark, os.path.join(data_root, "sf0.01")).all_loans
    rows = models.training_rows(loans)
    train, held_out = rows.filter(F.col("id") % 4 != 0), rows.filter(F.col("id") % 4 == 0)
    model = models.late_return_pipeline().fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(held_out).select(
        "label", vector_to_array("probability").getItem(1).alias("p"))
    mean_p, rate = scored.agg(F.avg("p"), F.avg("label")).first()
    assert abs(mean_p - rate) < 0.03


def test_demand_forecast_beats_last_week_on_held_out_weeks(spark, data_root):
    loans = Tables(spark, os.path.join(data_root, "sf0.01")).all_loans
    day = F.to_date("borrowed_book")
    last = loans.agg(F.max(day)).first()[0]
    cutoff = last - dt.timedelta(days=28)
    train = loans.filter(day <= F.lit(cutoff))
    forecast = models.borrow_demand_forecast(train, horizon_days=28)
    actual = loans.filter(day > F.lit(cutoff)).groupBy("book_title", day.alias("day")).count()
    titles = forecast.select("book_title").distinct()
    grid = forecast.select("book_title", "day", "forecast")
    joined = grid.join(actual, ["book_title", "day"], "left").fillna(0, ["count"])
    model_error = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("count")))).first()[0]
    naive = train.filter(day > F.lit(cutoff - dt.timedelta(days=7))).groupBy(
        "book_title", F.date_add(day, 7).alias("d1")).count()
    # Last week's count for the same weekday, repeated over the horizon.
    naive_grid = grid.join(naive.withColumnRenamed("count", "naive"),
                           (grid["book_title"] == naive["book_title"])
                           & (F.pmod(F.datediff(grid["day"], naive["d1"]), F.lit(7)) == 0), "left") \
        .select(grid["book_title"], grid["day"], F.coalesce(F.col("naive"), F.lit(0)).alias("naive"))
    naive_joined = naive_grid.join(actual, ["book_title", "day"], "left").fillna(0, ["count"])
    naive_error = naive_joined.agg(F.avg(F.abs(F.col("naive") - F.col("count")))).first()[0]
    assert titles.count() > 0
    assert model_error < naive_error


def test_fuzzy_match_finds_made_up_typos(spark, data_root):
    books = Tables(spark, os.path.join(data_root, "sf0.01")).books
    titles = sorted({r[0] for r in books.select("title").distinct().collect()
                     if r[0] and len(r[0]) >= 15 and r[0].isascii()})[:300]
    rnd = random.Random(11)
    typos = []
    for t in titles:
        i = rnd.randrange(1, len(t) - 1)
        if t[i].isdigit():
            continue
        # A made-up typo: one letter dropped or doubled.
        typo = t[:i] + t[i + 1:] if rnd.random() < 0.5 else t[:i] + t[i] + t[i:]
        typos.append((typo, t))
    loans = spark.createDataFrame(
        [(k, "n", f"R{k}", typo, dt.datetime(2025, 1, 1, tzinfo=UTC), None)
         for k, (typo, _) in enumerate(typos)], schemas.LOANS)
    result = {r["book_title"]: r["matched_title"] for r in matching.match_titles(books, loans).collect()}
    same_key = {}
    for r in books.select("title").collect():
        same_key.setdefault(" ".join(r[0].casefold().split()), set()).add(r[0])
    hits = sum(1 for typo, t in typos
               if result.get(typo) in same_key.get(" ".join(t.casefold().split()), set()))
    assert hits >= 0.9 * len(typos)
