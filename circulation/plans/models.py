"""Learned reports: late-return risk of open loans and borrow demand.

Both are built from Spark aggregates and ``pyspark.ml`` estimators, so the
training data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions import timecalc as tc

CATEGORICAL = ["program", "weekday", "month_of_year", "hour_band"]
NUMERIC = ["title_loans_log", "name_length", "cohort"]


def loan_features(loans: DataFrame) -> DataFrame:
    """Features known at borrow time.

    Program letters and cohort digits of the student number, weekday, month
    and time band of the borrow, name length, and how popular the title is
    (log of its loans; counted per title, then joined back).
    """
    roll = F.upper(F.coalesce(F.col("roll_no"), F.lit("")))
    popularity = loans.groupBy("book_title").agg(
        F.log1p(F.count(F.lit(1))).alias("title_loans_log"))
    return loans.join(popularity, "book_title", "left").select(
        "*",
        F.regexp_extract(roll, r"^([A-Z]+)", 1).alias("program"),
        F.coalesce(F.regexp_extract(roll, r"^[A-Z]+([0-9]+)", 1).try_cast("double"),
                   F.lit(0.0)).alias("cohort"),
        F.dayofweek("borrowed_book").cast("string").alias("weekday"),
        F.month("borrowed_book").cast("string").alias("month_of_year"),
        F.floor(F.hour("borrowed_book") / 6).cast("string").alias("hour_band"),
        F.char_length(F.coalesce(F.col("name"), F.lit(""))).cast("double").alias("name_length"),
    )


def late_label(loan_days: int = tc.LOAN_DAYS) -> Column:
    """1.0 when a returned loan came back after its due time, else 0.0."""
    due = tc.due_date("borrowed_book", loan_days)
    return (F.col("returned_date") > due).cast("double")


def late_return_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def training_rows(loans: DataFrame) -> DataFrame:
    """Returned loans (a return before the borrow is not a sample) with labels."""
    features = loan_features(loans)
    return features.filter(F.col("returned_date").isNotNull()
                           & (F.col("returned_date") >= F.col("borrowed_book"))) \
        .withColumn("label", late_label())


def fit_late_model(loans: DataFrame) -> PipelineModel:
    return late_return_pipeline().fit(training_rows(loans))


def late_return_scores(loans: DataFrame, model: PipelineModel | None = None,
                       stage=lambda df: df) -> DataFrame:
    """Probability that each open loan comes back after its due time.

    The model is fitted on the returned loans of the same table unless one is
    given. One row per open loan. ``stage`` may materialize the features,
    which both fitting and scoring read.
    """
    features = stage(loan_features(loans))
    model = model or late_return_pipeline().fit(
        features.filter(F.col("returned_date").isNotNull()
                        & (F.col("returned_date") >= F.col("borrowed_book")))
        .withColumn("label", late_label()))
    scored = model.transform(features.filter(F.col("returned_date").isNull()))
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("id", "name", "roll_no", "book_title", "borrowed_book",
                         prob.alias("late_probability"))


def borrow_demand_forecast(loans: DataFrame, horizon_days: int = 28,
                           half_life_days: float = 28.0) -> DataFrame:
    """Daily borrow forecast for every exact title, for the days after the last borrow.

    Each title's level is the weighted mean of its daily borrows over the whole
    history, where a day counts half as much as one ``half_life_days`` later; a
    weekday profile (share of borrows per weekday, all titles, weighted alike)
    shapes it. The horizon dates are generated per title row, so no pairing of
    tables is needed.
    """
    day = tc.utc_date("borrowed_book")
    first, last = loans.agg(F.min(day), F.max(day)).first()
    if last is None:
        return loans.sparkSession.createDataFrame([], "book_title string, day date, forecast double")
    decay = 0.5 ** (1 / half_life_days)
    all_days = (1 - decay ** ((last - first).days + 1)) / (1 - decay)
    recent = loans.where("borrowed_book is not null").select("book_title", day.alias("day")).withColumn(
        "weight", F.pow(F.lit(decay), F.datediff(F.lit(last), "day")))
    level = recent.groupBy("book_title").agg((F.sum("weight") / F.lit(all_days)).alias("level"))
    weekday = recent.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("weight").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    # At most seven rows, one per weekday: safe to broadcast.
    profile = F.broadcast(weekday.select("weekday", (F.col("n") * 7.0 / total).alias("factor")))
    days = level.select("book_title", "level", F.explode(F.sequence(
        F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon_days))).alias("day"))
    return days.join(profile, F.dayofweek(days["day"]) == profile["weekday"], "left").select(
        "book_title", "day",
        (F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast"))
