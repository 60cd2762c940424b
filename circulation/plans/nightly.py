"""Nightly batches: the request log replayed one UTC calendar day at a time.

Applying day after day, each day in ``seq`` order and starting from the
previous night's tables, is the same as applying the whole log once in
(date, seq) order; a late request belongs to the day of its own time. The
whole replay is therefore one run of ``apply_commands`` with a date-first
position, and each night's counts come from running sums over one row per
day of changes (books added and deleted, loans created and closed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circulation.operators import commands as cmd
from circulation.operators.joins import sized_for_broadcast
from circulation.plans import history
from circulation.sources.sinks import Scratch, list_folders, mark_complete, path_exists, read_marker


def _day(pos: str) -> F.Column:
    return F.col(pos).getField("day")


def daily_batches(books: DataFrame, loans: DataFrame, log: DataFrame, stage=None):
    """Per-day summary of the nightly replay, and the replay's result.

    Returns ``(summary, result)``; ``summary`` has one row per date with at
    least one request: batch_date, requests, successes, books, loans,
    open_loans (after that night) and the greatest book and loan ids used.
    """
    b = books.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    lo = loans.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m"),
                   F.count_if(F.col("returned_date").isNull()).alias("o")).first()
    n_books, last_book = b["n"], int(b["m"] or 0)
    n_loans, last_loan, n_open = lo["n"], int(lo["m"] or 0), lo["o"]
    kwargs = {"position": cmd.day_position}
    if stage is not None:
        kwargs["stage"] = stage
    res = cmd.apply_commands(books, loans, log, last_book, last_loan, **kwargs)

    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def delta(df, day, **vals):
        cols = {c: zero for c in ("requests", "successes", "books", "loans", "open", "added")}
        cols.update(vals)
        return df.select(day.alias("batch_date"), *[v.alias(k) for k, v in cols.items()])

    # A loan closes at its first successful return if it was open: stored
    # open loans are streamed past the (request-sized) first returns.
    first_returns = res.returns.groupBy("id").agg(F.min("_pos").alias("_first"))
    closings = loans.filter(F.col("returned_date").isNull()).select("id") \
        .join(sized_for_broadcast(first_returns), "id") \
        .unionByName(res.created_loans.select("id").join(first_returns, "id"))
    deltas = [
        delta(res.decisions, _day("_pos"), requests=one),
        delta(res.decisions.filter(F.col("error").isNull()), _day("_pos"), successes=one),
        delta(res.added_books, _day("_created"), books=one, added=one),
        delta(res.deletions, _day("_deleted"), books=-one),
        delta(res.created_loans, _day("_created"), loans=one, open=one),
        delta(closings, _day("_first"), open=-one),
    ]
    union = deltas[0]
    for d in deltas[1:]:
        union = union.unionByName(d)
    per_day = union.groupBy("batch_date").agg(
        *[F.sum(c).alias(c) for c in ("requests", "successes", "books", "loans", "open", "added")])
    upto = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loans_created = F.sum("loans").over(upto)
    summary = per_day.select(
        "batch_date", "requests", "successes",
        (F.lit(n_books) + F.sum("books").over(upto)).cast("long").alias("books"),
        (F.lit(n_loans) + loans_created).cast("long").alias("loans"),
        (F.lit(n_open) + F.sum("open").over(upto)).cast("long").alias("open_loans"),
        (F.lit(last_book) + F.sum("added").over(upto)).cast("long").alias("last_book_id"),
        (F.lit(last_loan) + loans_created).cast("long").alias("last_loan_id"),
    ).filter(F.col("requests") > 0)
    return summary, res


def night_rows(decisions: DataFrame) -> DataFrame:
    """What each night answered and changed: the log of changes with its messages."""
    return history.change_log(decisions, F.col("error").alias("message"))


def night_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Complete versions of every night under ``root``, oldest first, by date.

    The first version comes with the whole replay, each later one from a rerun.
    """
    nights: dict[str, list[str]] = {}
    for folder in list_folders(spark, root, "batch_date="):
        versions = [v for v in list_folders(spark, folder, "version=")
                    if v.endswith("=0") or path_exists(spark, f"{v}/_SUCCESS")]
        nights[folder.rpartition("=")[2]] = sorted(versions, key=lambda v: int(v.rpartition("=")[2]))
    return nights


def rerun_night(books: DataFrame, loans: DataFrame, log: DataFrame, root: str, day: str,
                scratch: Scratch) -> DataFrame:
    """Run the night of ``day`` (YYYY-MM-DD) again and return its rows.

    Each night's folder under ``root`` keeps what the night changed. The tables
    that the night before left are the stored ones with the changes of all
    earlier nights, so neither this night's former version nor later nights
    play a part. The new version is written beside the old one and counts once
    complete; no other folder is touched.
    """
    spark = log.sparkSession
    nights = night_folders(spark, root)
    earlier = [versions[-1] for date, versions in nights.items() if date < day and versions]
    last_ids = [int(table.agg(F.max("id")).first()[0] or 0) for table in (books, loans)]
    if earlier:
        # The date is part of the path and orders the changes of different nights.
        past = spark.read.option("basePath", root).parquet(*earlier)
        order = F.struct("batch_date", "seq")
        used = past.groupBy("op").agg(F.max("id").alias("id")).collect()
        last_ids = [max(last, *(row.id or 0 for row in used if row.op == op), 0)
                    for last, op in zip(last_ids, ("add_book", "add_loan"))]
        books = scratch.materialize(history.books_after(books, past, order))
        loans = scratch.materialize(history.loans_after(loans, past, order))
    result = cmd.apply_commands(books, loans, log.where(F.to_date("ts") == F.lit(day).cast("date")),
                                *last_ids, stage=scratch.materialize)
    versions = nights.get(day, [])
    number = int(versions[-1].rpartition("=")[2]) + 1 if versions else 0
    folder = f"{root.rstrip('/')}/batch_date={day}/version={number}"
    night_rows(result.decisions).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def replay_nights(books: DataFrame, loans: DataFrame, log: DataFrame, root: str,
                  days: list | None = None) -> list[str]:
    """Run the nightly job day after day, one complete folder per day.

    Night ``d`` reads the tables written by night ``d - 1`` (the stored tables
    for the first), applies that day's requests, and writes
    ``<root>/batch_date=<d>/`` with ``books``, ``loans``, ``outcomes`` and a
    marker holding the greatest ids. Writing each night before the next keeps
    every plan one night deep; a rerun of a night rewrites its own folder from
    the same input. Returns the folders in date order.
    """
    spark = log.sparkSession
    day_of = F.to_date("ts")
    if days is None:
        # One value per calendar day of the log: bounded by the calendar, not the data.
        days = sorted(r[0] for r in log.select(day_of.alias("d")).distinct().collect())
    b = books.agg(F.max("id").alias("m")).first()["m"]
    lo = loans.agg(F.max("id").alias("m")).first()["m"]
    last_book, last_loan = int(b or 0), int(lo or 0)
    folders = []
    for day in days:
        folder = f"{root.rstrip('/')}/batch_date={day.isoformat()}"
        res = cmd.apply_commands(books, loans, log.filter(day_of == F.lit(day)), last_book, last_loan)
        for name, df in (("outcomes", res.outcomes), ("books", res.books), ("loans", res.loans)):
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        ids = res.last_ids.first().asDict()
        mark_complete(spark, folder, ids)
        marker = read_marker(spark, folder)
        last_book, last_loan = int(marker["last_book_id"]), int(marker["last_loan_id"])
        books = spark.read.schema(books.schema).parquet(f"{folder}/books")
        loans = spark.read.schema(loans.schema).parquet(f"{folder}/loans")
        folders.append(folder)
    return folders
