"""Jobs that change tables: each writes a new complete folder and reads it back.

A job folder holds the changed table(s), the outcomes, and a marker carrying
the greatest ids used, so a later batch continues numbering without reusing
an id even after the newest row was deleted. The frame that feeds both the
table and the outcomes is checkpointed once, which also cuts its lineage.

To run jobs one after another, pass the folders of the earlier ones, oldest
first, as ``after``: the newest of each table and the greatest ids are taken
from there, and everything else from the tables folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation import schemas
from circulation.jobs.common import LOG_END, SNAPSHOT_AS_OF, Tables, as_of_column
from circulation.operators import changes, commands, titles
from circulation.plans import history, nightly, reports
from circulation.session import new_folder
from circulation.sources.sinks import Scratch, mark_complete, write_table


def _scratch(spark: SparkSession, folder: str) -> Scratch:
    """Intermediate tables of the job writing ``folder``, kept beside it until it ends."""
    return Scratch(spark, f"{folder}-scratch")


def _finish(spark: SparkSession, folder: str, tables: dict[str, DataFrame], marker: dict) -> str:
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
    mark_complete(spark, folder, marker)
    return folder


def _greatest(df: DataFrame) -> int:
    return changes.greatest_id(df)


def run_add_books(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  after: Sequence[str] = ()) -> str:
    t = Tables(spark, tables_dir, after)
    last = max(_greatest(t.books), t.last_id("last_book_id"))
    folder = folder or new_folder(spark, "add_books")
    with _scratch(spark, folder) as tmp:
        books, outcomes = changes.add_books(t.books, t.book_requests, last,
                                            stage=tmp.materialize)
        write_table(outcomes, f"{folder}/outcomes")
        write_table(books, f"{folder}/books")
    mark_complete(spark, folder, {
        "last_book_id": max(last, _greatest(_read(spark, folder, "books")))})
    return folder


def run_add_loans(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  after: Sequence[str] = ()) -> str:
    t = Tables(spark, tables_dir, after)
    last = max(_greatest(t.all_loans), t.last_id("last_loan_id"))
    folder = folder or new_folder(spark, "add_loans")
    with _scratch(spark, folder) as tmp:
        loans, outcomes = changes.add_loans(t.all_loans, t.loan_requests, last,
                                            stage=tmp.materialize)
        write_table(outcomes, f"{folder}/outcomes")
        write_table(loans, f"{folder}/loans")
    mark_complete(spark, folder, {
        "last_loan_id": max(last, _greatest(_read(spark, folder, "loans")))})
    return folder


def run_start_new_term(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       after: Sequence[str] = (), as_of: str = SNAPSHOT_AS_OF) -> str:
    """Move the loans returned by ``as_of`` to ``archived_loans``; lend anew on the rest."""
    t = Tables(spark, tables_dir, after)
    last = max(_greatest(t.all_loans), t.last_id("last_loan_id"))
    folder = folder or new_folder(spark, "new_term")
    with _scratch(spark, folder) as tmp:
        archived, loans, outcomes = changes.start_new_term(
            t.all_loans, t.loan_requests, as_of_column(as_of), last, stage=tmp.materialize)
        for name, df in {"outcomes": outcomes, "archived_loans": archived, "loans": loans}.items():
            write_table(df, f"{folder}/{name}")
    mark_complete(spark, folder, {
        "last_loan_id": max(last, _greatest(_read(spark, folder, "loans")))})
    return folder


def run_unify_title_spellings(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              after: Sequence[str] = ()) -> str:
    """Write books and loans with one spelling per title, and the rows that changed."""
    t = Tables(spark, tables_dir, after)
    folder = folder or new_folder(spark, "title_spellings")
    with _scratch(spark, folder) as tmp:
        spellings = tmp.materialize(titles.chosen_spellings(t.books, t.all_loans))
        parts = {"books": (t.books, "title"),
                 **{name: (df, "book_title") for name, df in t.loan_tables.items()}}
        changed = [titles.title_changes(df, column, spellings).select(
            F.lit(name).alias("table_name"), "*") for name, (df, column) in parts.items()]
        return _finish(spark, folder, {
            "title_changes": reduce(DataFrame.unionByName, changed),
            "books": titles.respelled(t.books, "title", spellings),
            "loans": titles.respelled(t.all_loans, "book_title", spellings)}, {})


def run_return_loans(spark: SparkSession, tables_dir: str, folder: str | None = None,
                     after: Sequence[str] = ()) -> str:
    t = Tables(spark, tables_dir, after)
    folder = folder or new_folder(spark, "return_loans")
    with _scratch(spark, folder) as tmp:
        loans, outcomes = changes.return_loans(t.all_loans, t.return_requests,
                                               stage=tmp.materialize)
        return _finish(spark, folder, {"outcomes": outcomes, "loans": loans}, {})


def run_delete_books(spark: SparkSession, tables_dir: str, folder: str | None = None,
                     after: Sequence[str] = ()) -> str:
    t = Tables(spark, tables_dir, after)
    folder = folder or new_folder(spark, "delete_books")
    last = max(_greatest(t.books), t.last_id("last_book_id"))
    with _scratch(spark, folder) as tmp:
        books, outcomes = changes.delete_books(t.books, t.delete_requests, stage=tmp.materialize)
        return _finish(spark, folder, {"outcomes": outcomes, "books": books},
                       {"last_book_id": last})


def run_edit_books(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   after: Sequence[str] = ()) -> str:
    t = Tables(spark, tables_dir, after)
    folder = folder or new_folder(spark, "edit_books")
    with _scratch(spark, folder) as tmp:
        books, outcomes = changes.edit_books(t.books, t.edit_requests, stage=tmp.materialize)
        return _finish(spark, folder, {"outcomes": outcomes, "books": books}, {})


def run_apply_commands(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       after: Sequence[str] = (), keep_changes: bool = False) -> str:
    """Apply the whole mixed request log; write books, loans, outcomes, ids.

    ``keep_changes`` also writes the log of changes that past states are rebuilt from.
    """
    t = Tables(spark, tables_dir, after)
    last = max(_greatest(t.books), t.last_id("last_book_id"))
    last_loan = max(_greatest(t.all_loans), t.last_id("last_loan_id"))
    folder = folder or new_folder(spark, "apply_commands")
    with _scratch(spark, folder) as tmp:
        result = commands.apply_commands(t.books, t.all_loans, t.commands, last, last_loan,
                                         stage=tmp.materialize)
        ids = result.last_ids.first().asDict()
        tables = {"outcomes": result.outcomes, "books": result.books, "loans": result.loans}
        if keep_changes:
            tables["changes"] = history.change_log(result.decisions)
        return _finish(spark, folder, tables, ids)


def _read(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}")


def add_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the add-book requests (the new catalogue is written beside them)."""
    return _read(spark, run_add_books(spark, tables_dir), "outcomes")


def books_after_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the add-book requests."""
    return _read(spark, run_add_books(spark, tables_dir), "books", schemas.BOOKS)


def add_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the new-loan requests."""
    return _read(spark, run_add_loans(spark, tables_dir), "outcomes")


def loans_after_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table after the new-loan requests."""
    return _read(spark, run_add_loans(spark, tables_dir), "loans", schemas.LOANS)


def return_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the return requests."""
    return _read(spark, run_return_loans(spark, tables_dir), "outcomes")


def loans_after_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table after the return requests."""
    return _read(spark, run_return_loans(spark, tables_dir), "loans", schemas.LOANS)


def return_outcome_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON answer of the return endpoint, for every return request."""
    return changes.return_outcome_json(return_loans(spark, tables_dir))


def repeated_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans returned more than once by the return requests."""
    t = Tables(spark, tables_dir)
    return changes.repeated_returns(t.all_loans, t.return_requests)


def delete_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the delete requests."""
    return _read(spark, run_delete_books(spark, tables_dir), "outcomes")


def books_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the delete requests."""
    return _read(spark, run_delete_books(spark, tables_dir), "books", schemas.BOOKS)


def edit_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the admin edit requests."""
    return _read(spark, run_edit_books(spark, tables_dir), "outcomes")


def books_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the admin edit requests."""
    return _read(spark, run_edit_books(spark, tables_dir), "books", schemas.BOOKS)


def duplicate_roll_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder of each student number a new-loan request was refused for."""
    t = Tables(spark, tables_dir)
    folder = new_folder(spark, "duplicate_roll_owners")
    with _scratch(spark, folder) as tmp:
        write_table(changes.duplicate_roll_owners(t.all_loans, t.loan_requests,
                                                  stage=tmp.materialize), folder)
    return spark.read.parquet(folder)


def apply_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the mixed request log applied in arrival order."""
    return _read(spark, run_apply_commands(spark, tables_dir), "outcomes")


def books_after_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the whole mixed request log."""
    return _read(spark, run_apply_commands(spark, tables_dir), "books", schemas.BOOKS)


def loans_after_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table after the whole mixed request log."""
    return _read(spark, run_apply_commands(spark, tables_dir), "loans", schemas.LOANS)


def loans_as_of(spark: SparkSession, tables_dir: str,
                as_of: str = "2026-08-15 12:00:00") -> DataFrame:
    """The loans table as it stood at a past instant, rebuilt from the kept changes."""
    folder = run_apply_commands(spark, tables_dir, keep_changes=True)
    return history.loans_as_of(Tables(spark, tables_dir).all_loans, _read(spark, folder, "changes"),
                               as_of_column(as_of))


def book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each book has had, from the kept changes."""
    folder = run_apply_commands(spark, tables_dir, keep_changes=True)
    return history.book_history(Tables(spark, tables_dir).books, _read(spark, folder, "changes"))


def restore_deleted_books(spark: SparkSession, tables_dir: str, start: str = "2026-08-01 00:00:00",
                          end: str = "2026-09-01 00:00:00") -> DataFrame:
    """Books that return when the deletions of a period are undone.

    The repaired catalogue is written beside them: today's books and the restored ones.
    """
    t = Tables(spark, tables_dir)
    folder = run_apply_commands(spark, tables_dir, keep_changes=True)
    write_table(history.restored_books(t.books, _read(spark, folder, "changes"), t.commands,
                                       as_of_column(start), as_of_column(end)),
                f"{folder}/restored_books")
    restored = _read(spark, folder, "restored_books")
    write_table(_read(spark, folder, "books", schemas.BOOKS).unionByName(
        restored.select(*schemas.BOOKS.names)), f"{folder}/repaired/books")
    return restored


def start_new_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the new term's loan requests, after returned loans were archived."""
    return _read(spark, run_start_new_term(spark, tables_dir), "outcomes")


def unify_title_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book and loan whose title takes the common spelling."""
    return _read(spark, run_unify_title_spellings(spark, tables_dir), "title_changes")


# The form batches in the order they run, each with the column its outcomes name a row by.
FORM_JOBS = {"delete_books": (run_delete_books, "book_id"), "add_books": (run_add_books, "id"),
             "edit_books": (run_edit_books, "book_id"), "add_loans": (run_add_loans, "id"),
             "return_loans": (run_return_loans, "id")}


def run_change_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the five form batches, each run on the tables the last one wrote."""
    folders: list[str] = []
    parts = []
    for job, (run, named_by) in FORM_JOBS.items():
        folders.append(run(spark, tables_dir, after=folders))
        parts.append(_read(spark, folders[-1], "outcomes").select(
            F.lit(job).alias("job"), "seq",
            F.when(F.col("status") == "success", F.col(named_by)).alias("id"), "status", "message"))
    return reduce(DataFrame.unionByName, parts)


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per op, status and message after applying the mixed log."""
    outcomes = apply_commands(spark, tables_dir)
    return outcomes.groupBy("op", "status", "message").agg(F.count(F.lit(1)).alias("requests"))


def overdue_notices_after_commands(spark: SparkSession, tables_dir: str,
                                   as_of: str = LOG_END) -> DataFrame:
    """Reminder list after the nightly refresh: apply the request log, then list
    the loans still out and at least a whole day past due at ``as_of``."""
    from circulation.plans import activity

    folder = run_apply_commands(spark, tables_dir)
    loans = _read(spark, folder, "loans", schemas.LOANS)
    write_table(activity.overdue_notices(loans, as_of_column(as_of)), f"{folder}/overdue_notices")
    return spark.read.parquet(f"{folder}/overdue_notices")


def due_report_after_commands(spark: SparkSession, tables_dir: str,
                              as_of: str = LOG_END) -> DataFrame:
    """Nightly refresh: apply the log, write the tables, then the due report."""
    folder = run_apply_commands(spark, tables_dir)
    loans = _read(spark, folder, "loans", schemas.LOANS)
    report = reports.due_report(loans, as_of_column(as_of))
    write_table(report, f"{folder}/due_report")
    return spark.read.parquet(f"{folder}/due_report")


# Each day's outcomes are spread over this many writers (by seq), so a day
# holding a large share of the log is not written by one task.
DAY_SPLITS = 16


def run_daily_command_batches(spark: SparkSession, tables_dir: str,
                              folder: str | None = None) -> str:
    """Replay the log as nightly batches.

    ``nights`` holds a folder per day with the outcomes of its requests and the
    rows that they set, from which the tables after any night can be rebuilt;
    the tables after the last night are written in full.
    """
    t = Tables(spark, tables_dir)
    folder = folder or new_folder(spark, "daily_batches")
    with _scratch(spark, folder) as tmp:
        summary, res = nightly.daily_batches(t.books, t.all_loans, t.commands,
                                             stage=tmp.materialize)
        split = F.pmod(F.col("seq"), F.lit(DAY_SPLITS))
        nightly.night_rows(res.decisions).withColumns(
            {"batch_date": F.to_date("ts"), "version": F.lit(0), "_split": split}) \
            .repartition("batch_date", "_split").drop("_split") \
            .write.partitionBy("batch_date", "version").parquet(f"{folder}/nights")
        write_table(summary, f"{folder}/summary")
        write_table(res.books, f"{folder}/books")
        write_table(res.loans, f"{folder}/loans")
        mark_complete(spark, folder, res.last_ids.first().asDict())
    return folder


def daily_command_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day summary of the request log replayed as nightly batches."""
    return _read(spark, run_daily_command_batches(spark, tables_dir), "summary")


def rerun_night(spark: SparkSession, tables_dir: str, batch_date: str = "2026-08-15") -> DataFrame:
    """Outcomes of one night that is run again after the whole log was replayed."""
    t = Tables(spark, tables_dir)
    folder = run_daily_command_batches(spark, tables_dir)
    with Scratch(spark, f"{folder}-rerun-scratch") as tmp:
        night = nightly.rerun_night(t.books, t.all_loans, t.commands, f"{folder}/nights",
                                    batch_date, tmp)
    return night.select("seq", "op", "id", changes.status_of(F.col("message")).alias("status"),
                        "message")
