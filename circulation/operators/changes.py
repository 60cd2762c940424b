"""Bulk table changes: add books, add loans, return loans, delete and edit books.

Each operator takes the current table and a request log and returns
``(new_table, outcomes)``: the table after every request is applied and one
outcome row per distinct ``seq`` (``status`` is ``success`` or ``error``,
``message`` is NULL on success). Nothing is updated in place.

Skew: a single key (a student number, a loan id, a book id) may carry a large
share of the requests. Per-key decisions are therefore made with aggregates
(``min``/``max_by``, which combine map-side before the shuffle), and results
are joined back on the unique ``seq``; no window is ever partitioned by a
data key. Joins of the request side to a one-row-per-key side are left to
adaptive execution, which broadcasts a side only when measured small and
splits skewed partitions otherwise.

``stage`` lets a caller materialize the intermediate frame that feeds both
outputs (for instance with ``DataFrame.checkpoint``), so it is computed once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions import forms
from circulation.functions.textkeys import with_roll_key
from circulation.functions.timecalc import format_time
from circulation.operators.ids import assign_ids
from circulation.operators.joins import present_keys, sized_for_broadcast
from circulation.operators.requests import distinct_requests
from circulation.schemas import LOANS

Stage = Callable[[DataFrame], DataFrame]


def _identity(df: DataFrame) -> DataFrame:
    return df


def greatest_id(table: DataFrame) -> int:
    """Greatest id of a table (0 when empty): a single number on the driver."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def status_of(error: Column) -> Column:
    return F.when(error.isNull(), F.lit("success")).otherwise(F.lit("error"))


def _outcomes(decided: DataFrame, id_col: str = "id") -> DataFrame:
    return decided.select(
        "seq", F.col(id_col).alias(id_col), status_of(F.col("error")).alias("status"),
        F.col("error").alias("message"))


# --- books -----------------------------------------------------------------

def check_book_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``error`` (first failed form check) and the
    parsed ``price_value``."""
    return distinct_requests(requests) \
        .withColumn("error", forms.book_form_error()) \
        .withColumn("price_value", forms.parse_price("price"))


def add_books(books: DataFrame, book_requests: DataFrame, last_id=None,
              stage: Stage = _identity):
    """Append the valid requested books with new consecutive ids.

    Validation runs before any insert; a duplicate of an existing book is
    accepted. Ids continue from ``last_id`` (default: greatest stored id).
    """
    if last_id is None:
        last_id = greatest_id(books)
    checked = check_book_requests(book_requests)
    numbered = stage(assign_ids(checked, F.col("error").isNull(), last_id))
    added = numbered.filter(F.col("id").isNotNull()).select(
        "id", "title", "author", F.col("price_value").alias("price"))
    return books.select("id", "title", "author", "price").unionByName(added), \
        _outcomes(numbered)


def delete_books(books: DataFrame, delete_requests: DataFrame, stage: Stage = _identity):
    """Delete books by id; the first request for an existing id succeeds.

    Later requests for the same id, and ids that never existed, are
    ``Record not found``. Loans are untouched.
    """
    reqs = distinct_requests(delete_requests)
    firsts = reqs.groupBy("book_id").agg(F.min("seq").alias("seq"))
    hits = firsts.join(books.select(F.col("id").alias("book_id")), "book_id", "left_semi") \
        .select("seq", F.col("book_id").alias("_deleted"))
    decided = stage(reqs.join(hits, "seq", "left").withColumn(
        "error", F.when(F.col("_deleted").isNull(), F.lit(forms.NOT_FOUND))))
    gone = decided.filter(F.col("_deleted").isNotNull()).select(F.col("_deleted").alias("id"))
    remaining = books.join(gone, "id", "left_anti")
    return remaining, _outcomes(decided, "book_id")


def edit_books(books: DataFrame, edit_requests: DataFrame, stage: Stage = _identity):
    """Replace title, author and price by id; the last valid edit wins.

    The form checks come first, so an invalid edit of an unknown book reports
    its validation error; a valid edit of an unknown id is not found.
    """
    checked = check_book_requests(edit_requests)
    valid_ids = checked.filter(F.col("error").isNull()).select("book_id").distinct()
    existing = valid_ids.join(books.select(F.col("id").alias("book_id")), "book_id",
                              "left_semi").withColumn("_exists", F.lit(True))
    decided = stage(checked.join(existing, "book_id", "left").withColumn(
        "error", F.coalesce(F.col("error"),
                            F.when(F.col("_exists").isNull(), F.lit(forms.NOT_FOUND)))))
    last = decided.filter(F.col("error").isNull()).groupBy("book_id").agg(
        F.max_by(F.struct("title", "author", F.col("price_value").alias("price")),
                 F.col("seq")).alias("_edit"))
    edited = books.join(last, books["id"] == last["book_id"], "left")
    new_books = edited.select(
        "id",
        *[F.when(F.col("_edit").isNotNull(), F.col(f"_edit.{c}")).otherwise(books[c]).alias(c)
          for c in ("title", "author", "price")])
    return new_books, _outcomes(decided, "book_id")


# --- loans -----------------------------------------------------------------

def decide_loan_requests(loans: DataFrame, loan_requests: DataFrame,
                         order: str = "seq", distinct: bool = False,
                         roll_keys: DataFrame | None = None) -> DataFrame:
    """Distinct loan requests with ``error`` filled by every check.

    A roll number is taken when its roll key equals that of a stored loan or
    of an accepted request earlier in ``order``. Only requests that pass the
    field checks compete, so a rejected request claims nothing: per key, the
    earliest valid request wins unless the key is stored. ``distinct`` says
    the requests are already one row per ``seq``.
    ``roll_keys(_key)``, kept from earlier, spares keying every stored number.
    """
    reqs = loan_requests if distinct else distinct_requests(loan_requests)
    reqs = reqs.withColumn("error", forms.loan_form_error())
    valid = with_roll_key(
        reqs.filter(F.col("error").isNull()).select("seq", order, "roll_no")
        if order != "seq" else reqs.filter(F.col("error").isNull()).select("seq", "roll_no"),
        "roll_no", "_key")
    firsts = valid.groupBy("_key").agg(F.min_by("seq", order).alias("seq"))
    stored = roll_keys if roll_keys is not None else stored_roll_keys(loans)
    taken = present_keys(stored, "_key", firsts, "_key")
    winners = firsts.join(taken, "_key", "left_anti").select(
        "seq", F.lit(True).alias("_first"))
    return reqs.join(winners, "seq", "left").withColumn(
        "error", F.coalesce(F.col("error"),
                            F.when(F.col("_first").isNull(), F.lit(forms.DUPLICATE_ROLL)))
    ).drop("_first")


def stored_roll_keys(loans: DataFrame) -> DataFrame:
    """``_key`` of every loan's student number."""
    return with_roll_key(loans.select("roll_no"), "roll_no", "_key").select("_key")


def new_loan_rows(numbered: DataFrame) -> DataFrame:
    """Accepted loan requests as loan rows: borrowed at receipt, still open."""
    return numbered.filter(F.col("id").isNotNull()).select(
        "id", "name", "roll_no", "book_title", F.col("ts").alias("borrowed_book"),
        F.lit(None).cast("timestamp").alias("returned_date"))


def add_loans(loans: DataFrame, loan_requests: DataFrame, last_id=None,
              stage: Stage = _identity, roll_keys: DataFrame | None = None):
    """Record the valid new loans, one loan per student number ever.

    ``loans`` holds every stored loan (both schemas). Ids continue from
    ``last_id`` (default: greatest stored id) in ``seq`` order. ``roll_keys``
    as in ``decide_loan_requests``.
    """
    if last_id is None:
        last_id = greatest_id(loans)
    # Numbering reads its input twice; the decisions (which scan every stored
    # roll number) are materialized first so that scan runs once.
    decided = stage(decide_loan_requests(loans, loan_requests, roll_keys=roll_keys))
    numbered = stage(assign_ids(decided, F.col("error").isNull(), last_id))
    cols = [f.name for f in LOANS.fields]
    return loans.select(*cols).unionByName(new_loan_rows(numbered)), _outcomes(numbered)


def start_new_term(loans: DataFrame, loan_requests: DataFrame, as_of: Column, last_id=None,
                   stage: Stage = _identity):
    """Archive the loans returned by ``as_of``, then record new loans on the rest.

    Returns ``(archived, new_loans, outcomes)``. Only loans that stay hold their
    student number, so a student whose loan is archived may borrow again; the
    outcome of an accepted request names the student's archived loan (the one with
    the greatest id). New ids continue from ``last_id`` (default: greatest id of all
    ``loans``), so archived ids are never given twice.
    """
    if last_id is None:
        last_id = greatest_id(loans)
    back = F.coalesce(F.col("returned_date") <= as_of, F.lit(False))
    archived, current = loans.where(back), loans.where(~back)
    decided = stage(decide_loan_requests(current, loan_requests))
    numbered = stage(assign_ids(decided, F.col("error").isNull(), last_id))
    accepted = with_roll_key(numbered.where("id is not null").select("seq", "roll_no"),
                             "roll_no", "_key").select("seq", "_key")
    earlier = with_roll_key(archived.select("id", "roll_no"), "roll_no", "_key").join(
        sized_for_broadcast(accepted), "_key").groupBy("seq").agg(F.max("id").alias("archived_loan_id"))
    outcomes = _outcomes(numbered).join(earlier, "seq", "left")
    return archived, current.select(*LOANS.names).unionByName(new_loan_rows(numbered)), outcomes


def roll_holders(loans: DataFrame, numbered: DataFrame) -> DataFrame:
    """Who holds each roll key: a stored loan or an accepted request.

    ``numbered`` is the output of ``assign_ids`` over decided loan requests.
    One row per key: ``_key``, ``holder`` and ``holder_id`` (for stored keys
    repeated by bad data, the smallest id).
    """
    stored = with_roll_key(loans.select("id", "roll_no"), "roll_no", "_key") \
        .groupBy("_key").agg(F.min("id").alias("holder_id")) \
        .withColumn("holder", F.lit("stored"))
    accepted = with_roll_key(
        numbered.filter(F.col("id").isNotNull()).select("id", "roll_no"), "roll_no", "_key") \
        .select("_key", F.col("id").alias("holder_id"), F.lit("request").alias("holder"))
    return stored.unionByName(accepted)


def duplicate_roll_owners(loans: DataFrame, loan_requests: DataFrame,
                          stage: Stage = _identity) -> DataFrame:
    """For each request rejected as a duplicate roll number, who holds it.

    The decisions and their ids are those of ``add_loans``; ``stage`` may
    materialize them, as both the rejected requests and the holders read them.
    """
    last_id = greatest_id(loans)
    decided = stage(decide_loan_requests(loans, loan_requests))
    numbered = stage(assign_ids(decided, F.col("error").isNull(), last_id))
    rejected = with_roll_key(
        numbered.filter(F.col("error") == F.lit(forms.DUPLICATE_ROLL))
        .select("seq", "roll_no"), "roll_no", "_key")
    return rejected.join(roll_holders(loans, numbered), "_key", "inner") \
        .select("seq", "roll_no", "holder", "holder_id")


def parse_return_requests(return_requests: DataFrame) -> DataFrame:
    """Distinct return requests with ``loan_id`` read from ``record_id``."""
    return distinct_requests(return_requests) \
        .withColumn("loan_id", forms.parse_record_id("record_id")) \
        .withColumn("_numeric", forms.is_numeric_id("record_id"))


def return_error(found: Column) -> Column:
    """Missing id: not found; non-numeric text: invalid; unknown id: not found."""
    return (F.when(F.col("record_id").isNull(), F.lit(forms.NOT_FOUND))
            .when(~F.col("_numeric"), F.lit(forms.INVALID_REQUEST))
            .when(F.col("loan_id").isNull() | found.isNull(), F.lit(forms.NOT_FOUND)))


def return_loans(loans: DataFrame, return_requests: DataFrame, stage: Stage = _identity):
    """Mark loans returned at each request's receipt time.

    Every request naming a stored loan succeeds (even a repeated return); the
    stored time is that of the request with the greatest ``seq``. Requests
    are first reduced to one row per named id; the loans table is then only
    scanned, past that small table (broadcast while it is small),
    once to find which ids exist and once to write the new return times.
    Outcomes carry ``returned_date`` printed in UTC.
    """
    parsed = stage(parse_return_requests(return_requests))
    per_id = parsed.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.max_by("ts", "seq").alias("_last_ts"))
    found = stage(present_keys(loans, "id", per_id, "loan_id")) \
        .withColumn("_found", F.lit(True))
    last = sized_for_broadcast(per_id)
    cols = [f.name for f in LOANS.fields if f.name != "returned_date"]
    new_loans = loans.join(last, loans["id"] == last["loan_id"], "left").select(
        *cols, F.coalesce(F.col("_last_ts"), F.col("returned_date")).alias("returned_date"))
    decided = parsed.join(found, "loan_id", "left").withColumn(
        "error", return_error(F.col("_found")))
    outcomes = decided.select(
        "seq",
        F.when(F.col("error").isNull(), F.col("loan_id")).alias("id"),
        status_of(F.col("error")).alias("status"),
        F.col("error").alias("message"),
        F.when(F.col("error").isNull(), format_time("ts")).alias("returned_date"))
    return new_loans, outcomes


def repeated_returns(loans: DataFrame, return_requests: DataFrame) -> DataFrame:
    """Loans named by two or more successful returns in one batch.

    Requests are aggregated per loan id first (count, first and last time by
    ``seq``), so a heavily repeated id costs one row before the join with
    the stored loans, which decides success and the prior return state.
    """
    parsed = parse_return_requests(return_requests)
    per_id = parsed.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts")).filter(F.col("returns") >= 2)
    stored = loans.select(F.col("id").alias("loan_id"), "returned_date")
    return per_id.join(stored, "loan_id").select(
        F.col("loan_id").alias("id"), "returns", "first_ts", "last_ts",
        F.col("returned_date").isNotNull().alias("was_returned"))


def return_outcome_json(outcomes: DataFrame) -> DataFrame:
    """The JSON answer of the return endpoint for each outcome row.

    ``to_json`` leaves out NULL fields, so a success carries ``status`` and
    ``returned_date`` and an error ``status`` and ``message``.
    """
    body = F.when(
        F.col("status") == F.lit("success"),
        F.to_json(F.struct("status", "returned_date")),
    ).otherwise(F.to_json(F.struct("status", "message")))
    return outcomes.select("seq", body.alias("response"))
