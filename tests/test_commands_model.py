"""The Spark table-change operators against the one-at-a-time model."""

import os

import pyarrow.parquet as pq
import pytest

from circulation.jobs.common import Tables
from circulation.operators import changes
from tests import model


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _stored_loans(folder):
    loans = _rows(folder, "loans")
    for r in _rows(folder, "loans_v1"):
        loans.append(dict(r, returned_date=None))
    return loans


def _loan_tuple(r):
    return (r["id"], r["name"], r["roll_no"], r["book_title"],
            model.to_utc(r["borrowed_book"]), model.to_utc(r["returned_date"]))


def _book_tuple(r):
    return (r["id"], r["title"], r["author"], r["price"])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _single(folder, op, log, key_cols):
    """Run the model on one request log, as commands of one kind."""
    rows = [dict(r, op=op) for r in _rows(folder, log)]
    return model.run_commands(_rows(folder, "books"), _stored_loans(folder), rows)


def test_add_books_matches_model(spark, folder):
    t = Tables(spark, folder)
    lib, expected = _single(folder, "add_book", "book_requests", None)
    new_books, outcomes = changes.add_books(t.books, t.book_requests)
    got = {r["seq"]: (r["id"], r["status"], r["message"]) for r in outcomes.collect()}
    assert got == {k: v[1:] for k, v in expected.items()}
    assert sorted(_book_tuple(r.asDict()) for r in new_books.collect()) == \
        sorted(_book_tuple(b) for b in lib.books.values())


def test_add_loans_matches_model(spark, folder):
    t = Tables(spark, folder)
    lib, expected = _single(folder, "add_loan", "loan_requests", None)
    new_loans, outcomes = changes.add_loans(t.all_loans, t.loan_requests)
    got = {r["seq"]: (r["id"], r["status"], r["message"]) for r in outcomes.collect()}
    assert got == {k: v[1:] for k, v in expected.items()}
    assert sorted(_loan_tuple(r.asDict()) for r in new_loans.collect()) == \
        sorted(_loan_tuple(v) for v in lib.loans.values())


def test_return_loans_matches_model(spark, folder):
    t = Tables(spark, folder)
    lib, expected = _single(folder, "return_loan", "return_requests", None)
    new_loans, outcomes = changes.return_loans(t.all_loans, t.return_requests)
    ts = {r["seq"]: r["ts"] for r in _rows(folder, "return_requests")}
    got = {r["seq"]: (r["id"], r["status"], r["message"], r["returned_date"])
           for r in outcomes.collect()}
    want = {k: (v[1], v[2], v[3], model.utc_text(ts[k]) if v[3] is None else None)
            for k, v in expected.items()}
    assert got == want
    assert sorted(_loan_tuple(r.asDict()) for r in new_loans.collect()) == \
        sorted(_loan_tuple(v) for v in lib.loans.values())


def test_delete_books_matches_model(spark, folder):
    t = Tables(spark, folder)
    lib, expected = _single(folder, "delete_book", "delete_requests", None)
    new_books, outcomes = changes.delete_books(t.books, t.delete_requests)
    book_ids = {r["seq"]: r["book_id"] for r in _rows(folder, "delete_requests")}
    got = {r["seq"]: (r["book_id"], r["status"], r["message"]) for r in outcomes.collect()}
    assert got == {k: (book_ids[k], v[2], v[3]) for k, v in expected.items()}
    assert sorted(_book_tuple(r.asDict()) for r in new_books.collect()) == \
        sorted(_book_tuple(b) for b in lib.books.values())


def test_edit_books_matches_model(spark, folder):
    t = Tables(spark, folder)
    lib, expected = _single(folder, "edit_book", "edit_requests", None)
    new_books, outcomes = changes.edit_books(t.books, t.edit_requests)
    book_ids = {r["seq"]: r["book_id"] for r in _rows(folder, "edit_requests")}
    got = {r["seq"]: (r["book_id"], r["status"], r["message"]) for r in outcomes.collect()}
    assert got == {k: (book_ids[k], v[2], v[3]) for k, v in expected.items()}
    assert sorted(_book_tuple(r.asDict()) for r in new_books.collect()) == \
        sorted(_book_tuple(b) for b in lib.books.values())


def test_daily_batches_match_nightly_model(spark, folder):
    from circulation.plans.nightly import daily_batches

    t = Tables(spark, folder)
    books, loans = _rows(folder, "books"), _stored_loans(folder)
    lib = model.Library(books, loans)
    by_day = {}
    for r in model.distinct_by_seq(_rows(folder, "commands")):
        by_day.setdefault(model.to_utc(r["ts"]).date(), []).append(r)
    expected = {}
    for day in sorted(by_day):
        successes = 0
        for r in sorted(by_day[day], key=lambda r: r["seq"]):
            _, err = lib.apply(r)
            successes += err is None
        open_loans = sum(1 for v in lib.loans.values() if v["returned_date"] is None)
        expected[day] = (len(by_day[day]), successes, len(lib.books), len(lib.loans),
                         open_loans, lib.last_book, lib.last_loan)
    summary, _ = daily_batches(t.books, t.all_loans, t.commands)
    got = {r["batch_date"]: tuple(r)[1:] for r in summary.collect()}
    assert got == expected


def test_one_night_at_a_time_equals_the_replay(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from circulation.plans.nightly import daily_batches, replay_nights

    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    log = t.commands
    days = sorted(r[0] for r in log.select(F.to_date("ts")).distinct().collect())[:4]
    folders = replay_nights(t.books, t.all_loans, log, str(tmp_path / "nights"), days)
    assert len(folders) == 4
    last = folders[-1]
    books = spark.read.parquet(f"{last}/books")
    loans = spark.read.parquet(f"{last}/loans")
    replay_log = log.filter(F.to_date("ts") <= F.lit(days[-1]))
    _, replay = daily_batches(t.books, t.all_loans, replay_log)
    assert sorted(map(tuple, books.collect())) == sorted(map(tuple, replay.books.collect()))
    assert sorted(map(tuple, loans.collect())) == sorted(map(tuple, replay.loans.collect()))
