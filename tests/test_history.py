"""Past states, chained jobs and demand over time against one-at-a-time models."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from circulation.jobs import analytics, changes
from circulation.jobs.common import Tables
from circulation.plans import demand, nightly
from circulation.schemas import BOOKS, LOANS
from circulation.sources.sinks import Scratch
from tests import model

UTC = dt.timezone.utc


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _stored_loans(folder):
    return _rows(folder, "loans") + [dict(r, returned_date=None) for r in _rows(folder, "loans_v1")]


def _loan(r):
    return (r["id"], r["name"], r["roll_no"], r["book_title"], model.to_utc(r["borrowed_book"]),
            model.to_utc(r["returned_date"]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def applied(spark, folder, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("applied") / "run")
    return changes.run_apply_commands(spark, folder, target, keep_changes=True)


def expected_versions(folder):
    books = _rows(folder, "books")
    library = model.Library(books, _stored_loans(folder))
    versions = {b["id"]: [[b["title"], b["author"], b["price"], None, None, None, None, False]]
                for b in books}
    for request in model.distinct_by_seq(_rows(folder, "commands")):
        book, error = library.apply(request)
        if error or request["op"] not in ("add_book", "edit_book", "delete_book"):
            continue
        at = [request["seq"], model.to_utc(request["ts"])]
        if book in versions:
            versions[book][-1][5:7] = at
            versions[book][-1][7] = request["op"] == "delete_book"
        if request["op"] != "delete_book":
            versions.setdefault(book, []).append(
                [request["title"], request["author"], model.parse_price(request["price"]), *at,
                 None, None, False])
    return {(book, i, *v) for book, found in versions.items() for i, v in enumerate(found, 1)}


def test_form_batches_follow_one_another(spark, folder):
    library = model.Library(_rows(folder, "books"), _stored_loans(folder))
    expected = set()
    for job, op, log in [("delete_books", "delete_book", "delete_requests"),
                         ("add_books", "add_book", "book_requests"),
                         ("edit_books", "edit_book", "edit_requests"),
                         ("add_loans", "add_loan", "loan_requests"),
                         ("return_loans", "return_loan", "return_requests")]:
        for request in model.distinct_by_seq(_rows(folder, log)):
            row, error = library.apply(dict(request, op=op))
            expected.add((job, request["seq"], row, "error" if error else "success", error))
    got = changes.run_change_jobs(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def _peaks(books, loans):
    copies, moves = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for book in books:
        copies[model.title_key(book["title"])] += 1
    for loan in loans:
        start, end = loan["borrowed_book"], loan["returned_date"]
        if end is None or end > start:
            key = model.title_key(loan["book_title"])
            moves[key][start] += 1
            if end is not None:
                moves[key][end] -= 1
    expected = set()
    for key, owned in copies.items():
        level, peak, at = 0, 0, None
        for moment in sorted(moves[key]):
            level += moves[key][moment]
            if level > peak:
                peak, at = level, model.to_utc(moment)
        expected.add((key, owned, peak, at, max(peak - owned, 0)))
    return expected


def test_peak_demand_equals_a_plain_sweep(spark, folder):
    got = analytics.peak_title_demand(spark, folder).collect()
    expected = _peaks(_rows(folder, "books"), _stored_loans(folder))
    assert len(got) == len(expected)
    assert {(*r[:3], model.to_utc(r.peak_at), r.missing_copies) for r in got} == expected


def test_peak_demand_of_ties_and_loans_of_no_length(spark):
    noon = dt.datetime(2026, 5, 1, 12, tzinfo=UTC)
    day = dt.timedelta(days=1)
    spans = [(0, 1), (1, 2), (1, None), (3, 3), (3, 2), (1, 4), (4, None), (4, 5)]
    loans = [(i, "n", str(i), " MAPS" if i % 2 else "Maps", noon + day * a,
              None if b is None else noon + day * b) for i, (a, b) in enumerate(spans)]
    books = [(1, "maps", "A", None), (2, "Rivers", "B", None)]
    got = demand.peak_title_demand(spark.createDataFrame(books, BOOKS),
                                   spark.createDataFrame(loans, LOANS)).collect()
    named = [dict(zip(LOANS.names, loan)) for loan in loans]
    assert {(*r[:3], model.to_utc(r.peak_at), r.missing_copies) for r in got} == \
        _peaks([{"title": b[1]} for b in books], named)
    assert {r.title_key: r.peak_loans for r in got} == {"maps": 3, "rivers": 0}


def test_trend_counts_at_midnight(spark):
    midnight = dt.datetime(2026, 5, 2, tzinfo=UTC)
    tick, day = dt.timedelta(microseconds=1), dt.timedelta(days=1)
    spans = [(midnight, midnight + 9 * day), (midnight + tick, midnight + day),
             (midnight - tick, midnight), (midnight, midnight), (midnight - day, None)]
    loans = spark.createDataFrame([(i, "n", str(i), "t", *s) for i, s in enumerate(spans)], LOANS)
    got = {r.day: (r.loans_out, r.overdue)
           for r in demand.overdue_trend(loans, "2026-05-12").collect()}
    expected = {}
    for i in range(12):
        end = midnight + i * day
        out = [b for b, r in spans if b <= end and (r is None or r > max(end, b))]
        expected[(end - day).date()] = (len(out), sum(b + 8 * day <= end for b in out))
    assert got == expected
    assert demand.overdue_trend(loans.limit(0), "2026-05-12").count() == 0


def _files(root):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read()
            for d, _, names in os.walk(root) for f in names}


def test_a_night_run_again_gives_the_same_rows(spark, folder, tmp_path):
    """Each rerun equals the model that stops after that night; other nights keep their files."""
    by_day = defaultdict(list)
    for request in model.distinct_by_seq(_rows(folder, "commands")):
        by_day[model.to_utc(request["ts"]).date().isoformat()].append(request)
    days = sorted(by_day)
    library = model.Library(_rows(folder, "books"), _stored_loans(folder))
    expected = {}
    for day in days:
        expected[day] = {(r["seq"], r["op"], *library.apply(r)) for r in by_day[day]}
    t = Tables(spark, folder)
    root = changes.run_daily_command_batches(spark, folder, str(tmp_path / "run")) + "/nights"
    before = _files(root)
    for i, day in enumerate([days[0], days[len(days) // 2], days[len(days) // 2], "2030-01-01"]):
        with Scratch(spark, str(tmp_path / f"scratch-{i}")) as scratch:
            got = nightly.rerun_night(t.books, t.all_loans, t.commands, root, day, scratch)
        assert {(r.seq, r.op, r.id, r.message) for r in got.collect()} == expected.get(day, set())
    after = _files(root)
    assert {name: after[name] for name in before} == before
