"""New terms, restored books, unified titles and return curves against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from circulation.functions.timecalc import instant
from circulation.jobs import analytics, changes
from circulation.jobs.common import Tables
from circulation.plans import demand
from circulation.schemas import BOOKS, COMMANDS, LOANS
from tests import model

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _stored_loans(folder):
    return _rows(folder, "loans") + [dict(r, returned_date=None) for r in _rows(folder, "loans_v1")]


def _plain(rows):
    return sorted(tuple(model.to_utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


def _same(found, expected):
    """Equal rows, repeated ones included, whatever their order."""
    return Counter(map(tuple, found)) == Counter(map(tuple, expected))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_new_term_lends_again_to_students_whose_loans_are_archived(spark, folder, tmp_path):
    stored = _stored_loans(folder)
    archived = [r for r in stored if r["returned_date"] and model.to_utc(r["returned_date"]) <= AS_OF]
    kept = [r for r in stored if r not in archived]
    library = model.Library([], kept)
    library.last_loan = max(r["id"] for r in stored)
    holders = defaultdict(int)
    for r in archived:
        key = model.roll_key(r["roll_no"])
        holders[key] = max(holders[key], r["id"])
    expected = set()
    for r in model.distinct_by_seq(_rows(folder, "loan_requests")):
        loan, error = library.add_loan(r)
        before = None if error else holders.get(model.roll_key(r["roll_no"]))
        expected.add((r["seq"], loan, "error" if error else "success", error, before))
    out = changes.run_start_new_term(spark, folder, str(tmp_path / "term"))
    got = [tuple(r) for r in spark.read.parquet(f"{out}/outcomes").collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[4] for r in got)

    def table(name):
        return {r.id: _plain([[str(v) for v in r]]) for r in spark.read.schema(LOANS).parquet(
            f"{out}/{name}").collect()}

    before = {r.id: _plain([[str(v) for v in r]]) for r in Tables(spark, folder).all_loans.collect()}
    old, new = table("archived_loans"), table("loans")
    assert set(old) == {r["id"] for r in archived} and set(new) == set(library.loans)
    assert {**old, **{i: r for i, r in new.items() if i in before}} == before


def test_ids_of_archived_loans_are_not_given_again(spark, folder, tmp_path):
    """The greatest id is archived; a job that follows still numbers past it."""
    term = changes.run_start_new_term(spark, folder, str(tmp_path / "term"), as_of="2030-01-01 00:00:00")
    top = max(r["id"] for r in _stored_loans(folder))
    changes.run_start_new_term(spark, folder, str(tmp_path / "next"), after=[term])
    ids = [r.id for r in spark.read.parquet(str(tmp_path / "next/outcomes")).where("id is not null").collect()]
    first = spark.read.parquet(f"{term}/outcomes").agg({"id": "max"}).first()[0]
    assert first > top and all(i > first for i in ids)


@pytest.fixture(scope="module")
def applied(spark, folder, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("applied") / "run")
    return changes.run_apply_commands(spark, folder, target, keep_changes=True)


def test_titles_take_one_spelling(spark, folder, tmp_path):
    tables = {"books": [(r["id"], r["title"]) for r in _rows(folder, "books")],
              "loans": [(r["id"], r["book_title"]) for r in _rows(folder, "loans")],
              "loans_v1": [(r["id"], r["book_title"]) for r in _rows(folder, "loans_v1")]}
    shelved = Counter(t for _, t in tables["books"])
    lent = Counter(t for name in ("loans", "loans_v1") for _, t in tables[name])
    spellings = defaultdict(list)
    for text in shelved | lent:
        spellings[model.title_key(text)].append(text)
    best = {k: min(texts, key=lambda t: (-shelved[t], -lent[t], t)) for k, texts in spellings.items()}
    expected = [(name, i, old, best[model.title_key(old)]) for name, rows in tables.items()
                for i, old in rows if best[model.title_key(old)] != old]
    out = changes.run_unify_title_spellings(spark, folder, str(tmp_path / "first"))
    assert expected and _same(spark.read.parquet(f"{out}/title_changes").collect(), expected)

    def others(df, column):
        return df.drop(column).collect()

    before, after = Tables(spark, folder), Tables(spark, folder, [out])
    assert _same(others(before.books, "title"), others(after.books, "title"))
    assert _same(others(before.all_loans, "book_title"), others(after.all_loans, "book_title"))
    again = changes.run_unify_title_spellings(spark, folder, str(tmp_path / "second"), after=[out])
    assert spark.read.parquet(f"{again}/title_changes").count() == 0


def _curve(loans, as_of):
    ends = defaultdict(list)
    for r in loans:
        start, end = model.to_utc(r["borrowed_book"]), model.to_utc(r["returned_date"])
        if start <= as_of:
            back = end is not None and end <= as_of
            days = max(((end if back else as_of) - start) // dt.timedelta(days=1), 0)
            ends[model.title_key(r["book_title"])].append((days, back))
    expected = {}
    for key, found in ends.items():
        share = 1.0
        for day in sorted({d for d, back in found if back}):
            at_risk = sum(d >= day for d, _ in found)
            returned = sum(back and d == day for d, back in found)
            share *= 1 - returned / at_risk
            expected[key, day] = (at_risk, returned, pytest.approx(share, abs=1e-12))
    return expected


def test_return_curve_equals_a_plain_count(spark, folder):
    got = analytics.return_curve_by_title(spark, folder).collect()
    expected = _curve(_stored_loans(folder), AS_OF)
    assert len(got) == len(expected)
    assert {(r.title_key, r.day): tuple(r[2:]) for r in got} == expected


def test_return_curve_of_early_late_and_later_returns(spark):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    start = AS_OF - 10 * day
    ends = [start - day, start + 2 * day, start + 2 * day - tick, AS_OF, AS_OF + tick, None]
    loans = [(i, "n", str(i), "Maps ", start, end) for i, end in enumerate(ends)]
    loans += [(9, "n", "9", "maps", AS_OF + tick, None), (10, "n", "10", "", AS_OF, AS_OF)]
    got = demand.return_curve(spark.createDataFrame(loans, LOANS), instant("2026-07-01 00:00:00"))
    named = [dict(zip(LOANS.names, loan)) for loan in loans]
    assert {(r.title_key, r.day): tuple(r[2:]) for r in got.collect()} == _curve(named, AS_OF)
