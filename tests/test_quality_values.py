"""Data-quality reports and summaries against plain Python over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from circulation.functions.timecalc import instant
from circulation.jobs import analytics, changes
from circulation.plans import quality
from circulation.schemas import LOANS
from tests import model

UTC = dt.timezone.utc


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _stored_loans(folder):
    return _rows(folder, "loans") + [dict(r, returned_date=None) for r in _rows(folder, "loans_v1")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _equal(df, expected):
    got = Counter(tuple(r) for r in df.collect())
    assert got == Counter(expected)


def _violations(loans, as_of):
    ids = Counter(r["id"] for r in loans if r["id"] is not None)
    keys = Counter(model.roll_key(r["roll_no"]) for r in loans if r["roll_no"] is not None)
    expected = set()
    for r in loans:
        texts = [r["name"], r["roll_no"], r["book_title"]]
        start, end = model.to_utc(r["borrowed_book"]), model.to_utc(r["returned_date"])
        broken = {"missing value": None in (r["id"], start, *texts),
                  "too long": any(t is not None and len(t) > 255 for t in texts),
                  "duplicate id": ids[r["id"]] > 1,
                  "duplicate roll_no": r["roll_no"] is not None and keys[model.roll_key(r["roll_no"])] > 1,
                  "returned before borrowed": bool(start and end and end < start),
                  "returned after as_of": bool(end and end > as_of)}
        expected |= {(r["id"], rule) for rule, found in broken.items() if found}
    return expected


def test_loan_violations(spark, folder):
    expected = _violations(_stored_loans(folder), dt.datetime(2026, 7, 1, tzinfo=UTC))
    assert expected
    _equal(analytics.validate_loans_table(spark, folder), expected)


def test_every_loan_rule_on_broken_rows(spark):
    """Made-up loans that break each rule, some of them two."""
    noon = dt.datetime(2026, 6, 1, 12, tzinfo=UTC)
    day = dt.timedelta(days=1)
    rows = [(1, "a", "É1", "t", noon, None), (2, "b", "e1", "t", noon, noon - day),
            (2, "c", "e1 ", "t", noon, noon + 90 * day), (3, None, "x", "é" * 256, noon, None),
            (None, "d", "y", "", noon, noon), (4, "e", None, "t" * 255, None, noon)]
    got = quality.validate_loans(spark.createDataFrame(rows, LOANS), instant("2026-07-01 00:00:00"))
    expected = _violations([dict(zip(LOANS.names, r)) for r in rows], dt.datetime(2026, 7, 1, tzinfo=UTC))
    assert {rule for _, rule in expected} == {
        "missing value", "too long", "duplicate id", "duplicate roll_no", "returned before borrowed",
        "returned after as_of"}
    _equal(got, expected)


def test_catalogue_books_per_loan(spark, folder):
    titles = Counter(b["title"] for b in _rows(folder, "books"))
    keys = Counter(model.title_key(b["title"]) for b in _rows(folder, "books"))
    _equal(analytics.match_loans_to_catalogue(spark, folder),
           [(r["id"], titles[r["book_title"]], keys[model.title_key(r["book_title"])])
            for r in _stored_loans(folder)])


def _variants(key_of, first, second):
    """Keys with two or more spellings: key, spellings, and rows of either source."""
    counts = defaultdict(lambda: [set(), 0, 0])
    for i, texts in enumerate((first, second), 1):
        for text in texts:
            found = counts[key_of(text)]
            found[0].add(text)
            found[i] += 1
    return [(key, len(texts), a, b) for key, (texts, a, b) in counts.items() if len(texts) > 1]


def test_title_variants(spark, folder):
    expected = _variants(model.title_key, [r["book_title"] for r in _stored_loans(folder)],
                         [r["title"] for r in _rows(folder, "books")])
    assert expected
    _equal(analytics.title_variants(spark, folder), expected)


def test_roll_no_variants(spark, folder):
    requests = model.distinct_by_seq(_rows(folder, "loan_requests"))
    expected = _variants(model.roll_key, [r["roll_no"] for r in _stored_loans(folder) if r["roll_no"]],
                         [r["roll_no"] for r in requests if r["roll_no"]])
    assert expected
    _equal(analytics.roll_no_variants(spark, folder), expected)


def test_owners_of_taken_student_numbers(spark, folder):
    loans = _stored_loans(folder)
    library = model.Library([], loans)
    owners = {}
    for r in loans:
        key = model.roll_key(r["roll_no"])
        owners[key] = min(owners.get(key, ("stored", r["id"])), ("stored", r["id"]))
    expected = []
    for r in model.distinct_by_seq(_rows(folder, "loan_requests")):
        loan, error = library.add_loan(r)
        if error is None:
            owners[model.roll_key(r["roll_no"])] = ("request", loan)
        elif error == model.DUPLICATE_ROLL:
            expected.append((r["seq"], r["roll_no"], *owners[model.roll_key(r["roll_no"])]))
    assert {r[2] for r in expected} == {"stored", "request"}
    _equal(changes.duplicate_roll_owners(spark, folder), expected)


def test_summary_and_due_report_after_the_log(spark, folder):
    library, outcomes = model.run_commands(_rows(folder, "books"), _stored_loans(folder),
                                           _rows(folder, "commands"))
    summary = Counter((op, status, message) for op, _, status, message in outcomes.values())
    _equal(changes.request_error_summary(spark, folder), [(*k, n) for k, n in summary.items()])

    end_of_log = dt.datetime(2026, 10, 1, tzinfo=UTC)
    expected = []
    for r in library.loans.values():
        back = model.to_utc(r["returned_date"])
        due = model.to_utc(r["borrowed_book"]) + dt.timedelta(days=7)
        late = ((back or end_of_log) - due) // dt.timedelta(days=1)
        expected.append((r["id"], r["book_title"], r["name"], r["roll_no"],
                         model.utc_text(r["borrowed_book"]), model.utc_text(due),
                         model.utc_text(back) or "Not Returned", str(late) if late >= 1 else "N/A"))
    _equal(changes.due_report_after_commands(spark, folder), expected)
