"""Hand-worked boundary cases of the due report, prices and loan requests."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from circulation import schemas
from circulation.functions import forms
from circulation.functions.timecalc import instant
from circulation.operators import changes
from circulation.plans import reports

UTC = dt.timezone.utc


def ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


# id, borrowed, returned, due_date, days_overdue (report at 2025-04-20 12:00:00)
DUE_CASES = [
    (1, "2025-04-18 09:30:00", None, "2025-04-25 09:30:00", "N/A"),            # not yet due
    (2, "2025-04-13 12:00:00", None, "2025-04-20 12:00:00", "N/A"),            # due this instant
    (3, "2025-04-12 23:00:00", None, "2025-04-19 23:00:00", "N/A"),            # 13 hours late
    (4, "2025-04-12 12:00:00.000001", None, "2025-04-19 12:00:00", "N/A"),     # a microsecond short
    (5, "2025-04-12 12:00:00", None, "2025-04-19 12:00:00", "1"),              # exactly one day
    (6, "2025-03-01 08:00:00", None, "2025-03-08 08:00:00", "43"),             # long overdue
    (7, "2025-04-01 10:00:00", "2025-04-05 16:45:10.999999", "2025-04-08 10:00:00", "N/A"),
    (8, "2025-04-01 10:00:00", "2025-04-11 09:59:59", "2025-04-08 10:00:00", "2"),
    (9, "2024-02-25 00:00:00", "2024-03-05 00:00:00", "2024-03-03 00:00:00", "2"),  # leap day
    (10, "2025-04-10 10:00:00", "2025-04-09 10:00:00", "2025-04-17 10:00:00", "N/A"),
    (11, "2025-04-10 10:00:00", "2025-04-27 10:00:00", "2025-04-17 10:00:00", "10"),
    (12, "2025-03-05 12:00:00", "2025-03-13 11:30:00", "2025-03-12 12:00:00", "N/A"),
]


def test_due_report_golden_cases(spark):
    rows = [(i, "Name", f"R{i}", "Maps", ts(b), ts(r)) for i, b, r, _, _ in DUE_CASES]
    loans = spark.createDataFrame(rows, schemas.LOANS)
    got = {r["id"]: r for r in reports.due_report(loans, instant("2025-04-20 12:00:00")).collect()}
    for i, b, r, due, late in DUE_CASES:
        row = got[i]
        assert row["borrowed_date"] == b[:19]
        assert row["due_date"] == due
        assert row["returned_date"] == (r[:19] if r else "Not Returned")
        assert row["days_overdue"] == late, i


def test_due_report_ignores_the_session_zone_for_arithmetic(spark):
    # A week across a New York clock change is still 7 x 24 hours.
    loans = spark.createDataFrame(
        [(1, "n", "r", "t", ts("2025-03-05 12:00:00"), None)], schemas.LOANS)
    row = reports.due_report(loans, instant("2025-04-20 12:00:00")).first()
    assert row["due_date"] == "2025-03-12 12:00:00"


PRICES = [
    ("12.5", "$12.50"), ("0", "$0.00"), ("1.025", "$1.03"), ("-1.005", "$-1.01"),
    ("9999.99", "$9999.99"), ("9999.995", "Invalid price"), ("10000", "Invalid price"),
    ("abc", "Invalid price"), ("-0.005", "$-0.01"), ("1e2", "$100.00"), ("+3.10", "$3.10"),
    ("0012.5", "$12.50"), ("  7.25 ", "$7.25"), ("12,50", "Invalid price"),
    ("$15.00", "Invalid price"), ("N/A", "Invalid price"), ("١٢", "Invalid price"),
    ("", "Invalid price"), (" ", "Invalid price"), (None, "Invalid price"),
]


def test_price_golden_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PRICES)], "seq long, price string")
    price = forms.parse_price("price")
    got = df.select("seq", F.when(price.isNull(), F.lit("Invalid price"))
                    .otherwise(forms.price_label(price)).alias("label")).collect()
    assert {r["seq"]: r["label"] for r in got} == {i: want for i, (_, want) in enumerate(PRICES)}


@pytest.mark.parametrize("text,kind", [
    ("17", 17), ("+17", 17), (" 17", 17), ("17 ", 17), ("0017", 17), ("-1", -1), ("0", 0),
    ("12.0", None), ("1e3", None), ("1,000", None), ("abc", None), ("", None), ("٣", None),
    ("99999999999999999999", "range"),
])
def test_record_id_parsing(spark, text, kind):
    df = spark.createDataFrame([(text,)], "r string")
    row = df.select(forms.parse_record_id("r").alias("v"), forms.is_numeric_id("r").alias("n")).first()
    if kind is None:
        assert row["v"] is None and row["n"] is False
    elif kind == "range":
        assert row["v"] is None and row["n"] is True
    else:
        assert row["v"] == kind and row["n"] is True


def test_loan_request_golden_cases(spark):
    stored = spark.createDataFrame(
        [(1, "Old", "R1", "Maps", ts("2025-01-01 00:00:00"), ts("2025-01-02 00:00:00"))],
        schemas.LOANS)
    when = ts("2025-05-01 10:00:00")
    # Made-up requests for the test, including blank and over-long names.
    reqs = [
        (1, when, "Ada", "R2", "Not in the catalogue"),
        (2, when, "", "R3", "Maps"),
        (3, when, "Bo", "R3", "Maps"),
        (4, when, "Cy", "r3", "Maps"),
        (5, when, "Di", "R1", "Maps"),
        (6, when, " ", "0", "Maps"),
        (7, when, "Eli", None, "Maps"),
        (8, when, "x" * 256, "R8", "Maps"),
        (9, when, "é" * 255, "R8", "Maps"),
        (9, when, "é" * 255, "R8", "Maps"),   # the same request delivered twice
        (10, when, "Fa", "R3́", "Maps"),  # an accent on a digit is still R3
    ]
    requests = spark.createDataFrame(reqs, schemas.LOAN_REQUESTS)
    new_loans, outcomes = changes.add_loans(stored, requests)
    got = {r["seq"]: (r["id"], r["message"]) for r in outcomes.collect()}
    assert got == {
        1: (2, None), 2: (None, forms.REQUIRED), 3: (3, None),
        4: (None, forms.DUPLICATE_ROLL), 5: (None, forms.DUPLICATE_ROLL), 6: (4, None),
        7: (None, forms.REQUIRED), 8: (None, forms.TOO_LONG), 9: (5, None),
        10: (None, forms.DUPLICATE_ROLL),
    }
    assert new_loans.count() == 5
    assert new_loans.filter(F.col("id") == 5).first()["borrowed_book"] is not None


def test_book_changes_golden_cases(spark):
    books = spark.createDataFrame(
        [(1, "Maps", "A", decimal.Decimal("1.00")), (2, "Rivers", "B", decimal.Decimal("2.00"))],
        schemas.BOOKS)
    when = ts("2025-05-01 10:00:00")
    adds = spark.createDataFrame(
        [(1, when, "Maps", "A", "1"), (2, when, "Maps", "A", "1"), (3, when, "", "A", "1")],
        schemas.BOOK_REQUESTS)
    new_books, out = changes.add_books(books, adds)
    assert {r["seq"]: (r["id"], r["message"]) for r in out.collect()} == {
        1: (3, None), 2: (4, None), 3: (None, forms.REQUIRED)}
    assert new_books.count() == 4
    deletes = spark.createDataFrame([(1, when, 2), (2, when, 2), (3, when, 9)], schemas.DELETE_REQUESTS)
    remaining, out = changes.delete_books(books, deletes)
    assert {r["seq"]: r["message"] for r in out.collect()} == {
        1: None, 2: forms.NOT_FOUND, 3: forms.NOT_FOUND}
    assert [r["id"] for r in remaining.collect()] == [1]
    edits = spark.createDataFrame(
        [(1, when, 1, "Atlas", "C", "3.5"), (2, when, 1, "Bad", "C", "abc"),
         (3, when, 9, "", "C", "1")], schemas.EDIT_REQUESTS)
    edited, out = changes.edit_books(books, edits)
    assert {r["seq"]: r["message"] for r in out.collect()} == {
        1: None, 2: forms.INVALID_PRICE, 3: forms.REQUIRED}
    assert edited.filter(F.col("id") == 1).first()["title"] == "Atlas"


def test_admin_page_on_a_short_catalogue(spark):
    books = spark.createDataFrame(
        [(i, f"T{i}" if i % 7 else "", "A", decimal.Decimal("1.00")) for i in range(1, 151)],
        schemas.BOOKS)
    second = reports.book_page(books, page=2).orderBy("position").collect()
    assert [r["position"] for r in second] == list(range(101, 151))
    assert [r["id"] for r in second] == list(range(50, 0, -1))
    labels = {r["id"]: r["label"] for r in second}
    assert labels[7] == "" and labels[8] == "T8"  # an empty title is shown as it is
    assert reports.book_page(books, page=3).count() == 0


def test_prices_with_extreme_exponents(spark):
    typed = {"0e50": "0.00", "1e-99999999999": "0.00", "1e-20000000": "0.00", "1e-999999999": "0.00",
             "-0.0e-7": "0.00", "1e999999999": None, "9e99999999999": None, "1e4": None,
             "0.00001234e8": "1234.00", "12345678e-5": "123.46", "1e-3": "0.00", "0.005": "0.01",
             "9999.994": "9999.99", "9999.995": None, "100000e-2": "1000.00", "e5": None, "1e": None}
    found = spark.createDataFrame([(t,) for t in typed], "typed string").select(
        "typed", forms.parse_price("typed").cast("string").alias("price")).collect()
    assert {r.typed: r.price for r in found} == typed
