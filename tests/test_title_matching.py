"""Short titles against a search through the whole catalogue."""

import random

import pytest

from circulation.jobs.common import Tables
from circulation.plans.matching import match_titles
from circulation.schemas import BOOKS
from tests import model


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(books, title):
    """The closest catalogue title within one edit, then the smallest id; for keys under ten characters."""
    key = model.title_key(title)
    firsts = {}
    for book, text in sorted(books):
        firsts.setdefault(model.title_key(text), book)
    if key in firsts:
        return firsts[key], 0
    digits = [c for c in key if c in "0123456789"]
    near = [book for other, book in firsts.items()
            if key and other and abs(len(other) - len(key)) <= 1 and max(len(key), len(other)) > 1
            and [c for c in other if c in "0123456789"] == digits and _edits(key, other) == 1]
    return (min(near), 1) if near else (None, None)


def _check(books, found):
    for r in found:
        if r.book_title is None:
            assert r.book_id is None
        elif len(model.title_key(r.book_title)) < 10:
            assert (r.book_id, r.edit_distance) == _expected(books, r.book_title), r.book_title


def test_short_titles_match_within_one_edit(spark):
    """Made-up titles of up to eleven letters from a small alphabet, so that many are close."""
    chance = random.Random(3)

    def text():
        return "".join(chance.choices("abÉ1 ", k=chance.choice([0, 1, 2, 2, 3, 3, 4, 5, 9, 10, 11])))

    books = [(i, text()) for i in range(150)]
    titles = [text() for _ in range(300)] + [None, "", "a", "b"]
    got = match_titles(spark.createDataFrame([(i, t, "A", None) for i, t in books], BOOKS),
                       spark.createDataFrame([(t,) for t in titles], "book_title string")).collect()
    assert len(got) == len(set(titles))
    _check(books, got)
    assert any(r.method == "fuzzy" and len(r.book_title) < 3 for r in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_titles_on_slips(spark, data_root, name):
    t = Tables(spark, f"{data_root}/{name}")
    got = match_titles(t.books, t.loan_slips).collect()
    _check([(b.id, b.title) for b in t.books.collect()], got)
    slips = sum(r.loans for r in got)
    assert slips == t.loan_slips.count()
    matched = sum(r.loans for r in got if r.book_id is not None)
    assert matched > 0.6 * slips
