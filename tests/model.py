"""A one-request-at-a-time model of the lending application's table changes.

Written directly from the rules, with plain Python loops over rows, so the
Spark operators (which use joins and aggregates instead) can be compared
against it on small tables.
"""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

REQUIRED = "All fields are required!"
INVALID_PRICE = "Invalid price"
TOO_LONG = "Value too long"
DUPLICATE_ROLL = "Duplicate roll_no"
NOT_FOUND = "Record not found"
INVALID_REQUEST = "Invalid request"

_PRICE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INT = re.compile(r"[+-]?[0-9]+")


def roll_key(text):
    folded = unicodedata.normalize("NFD", text.casefold())
    return "".join(c for c in folded if not unicodedata.category(c).startswith("M"))


def title_key(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def parse_price(text):
    if text is None:
        return None
    s = text.strip()
    if not _PRICE.fullmatch(s):
        return None
    try:
        value = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(value) > Decimal("9999.99"):
        return None
    return value


def parse_record_id(text):
    """('invalid' | 'missing' | 'number', value)."""
    if text is None:
        return "missing", None
    s = text.strip()
    if not _INT.fullmatch(s):
        return "invalid", None
    v = int(s)
    if v < -(2 ** 63) or v > 2 ** 63 - 1:
        return "number", None
    return "number", v


def _empty(v):
    return v is None or v == ""


def book_error(title, author, price):
    if _empty(title) or _empty(author) or _empty(price):
        return REQUIRED
    if parse_price(price) is None:
        return INVALID_PRICE
    if len(title) > 255 or len(author) > 255:
        return TOO_LONG
    return None


def loan_error(name, roll_no, book_title):
    if _empty(name) or _empty(roll_no) or _empty(book_title):
        return REQUIRED
    if len(name) > 255 or len(roll_no) > 255 or len(book_title) > 255:
        return TOO_LONG
    return None


def distinct_by_seq(rows):
    out = {}
    for r in rows:
        out.setdefault(r["seq"], r)
    return [out[k] for k in sorted(out)]


class Library:
    def __init__(self, books, loans):
        self.books = {b["id"]: dict(b) for b in books}
        self.loans = {l["id"]: dict(l) for l in loans}
        self.keys = {roll_key(l["roll_no"]) for l in loans}
        self.last_book = max(self.books, default=0)
        self.last_loan = max(self.loans, default=0)

    def add_book(self, r):
        err = book_error(r["title"], r["author"], r["price"])
        if err:
            return None, err
        self.last_book += 1
        self.books[self.last_book] = {"id": self.last_book, "title": r["title"],
                                      "author": r["author"], "price": parse_price(r["price"])}
        return self.last_book, None

    def add_loan(self, r):
        err = loan_error(r["name"], r["roll_no"], r["book_title"])
        if err:
            return None, err
        key = roll_key(r["roll_no"])
        if key in self.keys:
            return None, DUPLICATE_ROLL
        self.keys.add(key)
        self.last_loan += 1
        self.loans[self.last_loan] = {"id": self.last_loan, "name": r["name"],
                                      "roll_no": r["roll_no"], "book_title": r["book_title"],
                                      "borrowed_book": r["ts"], "returned_date": None}
        return self.last_loan, None

    def return_loan(self, r):
        kind, v = parse_record_id(r["record_id"])
        if kind == "invalid":
            return None, INVALID_REQUEST
        if v is None or v not in self.loans:
            return None, NOT_FOUND
        self.loans[v]["returned_date"] = r["ts"]
        return v, None

    def edit_book(self, r):
        err = book_error(r["title"], r["author"], r["price"])
        if err:
            return None, err
        if r["book_id"] not in self.books:
            return None, NOT_FOUND
        self.books[r["book_id"]].update(title=r["title"], author=r["author"],
                                        price=parse_price(r["price"]))
        return r["book_id"], None

    def delete_book(self, r):
        if r["book_id"] not in self.books:
            return None, NOT_FOUND
        del self.books[r["book_id"]]
        return r["book_id"], None

    def apply(self, r):
        op = r.get("op")
        if op not in ("add_book", "add_loan", "return_loan", "edit_book", "delete_book"):
            return None, INVALID_REQUEST
        return getattr(self, op)(r)


def run_commands(books, loans, commands):
    lib = Library(books, loans)
    outcomes = {}
    for r in distinct_by_seq(commands):
        rid, err = lib.apply(r)
        outcomes[r["seq"]] = (r.get("op"), rid, "success" if err is None else "error", err)
    return lib, outcomes


def utc_text(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc)
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def to_utc(ts):
    if ts is None:
        return None
    if isinstance(ts, datetime) and ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
