"""Declared schemas of the lending tables and request logs.

Every read applies one of these, so a file with a missing column (such as
loans written before ``returned_date`` existed) still loads in the current
shape, and nothing is inferred.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
PRICE_TYPE = T.DecimalType(6, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


BOOKS = _struct(("id", _L), ("title", _S), ("author", _S), ("price", PRICE_TYPE))

LOANS = _struct(
    ("id", _L),
    ("name", _S),
    ("roll_no", _S),
    ("book_title", _S),
    ("borrowed_book", _TS),
    ("returned_date", _TS),
)

# Loans written before the return time was recorded.
LOANS_V1 = _struct(*[(f.name, f.dataType) for f in LOANS.fields[:5]])

# Loans noted on paper and typed in later.
LOAN_SLIPS = _struct(("id", _L), ("book_title", _S), ("borrowed_book", _TS))

LOAN_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("name", _S), ("roll_no", _S), ("book_title", _S)
)
RETURN_REQUESTS = _struct(("seq", _L), ("ts", _TS), ("record_id", _S))
BOOK_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("title", _S), ("author", _S), ("price", _S)
)
DELETE_REQUESTS = _struct(("seq", _L), ("ts", _TS), ("book_id", _L))
EDIT_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("book_id", _L), ("title", _S), ("author", _S), ("price", _S)
)
COMMANDS = _struct(
    ("seq", _L),
    ("ts", _TS),
    ("op", _S),
    ("name", _S),
    ("roll_no", _S),
    ("book_title", _S),
    ("record_id", _S),
    ("book_id", _L),
    ("title", _S),
    ("author", _S),
    ("price", _S),
)

OUTCOMES = _struct(("seq", _L), ("id", _L), ("status", _S), ("message", _S))
COMMAND_OUTCOMES = _struct(
    ("seq", _L), ("op", _S), ("id", _L), ("status", _S), ("message", _S)
)

ALERTS = _struct(("id", _L), ("name", _S), ("roll_no", _S), ("book_title", _S),
                 ("overdue_from", _TS), ("alert_seq", _L))

TABLES = {
    "books": BOOKS,
    "loans": LOANS,
    "loans_v1": LOANS_V1,
    "loan_slips": LOAN_SLIPS,
    "loan_requests": LOAN_REQUESTS,
    "return_requests": RETURN_REQUESTS,
    "book_requests": BOOK_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "edit_requests": EDIT_REQUESTS,
    "commands": COMMANDS,
}

# Longest text a stored column accepts, in Unicode code points.
MAX_TEXT = 255
