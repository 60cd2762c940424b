"""Data-quality reports: constraint checks, spelling variants, lookups.

Text keys (roll key, title key) are computed once per distinct raw text, not
per row, and then joined back to one-row-per-text counts, so the Python key
function sees each spelling once however many rows carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions import forms
from circulation.functions.textkeys import with_roll_key, with_title_key
from circulation.operators.requests import distinct_requests
from circulation.schemas import MAX_TEXT


def _violations(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One (id, rule) row per broken row-level rule."""
    flags = rows.select("id", F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
                        .alias("_rules"))
    return flags.select("id", F.explode("_rules").alias("rule")).filter(F.col("rule").isNotNull())


def _duplicate_ids(table: DataFrame) -> DataFrame:
    return table.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > 1).select("id", F.lit("duplicate id").alias("rule"))


def _identity(df: DataFrame) -> DataFrame:
    return df


def validate_loans(loans: DataFrame, as_of: Column, stage=_identity) -> DataFrame:
    """Every (id, rule) a stored loan breaks.

    Rules: missing value, too long, duplicate id, duplicate roll_no (roll key
    shared with another row), returned before borrowed, returned after
    ``as_of``. Duplicates are found by counting per key and joining the keys
    with more than one row back, never by pairing rows. ``stage`` may
    materialize the keyed roll numbers, which both steps read.
    """
    rules = [
        ("missing value", F.col("id").isNull() | F.col("name").isNull()
         | F.col("roll_no").isNull() | F.col("book_title").isNull()
         | F.col("borrowed_book").isNull()),
        ("too long", forms.too_long("name", "roll_no", "book_title", limit=MAX_TEXT)),
        ("returned before borrowed", F.coalesce(
            F.col("returned_date") < F.col("borrowed_book"), F.lit(False))),
        ("returned after as_of", F.coalesce(F.col("returned_date") > as_of, F.lit(False))),
    ]
    keyed = stage(with_roll_key(
        loans.filter(F.col("roll_no").isNotNull()).select("id", "roll_no"), "roll_no", "_key"))
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    dup_roll = keyed.join(shared.select("_key"), "_key", "left_semi").select(
        "id", F.lit("duplicate roll_no").alias("rule"))
    return _violations(loans, rules).unionByName(_duplicate_ids(loans)) \
        .unionByName(dup_roll).distinct()


def validate_books(books: DataFrame) -> DataFrame:
    """Every (id, rule) a catalogue row breaks: missing value, empty text,
    too long, duplicate id, negative price."""
    rules = [
        ("missing value", F.col("id").isNull() | F.col("title").isNull()
         | F.col("author").isNull() | F.col("price").isNull()),
        ("empty text", F.coalesce((F.col("title") == "") | (F.col("author") == ""), F.lit(False))),
        ("too long", forms.too_long("title", "author")),
        ("negative price", F.coalesce(F.col("price") < 0, F.lit(False))),
    ]
    return _violations(books, rules).unionByName(_duplicate_ids(books)).distinct()


def duplicate_catalogue_entries(books: DataFrame) -> DataFrame:
    """Exact (title, author) groups with more than one catalogue row."""
    return books.groupBy("title", "author").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    ).filter(F.col("copies") >= 2)


def unknown_loan_titles(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan titles equal to no catalogue title, with their loan counts."""
    counts = loans.groupBy("book_title").agg(F.count(F.lit(1)).alias("loans"))
    titles = books.select(F.col("title").alias("book_title")).distinct()
    return counts.join(titles, "book_title", "left_anti")


def _spelling_counts(parts: list[tuple[DataFrame, str]]) -> DataFrame:
    """Per distinct raw text: how many rows of each named source carry it."""
    names = [name for _, name in parts]
    union = None
    for df, name in parts:
        cols = [F.lit(1 if n == name else 0).cast("long").alias(n) for n in names]
        piece = df.select(F.col("raw"), *cols)
        union = piece if union is None else union.unionByName(piece)
    return union.groupBy("raw").agg(*[F.sum(n).alias(n) for n in names])


def title_variants(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Title keys with two or more raw spellings among loan and book titles."""
    counts = _spelling_counts([
        (loans.select(F.col("book_title").alias("raw")), "loans"),
        (books.select(F.col("title").alias("raw")), "books"),
    ]).filter(F.col("raw").isNotNull())
    keyed = with_title_key(counts, "raw", "title_key")
    return keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("loans").alias("loans"), F.sum("books").alias("books"),
    ).filter(F.col("spellings") >= 2)


def match_loans_to_catalogue(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan: books with exactly its title, and with the same title key.

    Counts are built per distinct title, so the loans table is joined once
    against a table with one row per distinct loan title.
    """
    book_titles = books.groupBy("title").agg(F.count(F.lit(1)).alias("_exact"))
    by_key = with_title_key(book_titles, "title", "_key").groupBy("_key").agg(
        F.sum("_exact").alias("key_books"))
    loan_titles = loans.select(F.col("book_title").alias("title")).distinct()
    keyed = with_title_key(loan_titles, "title", "_key")
    per_title = keyed.join(book_titles, "title", "left").join(by_key, "_key", "left").select(
        F.col("title").alias("book_title"),
        F.coalesce(F.col("_exact"), F.lit(0)).cast("long").alias("exact_books"),
        F.coalesce(F.col("key_books"), F.lit(0)).cast("long").alias("key_books"))
    return loans.select("id", "book_title").join(per_title, "book_title", "left").select(
        "id", F.coalesce(F.col("exact_books"), F.lit(0)).alias("exact_books"),
        F.coalesce(F.col("key_books"), F.lit(0)).alias("key_books"))


def roll_no_variants(loans: DataFrame, loan_requests: DataFrame) -> DataFrame:
    """Roll keys spelled two or more ways across stored loans and requests."""
    stored = loans.select(F.col("roll_no").alias("raw"))
    requested = distinct_requests(loan_requests).select(F.col("roll_no").alias("raw"))
    counts = _spelling_counts([(stored, "stored"), (requested, "requests")]) \
        .filter(F.col("raw").isNotNull() & (F.col("raw") != ""))
    keyed = with_roll_key(counts, "raw", "roll_key")
    return keyed.groupBy("roll_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("stored").alias("stored"), F.sum("requests").alias("requests"),
    ).filter(F.col("spellings") >= 2)


def find_books(books: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Each distinct requested book id, whether the catalogue has it, and its row."""
    ids = delete_requests.select("book_id").distinct()
    found = books.select(F.col("id").alias("book_id"), "title", "author", "price",
                         F.lit(True).alias("_hit"))
    return ids.join(found, "book_id", "left").select(
        "book_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "title", "author", "price")


def find_loans(loans: DataFrame, return_requests: DataFrame) -> DataFrame:
    """Each distinct record id text resolved to a stored loan, or why not."""
    texts = return_requests.select("record_id").distinct() \
        .withColumn("loan_id", forms.parse_record_id("record_id")) \
        .withColumn("_numeric", forms.is_numeric_id("record_id"))
    wanted = texts.filter(F.col("loan_id").isNotNull()).select("loan_id").distinct()
    hits = wanted.join(loans.select(F.col("id").alias("loan_id")), "loan_id", "left_semi") \
        .withColumn("_hit", F.lit(True))
    status = (F.when(F.col("record_id").isNull(), F.lit(forms.NOT_FOUND))
              .when(~F.col("_numeric"), F.lit(forms.INVALID_REQUEST))
              .when(F.col("_hit").isNull(), F.lit(forms.NOT_FOUND))
              .otherwise(F.lit("found")))
    return texts.join(hits, "loan_id", "left").select("record_id", "loan_id",
                                                       status.alias("status"))


def price_labels(book_requests: DataFrame) -> DataFrame:
    """Each typed price parsed to a stored price and its label, or rejected."""
    reqs = distinct_requests(book_requests)
    price = forms.parse_price("price")
    return reqs.select("seq", price.alias("price"), F.when(
        price.isNull(), F.lit(forms.INVALID_PRICE)).otherwise(forms.price_label(price))
        .alias("label"))
