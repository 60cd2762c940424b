"""Link free-text loan titles, typos included, to catalogue titles.

1. Every distinct loan title is keyed (NFKC, case folding, spaces
   collapsed); a catalogue title with the same key is an exact match.
2. Other keys under ten characters may differ by one edit. Two such keys share a
   text that is left when at most one character is deleted from each, so a join
   on these texts finds every pair, whatever the length.
   Single characters are not compared with each other: nothing would be left.
   Longer keys are compared by banded MinHash over character trigrams: each
   key gets ``bands x rows`` min-hashes (a small vectorized pandas UDF; NumPy
   over the trigram code points), and two keys
   become candidates when all ``rows`` hashes of some band agree. A pair
   with trigram Jaccard similarity ``s`` is found with probability
   ``1 - (1 - s^rows)^bands``: near-certain for a few typos, rare for titles
   that merely share common words, so candidates come from hash buckets, not
   from pairing whole groups.
3. A candidate is accepted when the edit distance of the keys is at most
   ``max_edits`` (one for loan keys under ten characters) and both keys carry the
   same digits: a typo, not another title that shares words or another
   volume of the same series. The closest one (then the smallest id) wins.
   Loan titles with no accepted candidate keep a NULL match.

Work is done once per distinct title, so a title carried by millions of
loans costs one row.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circulation.functions.textkeys import with_title_key

_PRIME = 2_147_483_647  # modulus of the universal hash family

# Keys below this length may differ by one edit only.
SHORT_KEY = 10

# Executors get the signature function by value: they need NumPy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _coefficients(count: int, seed: int) -> list[tuple[int, int]]:
    import random

    rnd = random.Random(seed)
    return [(rnd.randrange(1, _PRIME), rnd.randrange(0, _PRIME)) for _ in range(count)]


def _signature_udf(count: int, seed: int):
    coefficients = np.array(_coefficients(count, seed), dtype=np.int64)
    a, b = coefficients[:, :1], coefficients[:, 1:]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(keys: pd.Series) -> pd.Series:
        out = []
        for key in keys:
            if key is None:
                out.append(None)
                continue
            points = np.frombuffer(f"  {key}  ".encode("utf-32-le"), dtype=np.uint32)
            points = points.astype(np.int64)
            grams = np.unique((points[:-2] << 42) | (points[1:-1] << 21) | points[2:]) % _PRIME
            out.append(((a * grams[None, :] + b) % _PRIME).min(axis=1))
        return pd.Series(out)

    return signature


def _band_keys(titles: DataFrame, key: str, bands: int, rows: int, seed: int) -> DataFrame:
    """One row per (title, band) with the band's hash; ``titles`` keeps its columns."""
    signature = _signature_udf(bands * rows, seed)(F.col(key))
    band_hash = F.array(*[
        F.struct(F.lit(i).alias("band"),
                 F.xxhash64(F.slice(F.col("_sig"), i * rows + 1, rows)).alias("bucket"))
        for i in range(bands)])
    return titles.withColumn("_sig", signature).select(
        *titles.columns, F.explode(band_hash).alias("_b")).select(
        *titles.columns, F.col("_b.band").alias("band"), F.col("_b.bucket").alias("bucket"))


def _one_deleted(titles: DataFrame, key: str) -> DataFrame:
    """One row per title and text left when at most one character of ``key`` is deleted."""
    left = F.expr(f"transform(sequence(1, char_length({key})), "
                  f"i -> concat(substring({key}, 1, i - 1), substring({key}, i + 1)))")
    return titles.where(F.col(key) != "").withColumn(
        "left", F.explode(F.array_distinct(F.array_append(left, F.col(key))))).where("left <> ''")


def _identity(df: DataFrame) -> DataFrame:
    return df


def match_titles(books: DataFrame, loans: DataFrame, max_edits: int = 2,
                 bands: int = 20, rows: int = 6, seed: int = 7, stage=_identity) -> DataFrame:
    """Per distinct loan title: the catalogue title it most likely means.

    Columns: book_title, loans (rows with that title), matched_title,
    book_id (smallest id carrying it), method ('exact', 'fuzzy' or NULL when
    nothing is close enough) and edit_distance between the title keys.
    ``stage`` may materialize the two frames read twice: the catalogue keys
    and the loan titles with their exact matches.
    """
    catalogue = with_title_key(
        books.groupBy("title").agg(F.min("id").alias("book_id")), "title", "_key")
    by_key = stage(catalogue.groupBy("_key").agg(
        F.min_by(F.struct("title", "book_id"), "book_id").alias("_best")).select(
        "_key", F.col("_best.title").alias("r_title"), F.col("_best.book_id").alias("r_id")))
    wanted = with_title_key(
        loans.groupBy(F.col("book_title").alias("title")).agg(F.count(F.lit(1)).alias("loans")),
        "title", "_key")
    keyed = stage(wanted.join(by_key, "_key", "left"))

    rest = keyed.filter(F.col("r_title").isNull()).select(
        F.col("title").alias("l_title"), F.col("_key").alias("l_key"))
    others = by_key.withColumnRenamed("_key", "r_key")
    # An edit changes the length by one at most, which bounds the other side too.
    length = F.char_length(F.coalesce("l_key", F.lit("")))
    few = _one_deleted(rest.filter(length < SHORT_KEY), "l_key").join(
        _one_deleted(others.filter(F.char_length("r_key") <= SHORT_KEY), "r_key"), "left")
    many = _band_keys(rest.filter(length >= SHORT_KEY), "l_key", bands, rows, seed).join(
        _band_keys(others.filter(F.char_length("r_key") >= SHORT_KEY - max_edits),
                   "r_key", bands, rows, seed), ["band", "bucket"])
    found = ["l_title", "l_key", "r_key", "r_title", "r_id"]
    pairs = few.select(*found).unionByName(many.select(*found)).dropDuplicates(["l_title", "r_key"])
    digits = F.regexp_replace("l_key", "[^0-9]", "") == F.regexp_replace("r_key", "[^0-9]", "")
    scored = pairs.filter(digits).withColumn("f_dist", F.levenshtein("l_key", "r_key")).filter(
        F.col("f_dist") <= F.when(F.char_length("l_key") < SHORT_KEY, F.lit(1))
        .otherwise(F.lit(max_edits)))
    best = Window.partitionBy("l_title").orderBy("f_dist", "r_id")
    fuzzy = scored.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1) \
        .select("l_title", F.col("r_title").alias("f_title"), F.col("r_id").alias("f_id"),
                "f_dist")

    exact = F.col("r_title").isNotNull()
    joined = keyed.join(fuzzy, keyed["title"] == fuzzy["l_title"], "left")
    return joined.select(
        F.col("title").alias("book_title"), "loans",
        F.coalesce("r_title", "f_title").alias("matched_title"),
        F.coalesce("r_id", "f_id").alias("book_id"),
        F.when(exact, F.lit("exact")).when(F.col("f_title").isNotNull(), F.lit("fuzzy"))
        .alias("method"),
        F.when(exact, F.lit(0)).otherwise(F.col("f_dist")).alias("edit_distance"))
