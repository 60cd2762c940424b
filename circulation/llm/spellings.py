"""Spelling variants: words one edit apart, grouped under the most frequent one.

Letters are hashed to a few symbols. Two words that differ by one inserted,
deleted or replaced letter have reduced words that differ by one edit at most,
so every word generates the one-edit neighbourhood of its reduced word, which
is far smaller than that over the real alphabet, and is joined with the reduced
vocabulary. What meets is verified on the original words.

Neighbourhoods are symmetric. Of two reduced neighbours only one therefore
generates the other: the longer one, or of two equally long ones that with the
greater symbol. Each neighbour is represented by a 64-bit hash, computed from
that of the word in one step, so very long words cost no more per letter than
short ones. Hashes that meet by chance fail the verification.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Odd, so that multiplication by it can be undone modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Neighbours generated at a time.
_CHUNK_LETTERS = 50_000


def word_counts(documents: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of the words of all texts that are long and frequent enough.

    Words are runs of Latin letters with A-Z lower-cased; a null text has none.
    Counts are combined within each batch of documents before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(LETTERS.findall((text.as_py() or "").translate(_LOWER)))
            found = {word: n for word, n in counts.items() if len(word) >= min_letters}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                ["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def reduce_words(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols 1 to ``symbols`` of all letters of the words, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = (codes * np.uint64(_BASE)) >> np.uint64(40)
    return mixed % np.uint64(symbols) + np.uint64(1), lengths


def neighbourhood(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the reduced words, and of the neighbours that each generates.

    Returns ``own, owner, neighbour``: one hash per word, then pairs of a word's
    position and the hash of a reduced word with one symbol deleted or made
    smaller. No word generates a neighbour twice.
    """
    letters, lengths = reduce_words(words, symbols)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.empty(int(lengths.max(initial=0)) + 1, np.uint64)
    powers[0] = 1
    powers[1:] = np.uint64(_BASE)
    powers = np.multiply.accumulate(powers)
    weight = powers[place]
    total = np.concatenate([[np.uint64(0)], np.cumsum(letters * weight, dtype=np.uint64)])
    before = total[:-1] - np.repeat(total[starts], lengths)
    own = total[ends] - total[starts]
    after = own[owner] - before - letters * weight
    # Any symbol of a run of equal ones gives the same word once deleted: the last one does.
    last = np.ones(len(letters), bool)
    last[:-1] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    owners = [owner[last]]
    hashes = [(before + after * np.uint64(_INVERSE))[last]]
    for smaller in range(1, symbols):
        at = letters > smaller
        owners.append(owner[at])
        hashes.append((own[owner] - (letters - np.uint64(smaller)) * weight)[at])
    return own, np.concatenate(owners), np.concatenate(hashes)


def _chunks(words: list[str]) -> Iterator[list[str]]:
    """Consecutive words with about ``_CHUNK_LETTERS`` letters; a longer word is alone."""
    start = letters = 0
    for i, word in enumerate(words):
        if letters and letters + len(word) > _CHUNK_LETTERS:
            yield words[start:i]
            start, letters = i, 0
        letters += len(word)
    if letters:
        yield words[start:]


def _reduced(vocabulary: DataFrame, symbols: int, generate: bool) -> DataFrame:
    """``code, id``: the reduced word of every word and, if asked, its neighbours."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("id").to_numpy(), 0
            for words in _chunks(batch.column("word").to_pylist()):
                codes, owner, neighbours = neighbourhood(words, symbols)
                members = ids[done:done + len(words)]
                done += len(words)
                if generate:
                    codes = np.concatenate([codes, neighbours])
                    members = np.concatenate([members, members[owner]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), pa.array(members)], ["code", "id"])

    return vocabulary.select("word", "id").mapInArrow(compute, "code long, id long")


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """``word, n, other, other_n`` for every ordered pair of words one edit apart.

    ``vocabulary(word, n, id)`` has no repeated word or id. Words are told apart
    by code points. Only their ids travel with the neighbours, so that a long
    word is not copied for each of its own.
    """
    words = vocabulary.select("word", "n", "id")
    met = _reduced(words, symbols, True).join(
        _reduced(words, symbols, False).withColumnRenamed("id", "other_id"), "code").where(
        "id <> other_id").select("id", "other_id")
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"),
                          F.col("n").alias("other_n"))
    near = met.join(words, "id").join(others, "other_id").where(
        (F.abs(F.length("word") - F.length("other")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1))
    pairs = near.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                 F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("pair"))
    # Words with the same reduced word meet from both sides. Spread by word, the
    # pairs need no other shuffle to drop repeats or to group them by word.
    return pairs.select("pair.*").repartition("word").distinct()


def group_spellings(vocabulary: DataFrame, folder: str, ratio: int = 10,
                    symbols: int = 8) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``vocabulary(word, n)``.

    A word's form is the most frequent word one edit away (of equals the first
    in code-point order), if it is at least ``ratio`` times as frequent; the root
    is reached by following forms to the last. ``n_near`` counts the words one
    edit away.

    Defined cases: a word without a form is its own root and has a null ``form``
    and ``form_n``; an empty vocabulary gives an empty result. ``folder`` is a
    new folder on shared storage.
    """
    spark = vocabulary.sparkSession
    # Small numbers take less room in the shuffles than hashes would.
    vocabulary.select("word", "n", F.monotonically_increasing_id().alias("id")).write.parquet(
        f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    best = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias("best"))
    frequent = -F.col("best.rarity") >= F.lit(ratio) * F.col("n")
    vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.rarity")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    steps = forms.where("form is not null").select(
        F.col("word").alias("root"), F.col("form").alias("next"))
    # Each step multiplies the count by the ratio, which bounds their number.
    most = forms.agg(F.max("n")).first()[0] or 1
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    for _ in range(int(math.log(most, ratio))):
        rooted = rooted.join(steps, "root", "left").withColumn(
            "root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
