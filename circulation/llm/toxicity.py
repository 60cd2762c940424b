"""Toxicity from two Kneser-Ney language models, one per class.

The models read words of lower-cased text. A word is its first letters and what
follows them: each class has its own counts of beginnings, and of endings after a
beginning. Below these both classes share one distribution, of how many different
words have a beginning or an ending, so rare expressions that neither class has
much evidence for score alike in both. A word that the training texts lack backs
off to its beginning, which finds new forms and compounds of known insults; an
unknown beginning says nothing about the class and scores zero.

A text's evidence is the log-likelihood under the toxic model less that under
the ordinary one, divided by length: over the whole text, and in its most toxic
words, as a few expressions make a long text toxic. A logistic regression on other
labelled rows turns the evidence into a probability.

Counts come from all training texts and stay distributed. What the tasks get is
a hash table of every counted word and beginning, which grows with their number: 16
to 32 bytes for each. It knows them by 40 bits of their hash: with a million words
counted, about one unknown word in a million takes the value of another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.llm.labels import Logistic, labelled, possibly_labelled

RATIO_BITS = 24
CODE_BITS = 64 - RATIO_BITS
START_LETTERS = 4
EXCESS = 1.5
DISCOUNT = 0.75

# Letters, marks and digits; characters of scripts without spaces are words of their own.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(rf"[{_UNSPACED}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+", regex.V1)


def words(text: str | None) -> list[str]:
    """The words of a text in order, repeats included; none for null."""
    return _WORD.findall((text or "").lower())


def codes_of(texts: list[str]) -> np.ndarray:
    """What the table knows each word or beginning by."""
    codes = np.fromiter((xxhash.xxh64_intdigest(t.encode(), 42) for t in texts), np.uint64, len(texts))
    return codes & np.uint64((1 << CODE_BITS) - 1)


def _homes(codes: np.ndarray, bits: int) -> np.ndarray:
    """Where the search for each code starts in a table of ``2 ** bits`` places."""
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def hash_table(codes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Entries of a code above the upper bits of its ratio, zero where free.

    A quarter to half of the places are taken. An entry stands at its home or
    after it, with no free place between, and the last place is free.
    """
    short = ratios.astype(np.float32).view(np.uint32) >> np.uint32(32 - RATIO_BITS)
    entries = codes << np.uint64(RATIO_BITS) | short
    codes, entries = codes[entries != 0], entries[entries != 0]
    bits = max(4, (2 * len(codes)).bit_length())
    homes = _homes(codes, bits)
    order = np.argsort(homes, kind="stable")
    ranks = np.arange(len(order))
    places = np.maximum.accumulate(homes[order] - ranks) + ranks
    table = np.zeros(max(1 << bits, int(places.max(initial=0)) + 1) + 1, np.uint64)
    table[places] = entries[order]
    return table


def _entries(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The table's entry of each code, zero for those it lacks."""
    at = _homes(codes, len(table).bit_length() - 1)
    found = table[at]
    others = np.flatnonzero((found != 0) & (found >> np.uint64(RATIO_BITS) != codes))
    while len(others):
        at[others] += 1
        found[others] = following = table[at[others]]
        others = others[(following != 0) & (following >> np.uint64(RATIO_BITS) != codes[others])]
    return found


def _ratios(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.uint32) << np.uint32(32 - RATIO_BITS)).view(np.float32)


def look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ratio of each code, zero for those that the table lacks."""
    return _ratios(_entries(table, codes))


def word_ratios(table: np.ndarray, found: list[str]) -> np.ndarray:
    """The ratio of each word: its own, else that of its beginning, else zero."""
    distinct = list(dict.fromkeys(found))
    entries = _entries(table, codes_of(distinct))
    unknown = np.flatnonzero(entries == 0)
    entries[unknown] = _entries(table, codes_of([distinct[i][:START_LETTERS] + "*" for i in unknown]))
    ratios = dict(zip(distinct, _ratios(entries).tolist()))
    return np.array([ratios[word] for word in found])


def count_words(texts: DataFrame, most_held: int = 500_000) -> DataFrame:
    """``word, c0, c1``: how often each word occurs in texts of either label.

    A task adds up to ``most_held`` words before it passes them on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())

        def passed_on() -> Iterator[pa.RecordBatch]:
            for label, counts in enumerate(held):
                zeros = pa.array(np.zeros(len(counts), np.int64))
                columns = [pa.array(list(counts), pa.string()), zeros, zeros]
                columns[1 + label] = pa.array(list(counts.values()), pa.int64())
                yield from pa.Table.from_arrays(columns, ["word", "c0", "c1"]).to_batches(50_000)
                counts.clear()

        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                held[label].update(words(text.as_py()))
                if len(held[0]) + len(held[1]) > most_held:
                    yield from passed_on()
        yield from passed_on()

    return (texts.select("text", F.col("label").cast("int"))
            .mapInArrow(count, "word string, c0 long, c1 long")
            .groupBy("word").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")))


def _interpolated(count: str, total: Column, kinds: Column, lower: Column) -> Column:
    """Kneser-Ney with absolute discount; without any count ``lower`` is passed on."""
    own = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower) / total
    return F.when(total > 0, own).otherwise(lower)


def _log_ratio(toxic: Column, ordinary: Column) -> Column:
    return (F.log(toxic) - F.log(ordinary)).alias("ratio")


def log_ratios(counts: DataFrame) -> DataFrame:
    """``text, ratio``: log P(toxic) - log P(ordinary) of each word and beginning.

    Beginnings end with a star.
    """
    parts = counts.select("word", "c0", "c1", F.substring("word", 1, START_LETTERS).alias("start"),
                          F.expr(f"substring(word, {START_LETTERS + 1})").alias("end"))
    starts = parts.groupBy("start").agg(
        F.count("*").alias("kinds"), *(F.sum(f"c{k}").alias(f"sum{k}") for k in (0, 1)),
        *(F.count_if(F.col(f"c{k}") > 0).alias(f"kinds{k}") for k in (0, 1)))
    all_of = starts.agg(
        F.sum("kinds").alias("kinds"), *(F.sum(f"sum{k}").alias(f"sum{k}") for k in (0, 1)),
        *(F.count_if(F.col(f"sum{k}") > 0).alias(f"kinds{k}") for k in (0, 1))).first()
    different = F.lit(all_of.kinds or 1)
    first = starts.withColumn("_ratio", _log_ratio(*(
        _interpolated(f"sum{k}", F.lit(all_of[f"sum{k}"] or 0), F.lit(all_of[f"kinds{k}"]),
                      F.col("kinds") / different) for k in (1, 0))))
    ends = parts.groupBy("end").agg((F.count("*") / different).alias("shared"))
    whole = parts.join(first, "start").join(ends, "end").select(
        F.col("word").alias("text"), (F.col("_ratio") + _log_ratio(*(
            _interpolated(f"c{k}", F.col(f"sum{k}"), F.col(f"kinds{k}"), F.col("shared"))
            for k in (1, 0)))).alias("ratio"))
    return whole.unionByName(first.select(F.concat("start", F.lit("*")).alias("text"),
                                          F.col("_ratio").alias("ratio")))


def evidence_table(ratios: DataFrame) -> np.ndarray:
    """The hash table of all ``code, ratio``."""
    rows = ratios.select("code", F.col("ratio").cast("float")).toArrow()
    return hash_table(rows.column("code").to_numpy().view(np.uint64),
                      rows.column("ratio").to_numpy())


def evidence(table: np.ndarray, text: str | None) -> tuple[float, ...]:
    """What both models say of a text: the mean over its words, the most and the
    third most toxic word, and how much toxic words exceed ``EXCESS`` on average
    (its root, as few texts exceed it by much)."""
    found = words(text)
    if not found:
        return 0.0, 0.0, 0.0, 0.0
    ratios = word_ratios(table, found)
    # Every word once, so that repeating one does not stand for three.
    tops = np.sort(np.array(list(dict(zip(found, ratios)).values())))
    excess = np.maximum(ratios - EXCESS, 0).mean()
    return (float(ratios.mean()), float(tops[-1]), float(tops[-3]) if len(tops) > 2 else 0.0,
            float(np.sqrt(excess)))


class ToxicityModel:
    """Evidence table and the regression that turns evidence into a probability."""

    def __init__(self, spark, table: np.ndarray, regression: Logistic):
        self._table, self._regression = spark.sparkContext.broadcast(table), regression

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null texts count as empty."""
        table, regression = self._table, self._regression

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            found = [evidence(table.value, t) for t in texts]
            return pd.Series(regression.predict(np.array(found).reshape(-1, 4)))

        return probability(text)


def train_toxicity(documents: DataFrame, labels: DataFrame, folder: str, label: str = "toxic",
                   calibration_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, <label>)``.

    Four fifths of the labelled rows, whatever their number, are counted for the
    language models; the regression is fitted on at most ``calibration_rows``
    of the others. Without rows of both labels every text scores the share of
    toxic ones. Null texts are empty; rows with a null id or label and ids with
    contradicting labels teach nothing. ``folder`` is a new folder on shared
    storage for the counts, which several steps read.
    """
    spark = documents.sparkSession
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    taught = labels.where(~held)
    texts = labelled(possibly_labelled(documents.where(~held), taught), taught, label)
    count_words(texts).write.parquet(folder)
    code = F.xxhash64("text").bitwiseAND(F.lit((1 << CODE_BITS) - 1)).alias("code")
    table = evidence_table(log_ratios(spark.read.parquet(folder)).select(code, "ratio"))
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def evidence_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: evidence(shared.value, t))

    chosen = labels.where(held).where(f"{label} in (0, 1)").orderBy(
        F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(calibration_rows)
    rows = (documents.where(held).select("doc_id", "text")
            .join(F.broadcast(chosen.select("doc_id", F.col(label).alias("label"))), "doc_id")
            .select("label", evidence_of("text").alias("evidence")).collect())
    y = np.array([r.label for r in rows], float)
    x = np.array([r.evidence for r in rows], float).reshape(-1, 4)
    return ToxicityModel(spark, table, Logistic.fit(x, y, penalty=0.1))
