"""Benchmark passages in training text, found through spaced seeds.

A seed is a fixed mask over consecutive words that reads some positions and
ignores the others, so a changed word at an ignored position leaves its hash
alone. The two default masks together hit every aligned passage of 13 or more
words of which up to a fifth were replaced.

Test items and documents are joined on seed hashes. Around each hit the
aligned words are compared, and the overlap counts if it is long enough and
enough of its words agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEDS = ((0, 1, 3, 4, 5), (0, 5, 6, 7, 8))

_WORD = re.compile(r"\w+")
_FILTER_BITS = 27
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
        0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word; case and punctuation do not count."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))


def seed_hashes(words: np.ndarray, seed: tuple[int, ...], number: int) -> np.ndarray:
    """Hashes of one seed at every position where it fits."""
    places = len(words) - seed[-1]
    if places <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(places, number + 1, np.uint64)
    for offset in seed:
        total *= np.uint64(_MIX[0])
        total ^= total >> np.uint64(29)
        total += words[offset:offset + places]
    total *= np.uint64(_MIX[1])
    return total ^ (total >> np.uint64(32))


def seeds_for(lengths: list[int], least_words: int) -> list[tuple[int, ...]]:
    """The default seeds, and for items shorter than them one of the item's length."""
    span = max(s[-1] for s in SEEDS) + 1
    return [*SEEDS, *(tuple(range(n)) for n in sorted(set(lengths)) if least_words <= n < span)]


def _filter_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    return keys & mask, (keys >> np.uint64(64 - _FILTER_BITS)) & mask


def _holds(filter_bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (filter_bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1


def _item_seeds(items: DataFrame, seeds) -> DataFrame:
    """``key, item_id, at`` of every seed in every item."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for item, words in zip(batch["item"], batch["words"]):
                words = np.asarray(words, np.int64).view(np.uint64)
                for number, seed in enumerate(seeds):
                    if number >= len(SEEDS) and len(words) != len(seed):
                        continue
                    keys = seed_hashes(words, seed, number).view(np.int64)
                    parts.append(pd.DataFrame({"key": keys, "item": item,
                                               "at": np.arange(len(keys))}))
            if parts:
                yield pd.concat(parts)

    return items.select("item", "words").mapInPandas(hashes, "key long, item long, at int")


def _bit_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of all item seeds, of the same 16 MB for any number of them."""
    mask = F.lit((1 << _FILTER_BITS) - 1)
    places = F.array(F.col("key").bitwiseAND(mask),
                     F.shiftrightunsigned("key", 64 - _FILTER_BITS).bitwiseAND(mask))
    blocks = (keys.select(F.explode(places).alias("place"))
              .groupBy(F.shiftright("place", 5).cast("int").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits"))
              .toPandas())
    words = np.zeros(1 << (_FILTER_BITS - 5), "<u4")
    words[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).astype(np.uint32)
    return words.view(np.uint8)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, folder: str,
                  least_overlap: int = 13, least_similarity: float = 0.8,
                  least_words: int = 5) -> DataFrame:
    """Passages of ``benchmark(item_id, text)`` in ``documents(doc_id, text)``.

    One row per document, item and alignment: ``doc_id, item_id, doc_start,
    item_start, n_words, n_equal``. Words are counted from 0. An overlap
    starts and ends with equal words, at least ``least_similarity`` of its
    words agree, and it has ``least_overlap`` words or is the whole item if
    that is shorter.

    Defined cases: null texts are empty; items of under ``least_words`` words
    never match; rows with a null ``item_id`` are left out; documents with a
    null id are searched and keep the null; repeated rows count once; empty
    tables give no rows; further columns are ignored. ``folder`` is a new
    folder on shared storage.
    """
    spark = documents.sparkSession

    @F.pandas_udf("array<long>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_hashes(t).view(np.int64))

    (benchmark.where("item_id is not null")
     .select(F.col("item_id").cast("long").alias("item"), words_of("text").alias("words"))
     .where(F.size("words") >= least_words).write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items").distinct()
    lengths = items.groupBy(F.size("words").alias("n")).count().select("n").collect()
    longest = max((r.n for r in lengths), default=0)
    seeds = seeds_for([r.n for r in lengths], least_words)
    keys = _item_seeds(items, seeds).distinct()
    shared = spark.sparkContext.broadcast(_bit_filter(keys))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of a document around seeds that the filter holds."""
        held = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py())
                places, found = [], []
                for number, seed in enumerate(seeds):
                    hashes = seed_hashes(words, seed, number)
                    low, high = _filter_places(hashes)
                    at = np.flatnonzero(_holds(held, low))
                    at = at[_holds(held, high[at]) == 1]
                    places.append(at)
                    found.append(hashes[at])
                places, found = np.concatenate(places), np.concatenate(found)
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                places, found = places[order], found[order]
                cuts = np.flatnonzero(np.diff(places) > longest) + 1
                for at, hashes in zip(np.split(places, cuts), np.split(found, cuts)):
                    low = max(0, int(at[0]) - longest)
                    stretch = words[low:int(at[-1]) + longest + 1]
                    rows.append({"doc": doc, "low": low, "words": stretch.view(np.int64),
                                 "at": at, "keys": hashes.view(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("words", pa.list_(pa.int64())),
                        ("at", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
    (documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
     .mapInArrow(candidates, "doc long, low long, words array<long>, at array<long>, "
                             "keys array<long>")
     .withColumn("stretch", F.xxhash64("doc", "low", "words"))
     .write.parquet(f"{folder}/stretches"))
    stretches = spark.read.parquet(f"{folder}/stretches")
    hits = stretches.select("stretch", "low", F.explode(F.arrays_zip("keys", "at")).alias("hit")) \
        .select("stretch", F.col("hit.keys").alias("key"),
                (F.col("hit.at") - F.col("low")).alias("doc_at"))
    aligned = hits.join(keys, "key").select(
        "stretch", "item", (F.col("doc_at") - F.col("at")).alias("shift")).distinct()

    @F.pandas_udf("start int, n_words int, n_equal int")
    def overlap(doc: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [best_overlap(d, i, s, least_similarity) for d, i, s in zip(doc, item, shift)],
            columns=["start", "n_words", "n_equal"])

    compared = (aligned.join(stretches.select("stretch", "doc", "low", "words").distinct(),
                             "stretch")
                .join(items.withColumnRenamed("words", "item_words"), "item")
                .withColumn("found", overlap("words", "item_words", "shift"))
                .where(F.col("found.n_words") >= F.least(F.lit(least_overlap),
                                                         F.size("item_words"))))
    start = F.col("found.start")
    return compared.select(
        F.col("doc").alias("doc_id"), F.col("item").alias("item_id"),
        (F.col("low") + F.col("shift") + start).alias("doc_start"),
        start.alias("item_start"), "found.n_words", "found.n_equal").distinct()


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int,
                 least_similarity: float) -> tuple[int, int, int]:
    """The longest stretch of an alignment that is similar enough.

    ``item[i]`` is aligned with ``doc[i + shift]``. Returns its start in the
    item, its length and its equal words; all zero if there is none.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if low >= high:
        return 0, 0, 0
    equal = np.asarray(item[low:high]) == np.asarray(doc[low + shift:high + shift])
    # A stretch is similar enough if its summed excess over the limit is not
    # negative; the earliest start for each end is the first prefix as low.
    sums = np.r_[0, np.cumsum(equal - least_similarity)]
    lowest = np.minimum.accumulate(sums)
    starts = np.searchsorted(-lowest, -(sums + 1e-9), "left")
    ends = np.arange(len(sums))
    best = int(np.argmax(ends - starts))
    start, end = int(starts[best]), best
    inside = np.flatnonzero(equal[start:end])
    if not len(inside):
        return 0, 0, 0
    start, end = start + int(inside[0]), start + int(inside[-1]) + 1
    return low + start, end - start, int(equal[start:end].sum())
