"""Word phrases that occur together often, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, round and round. A
scan counts phrases of all lengths at once: words from the start, and a longer
phrase as soon as both phrases that it extends by one word have reached the
threshold. Each phrase is counted for one full cycle, so that every shard has
contributed to it once; counting ends when no phrase is left to count.

Tasks learn what is frequent from a bitmap of hashes. Phrases that share a bit
with a frequent one are counted too early or in vain, also for exactly one
cycle, and never change a result. The bitmap has a fixed size: if it fills up,
more is counted, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 4
BITMAP_BITS = 1 << 26
NO_LANGUAGE = "und"
# Words of a task that are counted at a time.
_CHUNK_WORDS = 4_000_000
# Punctuation and line ends part phrases; a tab parts words as a space does.
_MARKS = b".,;:!?\n\x0b\x0c\r"
_PARTS = bytes.maketrans(_MARKS + b"\t", b"\n" * len(_MARKS) + b" ")
# Stands for a break among the words: no UTF-8 text holds this byte.
_BREAK = b"\xff"
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Spark's bitmap functions keep this many bits in a row.
_ROW_BITS = 32768


def split_words(text: str) -> list[bytes]:
    """Words of a text in order, A-Z lower-cased, with a break mark between pieces."""
    return text.encode().lower().translate(_PARTS).replace(b"\n", b" " + _BREAK + b" ").split()


class _Words(dict):
    """Numbers of words by first appearance; the break mark is 0."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _extend(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases one word longer."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIX + word
    return mixed ^ (mixed >> np.uint64(32))


def phrase_hashes(langs: list[str], phrases: list[str]) -> np.ndarray:
    """Hashes of phrases, equal to those that tasks compute while they count."""
    words = [phrase.encode().split(b" ") for phrase in phrases]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    seeds = {lang: _seed(lang) for lang in set(langs)}
    hashes = np.zeros(len(words), np.uint64)
    for i in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > i)
        word = np.fromiter((xxhash.xxh64_intdigest(words[row][i], seeds[langs[row]])
                            for row in rows), np.uint64, len(rows))
        hashes[rows] = _extend(hashes[rows], word) if i else word
    return hashes


def _seed(lang: str) -> int:
    return xxhash.xxh32_intdigest(lang.encode())


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes >> np.uint64(8)) % np.uint64(bits)).astype(np.int64)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes, bitmap.size * 8)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def count_phrases(lang: str, words: _Words, numbers: np.ndarray, now: np.ndarray,
                  before: np.ndarray, count_words: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of one chunk of text that are being counted.

    ``now`` and ``before`` are the frequent phrases as known at this scan and
    one full cycle ago. A phrase is counted if both its parts are frequent now
    and were not then. Single words are counted if ``count_words``, and the
    empty phrase then counts all words.
    """
    texts = pa.array([b"" if word == _BREAK else word for word in words], pa.binary())
    seed = _seed(lang)
    by_word = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64,
                          len(words))

    def batch(columns: list[pa.Array], counts: np.ndarray) -> pa.RecordBatch:
        phrase = columns[0] if len(columns) == 1 else pc.binary_join_element_wise(*columns, b" ")
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), phrase.cast(pa.string()),
             pa.array(counts.astype(np.int64))], ["lang", "phrase", "n"])

    if count_words:
        counts = np.bincount(numbers, minlength=len(words))
        counts[0] = np.count_nonzero(numbers)
        yield batch([texts], counts)
    # Positions where a phrase of the current length starts, its hash, and
    # whether it is and was frequent.
    at = np.flatnonzero(numbers)
    hashes = by_word[numbers[at]]
    is_now, was = _has(now, by_word)[numbers[at]], _has(before, by_word)[numbers[at]]
    for size in range(2, LONGEST + 1):
        # Where one frequent phrase starts right after another, they make a longer one.
        following = np.flatnonzero((at[1:] == at[:-1] + 1) & is_now[1:] & is_now[:-1])
        done = was[following] & was[following + 1]
        at, hashes = at[following], hashes[following]
        if not len(at):
            return
        counted = at[~done]
        if len(counted):
            codes = numbers[counted]
            for i in range(1, size):
                if i > 1:
                    codes = np.unique(codes, return_inverse=True)[1]
                codes = codes * len(words) + numbers[counted + i]
            _, first, counts = np.unique(codes, return_index=True, return_counts=True)
            yield batch([texts.take(pa.array(numbers[counted[first] + i])) for i in range(size)],
                        counts)
        hashes = _extend(hashes, by_word[numbers[at + size - 1]])
        is_now, was = _has(now, hashes), done & _has(before, hashes)


def _scan(shard: DataFrame, now: np.ndarray, before: np.ndarray, count_words: bool) -> DataFrame:
    """``lang, phrase, n`` of the phrases being counted, combined within tasks."""
    context = shard.sparkSession.sparkContext
    known = context.broadcast((now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, tuple[_Words, list[np.ndarray]]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, (words, parts) in chunks.items():
                yield from count_phrases(lang, words, np.concatenate(parts), *known.value,
                                         count_words)
            chunks.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words, parts = chunks.setdefault(lang, (_Words(), []))
                found = split_words(text.as_py())
                found.append(_BREAK)
                parts.append(np.fromiter(map(words.__getitem__, found), np.int64, len(found)))
                held += len(found)
                if held > _CHUNK_WORDS:
                    yield from flush()
                    held = 0
        yield from flush()

    return shard.mapInArrow(count, "lang string, phrase string, n long")


def _frequent_bits(frequent: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the hashes of ``frequent(lang, phrase)``, of ``bits`` bits at most."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = phrase_hashes(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(_slots(hashes, bits))], ["slot"])

    rows = (frequent.select("lang", "phrase").mapInArrow(place, "slot long")
            .groupBy(F.floor(F.col("slot") / _ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _ROW_BITS).alias("bits")).collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in rows:
        start = row["row"] * _ROW_BITS // 8
        bitmap[start:start + _ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)[:bits // 8]
    return bitmap


def frequent_phrases(documents: DataFrame, folder: str, threshold: int = 30, shards: int = 2,
                     bits: int = BITMAP_BITS) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to four words found ``threshold`` times.

    Words are what spaces and tabs part, with A-Z lower-cased; no phrase goes
    past punctuation (``.,;:!?``) or a line end. Overlapping occurrences count.
    The empty phrase counts all words of a language that has ``threshold``.

    Defined cases: a null language is ``und``; null and empty texts hold no
    phrase; repeated rows count each time; an empty table gives an empty result;
    further columns are ignored. ``folder`` is a new folder on shared storage.
    """
    spark = documents.sparkSession
    (documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text",
                      (F.monotonically_increasing_id() % shards).alias("shard"))
     .where("text <> ''").write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    schema = "lang string, phrase string, n long, since int, done boolean"
    # What was frequent at the start of each scan of the last cycle.
    known = [np.zeros(bits // 8, np.uint8)] * (shards + 1)
    pending, number = None, 0
    while number <= shards or not np.array_equal(known[-1], known[0]):
        found = _scan(texts.where(F.col("shard") == number % shards).select("lang", "text"),
                      known[-1], known[0], number < shards).withColumn("since", F.lit(number))
        if pending is not None:
            found = found.union(pending)
        # A phrase may have been counted for some scans before it was first found.
        done = F.col("since") <= number - shards + 1
        path = f"{folder}/scans/scan={number}"
        (found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
         .where((F.col("n") >= threshold) | ~done).withColumn("done", done)
         .write.partitionBy("done").parquet(path))
        scanned = spark.read.schema(schema).parquet(path)
        pending = scanned.where("not done").drop("done")
        parts = scanned.where((F.col("n") >= threshold) & (F.col("phrase") != "")
                              & (F.size(F.split("phrase", " ")) < LONGEST))
        known = [*known[1:], known[-1] | _frequent_bits(parts, bits)]
        number += 1
    counted = spark.read.schema(schema).parquet(f"{folder}/scans").where("done")
    return counted.select("lang", "phrase", "n").union(
        pending.where(F.col("n") >= threshold).select("lang", "phrase", "n"))


def score_collocations(counted: DataFrame, threshold: int = 30) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two words and more.

    ``counted`` comes from ``frequent_phrases``. A phrase is cut in two where
    that says least for it: the score of a cut is ``2000000 * a / (l + r)``,
    rounded down, with ``a`` the count of the phrase and ``l`` and ``r`` those of
    its parts; ``n`` counts the language's words. Left out are phrases of which
    at least four fifths occur inside one longer phrase.
    """
    size = F.size(F.split("phrase", " "))
    phrases = counted.where((F.col("phrase") != "") & (F.col("n") >= threshold)).select(
        "lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a")).where(size > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side),
                                        F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))"
                   " div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where(F.size("words") > 2).select(
        "lang", "words", F.col("a").alias("outer"),
        F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")).select(
        "lang", "words", "outer", "length", F.explode(
            F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")).select(
        "lang", part(F.col("start"), F.col("length")).alias("phrase"), "outer")
    covering = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    exact = "decimal(20,0)"
    covered = F.col("outer").cast(exact) * 100 >= F.col("a").cast(exact) * 80
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (scored.join(covering, ["lang", "phrase"], "left")
            .where(F.col("outer").isNull() | ~covered).join(totals, "lang").select(
                "lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def top_collocations(scored: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` phrases of each language, with their ``rank`` from 1.

    Higher scores come first, then more frequent phrases, then UTF-8 order.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Cut parts of a language first, so that no task ranks all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256)).alias("part")
    within = scored.select("*", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return (within.where(F.col("rank") <= limit).drop("part")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= limit)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
