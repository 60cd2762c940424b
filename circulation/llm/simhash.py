"""Near-duplicates by SimHash fingerprints, linked through Hamming balls.

Fingerprint: 64 bits; a bit is set if it is set in over half the hashes of the
text's word shingles.

Linking: two fingerprints within the radius meet half-way. Each distinct
fingerprint emits all variants within half the radius, the variants are
shuffled, and fingerprints that emitted the same variant are candidates. An odd
radius has no integer half, but fingerprints an odd number of bits apart differ
in parity: even ones flip the smaller half and odd ones the larger. The larger
half of the differing bits then need only be sought inside one 32-bit half of
the word, since of ``2k - 1`` differing bits at least ``k`` lie in one half.

Every variant has at most a fixed number of fingerprints around it, so no
shuffle key is hot. All that emitted a variant by the smaller half lie within
the radius of each other and of the rest. Each variant therefore links its
members to one of them instead of emitting all pairs, which loses no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circulation.llm.components import UnionFind, connected_components

BITS = 64


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every shingle of ``size`` words, repeats included.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text of fewer words is one shingle, a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < size:
        words = [b" ".join(words)] if words else []
        size = 1
    shingles = words if size == 1 else list(map(b" ".join, zip(*(words[i:] for i in range(size)))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))


def majority_bits(hashes: np.ndarray) -> int:
    """The word whose bits are set in over half the hashes; 0 for none."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
    # Eight one-byte counters per word: up to 255 rows add up without a carry.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every whole text."""
    rows = documents.select("doc_id", "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [majority_bits(shingle_hashes(text.as_py(), shingle_words))
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return rows.mapInArrow(compute, T.StructType(
        [rows.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def flip_masks(radius: int) -> tuple[list[int], list[int]]:
    """Masks of the smaller half of the radius, and those that odd words add."""
    half = radius // 2
    near = [sum(1 << b for b in bits) for n in range(half + 1)
            for bits in combinations(range(BITS), n)]
    far = [] if radius % 2 == 0 else [
        sum(1 << b for b in bits) for low in (0, BITS // 2)
        for bits in combinations(range(low, low + BITS // 2), half + 1)]
    return near, far


def _signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits.

    ``distinct(fingerprint)`` has no repeats. The links of each partition are
    reduced to a spanning forest.
    """
    near, far = (_signed(m) for m in flip_masks(radius))
    half = radius // 2
    masks = F.array(*map(F.lit, near))
    if far:
        odd = F.bit_count("fingerprint") % 2 == 1
        masks = F.when(odd, F.array(*map(F.lit, near + far))).otherwise(masks)
    # Spread first: adaptive execution would leave the few bytes of the
    # fingerprints in one or two tasks, which then emit all variants.
    spread = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (distinct.repartition(spread).select("fingerprint", F.explode(masks).alias("mask"))
                .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                        "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = UnionFind()
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate(
                [rest, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
            # The last variant may go on in the next batch.
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest = rows[:, last:]
            _link_runs(rows[:, :last], half, radius, forest)
        _link_runs(rest, half, radius, forest)
        nodes, roots = forest.links()
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())],
                                         ["a", "b"])

    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(link, "a long, b long"))


def _link_runs(rows: np.ndarray, half: int, radius: int, forest: "UnionFind") -> None:
    """Link the members of each run of equal variants to one near member."""
    variant, member = rows
    same = variant[1:] == variant[:-1]
    shared = np.zeros(len(variant), bool)
    shared[1:] |= same
    shared[:-1] |= same
    variant, member = variant[shared], member[shared]
    if not len(variant):
        return
    starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    near = _bit_count(variant ^ member) <= half
    hubs = np.maximum.reduceat(np.where(near, member, np.iinfo(np.int64).min), starts)
    found = np.logical_or.reduceat(near, starts)
    sizes = np.diff(np.r_[starts, len(variant)])
    hubs, found = np.repeat(hubs, sizes), np.repeat(found, sizes)
    keep = found & (hubs != member) & (_bit_count(hubs ^ member) <= radius)
    pairs = np.unique(np.stack([member[keep], hubs[keep]]), axis=1)
    forest.union_all(*pairs.tolist())


def near_duplicates(documents: DataFrame, folder: str, shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document itself included. Ids may have any type that has an order.

    Defined cases: null and empty texts have fingerprint zero and are linked
    like any other; repeated ids give one row each; null ids keep their row and
    never become a component id, so a component of null ids alone has none; an
    empty table gives an empty result; further columns are ignored. ``folder``
    is a new folder on shared storage for the fingerprints.
    """
    spark = documents.sparkSession
    fingerprints(documents, shingle_words).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = link_fingerprints(distinct.select("fingerprint"), radius)
    roots = connected_components(links, f"{folder}/links")
    joined = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
