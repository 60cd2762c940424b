"""Packing documents into as few fixed-length sequences as possible.

Only lengths matter for a packing, so it is computed on the histogram of
lengths, which has at most one entry per length whatever the number of
documents. The documents then take the places of their length by rank.

1. Large-item matching: a sequence holds at most two documents above a third
   of its capacity. From the longest down, each is paired with the longest
   partner that still fits.
2. Smaller documents, longest first, go into the smallest gap that holds them,
   and open a new sequence only where no gap does.

A document above the capacity is cut into full pieces and one remainder, its
first piece; full pieces are sequences of their own.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circulation.llm.encoding import END_ID, encoder_of, read_spec
from circulation.llm.ranges import shard_count

# Documents numbered together in one window partition.
ROWS_PER_GROUP = 50_000


class _Bins:
    """Equal sequences: how many, and the lengths placed in each, in order.

    ``items`` is a linked list of (earlier items, length, copies).
    """

    __slots__ = ("count", "items")

    def __init__(self, count: int, items: tuple | None):
        self.count, self.items = count, items


def _match_large(counts: np.ndarray, capacity: int, add) -> None:
    """Pair documents above a third of the capacity, the longest first."""
    left = {n: int(c) for n, c in enumerate(counts) if c and 3 * n > capacity}
    lengths = sorted(left)
    while lengths:
        longest = lengths[-1]
        at = bisect.bisect_right(lengths, capacity - longest) - 1
        if at >= 0 and lengths[at] == longest and left[longest] == 1:
            at -= 1
        if at < 0:
            add(capacity - longest, _Bins(left[longest], (None, longest, 1)))
            left[longest] = 0
        elif (partner := lengths[at]) == longest:
            pairs = left[longest] // 2
            add(capacity - 2 * longest, _Bins(pairs, (None, longest, 2)))
            left[longest] -= 2 * pairs
        else:
            pairs = min(left[longest], left[partner])
            add(capacity - longest - partner, _Bins(pairs, ((None, longest, 1), partner, 1)))
            left[longest] -= pairs
            left[partner] -= pairs
            if not left[partner]:
                lengths.pop(at)
        if not left[longest]:
            lengths.pop()


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Places for ``counts[n]`` documents of each length ``n`` up to ``capacity``.

    Each entry (length, first rank, first sequence, sequences, copies, offset)
    gives the documents of a length from a rank on their places: ``copies`` of
    them side by side from ``offset`` on in each of so many sequences.
    """
    gaps: list[int] = []
    groups: dict[int, list[_Bins]] = {}

    def add(gap: int, bins: _Bins) -> None:
        if gap not in groups:
            groups[gap] = []
            bisect.insort(gaps, gap)
        groups[gap].append(bins)

    _match_large(counts, capacity, add)
    for length in range(capacity // 3, 0, -1):
        left = int(counts[length]) if length < len(counts) else 0
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                full, rest = divmod(left, each)
                if full:
                    add(capacity - each * length, _Bins(full, (None, length, each)))
                if rest:
                    add(capacity - rest * length, _Bins(1, (None, length, rest)))
                break
            gap = gaps[at]
            bins = groups[gap].pop()
            if not groups[gap]:
                del groups[gap], gaps[at]
            each = gap // length
            full = min(bins.count, left // each)
            rest = min(left - full * each, each) if full < bins.count else 0
            if full:
                add(gap - each * length, _Bins(full, (bins.items, length, each)))
            if rest:
                add(gap - rest * length, _Bins(1, (bins.items, length, rest)))
            unused = bins.count - full - (1 if rest else 0)
            if unused:
                add(gap, _Bins(unused, bins.items))
            left -= full * each + rest
    ranks: dict[int, int] = {}
    plan, sequence = [], 0
    for gap in gaps:
        for bins in groups[gap]:
            items, chain = bins.items, []
            while items:
                items, length, copies = items
                chain.append((length, copies))
            offset = 0
            for length, copies in reversed(chain):
                rank = ranks.get(length, 0)
                plan.append((length, rank, sequence, bins.count, copies, offset))
                ranks[length] = rank + bins.count * copies
                offset += length * copies
            sequence += bins.count
    return sorted(plan)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``items(key, n_tokens, ...)`` its place.

    Adds ``first_length``, the length of its first piece, with that piece's
    ``sequence_id`` and ``offset``; and ``full_sequence_id``, the sequence of
    the next piece, which the pieces after it follow one by one. Every row has
    at least one token, its end id.

    ``items`` is read several times, so pass a written table. Keys may repeat
    or be null. Columns named like the added ones are replaced.
    """
    groups = shard_count(items.count(), ROWS_PER_GROUP)
    placed = (items
              .withColumn("_full", F.expr(f"(n_tokens - 1) div {capacity}"))
              .withColumn("first_length", (F.col("n_tokens") - F.col("_full") * capacity)
                          .cast("int"))
              .withColumn("_group", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int"))
              .withColumn("_tie", F.xxhash64(*items.columns)))
    sums = placed.groupBy("first_length", "_group").agg(
        F.count("*").alias("_rows"), F.sum("_full").alias("_pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sums.groupBy("first_length").agg(F.sum("_rows").alias("n")).collect():
        counts[row.first_length] = row.n
    plan = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 6)
    sequences = int((plan[:, 2] + plan[:, 3]).max(initial=0))

    # Ranks run on over the groups: where each group starts, then the rank in it.
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.groupBy("_group").agg(F.sum("_pieces").alias("_pieces")).select(
        "_group", F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_first_piece"))
    ranks = sums.select("first_length", "_group", F.coalesce(
        F.sum("_rows").over(earlier.partitionBy("first_length")), F.lit(0)).alias("_first_rank"))
    inside = Window.partitionBy("_group").orderBy("key", "_tie")
    rank = F.row_number().over(
        Window.partitionBy("_group", "first_length").orderBy("key", "_tie")) - 1
    pieces = F.coalesce(F.sum("_full").over(
        inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shared = items.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        keys = (plan[:, 0] << 44) + plan[:, 1]
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        found = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
        sequence, copy = np.divmod(rank - found[:, 1], found[:, 4])
        return pd.DataFrame({"sequence_id": found[:, 2] + sequence,
                             "offset": found[:, 5] + copy * length})

    numbered = (placed.repartition("_group")
                .withColumn("_rank", rank).withColumn("_piece", pieces)
                .join(ranks, ["first_length", "_group"]).join(starts, "_group")
                .withColumn("_place", place("first_length", F.col("_first_rank") + F.col("_rank"))))
    kept = [c for c in items.columns
            if c not in ("first_length", "sequence_id", "offset", "full_sequence_id")]
    return numbered.select(
        *kept, "first_length", "_place.sequence_id", "_place.offset",
        (F.lit(sequences) + F.col("_first_piece") + F.col("_piece")).alias("full_sequence_id"))


def encode_pieces(documents: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    """``key, n_tokens, checksums`` of every whole text of ``documents(doc_id, text)``.

    ``checksums`` has the CRC-32 of each piece's ids (little-endian unsigned
    32-bit integers), so that pieces can be told apart without their ids.
    """
    spec = documents.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            lengths, checksums = [], []
            texts = (text.as_py() for text in batch.column("text"))
            for ids in encoder.encode_all(texts):
                ids = memoryview(ids + end)
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                cuts = [0, *range(first, n + 1, capacity)]
                lengths.append(n)
                checksums.append([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("doc_id").cast(pa.int64()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "checksums": pa.array(checksums, pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(
        encode, "key long, n_tokens long, checksums array<long>")


def pack_documents(documents: DataFrame, folder: str, tokenizer: str,
                   capacity: int = 2048) -> DataFrame:
    """Pack whole documents; one row per piece.

    ``documents`` has ``doc_id`` and ``text`` (null: empty); further columns
    are ignored, repeated ids are packed as separate documents, and an empty
    table gives no pieces. ``folder`` is a new folder on shared storage for the
    encoded lengths. Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.
    """
    spark = documents.sparkSession
    encode_pieces(documents, capacity, tokenizer).write.parquet(folder)
    placed = pack(spark.read.parquet(folder), capacity)
    first = F.col("piece") == 0
    return (placed.select("*", F.posexplode("checksums").alias("piece", "ids_crc32"))
            .select(F.col("key").alias("doc_id"), "piece",
                    F.when(first, F.lit(0)).otherwise(
                        F.col("first_length") + (F.col("piece") - 1) * capacity)
                    .cast("long").alias("start"),
                    F.when(first, F.col("first_length")).otherwise(capacity)
                    .cast("long").alias("length"),
                    "ids_crc32",
                    F.when(first, F.col("sequence_id")).otherwise(
                        F.col("full_sequence_id") + F.col("piece") - 1).alias("sequence_id"),
                    F.when(first, F.col("offset")).otherwise(0).cast("long").alias("offset")))
