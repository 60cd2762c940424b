"""Exact duplicates: texts that are identical apart from white space.

Copies are merged in three steps, each of which compares whole texts. Every
task first merges the copies it holds; what is left is shuffled by digest and
salt, so that a text with very many copies is merged by several tasks; and the
winners of the salts are merged by digest. No step sees more than one row per
task or salt of a text, however often it occurs.

The winner then travels back the same way: it is sent to the salts that hold
its copies and joined there, which splits a large group of rows as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALTS = 64
_SPACE = b" \t\n\x0b\x0c\r"


def digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _normalised(documents: DataFrame, with_content: bool) -> DataFrame:
    """``doc_id, length, digest, salt`` of every row, and the text without white space."""
    hashed = digest

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            contents = [text.encode().translate(None, _SPACE) for text in texts]
            columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                       pa.array(map(hashed, contents), pa.binary())]
            names = ["doc_id", "length", "digest"]
            if with_content:
                columns.append(pa.array(contents, pa.binary()))
                names.append("content")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select("doc_id", "text")
    fields = [rows.schema["doc_id"], T.StructField("length", T.LongType()),
              T.StructField("digest", T.BinaryType())]
    if with_content:
        fields.append(T.StructField("content", T.BinaryType()))
    return rows.mapInArrow(compute, T.StructType(fields)).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per different text: ``digest, best, group_size, salts``.

    ``best`` is the row that stays, as a struct that sorts first: most code
    points, then smallest id (a missing id last). ``salts`` names the salts
    that hold copies. Should two different texts ever share a digest, the job
    stops instead of taking them for copies.
    """
    best = F.min(F.struct((-F.col("length")).alias("shortness"),
                          F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    salted = _normalised(documents, True).groupBy("digest", "salt", "content").agg(
        best.alias("best"), F.count("*").alias("copies"))
    merged = salted.repartition("digest").groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("copies").alias("group_size"),
        F.collect_set("salt").alias("salts"))
    texts = merged.groupBy("digest").agg(
        F.count("*").alias("texts"), F.first("best").alias("best"),
        F.first("group_size").alias("group_size"), F.first("salts").alias("salts"))
    clash = F.raise_error(F.lit("two different texts share a digest"))
    return texts.select("digest", "best", "salts", F.when(
        F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("long")).alias("group_size"))


def mark_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row of ``documents``.

    Texts are equal if they are identical once space, tab, line feed, vertical
    tab, form feed and carriage return are deleted; ``digest`` is the SHA-256 of
    what is left. Of equal texts the row with the most code points stays, then
    that with the smallest id.

    Defined cases: a null text counts as empty, and all texts without other
    characters are equal; a row without an id stays only if no copy has one; of
    rows that agree in id and length with the one that stays, exactly one is
    ``kept``; an empty table gives an empty result; further columns are ignored.
    ``folder`` is a new folder on shared storage for the result.
    """
    spark = documents.sparkSession
    winners = distinct_texts(documents).select(
        "digest", "best", "group_size", F.explode("salts").alias("salt"))
    same = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (
        F.col("length") == -F.col("best.shortness"))
    _normalised(documents, False).join(winners, ["digest", "salt"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", same.alias("kept"), "digest",
        F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    repeated = rows.where("kept").groupBy("digest").agg(
        F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1").drop("n")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "digest", "left").withColumn(
            "kept", F.col("kept") & (F.col("first").isNull() | (F.col("row") == F.col("first"))))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "digest")
