"""From raw documents to packed training sequences.

Stages run in order. Each gets the documents the one before it kept, as a
written table, and a folder with the further tables it needs. All but the last
return documents with their columns unchanged; the last returns the place of
every piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation.llm import filters
from circulation.llm.encoding import tokenizer_file
from circulation.llm.packing import pack_documents
from circulation.session import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return filters.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_regular(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return filters.regular_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"),
                                     spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return filters.distinct_documents(docs, new_folder(spark, "near-duplicates"),
                                      shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return filters.uncontaminated_documents(
        docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), new_folder(spark, "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, new_folder(spark, "packed"), tokenizer_file(), capacity=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written before the next."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
