"""Corpus stages: each takes documents and returns those that stay, unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm import decontaminate, quality, rules, simhash


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Documents that the quality classifier scores at least ``threshold``."""
    model = quality.train_quality(documents, labels)
    return documents.where(model.score(F.col("text")) >= threshold)


def regular_documents(documents: DataFrame, labels: DataFrame, examples: DataFrame) -> DataFrame:
    """Documents that pass the quality rules.

    The rules learn from the labelled ones of ``examples(doc_id, text)``, which
    must not be filtered by quality: without bad ones they would reject nothing.
    """
    return documents.where(rules.fit_rules(examples, labels).keeps(F.col("text")))


def distinct_documents(documents: DataFrame, folder: str, shingle_words: int = 3,
                       radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Only texts decide which rows are copies. Rows that share an id but not
    their text are different documents, and so are rows without an id, which
    stay only if no copy has one.
    """
    # Ids can be missing or repeated; with its text's digest a row is told apart
    # from all but its exact copies.
    keyed = documents.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest")))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"),
                                     folder, shingle_words, radius)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key")).distinct()
    kept = keyed.join(copies, "_key", "left_anti")
    repeated = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).count()
                .where("count > 1").select("_key"))
    if repeated.isEmpty():
        return kept.select(*documents.columns)
    return kept.join(repeated, "_key", "left_anti").select(*documents.columns).union(
        kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        .select(*documents.columns))


def uncontaminated_documents(documents: DataFrame, benchmark: DataFrame,
                             folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item.

    Each text is judged by itself, whatever its row's id: texts are told apart
    by a 64-bit hash.
    """
    keyed = documents.withColumn("_text", F.xxhash64("text"))
    found = decontaminate.find_overlaps(
        keyed.select(F.col("_text").alias("doc_id"), "text"), benchmark, folder).select(
        F.col("doc_id").alias("_text")).distinct()
    return keyed.join(found, "_text", "left_anti").select(*documents.columns)
