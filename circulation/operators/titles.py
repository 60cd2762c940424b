"""One spelling for titles that differ only in case, spacing or Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.textkeys import with_title_key
from circulation.operators.joins import sized_for_broadcast


def chosen_spellings(books: DataFrame, loans: DataFrame) -> DataFrame:
    """``old_title, new_title`` of every text that gives way to another spelling.

    Of the texts with one title key, the one that most books carry stays, then the
    one that most loans carry, then the first in code point order. Rows are counted
    per text before anything is keyed, so a title with a large share of the loans
    costs one row.
    """
    none, one = F.lit(0), F.lit(1)
    texts = books.select("title", one.alias("books"), none.alias("loans")).unionByName(
        loans.select(F.col("book_title").alias("title"), none.alias("books"), one.alias("loans")))
    counts = with_title_key(
        texts.where("title is not null").groupBy("title").agg(
            F.sum("books").alias("books"), F.sum("loans").alias("loans")), "title", "_key")
    best = counts.groupBy("_key").agg(
        F.min(F.struct((-F.col("books")).alias("b"), (-F.col("loans")).alias("l"), "title")).alias("_best"))
    return counts.join(best, "_key").select(
        F.col("title").alias("old_title"), F.col("_best.title").alias("new_title")) \
        .where("old_title <> new_title")


def respelled(table: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``table`` with the texts of ``column`` replaced as ``spellings`` says."""
    return table.join(sized_for_broadcast(spellings), table[column] == F.col("old_title"), "left") \
        .withColumn(column, F.coalesce("new_title", column)).select(*table.columns)


def title_changes(table: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``id, old_title, new_title`` of the rows that ``respelled`` changes."""
    return table.select("id", F.col(column).alias("old_title")).join(
        sized_for_broadcast(spellings), "old_title").select("id", "old_title", "new_title")
