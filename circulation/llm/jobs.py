"""Corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``.

Files and intermediate tables go to new folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.llm import decontaminate, exact, packing, phrases, quality, rules, simhash
from circulation.llm import tokenids, toxicity, unigram, warc
from circulation.llm.encoding import tokenizer_file
from circulation.llm.labels import fold
from circulation.session import new_folder, use_utc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each one as read back."""
    folder = new_folder(spark, "token-ids")
    tokenids.write_token_ids(_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return tokenids.read_token_ids(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in a document."""
    return decontaminate.find_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
        new_folder(spark, "overlaps"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.count_tokens(_table(spark, tables_dir, "documents"),
                                unigram.load_vocabulary(path))


def _scored(documents: DataFrame, score, held_out, threshold: float) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                            score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the labels is never learned from."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(documents.where(~held_out), labels.where(~held_out),
                                    new_folder(spark, "toxicity"))
    return _scored(documents, model.score(F.col("text")), held_out, 0.7)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"),
                                   new_folder(spark, "simhash")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  new_folder(spark, "packing"), tokenizer_file())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fifth of the labels is never learned from."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train_quality(documents, labels.where(~held_out))
    return _scored(documents, model.score(F.col("text")), held_out, 0.3)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC files and report each record as read back."""
    folder = new_folder(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    documents = _table(spark, tables_dir, "documents")
    model = rules.fit_rules(documents, _table(spark, tables_dir, "labels"))
    return model.judge(rules.with_statistics(documents))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.mark_duplicates(_table(spark, tables_dir, "documents"),
                                 new_folder(spark, "exact")).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    counted = phrases.frequent_phrases(_table(spark, tables_dir, "documents"),
                                       new_folder(spark, "phrases"))
    return phrases.top_collocations(phrases.score_collocations(counted))
