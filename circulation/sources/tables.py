"""Parquet scans with the declared schemas.

A scan reads whole tables; Catalyst prunes the columns a plan does not use and
pushes filters into the Parquet reader, so nothing here selects or filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet files at ``path`` with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_tables_dir(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet",
                      schemas.TABLES[name])


def scan_books(spark: SparkSession, path: str) -> DataFrame:
    """Every book, unfiltered and unordered."""
    return read_table(spark, path, schemas.BOOKS)


def scan_loans(spark: SparkSession, path: str) -> DataFrame:
    """Every loan in the current six-column schema, open or returned."""
    return read_table(spark, path, schemas.LOANS)


def scan_loans_v1(spark: SparkSession, path: str) -> DataFrame:
    """Loans stored under the older five-column schema."""
    return read_table(spark, path, schemas.LOANS_V1)


def upgrade_loans(loans: DataFrame, loans_v1: DataFrame) -> DataFrame:
    """One loans table in the current schema.

    Rows of ``loans`` are unchanged; rows of the older table keep their five
    columns and become open loans (``returned_date`` NULL). The two tables
    have disjoint ids, so a plain union neither drops nor repeats a row.
    """
    old = loans_v1.select(
        *[F.col(f.name) for f in schemas.LOANS_V1.fields],
        F.lit(None).cast("timestamp").alias("returned_date"),
    )
    return loans.select(*[f.name for f in schemas.LOANS.fields]).unionByName(old)


def stored_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``loans`` plus ``loans_v1`` read from a tables folder, current schema.

    The older files are read with the current schema, so their missing
    ``returned_date`` column comes back NULL.
    """
    base = tables_dir.rstrip("/")
    return spark.read.schema(schemas.LOANS).parquet(
        f"{base}/loans.parquet", f"{base}/loans_v1.parquet")
