"""Runnable jobs over a folder of lending tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per name (``books.parquet``, ``loans.parquet``, ...), and
returns a DataFrame. Jobs that change tables first write their results to a
new folder under the session's work root and return what they wrote.
"""
