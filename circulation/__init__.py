"""Spark jobs for a school library's lending data.

The package computes due reports and lending statistics over the ``books``
and ``loans`` tables, applies catalogue changes, new loans and returns in
bulk from request logs (batch or Structured Streaming), and moves the tables
between Parquet and a relational database over JDBC.

Layout:

* ``schemas``     declared table schemas, applied on every read
* ``session``     session settings and the shared work folder
* ``sources``     Parquet and JDBC readers and writers, versioned folders
* ``functions``   Column expressions: time arithmetic, prices, text keys
* ``operators``   DataFrame-to-DataFrame building blocks (validation,
                  id assignment, table changes, mixed request logs)
* ``plans``       reports and analyses built from the operators
* ``streaming``   Structured Streaming jobs over the request logs
* ``jobs``        runnable jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
