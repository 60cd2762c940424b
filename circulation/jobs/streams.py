"""Streaming jobs run over a tables folder until every row has arrived.

Each job reads its request log as a file stream, runs to completion with an
``availableNow`` trigger (the same code runs continuously with another
trigger), and returns the state it left: outcomes or the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation import schemas
from circulation.jobs.common import Tables
from circulation.session import new_folder
from circulation.sources.sinks import is_folder
from circulation.streaming import jobs as sj


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The request log ``name``, stored as a single Parquet file or as a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return sj.read_log_stream(spark, path, schemas.TABLES[name])
    # A file stream reads folders only.
    return sj.read_log_stream(spark, tables_dir, schemas.TABLES[name],
                              file_glob=f"{name}.parquet")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the mixed request log applied as a stream."""
    t = Tables(spark, tables_dir)
    root = new_folder(spark, "stream_commands")
    _finish(sj.stream_commands(spark, _log(spark, tables_dir, "commands"), t.books, t.all_loans,
                               f"{root}/state", f"{root}/checkpoint"))
    return sj.read_state_outcomes(spark, f"{root}/state", schemas.COMMAND_OUTCOMES)


def stream_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table kept current by the return-request stream."""
    t = Tables(spark, tables_dir)
    root = new_folder(spark, "stream_returns")
    _finish(sj.stream_returns(spark, _log(spark, tables_dir, "return_requests"), t.all_loans,
                              f"{root}/state", f"{root}/checkpoint"))
    return sj.read_state_table(spark, f"{root}/state", "loans", schemas.LOANS)


def stream_loan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the new-loan request stream."""
    t = Tables(spark, tables_dir)
    root = new_folder(spark, "stream_loan_requests")
    _finish(sj.stream_loan_requests(spark, _log(spark, tables_dir, "loan_requests"), t.all_loans,
                                    f"{root}/state", f"{root}/checkpoint"))
    return sj.read_state_outcomes(spark, f"{root}/state", schemas.OUTCOMES)


def stream_dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of the mixed log forwarded once."""
    Tables(spark, tables_dir)
    root = new_folder(spark, "stream_dedupe")
    _finish(sj.stream_dedupe(spark, _log(spark, tables_dir, "commands"), f"{root}/out",
                             f"{root}/checkpoint"))
    return spark.read.schema(schemas.COMMANDS).parquet(f"{root}/out")


def request_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour and op, counted from the mixed log as a stream."""
    Tables(spark, tables_dir)
    root = new_folder(spark, "request_volume")
    _finish(sj.request_volume(spark, _log(spark, tables_dir, "commands"), f"{root}/state",
                              f"{root}/checkpoint"))
    return sj.read_request_volume(spark, f"{root}/state")


def stream_overdue_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for loans that become overdue as the mixed request log streams in."""
    t = Tables(spark, tables_dir)
    root = new_folder(spark, "stream_overdue_alerts")
    _finish(sj.stream_overdue_alerts(spark, _log(spark, tables_dir, "commands"), t.all_loans,
                                     f"{root}/state", f"{root}/checkpoint"))
    return sj.read_alerts(spark, f"{root}/state")
