"""Streaming jobs that keep the lending tables current as requests arrive.

Each reads a request log as a file stream and applies every micro-batch
with the same operators as the batch jobs, so the final state after all rows
have arrived equals the batch result for any split into micro-batches, a
micro-batch run twice, or a stop and restart (progress is in the stream's
checkpoint, state in versioned folders; see ``state``).

Uniqueness of student numbers never expires, so it cannot rely on a
watermark: the loans table itself is the state that later batches check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circulation.operators import alerts, changes, commands
from circulation.schemas import ALERTS, BOOKS
from circulation.session import use_utc
from circulation.sources.sinks import complete_folders, mark_complete, read_marker
from circulation.streaming import state


def read_log_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """A request log folder as a stream of Parquet files.

    By default a micro-batch takes all waiting files, in whatever order they
    were written. ``files_per_batch`` takes them by modification time; files
    must then have been written in ``seq`` order at distinct times.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _keep_state(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, initial, step,
                available_now: bool, late: str, added=()) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        state.run_batch(spark, target, batch, batch_id, initial, step,
                        state.stream_id(spark, checkpoint), late, added)

    return _start(stream, process, checkpoint, available_now)


def _new_keys(loans: DataFrame) -> DataFrame:
    """Keys of student numbers, kept so that no batch keys the stored loans again."""
    return changes.stored_roll_keys(loans)


def stream_commands(spark: SparkSession, stream: DataFrame, books: DataFrame, loans: DataFrame,
                    target: str, checkpoint: str, available_now: bool = True,
                    late: str = state.STOP) -> StreamingQuery:
    """Apply a stream of mixed requests; each batch writes books, loans, outcomes.

    ``late`` says what happens to a request that arrives after a later one was
    answered: ``"stop"`` the stream or ``"refuse"`` the request.
    """
    use_utc(spark)

    def initial():
        return {"books": books, "loans": loans, "roll_keys": _new_keys(loans)}, {
            "last_book_id": changes.greatest_id(books),
            "last_loan_id": changes.greatest_id(loans)}

    def step(tables, requests, marker, materialize):
        result = commands.apply_commands(
            tables["books"], tables["loans"], requests, marker["last_book_id"],
            marker["last_loan_id"], stage=materialize, roll_keys=tables["roll_keys"])
        ids = result.last_ids.first().asDict()
        return {"books": result.books, "loans": result.loans, "outcomes": result.outcomes,
                "roll_keys": _new_keys(_created(result))}, ids

    return _keep_state(spark, stream, target, checkpoint, initial, step, available_now, late,
                       ["roll_keys"])


def _created(result: commands.CommandResult) -> DataFrame:
    """Requests that created a loan, with its id."""
    return result.decisions.where("op = 'add_loan' and error is null")


def stream_returns(spark: SparkSession, stream: DataFrame, loans: DataFrame, target: str,
                   checkpoint: str, available_now: bool = True,
                   late: str = state.STOP) -> StreamingQuery:
    """Apply a stream of return requests; each batch writes loans and outcomes."""
    use_utc(spark)

    def initial():
        return {"loans": loans}, {}

    def step(tables, requests, marker, materialize):
        new_loans, outcomes = changes.return_loans(tables["loans"], requests, stage=materialize)
        return {"loans": new_loans, "outcomes": outcomes}, {}

    return _keep_state(spark, stream, target, checkpoint, initial, step, available_now, late)


def stream_loan_requests(spark: SparkSession, stream: DataFrame, loans: DataFrame, target: str,
                         checkpoint: str, available_now: bool = True,
                         late: str = state.STOP) -> StreamingQuery:
    """Accept or reject new-loan requests as they arrive, ids carried across batches."""
    use_utc(spark)

    def initial():
        return {"loans": loans, "roll_keys": _new_keys(loans)}, {
            "last_loan_id": changes.greatest_id(loans)}

    def step(tables, requests, marker, materialize):
        new_loans, outcomes = changes.add_loans(
            tables["loans"], requests, marker["last_loan_id"], stage=materialize,
            roll_keys=tables["roll_keys"])
        outcomes = materialize(outcomes)
        accepted = outcomes.agg(F.max("id")).first()[0]
        last = max(int(marker["last_loan_id"]), int(accepted or 0))
        keys = _new_keys(requests.join(outcomes.where("status = 'success'"), "seq", "left_semi"))
        return {"loans": new_loans, "outcomes": outcomes, "roll_keys": keys}, {"last_loan_id": last}

    return _keep_state(spark, stream, target, checkpoint, initial, step, available_now, late,
                       ["roll_keys"])


def stream_overdue_alerts(spark: SparkSession, stream: DataFrame, loans: DataFrame, target: str,
                          checkpoint: str, available_now: bool = True,
                          late: str = state.STOP) -> StreamingQuery:
    """Alert once for each loan that becomes overdue, while mixed requests stream in.

    The clock is the greatest receipt time so far. ``read_alerts`` gives the
    alerts: each names the request that brought the clock to the loan's overdue
    moment while it was still out. The loans kept here are those that later
    requests may return or repeat; a loan whose moment has passed is never
    looked at again, because the marker keeps the clock.
    """
    use_utc(spark)
    loan_ops = ("add_loan", "return_loan")

    def initial():
        return {"loans": loans, "roll_keys": _new_keys(loans)}, {
            "last_loan_id": changes.greatest_id(loans)}

    def step(tables, requests, marker, materialize):
        no_books = spark.createDataFrame([], BOOKS)
        result = commands.apply_commands(
            no_books, tables["loans"], requests.where(F.col("op").isin(*loan_ops)), 0,
            marker["last_loan_id"], stage=materialize, roll_keys=tables["roll_keys"])
        created = _created(result)
        clock = marker.get("clock")
        found = alerts.overdue_alerts(
            tables["loans"], created.select("id", "name", "roll_no", "book_title", "ts", "seq"),
            result.decisions.where("op = 'return_loan' and error is null").select("id", "seq"),
            requests.select("seq", "ts"), clock)
        latest = requests.agg(F.max(F.unix_micros("ts"))).first()[0]
        return {"loans": result.loans, "alerts": found, "roll_keys": _new_keys(created),
                "outcomes": requests.select("seq", "op")}, {
            "last_loan_id": result.last_ids.first()["last_loan_id"],
            "clock": max((t for t in (clock, latest) if t is not None), default=None)}

    def empty_alerts():
        tables, marker = initial()
        return tables | {"alerts": spark.createDataFrame([], ALERTS)}, marker

    return _keep_state(spark, stream, target, checkpoint, empty_alerts, step, available_now, late,
                       ["roll_keys", "alerts"])


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Alerts of every completed micro-batch."""
    folders = complete_folders(spark, target, state.PREFIX)
    if not folders:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(*[f"{f}/alerts" for f in folders])


def stream_dedupe(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Forward each request once, whatever batch its copies arrive in.

    Streaming ``dropDuplicates`` on ``seq`` keeps the seen keys in the state
    store (checkpointed with the stream), and the file sink commits each batch
    exactly once, so a restart neither loses nor repeats a request.
    """
    use_utc(spark)
    writer = stream.dropDuplicates(["seq"]).writeStream.format("parquet") \
        .option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def request_volume(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Requests per UTC hour and op, counting each ``seq`` once.

    Copies of requests counted in an earlier micro-batch are dropped by their
    ``seq``, so rows may arrive in any order and as late as they like. Each
    micro-batch writes its own counts; ``read_request_volume`` adds them up.
    """
    use_utc(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        source = state.stream_id(spark, checkpoint)
        folder, earlier, complete = state.place_batch(spark, target, source, batch_id)
        if complete:
            return
        answered = read_marker(spark, earlier[-1]).get("answered_max") if earlier else None
        state.new_requests(spark, batch.select("seq", "ts", "op"), earlier, answered) \
            .write.mode("overwrite").parquet(f"{folder}/outcomes")
        counted = spark.read.parquet(f"{folder}/outcomes")
        counted.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "op") \
            .agg(F.count(F.lit(1)).alias("requests")) \
            .write.mode("overwrite").parquet(f"{folder}/counts")
        highest = counted.agg(F.max("seq")).first()[0]
        mark_complete(spark, folder, {"batch_id": batch_id, "stream": source, "answered_max": max(
            (v for v in (answered, highest) if v is not None), default=None)})

    return _start(stream, process, checkpoint, available_now)


def read_request_volume(spark: SparkSession, target: str) -> DataFrame:
    """Requests of every hour and op over all completed micro-batches."""
    folders = complete_folders(spark, target, state.PREFIX)
    if not folders:
        return spark.createDataFrame([], "window_start timestamp, op string, requests long")
    return spark.read.parquet(*[f"{f}/counts" for f in folders]) \
        .groupBy("window_start", "op").agg(F.sum("requests").alias("requests"))


def read_state_outcomes(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Outcomes of every completed micro-batch of a stateful stream job."""
    return state.read_outcomes(spark, target, schema)


def read_state_table(spark: SparkSession, target: str, name: str, schema=None) -> DataFrame:
    """Table ``name`` from the newest complete folder."""
    folder = state.newest_complete(spark, target)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}")
