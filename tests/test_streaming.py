"""Streaming jobs equal the batch jobs for any split into micro-batches,
repeated copies in later batches, a batch run twice, and a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from circulation import schemas
from circulation.jobs import streams
from circulation.jobs.common import Tables
from circulation.operators import changes
from circulation.operators.requests import distinct_requests
from circulation.streaming import jobs as sj
from circulation.streaming import state
from tests.sqlcheck import rows


def _split_log(source: str, folder: str, parts: int, copies: int = 5) -> list[str]:
    """Write the log as ``parts`` files in seq order; the last file also repeats
    a few requests of the first one (delivered again later)."""
    table = pq.read_table(source).sort_by("seq")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, copies)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        # A second apart, since streams that take single files go by this time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_batch_processed_twice_gives_same_folder(spark, tables, tmp_path):
    root = str(tmp_path / "state")
    log = tables.return_requests

    def initial():
        return {"loans": tables.all_loans}, {}

    def step(t, requests, marker, materialize):
        new_loans, outcomes = changes.return_loans(t["loans"], requests)
        return {"loans": new_loans, "outcomes": outcomes}, {}

    first = state.run_batch(spark, root, log.filter(F.col("seq") % 2 == 0), 0, initial, step)
    once = rows(spark.read.parquet(f"{first}/loans").collect())
    state.run_batch(spark, root, log.filter(F.col("seq") % 2 == 0), 0, initial, step)
    assert rows(spark.read.parquet(f"{first}/loans").collect()) == once
    state.run_batch(spark, root, log, 1, initial, step)
    final = sj.read_state_table(spark, root, "loans", schemas.LOANS)
    expected, _ = changes.return_loans(tables.all_loans, log)
    assert rows(final.collect()) == rows(expected.collect())
    answered = sj.read_state_outcomes(spark, root)
    assert answered.count() == distinct_requests(log).count()


def test_loan_request_stream_equals_batch(spark, tables, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "loan_requests.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _split_log(source, str(inbox), parts=3)
    root, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    stream = sj.read_log_stream(spark, str(inbox), schemas.LOAN_REQUESTS, files_per_batch=1)
    _run(sj.stream_loan_requests(spark, stream, tables.all_loans, root, checkpoint))
    _, expected = changes.add_loans(tables.all_loans, tables.loan_requests)
    got = sj.read_state_outcomes(spark, root, schemas.OUTCOMES)
    assert rows(got.collect()) == rows(expected.collect())


def test_dedupe_and_volume_streams(spark, tables, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "commands.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _split_log(source, str(inbox), parts=3, copies=20)
    stream = sj.read_log_stream(spark, str(inbox), schemas.COMMANDS, files_per_batch=1)
    out = str(tmp_path / "dedupe")
    _run(sj.stream_dedupe(spark, stream, out, str(tmp_path / "ck1")))
    got = spark.read.schema(schemas.COMMANDS).parquet(out)
    assert rows(got.collect()) == rows(distinct_requests(tables.commands).collect())

    stream = sj.read_log_stream(spark, str(inbox), schemas.COMMANDS, files_per_batch=1)
    root = str(tmp_path / "volume")
    _run(sj.request_volume(spark, stream, root, str(tmp_path / "ck2")))
    got = sj.read_request_volume(spark, root)
    expected = distinct_requests(tables.commands).groupBy(
        F.window("ts", "1 hour").start.alias("window_start"), "op").agg(
        F.count(F.lit(1)).alias("requests"))
    assert rows(got.collect()) == rows(expected.collect())


def test_deleted_newest_id_is_not_reused_in_a_later_batch(spark, tmp_path):
    import datetime as dt
    import decimal

    utc = dt.timezone.utc
    books = spark.createDataFrame(
        [(1, "Maps", "A", decimal.Decimal("1.00")), (2, "Rivers", "B", decimal.Decimal("2.00"))],
        schemas.BOOKS)
    loans = spark.createDataFrame([], schemas.LOANS)
    when = dt.datetime(2026, 7, 1, tzinfo=utc)

    def command(seq, op, book_id=None, title=None, author=None, price=None):
        return (seq, when, op, None, None, None, None, book_id, title, author, price)

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    arrow_schema = pa.schema([
        ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("op", pa.string()),
        ("name", pa.string()), ("roll_no", pa.string()), ("book_title", pa.string()),
        ("record_id", pa.string()), ("book_id", pa.int64()), ("title", pa.string()),
        ("author", pa.string()), ("price", pa.string())])
    for i, row in enumerate([command(1, "delete_book", book_id=2),
                             command(2, "add_book", title="Atlas", author="C", price="3")]):
        table = pa.Table.from_pylist([dict(zip(arrow_schema.names, row))], schema=arrow_schema)
        path = inbox / f"part-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    root = str(tmp_path / "state")
    stream = sj.read_log_stream(spark, str(inbox), schemas.COMMANDS, files_per_batch=1)
    _run(sj.stream_commands(spark, stream, books, loans, root, str(tmp_path / "ck")))
    assert len(state.complete_folders(spark, root)) == 2
    outcomes = {r["seq"]: (r["id"], r["status"]) for r in sj.read_state_outcomes(spark, root).collect()}
    assert outcomes == {1: (2, "success"), 2: (3, "success")}
    ids = sorted(r["id"] for r in sj.read_state_table(spark, root, "books").collect())
    assert ids == [1, 3]


def _same_time(paths):
    for path in paths:
        os.utime(path, (1_700_000_000, 1_700_000_000))


def test_streams_do_not_depend_on_file_times(spark, tables, data_root, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _same_time(_split_log(os.path.join(data_root, "sf0.001", "return_requests.parquet"),
                          str(inbox), parts=5))
    stream = sj.read_log_stream(spark, str(inbox), schemas.RETURN_REQUESTS)
    _run(sj.stream_returns(spark, stream, tables.all_loans, str(tmp_path / "s"), str(tmp_path / "c")))
    expected, _ = changes.return_loans(tables.all_loans, tables.return_requests)
    got = sj.read_state_table(spark, str(tmp_path / "s"), "loans", schemas.LOANS)
    assert rows(got.collect()) == rows(expected.collect())


def test_volume_counts_every_request_in_any_order(spark, tables, data_root, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = _split_log(os.path.join(data_root, "sf0.001", "commands.parquet"), str(inbox), parts=4)
    for i, path in enumerate(reversed(paths)):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = sj.read_log_stream(spark, str(inbox), schemas.COMMANDS, files_per_batch=1)
    _run(sj.request_volume(spark, stream, str(tmp_path / "s"), str(tmp_path / "c")))
    expected = distinct_requests(tables.commands).groupBy(
        F.date_trunc("hour", "ts").alias("window_start"), "op").agg(F.count("*").alias("requests"))
    assert rows(sj.read_request_volume(spark, str(tmp_path / "s")).collect()) == rows(expected.collect())


def test_out_of_order_requests_stop_and_finished_batches_stay(spark, tables, tmp_path):
    root, log = str(tmp_path / "state"), tables.return_requests
    middle = log.approxQuantile("seq", [0.5], 0)[0]

    def initial():
        return {"loans": tables.all_loans}, {}

    def step(t, requests, marker, materialize):
        new_loans, outcomes = changes.return_loans(t["loans"], requests)
        return {"loans": new_loans, "outcomes": outcomes}, {}

    def dies(*_):
        raise AssertionError("a finished batch must not run again")

    folder = state.run_batch(spark, root, log.filter(F.col("seq") > middle), 0, initial, step)
    assert state.run_batch(spark, root, log, 0, initial, dies) == folder
    with pytest.raises(state.OutOfOrderError):
        state.run_batch(spark, root, log.filter(F.col("seq") <= middle), 1, initial, step)
    assert state.complete_folders(spark, root) == [folder]


def _inbox(tmp_path, source, parts):
    folder = tmp_path / f"inbox-{parts}"
    folder.mkdir()
    return str(folder), _split_log(source, str(folder), parts=parts)


def test_a_new_checkpoint_answers_every_request_once(spark, tables, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "return_requests.parquet")
    inbox, paths = _inbox(tmp_path, source, 3)
    held = str(tmp_path / "held.parquet")
    os.rename(paths[2], held)
    root = str(tmp_path / "state")

    def run(checkpoint):
        stream = sj.read_log_stream(spark, inbox, schemas.RETURN_REQUESTS, files_per_batch=1)
        _run(sj.stream_returns(spark, stream, tables.all_loans, root, str(tmp_path / checkpoint)))

    run("first")
    os.rename(held, paths[2])
    run("second")
    expected, outcomes = changes.return_loans(tables.all_loans, tables.return_requests)
    got = sj.read_state_outcomes(spark, root)
    assert rows(got.collect()) == rows(outcomes.collect())
    assert rows(sj.read_state_table(spark, root, "loans").collect()) == rows(expected.collect())


def test_a_stream_goes_on_after_a_late_request(spark, tables, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "commands.parquet")
    inbox, paths = _inbox(tmp_path, source, 2)
    # The later half arrives first.
    os.utime(paths[1], (1_600_000_000, 1_600_000_000))
    root, checkpoint = str(tmp_path / "state"), str(tmp_path / "ck")

    def start(**options):
        stream = sj.read_log_stream(spark, inbox, schemas.COMMANDS, files_per_batch=1)
        return sj.stream_commands(spark, stream, tables.books, tables.all_loans, root, checkpoint,
                                  **options)

    with pytest.raises(Exception, match="arrived after request"):
        start().awaitTermination()
    _run(start(late="refuse"))
    outcomes = sj.read_state_outcomes(spark, root, schemas.COMMAND_OUTCOMES).collect()
    assert len(outcomes) == distinct_requests(tables.commands).count()
    early = {r[0] for r in pq.read_table(paths[1], columns=["seq"]).to_pandas().itertuples(index=False)}
    assert {r.seq for r in outcomes if r.message == state.TOO_LATE} == \
        {r.seq for r in outcomes if r.seq not in early}


def test_later_batches_do_not_key_stored_loans_again(spark, tables):
    keys = spark.createDataFrame([], "_key string")
    decided = changes.decide_loan_requests(tables.all_loans, tables.loan_requests,
                                           roll_keys=keys)
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "loan_requests.parquet" in plan and "loans_v1.parquet" not in plan


@pytest.mark.parametrize("job, log", [
    ("stream_commands", "commands"),
    ("stream_dedupe_requests", "commands"),
    ("stream_overdue_alerts", "commands"),
    ("request_volume_stream", "commands"),
    ("stream_loan_requests", "loan_requests"),
    ("stream_returns", "return_requests"),
])
def test_a_log_stored_as_a_folder_streams_like_a_single_file(spark, data_root, tmp_path, job, log):
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        if name != f"{log}.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    (tmp_path / f"{log}.parquet").mkdir()
    _split_log(os.path.join(source, f"{log}.parquet"), str(tmp_path / f"{log}.parquet"), parts=3)
    expected = rows(getattr(streams, job)(spark, source).collect())
    assert expected and rows(getattr(streams, job)(spark, str(tmp_path)).collect()) == expected
