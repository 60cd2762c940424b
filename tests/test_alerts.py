"""Overdue alerts against a model that handles one request at a time."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from circulation import schemas
from circulation.jobs.common import Tables
from circulation.operators.running import carried_in, first_reaching
from circulation.streaming import jobs as sj
from tests import model
from tests.test_streaming import _run, _split_log


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def expected_alerts(folder):
    loans = _rows(folder, "loans") + [dict(r, returned_date=None) for r in _rows(folder, "loans_v1")]
    library = model.Library([], loans)
    wait, clock, alerts = dt.timedelta(days=8), None, {}
    # Loans by overdue moment; those passed are taken off the end.
    waiting = sorted(((model.to_utc(v["borrowed_book"]) + wait, k) for k, v in library.loans.items()),
                     reverse=True)
    for request in model.distinct_by_seq(_rows(folder, "commands")):
        ts = model.to_utc(request["ts"])
        clock = ts if clock is None else max(clock, ts)
        while waiting and waiting[-1][0] <= clock:
            moment, loan = waiting.pop()
            if library.loans[loan]["returned_date"] is None:
                alerts[loan] = (moment, request["seq"])
        created, error = library.apply(request)
        if request["op"] == "add_loan" and error is None:
            if ts + wait <= clock:
                alerts[created] = (ts + wait, request["seq"])
            else:
                waiting.append((ts + wait, created))
                waiting.sort(reverse=True)
    return {(k, *(library.loans[k][c] for c in ("name", "roll_no", "book_title")), *v)
            for k, v in alerts.items()}


@pytest.mark.parametrize("name, parts", [("sf0.001", 1), ("sf0.001", 4), ("odd", 3)])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, data_root, tmp_path, name, parts):
    folder = os.path.join(data_root, name)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = _split_log(os.path.join(folder, "commands.parquet"), str(inbox), parts)
    held = str(tmp_path / "held.parquet")
    os.rename(paths[-1], held)
    loans = Tables(spark, folder).all_loans
    for last in (False, True):
        if last:
            os.rename(held, paths[-1])
        stream = sj.read_log_stream(spark, str(inbox), schemas.COMMANDS, files_per_batch=1)
        _run(sj.stream_overdue_alerts(spark, stream, loans, str(tmp_path / "state"),
                                      str(tmp_path / "checkpoint")))
    got = [(*r[:4], model.to_utc(r.overdue_from), r.alert_seq)
           for r in sj.read_alerts(spark, str(tmp_path / "state")).collect()]
    expected = expected_alerts(folder)
    assert len(got) == len(expected) and set(got) == expected


def test_first_request_to_reach_a_moment(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    requests = [(i, start + dt.timedelta(seconds=20 * i + rng.randrange(-300, 300))) for i in range(200)]
    moments = [(i, start + dt.timedelta(seconds=rng.randrange(-500, 4500))) for i in range(300)]
    moments += [(1000 + i, ts) for i, ts in requests[:20]]
    got = first_reaching(spark.createDataFrame(moments, "id long, at timestamp"), "at",
                         spark.createDataFrame(requests, "seq long, ts timestamp"))
    expected = {i: min((s for s, ts in requests if ts >= at), default=None) for i, at in moments}
    assert {r.id: r.reached_by for r in got.collect()} == expected
    none = spark.createDataFrame([], "seq long, ts timestamp")
    assert first_reaching(spark.createDataFrame(moments, "id long, at timestamp"), "at",
                          none).where("reached_by is not null").count() == 0


def test_sums_carried_in_over_sparse_ranges(spark):
    rows = [(i * 1_000_003, i % 7) for i in range(300)]
    ranges = spark.createDataFrame(rows, "r long, n long")
    got = carried_in(ranges, "r", F.floor(F.col("r") / 10_000_000), "n", "before", F.sum,
                     lambda a, b: a + b).collect()
    assert {x.r: x.before for x in got} == {
        r: sum(n for _, n in rows[:i]) if i else None for i, (r, _) in enumerate(rows)}
