"""Versioned state folders for ``foreachBatch`` jobs.

Each micro-batch reads the newest complete folder and writes the next one,
``batch=<n>``, holding the new tables, the outcomes of its own requests and a
marker (greatest ids, complete flag) written last. A retry of a batch leaves
its folder alone if it has its marker, and else writes it anew from the same
input, so a batch processed twice gives the same result, and readers only ever
see folders whose marker exists. Requests already answered in an earlier folder
(a copy delivered again later) are dropped with an anti-join on ``seq``.

Streams count their batches from 0. The marker names the stream, so that one
started with a new checkpoint continues after the folders it finds instead of
taking its first batches for theirs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.operators.requests import distinct_requests
from circulation.sources.sinks import Scratch, complete_folders, mark_complete, read_marker

PREFIX = "batch="
STOP, REFUSE = "stop", "refuse"
TOO_LATE = "Arrived after a later request was answered"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{batch_id:012d}"


def batch_number(folder: str) -> int:
    return int(folder.rstrip("/").rsplit(PREFIX, 1)[1])


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint, across restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def place_batch(spark: SparkSession, root: str, stream: str | None,
                batch_id: int) -> tuple[str, list[str], bool]:
    """The folder of a stream's batch, those before it, and whether it is complete."""
    folders = complete_folders(spark, root, PREFIX)
    number = batch_id
    if folders:
        newest, marker = batch_number(folders[-1]), read_marker(spark, folders[-1])
        if marker.get("stream") == stream:
            number = newest + batch_id - marker["batch_id"]
        else:
            number = newest + 1
    folder = batch_folder(root, number)
    return folder, [f for f in folders if batch_number(f) < number], folder in folders


def newest_complete(spark: SparkSession, root: str) -> str | None:
    folders = complete_folders(spark, root, PREFIX)
    return folders[-1] if folders else None


def read_outcomes(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Outcomes of every complete batch folder, one row per request."""
    folders = complete_folders(spark, root, PREFIX)
    if not folders:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{f}/outcomes" for f in folders])


class OutOfOrderError(RuntimeError):
    """A request arrived after a later one had been answered."""


def require_order(requests: DataFrame, answered_max: int | None) -> None:
    """Stop if a request not yet answered precedes one that was.

    Requests are answered as if one by one in ``seq`` order, which cannot be
    made good once a later one has had its answer.
    """
    if answered_max is None:
        return
    first = requests.agg(F.min("seq")).first()[0]
    if first is not None and first < answered_max:
        raise OutOfOrderError(
            f"request {first} arrived after request {answered_max} was answered; "
            "let one micro-batch take all waiting files, deliver them in seq order, or restart "
            f"the stream with late={REFUSE!r}")


def new_requests(spark: SparkSession, batch: DataFrame, earlier: list[str],
                 answered_max: int | None) -> DataFrame:
    """Distinct requests of the batch that no earlier folder has answered.

    Only rows at or below the greatest ``seq`` answered so far (``answered_max``, carried in the markers) can be
    repeated copies. Earlier outcomes are read only when such rows exist, and
    then only the ``seq`` range they span, a filter that reaches the Parquet
    scan; a stream's usual batch never opens the older folders.
    """
    reqs = distinct_requests(batch)
    if not earlier:
        return reqs
    low_high = reqs.filter(F.col("seq") <= F.lit(answered_max)) if answered_max is not None \
        else reqs
    low, high = low_high.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return reqs
    seen = spark.read.parquet(*[f"{f}/outcomes" for f in earlier]).select("seq") \
        .filter((F.col("seq") >= F.lit(low)) & (F.col("seq") <= F.lit(high)))
    return reqs.join(seen, "seq", "left_anti")


Step = Callable[[dict, DataFrame, dict, Callable[[DataFrame], DataFrame]], tuple[dict, dict]]


def run_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
              initial: Callable[[], tuple[dict, dict]], step: Step, stream: str | None = None,
              late: str = STOP, added: Sequence[str] = ()) -> str:
    """Apply ``step`` to the state left by the newest complete earlier batch.

    ``initial()`` gives ``(tables, marker)`` before the first batch;
    ``step(tables, requests, marker, materialize)`` returns
    ``(new_tables, new_marker)``, where ``new_tables`` must include
    ``outcomes``; ``materialize`` writes an intermediate frame to a scratch
    folder of this batch, removed once the batch folder is written. Of the
    tables named in ``added`` a batch writes only new rows; ``step`` is given
    those of all batches.

    A request that arrives after a later one was answered stops the stream, or
    gets an outcome of its own (``TOO_LATE``) if ``late`` is ``"refuse"``.
    """
    folder, earlier, complete = place_batch(spark, root, stream, batch_id)
    if complete:
        return folder
    if earlier:
        last = earlier[-1]
        marker = read_marker(spark, last)
        tables = {name: spark.read.parquet(f"{last}/{name}")
                  for name in marker["tables"].split(",") if name}
        tables |= {name: spark.read.parquet(*[f"{f}/{name}" for f in earlier]) for name in added}
    else:
        tables, marker = initial()
    answered_max = marker.get("answered_max") if earlier else None
    with Scratch(spark, f"{folder}-scratch") as tmp:
        requests = tmp.materialize(new_requests(spark, batch, earlier, answered_max))
        refused = None
        if late == REFUSE and answered_max is not None:
            refused = requests.where(F.col("seq") < answered_max)
            requests = requests.where(F.col("seq") > answered_max)
        require_order(requests, answered_max)
        new_tables, new_marker = step(tables, requests, marker, tmp.materialize)
        if refused is not None:
            known = [c for c in ("seq", "op") if c in new_tables["outcomes"].columns]
            new_tables["outcomes"] = new_tables["outcomes"].unionByName(refused.select(
                *known, F.lit("error").alias("status"), F.lit(TOO_LATE).alias("message")), True)
        for name, df in new_tables.items():
            if name in added and not earlier:
                df = tables[name].unionByName(df)
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        batch_max = requests.agg(F.max("seq")).first()[0]
    highest = max([v for v in (answered_max, batch_max) if v is not None], default=None)
    kept = ",".join(n for n in new_tables if n != "outcomes" and n not in added)
    mark_complete(spark, folder, dict(new_marker, tables=kept, batch_id=batch_id, stream=stream,
                                      answered_max=highest))
    return folder
