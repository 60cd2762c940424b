"""Shared parameters and loaders of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from circulation import schemas
from circulation.functions.timecalc import instant
from circulation.session import use_utc
from circulation.sources.sinks import path_exists, read_marker
from circulation.sources.tables import read_table, read_tables_dir, stored_loans

# The stored tables are a snapshot taken at this instant; the request logs
# then run until LOG_END. Reports evaluate loans at one of the two.
SNAPSHOT_AS_OF = "2026-07-01 00:00:00"
LOG_END = "2026-10-01 00:00:00"


class Tables:
    """Lazy access to the tables of one folder, in their declared schemas.

    ``after`` names the folders of jobs that changed the tables, oldest first;
    a table is read from the newest of them that holds it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, after: Sequence[str] = ()):
        self.spark = use_utc(spark)
        self.dir = tables_dir.rstrip("/")
        self.after = [folder.rstrip("/") for folder in after]

    def _changed(self, name: str) -> DataFrame | None:
        for folder in reversed(self.after):
            if path_exists(self.spark, f"{folder}/{name}"):
                return read_table(self.spark, f"{folder}/{name}", schemas.TABLES[name])
        return None

    def last_id(self, name: str) -> int:
        """The greatest id that the earlier jobs recorded under ``name``, or 0."""
        return max((read_marker(self.spark, folder).get(name) or 0 for folder in self.after),
                   default=0)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        changed = self._changed(name)
        return read_tables_dir(self.spark, self.dir, name) if changed is None else changed

    @property
    def all_loans(self) -> DataFrame:
        """``loans`` and ``loans_v1`` as one table in the current schema."""
        changed = self._changed("loans")
        return stored_loans(self.spark, self.dir) if changed is None else changed

    @property
    def loan_tables(self) -> dict[str, DataFrame]:
        """The stored loans by table name; jobs that changed them left a single table."""
        if self._changed("loans") is not None:
            return {"loans": self.loans}
        return {"loans": self.loans, "loans_v1": self.loans_v1}


def as_of_column(text: str):
    return instant(text)
