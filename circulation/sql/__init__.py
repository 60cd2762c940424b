"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named for the query it describes and reads the tables as views
under their own names. The tests run the Spark job and the SQL over the same
Parquet files and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()
