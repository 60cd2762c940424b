"""Writers for result tables and versioned state folders.

Parquet offers no in-place update, and overwriting a path that the same plan
reads destroys the input. Every result therefore goes to a folder that did
not exist before; a state folder counts as complete only once its marker
table has been written, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_complete"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path``, by default refusing an existing path."""
    df.write.mode(mode).parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders directly under ``root`` whose name starts with ``prefix``, by name."""
    if not path_exists(spark, root):
        return []
    fs, hroot = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hroot) if status.isDirectory()]
    return [f"{root.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(prefix)]


def mark_complete(spark: SparkSession, folder: str, values: dict) -> None:
    """Write the one-row marker table that makes ``folder`` complete."""
    known = {name: value for name, value in values.items() if value is not None}
    row = spark.createDataFrame([dict(known, complete=True)])
    row.coalesce(1).write.mode("overwrite").json(f"{folder}/{MARKER}")


def read_marker(spark: SparkSession, folder: str) -> dict:
    return spark.read.json(f"{folder}/{MARKER}").first().asDict()


def complete_folders(spark: SparkSession, root: str, prefix: str = "batch=") -> list[str]:
    """Complete state folders under ``root``, oldest first (names sort by batch)."""
    if not path_exists(spark, root):
        return []
    fs, hroot = _fs(spark, root)
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix(f"/{MARKER}/_SUCCESS")):
                names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


class Scratch:
    """Folders for the intermediate tables of one job, removed when it ends.

    ``materialize`` writes a frame as Parquet and reads it back: the frame is
    computed once however many outputs use it, and its lineage is cut, so a
    lost executor recomputes from the written files. Only the folder this
    object created is removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._count = 0

    def materialize(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count:04d}"
        self._count += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        if self._count and path_exists(self.spark, self.root):
            fs, hpath = _fs(self.spark, self.root)
            fs.delete(hpath, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()
