"""Where jobs write: a fresh folder under the cluster's checkpoint directory.

Jobs that land files or write tables need a shared folder that every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from
the session.  Only a local-mode session without that setting gets a private
temporary folder (tests run this way).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting one only in local mode when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of one job."""
    return f"{checkpoint_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, whatever store it is in."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Folders in ``parent`` that a Spark job wrote to the end."""
    pattern, store = _file_system(spark, f"{parent}/*/_SUCCESS")
    return [f"{parent}/{f.getPath().getParent().getName()}" for f in store.globStatus(pattern) or []]


def data_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders below ``folder``, relative to it, that hold data files."""
    at, store = _file_system(spark, folder)
    if not store.exists(at):
        return []
    root = store.resolvePath(at).toString() + "/"
    found, files = set(), store.listFiles(at, True)
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.add(path.getParent().toString().removeprefix(root))
    return sorted(found)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of folder ``source`` to folder ``target``; their names stay."""
    at, store = _file_system(spark, source)
    to, _ = _file_system(spark, target)
    store.mkdirs(to)
    for file in store.listStatus(at):
        name = file.getPath().getName()
        if not name.startswith(("_", ".")) and not store.rename(file.getPath(), _file_system(spark, f"{target}/{name}")[0]):
            raise OSError(f"{file.getPath()} could not be moved to {target}")


def append_once(rows: DataFrame, target: str, log: str, fmt: str, partition_by: list[str]) -> None:
    """Add ``rows`` to folder ``target``, once however often this runs with the same ``log``.

    The rows are first written to a folder in ``log``; once they are complete, their
    files are moved to ``target``.  Both must be on one file system.
    """
    spark = rows.sparkSession
    complete = finished_folders(spark, log)
    folder = complete[0] if complete else f"{log}/{uuid.uuid4().hex[:12]}"
    if not complete:
        rows.write.partitionBy(*partition_by).format(fmt).save(folder)
    for part in data_folders(spark, folder):
        move_files(spark, f"{folder}/{part}", f"{target}/{part}")


def stored_versions(spark: SparkSession, location: str, table: str = "") -> tuple[int, int]:
    """The last version ``v<n>`` under ``location`` whose ``table`` was written to
    the end, and the last one begun; 0 if there is none."""
    files = spark._jvm.org.apache.hadoop.fs

    def last(pattern: str, level: int) -> int:
        path = files.Path(f"{location}/{pattern}")
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return max((int(f.getPath().toString().split("/")[-level][1:]) for f in found), default=0)

    done = f"v[0-9]*/{table}/_SUCCESS" if table else "v[0-9]*/_SUCCESS"
    return last(done, 3 if table else 2), last("v[0-9]*", 1)


def durable(df: DataFrame, free: bool = False) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the
    checkpoint directory and read it back.

    One job computes and writes it; the result has a short lineage and
    survives executor loss, because it is read from the shared folder.

    Executors keep the shuffle files of a finished job until the driver's JVM
    collects its garbage.  With ``free`` it does so now: for large shuffles that
    would otherwise fill the disks one after the other.
    """
    return _stored(df, new_workspace(df.sparkSession, "stage"), free)


def _stored(df: DataFrame, path: str, free: bool) -> DataFrame:
    df.write.parquet(path)
    if free:
        df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function like :func:`durable` for tables that only this block reads.

    Their folders are removed when the block ends, so the disk holds them no longer
    than needed.  What leaves the block must be written with :func:`durable`.
    """
    made: list[str] = []

    def passing(df: DataFrame, free: bool = False) -> DataFrame:
        made.append(new_workspace(spark, "passing"))
        return _stored(df, made[-1], free)

    try:
        yield passing
    finally:
        for path in made:
            at, store = _file_system(spark, path)
            store.delete(at, True)
