"""A table in hash buckets of one key, of which a merge rewrites only some."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import free_name
from quarry.workspace import stored_versions


class BucketedTable:
    """A Parquet table under ``location`` whose rows are dealt to buckets by ``key``.

    Each write puts the changed buckets in a new folder, then lists the folder of
    every bucket as a new version.  The last complete list is the table, so a job that
    fails changes nothing, a later job goes on where an earlier one stopped, and files
    of untouched buckets stay as they are.  One job at a time may write.  ``buckets``
    counts for a new table; an existing one keeps its number.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, buckets: int = 32) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = key
        self.buckets = next(iter(self._versions()), (0, buckets, ""))[1]

    def _versions(self) -> list[tuple[int, int, str]]:
        """(bucket, number of buckets, folder) of every bucket that has rows."""
        version, _ = stored_versions(self.spark, self.location)
        return [tuple(r) for r in self.spark.read.parquet(f"{self.location}/v{version}").collect()] if version else []

    def folders(self) -> dict[int, str]:
        return {bucket: folder for bucket, _, folder in self._versions()}

    def bucket(self, key: str | None = None) -> Column:
        """The bucket of a row whose key is in column ``key``."""
        return F.pmod(F.xxhash64(F.col(key or self.key).cast("string")), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str | None = None) -> list[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self.bucket(key)).distinct().collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None if there are none."""
        folders = [folder for bucket, folder in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Make ``rows`` the content of ``buckets``, or of the whole table."""
        name = free_name("bucket", rows.columns)
        folder = f"{self.location}/data/{uuid.uuid4().hex[:12]}"
        rows.withColumn(name, self.bucket()).hint("rebalance", name).write.partitionBy(name).parquet(folder)
        written = self.spark.read.schema(f"{name} int").parquet(folder).distinct().collect()
        kept = {} if buckets is None else {b: f for b, f in self.folders().items() if b not in buckets}
        listed = kept | {r[0]: f"{folder}/{name}={r[0]}" for r in written}
        version = stored_versions(self.spark, self.location)[1] + 1
        lines = self.spark.createDataFrame([(b, self.buckets, f) for b, f in sorted(listed.items())], "bucket int, buckets int, folder string")
        lines.coalesce(1).write.parquet(f"{self.location}/v{version}")
