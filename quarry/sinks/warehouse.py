"""Date-partitioned tables defined by specs, in one catalog database.

Tables are Parquet, ``PARTITIONED BY (ds DATE)``, with the spec's columns as
``VARCHAR(w)``/``CHAR(w)``/``INT``/``BOOLEAN``/``DECIMAL(w,0)``.  Every write
names its partition explicitly, so no write depends on session settings.

A day is replaced in two steps.  :meth:`Warehouse.stage_days` writes the new rows
to a folder of their own and puts rows that don't fit the table apart.
:meth:`Warehouse.replace_days` then points the day's partition at that folder, one
catalog change per day.  A job that fails or is killed before that change leaves
the old day as it was.  Replaced files stay on storage for queries that began
before the change; nothing here deletes them.

Rows are added with :meth:`Warehouse.append_partition`, or, from a stream, with
:meth:`Warehouse.append_batch`, which adds each micro-batch once however often it runs.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import free_name, quoted
from quarry.operators.conform import over_width
from quarry.sources.specs import PARTITION_COLUMN, TableSpec
from quarry.workspace import data_folders, finished_folders, move_files

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class TableExistsError(RuntimeError):
    """Raised by ``ensure_table(..., if_exists="error")`` for an existing table."""


class WidthOverflowError(ValueError):
    """Raised when an overwrite's input holds values wider than their columns."""


def check_day(day: str | dt.date) -> dt.date:
    """A run date as ``datetime.date``; raises ``ValueError`` before any write
    for ``None``, ``"None"`` or anything that is not a real yyyy-mm-dd date."""
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"invalid run date: {day!r}")
    return dt.date.fromisoformat(day)


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class StagedDays:
    """Rows written to ``folder``, one subfolder for each outcome and day.

    ``outcome_column`` names the partition column that says ``loaded`` or why a row
    can't be loaded.
    """

    spark: SparkSession
    folder: str
    outcome_column: str

    @cached_property
    def counts(self) -> dict[tuple[str, dt.date], int]:
        """Rows of each outcome and day."""
        written = self.spark.read.schema(f"{self.outcome_column} string, {PARTITION_COLUMN} date").parquet(self.folder)
        counted = written.groupBy(self.outcome_column, PARTITION_COLUMN).agg(F.count(F.lit(1)))
        return {(outcome, day): n for outcome, day, n in counted.collect()}

    def loaded(self) -> DataFrame:
        """The rows that fit the table."""
        rows = self.spark.read.parquet(self.folder)
        return rows.where(F.col(self.outcome_column) == "loaded").drop(self.outcome_column)

    def rows(self, day: dt.date, outcome: str = "loaded") -> int:
        return self.counts.get((outcome, day), 0)

    def day_folder(self, day: dt.date, outcome: str = "loaded") -> str:
        return f"{self.folder}/{self.outcome_column}={outcome}/{PARTITION_COLUMN}={day}"


class Warehouse:
    """A catalog database whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"quarry_{uuid.uuid4().hex[:12]}"
        if not _IDENT.match(self.database):
            raise ValueError(f"bad database name {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote(self.location)}")

    # -- catalog -----------------------------------------------------------
    def name(self, table: str) -> str:
        if not _IDENT.match(table):
            raise ValueError(f"bad table name {table!r}")
        return f"`{self.database}`.`{table}`"

    def table_location(self, table: str) -> str:
        return f"{self.location}/tables/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def list_tables(self) -> DataFrame:
        """Tables of the database (``SHOW TABLES``)."""
        return self.spark.sql(f"SHOW TABLES IN `{self.database}`")

    def drop_table(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def ensure_table(self, spec: TableSpec, if_exists: str = "keep", location: str | None = None) -> str:
        """Create the spec's table; returns ``created``, ``kept`` or ``replaced``.

        ``if_exists``: ``keep`` leaves an existing table and its data alone,
        ``replace`` drops it and creates an empty one, ``error`` raises
        :class:`TableExistsError` without changing anything.  ``location``
        places the table's files there (an external table); by default they go
        to a new folder under the warehouse location.
        """
        if if_exists not in ("keep", "replace", "error"):
            raise ValueError(f"if_exists must be keep, replace or error, not {if_exists!r}")
        existed = self.exists(spec.table)
        if existed:
            if if_exists == "error":
                raise TableExistsError(spec.table)
            if if_exists == "keep":
                return "kept"
            self.drop_table(spec.table)
        loc = location or f"{self.table_location(spec.table)}-{uuid.uuid4().hex[:8]}"
        self.spark.sql(
            f"CREATE TABLE {self.name(spec.table)} ({spec.ddl_columns()}, `{PARTITION_COLUMN}` DATE) "
            f"USING parquet PARTITIONED BY (`{PARTITION_COLUMN}`) LOCATION {_quote(loc)}"
        )
        return "replaced" if existed else "created"

    def columns(self, table: str) -> list[str]:
        return self.spec(table).names

    def spec(self, table: str) -> TableSpec:
        """Columns, types and widths of an existing table, as the catalog has them."""
        columns = self.spark.catalog.listColumns(f"{self.database}.{table}")
        # Only DESCRIBE tells the widths; it lists the columns first, in the same order.
        kinds = [r.data_type for r in self.spark.sql(f"DESCRIBE TABLE {self.name(table)}").collect()]
        width = lambda kind: int(re.search(r"[0-9]+", kind)[0]) if "(" in kind else None
        return TableSpec(table, tuple((c.name, kind, width(kind)) for c, kind in zip(columns, kinds) if not c.isPartition))

    def adopt_spec(self, spec: TableSpec) -> list[str]:
        """Give an existing table the columns that ``spec`` adds; returns their names.

        Rows loaded before read NULL there.  The columns that the table has must come
        first in ``spec``, with the same types; else ``ValueError``, and nothing changes.
        """
        have = self.spec(spec.table)
        if [c[:2] for c in spec.columns[: len(have.columns)]] != [c[:2] for c in have.columns]:
            raise ValueError(f"the new spec of {spec.table} changes or moves columns that hold data")
        added = TableSpec(spec.table, spec.columns[len(have.columns) :])
        if added.columns:
            self.spark.sql(f"ALTER TABLE {self.name(spec.table)} ADD COLUMNS ({added.ddl_columns()})")
        return added.names

    # -- reads -------------------------------------------------------------
    def scan(self, table: str, day: str | dt.date | None = None) -> DataFrame:
        """All rows and columns, ``ds`` last; with ``day`` only that partition
        (pruned at planning time)."""
        df = self.spark.table(self.name(table))
        if day is not None:
            df = df.where(F.col(PARTITION_COLUMN) == F.lit(check_day(day)))
        return df

    def partition_counts(self, table: str, day: str | dt.date | None = None) -> DataFrame:
        from quarry.operators.quality import partition_counts

        return partition_counts(self.scan(table), day)

    # -- writes ------------------------------------------------------------
    def append_partition(self, df: DataFrame, table: str, day: str | dt.date) -> None:
        """Append rows (matched to table columns by name) to partition ``day``."""
        d = check_day(day)
        cols = ", ".join(quoted(c) for c in self.columns(table))
        self.spark.sql(
            f"INSERT INTO {self.name(table)} {self._partition(d)} SELECT {cols} FROM {{src}}",
            src=df,
        )

    def append_view(self, view: str, table: str, day: str | dt.date) -> None:
        """Append a whole staged view to partition ``day``, matching columns by name."""
        self.append_partition(self.spark.table(view), table, day)

    @staticmethod
    def _partition(day: dt.date) -> str:
        return f"PARTITION ({quoted(PARTITION_COLUMN)} = DATE '{day}')"

    def stage_days(
        self, rows: DataFrame, table: str, problem: Column | None = None, source: Column | None = None, folder: str | None = None, keep: Sequence[str] = ()
    ) -> StagedDays:
        """Write ``rows`` (with ``ds``) to a new folder, ready to become partitions of ``table``.

        Columns are matched by name.  Rows with text wider than its column get the outcome
        ``over_width``, rows with a ``problem`` that one, all others ``loaded``.  ``source``
        (say, file and line) is kept with the rows that can't be loaded.  Columns of
        ``keep`` are written too, for use before the days are loaded; no table shows them.
        """
        spec = self.spec(table)
        folder = folder or f"{self.location}/days/{table}-{uuid.uuid4().hex[:12]}"
        outcome = free_name("outcome", spec.names)
        result = F.when(over_width(spec), F.lit("over_width")).otherwise(F.lit("loaded"))
        if problem is not None:
            result = F.coalesce(problem, result)
        columns = [F.col(quoted(c)).cast(spec.spark_type(c)).alias(c) for c in spec.names]
        if source is not None:
            columns.append(F.when(result != "loaded", source).alias(free_name("source", [*spec.names, outcome])))
        staged = rows.select(*columns, *keep, result.alias(outcome), PARTITION_COLUMN)
        staged.hint("rebalance", outcome, PARTITION_COLUMN).write.partitionBy(outcome, PARTITION_COLUMN).parquet(folder)
        return StagedDays(self.spark, folder, outcome)

    def rejected(self, staged: StagedDays) -> DataFrame:
        """The staged rows that can't be loaded, with their outcome and source."""
        return self.spark.read.option("mergeSchema", "true").parquet(staged.folder).where(F.col(staged.outcome_column) != "loaded")

    def replace_days(self, table: str, staged: StagedDays, days: list[dt.date]) -> None:
        """Make the loaded rows of ``staged`` the partitions ``days``; days without rows
        are emptied, and other days untouched.  Each day changes at once."""
        filled = [d for d in days if staged.rows(d)]
        locations = {d: f"LOCATION {_quote(staged.day_folder(d))}" for d in filled}
        if filled:
            new = " ".join(f"{self._partition(d)} {locations[d]}" for d in filled)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {new}")
        for d in days:
            change = f"{self._partition(d)} SET {locations[d]}" if d in locations else f"DROP IF EXISTS {self._partition(d)}"
            self.spark.sql(f"ALTER TABLE {self.name(table)} {change}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def overwrite_partition(
        self, df: DataFrame, table: str, day: str | dt.date, on_overflow: str = "error"
    ) -> DataFrame | None:
        """Replace exactly partition ``day`` with ``df``; other days are untouched.

        ``on_overflow="error"`` raises :class:`WidthOverflowError` if a text is wider than
        its column and leaves the old partition; ``"quarantine"`` loads the rest and
        returns the rows that are too wide.  Zero input rows empty the day.
        """
        d = check_day(day)
        staged = self.stage_days(df.withColumn(PARTITION_COLUMN, F.lit(d)), table)
        too_wide = staged.rows(d, "over_width")
        if too_wide and on_overflow == "error":
            raise WidthOverflowError(f"{too_wide} rows of {table} {d} exceed their column width")
        self.replace_days(table, staged, [d])
        return self.rejected(staged) if too_wide else None

    def overwrite_days(self, df: DataFrame, table: str, days: list[str | dt.date]) -> StagedDays:
        """Replace partitions ``days`` of ``table`` with the rows of ``df`` (which carries
        ``ds``) in one write.  Rows with text wider than its column are left out."""
        ds = [check_day(d) for d in days]
        staged = self.stage_days(df.where(F.col(PARTITION_COLUMN).isin(ds)), table)
        self.replace_days(table, staged, ds)
        return staged

    def quarantine_location(self, table: str) -> str:
        """Where :meth:`append_batch` keeps rows that can't be loaded."""
        return f"{self.location}/quarantine/{table}"

    def quarantined(self, table: str) -> DataFrame:
        """``outcome`` and ``ds`` of every row in the table's quarantine."""
        outcome, location = free_name("outcome", self.columns(table)), self.quarantine_location(table)
        if not data_folders(self.spark, location):
            return self.spark.createDataFrame([], f"outcome string, {PARTITION_COLUMN} date")
        rows = self.spark.read.schema(f"{outcome} string, {PARTITION_COLUMN} date").parquet(location)
        return rows.withColumnRenamed(outcome, "outcome")

    def append_batch(
        self, rows: DataFrame, table: str, log: str, problem: Column | None = None, source: Column | None = None
    ) -> None:
        """Add the rows of one micro-batch to their days exactly once.

        ``log`` is a folder that belongs to this batch and table alone and is the same
        when the batch runs again after a crash, say one in the stream's checkpoint, on
        the file system of the tables.  The rows are first written there.  Once they
        are complete, their files are moved to the partitions; a rerun moves those that
        are left and adds nothing twice.  Rows that can't be loaded (see
        :meth:`stage_days`) are moved to the table's quarantine.
        """
        complete = finished_folders(self.spark, log)
        if complete:
            folder = complete[0]
        else:
            folder = self.stage_days(rows, table, problem, source, f"{log}/{uuid.uuid4().hex[:12]}").folder
        parts = [part.split("/") for part in data_folders(self.spark, folder)]
        locations = self._locations(table, [check_day(day.split("=")[1]) for outcome, day in parts if outcome.endswith("=loaded")])
        for outcome, day in parts:
            loaded = outcome.endswith("=loaded")
            target = locations[day.split("=")[1]] if loaded else f"{self.quarantine_location(table)}/{outcome}/{day}"
            move_files(self.spark, f"{folder}/{outcome}/{day}", target)
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def _locations(self, table: str, days: list[dt.date]) -> dict[str, str]:
        """The folders of some partitions, which are created if missing."""
        described = lambda part: self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)} {part}").where("col_name = 'Location'").first()[1]
        existing = {r[0].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        root = described("")
        found = {str(d): described(self._partition(d)) if str(d) in existing else f"{root}/{PARTITION_COLUMN}={d}" for d in days}
        new = " ".join(f"{self._partition(d)} LOCATION {_quote(found[str(d)])}" for d in days if str(d) not in existing)
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {new}")
        return found
