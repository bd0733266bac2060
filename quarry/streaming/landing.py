"""Landing files of every table, loaded as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.loads import landing_records
from quarry.sinks.warehouse import Warehouse
from quarry.sources.landing import with_landing_name
from quarry.sources.specs import SpecCatalog
from quarry.streaming.items import run_available
from quarry.workspace import append_once, data_folders


def held_lines(warehouse: Warehouse) -> str:
    """Where lines of tables without a usable spec wait, by status, table and day."""
    return f"{warehouse.location}/held"


def load_landing_stream(lines: DataFrame, specs: SpecCatalog, warehouse: Warehouse, checkpoint: str) -> None:
    """Append the lines of a stream to the tables that their file names and specs define.

    ``lines`` has ``path``, ``line_no`` and ``line``.  Files without a table and a real date
    in their name are ignored.  A missing table is created from its spec, partitioned
    by ``ds``.  Lines that are no JSON object, or have text wider than its column, go
    to the table's quarantine; lines of tables with no spec or a bad one are held
    (see :func:`held_lines`).

    One stream serves all tables.  Every line counts once, however often the stream
    stops and starts again with the same ``checkpoint``, and whatever order files come
    in: each day of a table ends up with the rows that a reload of its files gives.
    """

    def write(batch: DataFrame, number: int) -> None:
        log = f"{checkpoint}/batches/{number}"
        named = with_landing_name(batch).where(F.col("file_date").isNotNull())
        present = {r.table_name for r in named.select("table_name").distinct().collect()}
        for table in sorted(t for t in present if specs.status(t) == "loaded"):
            warehouse.ensure_table(specs.valid[table])
            rows, problem, source = landing_records(named.where(F.col("table_name") == table), specs.valid[table])
            warehouse.append_batch(rows, table, f"{log}/{table}", problem, source)
        for status in ("missing_spec", "bad_spec"):
            tables = [t for t in present if specs.status(t) == status]
            if tables:
                own = named.where(F.col("table_name").isin(tables))
                held = own.select("path", "line_no", "line", F.lit(status).alias("status"), "table_name", F.col("file_date").alias("ds"))
                append_once(held, held_lines(warehouse), f"{log}/{status}-lines", "parquet", ["status", "table_name", "ds"])

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def landing_stream_report(warehouse: Warehouse) -> DataFrame:
    """One row per table and day that the stream brought: ``status``, rows loaded, records
    quarantined for their width, and lines that are no JSON object."""
    spark = warehouse.spark
    outcomes = spark.createDataFrame([], "table_name string, ds date, outcome string")
    for row in warehouse.list_tables().where("NOT isTemporary").collect():
        table = F.lit(row.tableName).alias("table_name")
        outcomes = outcomes.unionByName(warehouse.scan(row.tableName).select(table, "ds", F.lit("loaded").alias("outcome")))
        outcomes = outcomes.unionByName(warehouse.quarantined(row.tableName).select(table, "ds", "outcome"))
    is_in = lambda *kinds: F.count(F.when(F.col("outcome").isin(*kinds), 1))
    counted = outcomes.groupBy("table_name", "ds").agg(
        F.lit("loaded").alias("status"),
        is_in("loaded").alias("num_rows"),
        is_in("over_width").alias("num_over_width"),
        is_in("blank", "not_object", "invalid").alias("num_bad_lines"),
    )
    if data_folders(spark, held_lines(warehouse)):
        held = spark.read.schema("status string, table_name string, ds date").parquet(held_lines(warehouse)).distinct()
        counted = counted.unionByName(held, allowMissingColumns=True)
    return counted
