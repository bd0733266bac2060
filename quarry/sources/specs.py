"""Column specs: CSV files of ``"column name",width,datatype`` lines.

A spec names a table's columns in order.  Specs arrive as rows
``(spec_path, line_no, line)`` (one per physical CSV line, as read with
``spark.read.text`` plus the file path, or from a stored table).  Checking and
typing are DataFrame expressions; only the validated column list of a spec is
brought to the driver when a table must be created, which is catalog metadata
of a few lines per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.names import quoted
from quarry.functions.values import strip_ws

# Spec datatypes that map to a table type (lower-cased): text, integer,
# boolean, char, decimal.
SUPPORTED_TYPES = ("text", "integer", "boolean", "char", "decimal")
HEADER = ("column name", "width", "datatype")
PARTITION_COLUMN = "ds"


def spec_lines(specs: DataFrame) -> DataFrame:
    """Spec lines with ``table_name`` and the CSV fields cut out.

    Repeated copies of a line are read once.  Adds ``name``, ``width`` and
    ``datatype`` (raw CSV fields), ``extra`` (a fourth field, if any), and
    ``column_name``/``width_n``/``type_key`` normalised.
    """
    s = specs.dropDuplicates(["spec_path", "line_no"])
    s = s.withColumn("table_name", F.regexp_extract("spec_path", r"(?:^|/)specs/(\w+)\.csv$", 1))
    s = s.where(F.col("table_name") != "")
    csv = F.from_csv("line", "f0 STRING, f1 STRING, f2 STRING, f3 STRING", {"mode": "PERMISSIVE"})
    s = s.withColumn("f", csv)
    s = s.select(
        "spec_path",
        "table_name",
        "line_no",
        "line",
        F.col("f.f0").alias("name"),
        F.col("f.f1").alias("width"),
        F.col("f.f2").alias("datatype"),
        F.col("f.f3").alias("extra"),
    )
    return s.select(
        "*",
        F.lower(strip_ws("name")).alias("column_name"),
        F.when(strip_ws("width").rlike(r"^[0-9]+$"), strip_ws("width").try_cast("int")).alias("width_n"),
        F.lower(strip_ws("datatype")).alias("type_key"),
    )


def _annotated(specs: DataFrame) -> DataFrame:
    """Spec lines with every check evaluated in one pass.

    Windows are partitioned by spec table, a group of a few lines each.  Adds
    ``problems``: an array of ``(line_no, problem)`` structs found on that
    line (a missing header is reported on line 1 by the spec's first line),
    and ``num_problems``: the spec's total.
    """
    s = spec_lines(specs)
    t = Window.partitionBy("table_name")
    is_col = F.col("line_no") > 1
    same_name = Window.partitionBy("table_name", is_col.alias("_c"), "column_name").orderBy("line_no")
    s = (
        s.withColumn("n_cols", F.sum(F.when(is_col, 1).otherwise(0)).over(t))
        .withColumn("has_header", F.max(F.when(F.col("line_no") == 1, 1).otherwise(0)).over(t))
        .withColumn("first_line", F.min("line_no").over(t))
        .withColumn("name_rank", F.row_number().over(same_name))
    )
    hdr_ok = (
        (F.lower(strip_ws("name")) == HEADER[0])
        & (F.lower(strip_ws("width")) == HEADER[1])
        & (F.lower(strip_ws("datatype")) == HEADER[2])
        & F.col("extra").isNull()
    )

    def at(line, problem, cond):
        return F.when(cond, F.struct(F.lit(line).cast("int").alias("line_no"), F.lit(problem).alias("problem")))

    here = F.col("line_no").cast("int")
    no_header = (F.col("has_header") == 0) & (F.col("line_no") == F.col("first_line"))
    problems = F.filter(
        F.array(
            at(1, "bad_header", ((F.col("line_no") == 1) & ~F.coalesce(hdr_ok, F.lit(False))) | no_header),
            at(1, "no_columns", ((F.col("line_no") == 1) | no_header) & (F.col("n_cols") == 0)),
            F.when(is_col & ~F.coalesce(F.col("width_n") > 0, F.lit(False)), F.struct(here.alias("line_no"), F.lit("bad_width").alias("problem"))),
            F.when(
                is_col & ~F.coalesce(F.col("type_key").isin(*SUPPORTED_TYPES), F.lit(False)),
                F.struct(here.alias("line_no"), F.lit("unsupported_type").alias("problem")),
            ),
            F.when(is_col & (F.col("name_rank") > 1), F.struct(here.alias("line_no"), F.lit("duplicate_name").alias("problem"))),
            F.when(
                is_col & (F.col("column_name") == PARTITION_COLUMN),
                F.struct(here.alias("line_no"), F.lit("reserved_name").alias("problem")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    s = s.withColumn("problems", problems)
    return s.withColumn("num_problems", F.sum(F.size("problems")).over(t))


def spec_problems(specs: DataFrame) -> DataFrame:
    """Every problem of every spec: ``table_name``, ``line_no``, ``problem``.

    bad_header (line 1 is not the three header fields, or is missing),
    bad_width (not a positive integer), unsupported_type, duplicate_name (a
    name already used on an earlier line), reserved_name (``ds``),
    no_columns (no column line).
    """
    a = _annotated(specs)
    return a.select("table_name", F.explode("problems").alias("p")).select(
        "table_name", F.col("p.line_no").alias("line_no"), F.col("p.problem").alias("problem")
    ).distinct()


def _data_type(type_key, width):
    return (
        F.when(type_key == "text", F.concat(F.lit("varchar("), width.cast("string"), F.lit(")")))
        .when(type_key == "integer", F.lit("int"))
        .when(type_key == "boolean", F.lit("boolean"))
        .when(type_key == "char", F.concat(F.lit("char("), width.cast("string"), F.lit(")")))
        .when(type_key == "decimal", F.concat(F.lit("decimal("), width.cast("string"), F.lit(",0)")))
    )


def spec_columns(specs: DataFrame) -> DataFrame:
    """Columns of every valid spec, plus ``ds date`` last.

    ``table_name``, ``position`` (1-based), ``column_name``, ``data_type``,
    ``width``.  Specs with any problem give no rows.
    """
    a = _annotated(specs).where(F.col("num_problems") == 0)
    w = Window.partitionBy("table_name").orderBy("line_no")
    cols = a.where(F.col("line_no") > 1).select(
        "table_name",
        F.row_number().over(w).cast("int").alias("position"),
        "column_name",
        _data_type(F.col("type_key"), F.col("width_n")).alias("data_type"),
        F.col("width_n").alias("width"),
    )
    ds = a.where(F.col("line_no") == 1).select(
        "table_name",
        (F.col("n_cols") + 1).cast("int").alias("position"),
        F.lit(PARTITION_COLUMN).alias("column_name"),
        F.lit("date").alias("data_type"),
        F.lit(None).cast("int").alias("width"),
    )
    return cols.unionByName(ds)


@dataclass(frozen=True)
class TableSpec:
    """A validated spec: table name and ordered ``(column, data_type, width)``."""

    table: str
    columns: tuple[tuple[str, str, int | None], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"{quoted(c)} {t.upper()}" for c, t, _ in self.columns)

    def spark_type(self, column: str) -> str:
        """Type used in flight: varchar/char become string."""
        t = dict((c, t) for c, t, _ in self.columns)[column]
        return "string" if t.startswith(("varchar", "char")) else t

    def text_widths(self) -> dict[str, int]:
        return {c: w for c, t, w in self.columns if t.startswith(("varchar", "char"))}

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, T._parse_datatype_string(self.spark_type(c))) for c in self.names])


@dataclass(frozen=True)
class SpecCatalog:
    """What the spec files say, collected in one job: every spec table name,
    the names whose spec has problems, and the valid specs."""

    tables: frozenset[str]
    invalid: frozenset[str]
    valid: dict[str, TableSpec]

    def status(self, table: str) -> str:
        """``missing_spec``, ``bad_spec``, or ``loaded`` if the table can be loaded."""
        if table not in self.tables:
            return "missing_spec"
        return "loaded" if table in self.valid else "bad_spec"


def spec_catalog(specs: DataFrame) -> SpecCatalog:
    """Spec names, invalid specs and valid column lists from one collect of
    the checked spec lines (a few lines per spec)."""
    rows = (
        _annotated(specs)
        .select("table_name", "line_no", "column_name", "type_key", "width_n", "num_problems")
        .collect()
    )
    tables = frozenset(r.table_name for r in rows)
    invalid = frozenset(r.table_name for r in rows if r.num_problems)
    by_table: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.line_no)):
        if r.table_name in invalid or r.line_no <= 1:
            continue
        by_table.setdefault(r.table_name, []).append((r.column_name, _type_name(r.type_key, r.width_n), r.width_n))
    return SpecCatalog(tables, invalid, {t: TableSpec(t, tuple(c)) for t, c in by_table.items()})


def _type_name(type_key: str, width: int) -> str:
    """Table type of a checked spec column (the same mapping as ``spec_columns``)."""
    return {
        "text": f"varchar({width})",
        "integer": "int",
        "boolean": "boolean",
        "char": f"char({width})",
        "decimal": f"decimal({width},0)",
    }[type_key]


def load_specs(specs: DataFrame) -> dict[str, TableSpec]:
    """Validated specs by table name (driver-side metadata, a few rows per table)."""
    return spec_catalog(specs).valid


@dataclass(frozen=True)
class FieldLayout:
    """One fixed-width field: name as written, normalised name, width, spec type."""

    raw_name: str
    name: str
    width: int
    type_key: str


def load_layout(specs: DataFrame, table: str) -> list[FieldLayout]:
    """Fixed-width layout of ``table``'s spec: its column lines in order.

    Only the widths and names are needed to cut lines, so the layout is read
    even when the spec has other problems; a non-positive width is an error.
    """
    rows = (
        spec_lines(specs)
        .where((F.col("table_name") == table) & (F.col("line_no") > 1))
        .select("line_no", "name", "column_name", "width_n", "type_key")
        .collect()
    )
    out = []
    for r in sorted(rows, key=lambda r: r.line_no):
        if r.width_n is None or r.width_n <= 0:
            raise ValueError(f"spec {table}: line {r.line_no} has no positive width")
        out.append(FieldLayout(r.name, r.column_name, r.width_n, r.type_key))
    if not out:
        raise ValueError(f"no spec columns for {table}")
    return out
