"""Reading input tables and keeping result tables.

Input tables are Parquet files ``<folder>/<name>.parquet`` or tables of a
``Database``, addressed by name; Spark prunes their columns and pushes filters into
the scan.  Result tables are managed catalog tables, partitioned by the columns that
name a scope (a project's import).  Results are fitted to a table by column name, and
a scope's rows are replaced as a whole, so a rerun leaves neither duplicates nor stale
rows, and a scope without new rows is cleared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCOPE = ("project_id", "content_group")


@dataclass(frozen=True)
class Database:
    """Tables addressed by name: ``name`` is a database, or a catalog and a database."""

    name: str

    def table(self, name: str) -> str:
        return f"{self.name}.{name}"


Source = str | Database


def read_table(spark: SparkSession, base: Source, name: str) -> DataFrame:
    """The table ``name`` of a database, or the Parquet table of that name in a folder."""
    if isinstance(base, Database):
        return spark.table(base.table(name))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _literal(value) -> str:
    if value is None:
        raise ValueError("scope values must not be null")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _declared(schema: StructType, names: Iterable[str]) -> str:
    return ", ".join(f"`{name}` {schema[name].dataType.simpleString()}" for name in names)


def ensure_table(spark: SparkSession, table: str, schema: StructType | str,
                 scope_cols: Sequence[str] = ()) -> None:
    """Create ``table`` with the columns of ``schema`` if absent, else add those it lacks.

    Rows that are already stored hold null in added columns, and stay as they are.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if spark.catalog.tableExists(table):
        known = {name.lower() for name in spark.table(table).columns}
        missing = [name for name in schema.names if name.lower() not in known]
        if missing:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_declared(schema, missing)})")
        return
    data = [name for name in schema.names if name not in scope_cols]
    parts = ", ".join(f"`{name}`" for name in scope_cols)
    spark.sql(f"CREATE TABLE {table} ({_declared(schema, [*data, *scope_cols])}) USING parquet"
              + (f" PARTITIONED BY ({parts})" if parts else ""))


def fitted(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the columns of ``table``, by name; null where ``df`` lacks one.

    A column that the table lacks is an error, since its values would be lost.
    """
    schema = df.sparkSession.table(table).schema
    own = {name.lower(): name for name in df.columns}
    unknown = own.keys() - {name.lower() for name in schema.names}
    if unknown:
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
    return df.select(*[
        (F.col(f"`{own[field.name.lower()]}`") if field.name.lower() in own else F.lit(None))
        .cast(field.dataType).alias(field.name) for field in schema])


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name."""
    fitted(df, table).write.insertInto(table)


def replace_scopes(spark: SparkSession, df: DataFrame, table: str, scope_cols: Sequence[str],
                   scopes: DataFrame | None = None) -> None:
    """Replace, in ``table``, every scope the job covered by the rows of ``df``.

    ``scopes`` lists the scopes the job covered; it defaults to those present in
    ``df``, which is read more than once and should be a stored result.  Scopes with
    rows are written by one dynamic partition overwrite, and the others cleared by one
    statement.  Only the cleared scopes' names, one row per import, reach the driver.
    """
    scope_cols = list(scope_cols)
    ensure_table(spark, table, df.schema, scope_cols)
    emptied = []
    if scopes is not None:
        emptied = scopes.select(*scope_cols).distinct().join(
            df.select(*scope_cols).distinct(), scope_cols, "left_anti").collect()
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        # Rows of a scope meet in few files; a scope too large for one task is split.
        fitted(df, table).hint("rebalance", *scope_cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    if emptied:
        parts = ", ".join("PARTITION (" + ", ".join(
            f"`{name}` = {_literal(row[name])}" for name in scope_cols) + ")" for row in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def publish(df: DataFrame, view: str, folder: str) -> None:
    """Let the view ``view`` show the rows of ``df`` in place of all earlier ones.

    The rows are written to a new folder below ``folder`` first, and one change in the
    catalog switches the view to them: readers find the old or the new rows, and a failed
    write changes nothing.  Earlier versions stay for those who are still reading them.
    """
    path = f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def write_panel(df: DataFrame, path: str, fmt: str = "parquet",
                partition_cols: Sequence[str] = ("content_group",)) -> None:
    """Write a long panel as Parquet or CSV (with header), one folder per group."""
    w = df.write.mode("overwrite").partitionBy(*partition_cols)
    if fmt == "csv":
        w.option("header", "true").csv(path)
    else:
        w.parquet(path)
