"""Register Parquet directories as external tables in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.errors import TableMismatchError
from lakewright.sources.files import Folder
from lakewright.sources.sinks import replace_parquet, overwrite_partitions


def quoted(name: str) -> str:
    """Backtick-quote each part of a dotted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {literal(location)}"
    )


def _create_parent_schema(spark: SparkSession, table: str, location: str) -> None:
    """If the table name is qualified, create its schema in the parent directory of ``location``."""
    if namespace := table.rpartition(".")[0]:
        create_schema(spark, namespace, location.rpartition("/")[0])


def _require_matching_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    actual_ddl = _columns_ddl(spark.table(quoted(table)).schema)
    if actual_ddl != _columns_ddl(schema):
        raise TableMismatchError(
            f"table {table} has the columns {actual_ddl}, not {_columns_ddl(schema)}"
        )
    location_rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}")
        .filter("col_name = 'Location'")
        .tail(1)
    )
    if (
        not location_rows
        or Folder(spark, location_rows[0].data_type).qualified() != location
    ):
        raise TableMismatchError(f"table {table} is not stored in {location}")


def declare_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    folder: str,
    partition_by: str | None = None,
) -> None:
    """Register ``folder`` as ``schema_name.table_name``, creating the schema and external table if needed.

    An existing table must have the same columns and location, or consumers would read the wrong data.
    In both cases, the table metadata is refreshed to reflect the current files and partitions.
    """
    location = Folder(spark, folder).qualified()
    _create_parent_schema(spark, table, location)
    if spark.catalog.tableExists(quoted(table)):
        _require_matching_table(spark, table, schema, location)
    else:
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({_columns_ddl(schema)}) "
            f"USING PARQUET {partition_clause} LOCATION {literal(location)}"
        )
    if partition_by and Folder(spark, folder).exists():
        spark.sql(f"REPAIR TABLE {quoted(table)} SYNC PARTITIONS")
    spark.catalog.refreshTable(quoted(table))


def publish_table(
    rows: DataFrame,
    folder: str,
    table: str,
    partition_by: str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the Parquet data in ``folder``, register it as ``table`` and read it back through SQL.

    The ``partition_by`` column comes last in the table schema. Pass ``only``, a single-column DataFrame of
    distinct partition values, to overwrite just those partitions.
    """
    spark = rows.sparkSession
    schema = StructType(
        sorted(rows.schema, key=lambda field: field.name == partition_by)
    )
    if spark.catalog.tableExists(quoted(table)):
        _require_matching_table(spark, table, schema, Folder(spark, folder).qualified())
    if only is None:
        replace_parquet(rows, folder, [partition_by] if partition_by else [])
    else:
        partition_values = [
            value for (value,) in only.select(only[0].cast("string")).collect()
        ]
        overwrite_partitions(rows, folder, partition_by, partition_values)
    declare_table(spark, table, schema, folder, partition_by)
    return spark.sql(
        f"SELECT {', '.join(map(quoted, rows.columns))} FROM {quoted(table)}"
    )


def parquet_select_sql(folder: Folder, columns: Sequence[str]) -> str:
    """Build a SQL query that selects ``columns`` from a Parquet directory."""
    return f"SELECT {', '.join(map(quoted, columns))} FROM parquet.`{folder.qualified().replace('`', '``')}`"


def empty_select_sql(schema: StructType) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return f"SELECT {', '.join(null_columns)} LIMIT 0"


def create_view(
    spark: SparkSession, view: str, query: str, folder: Folder
) -> DataFrame:
    """Create or replace ``schema_name.view_name`` as a ``query`` over the files in ``folder``, and read it."""
    _create_parent_schema(spark, view, folder.qualified())
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(view)} AS {query}")
    return spark.table(quoted(view))
