"""Read-only diagnostics for landed files: inventory, type inference, column statistics and schema drift."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    map_from_entries,
    map_keys,
    min_by,
    nullif,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    try_element_at,
    when,
)

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.delimited import (
    field_value,
    is_boolean,
    split_fields,
    to_bigint,
    to_double,
)
from lakewright.functions.text import parent_folder
from lakewright.operators.ordering import materialize_range_partitions
from lakewright.operators.projection import compute_once
from lakewright.operators.quantiles import describe
from lakewright.operators.sequences import with_previous
from lakewright.operators.skew import lookup
from lakewright.sources.landing import body_bytes, list_objects, read_lines
from lakewright.workspace import materialize

COLUMN_KEYS = ("object_key", "ordinal")
STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


class LandingProfile(NamedTuple):
    objects: DataFrame
    columns: DataFrame


def inventory(objects: DataFrame) -> DataFrame:
    """List each object's folder and size. For non-empty duplicates, ``copy_of`` is the earliest object with that body.

    Bodies are read once, and only their SHA-256 digests are shuffled.
    """
    metadata_columns = {
        "folder": parent_folder(col("object_key")),
        "size_bytes": body_bytes(),
        "digest": when(col("body") != "", sha2("body", 256)),
    }
    object_metadata = materialize(
        objects.withColumns(metadata_columns).drop("body"), "inventory"
    )
    earliest_key = min_by("object_key", struct("landed_at", "object_key")).alias(
        "original"
    )
    originals = (
        object_metadata.groupBy("digest")
        .agg(earliest_key, count("digest").alias("n"))
        .where(col("n") > 1)
    )
    return lookup(object_metadata, originals, ["digest"]).select(
        "object_key",
        "folder",
        "landed_at",
        "size_bytes",
        nullif("original", "object_key").alias("copy_of"),
    )


def read_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed CSV files in long format, with one row per data line and column. ``cell`` is null if missing.

    Short lines are padded with nulls, and lines with more fields than the header are skipped.
    """
    lines = read_lines(spark, landing_dir, col("object_key").endswith(".csv")).where(
        col("line").isNotNull()
    )
    parsed_lines = compute_once(lines, fields=split_fields(col("line"))).withColumn(
        "n_columns", size("header_fields")
    )
    valid_lines = parsed_lines.where(size("fields") <= col("n_columns"))
    return valid_lines.select(
        "*", posexplode("header_fields").alias("ordinal", "column_name")
    ).select(
        *COLUMN_KEYS,
        "landed_at",
        "n_columns",
        "column_name",
        field_value(get("fields", "ordinal")).alias("cell"),
    )


def _cell_type_counts(numeric_value: Column) -> dict[str, Column]:
    """Return aggregate expressions that count cells by type. ``numeric_value`` is the cell parsed as a double."""
    cell = col("cell")
    return {
        "n_rows": count("*"),
        "n_filled": count(cell),
        "n_numbers": count(numeric_value),
        "n_integers": count(when(numeric_value.isNotNull(), to_bigint(cell))),
        "n_booleans": count_if(octet_length(cell).between(4, 5) & is_boolean(cell)),
    }


def _inferred_type() -> Column:
    """Return the first type compatible with all cells. As in pandas, integer columns with nulls become doubles."""
    type_conditions = {
        "bigint": col("n_integers") == col("n_rows"),
        "double": col("n_numbers") == col("n_filled"),
        "boolean": col("n_booleans") == col("n_rows"),
    }
    return (
        first_matching_label(type_conditions).otherwise("string").alias("inferred_type")
    )


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer the type of each column in each file. Dates are left as strings."""
    group_keys = [*COLUMN_KEYS, "column_name", "landed_at"]
    parsed_cells = cells.withColumn("number", to_double(col("cell")))
    type_counts = parsed_cells.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in _cell_type_counts(col("number")).items())
    )
    return type_counts.select(*group_keys, _inferred_type())


def profile_files(cells: DataFrame) -> DataFrame:
    """Profile each file's columns in a single parse: inferred type, null count and, if numeric, exact statistics."""
    group_keys = [*COLUMN_KEYS, "column_name", "n_columns"]
    column_stats = describe(
        cells,
        group_keys,
        to_double(col("cell")),
        tallies=_cell_type_counts(col("value")),
    )
    is_numeric = col("n_numbers") == col("n_filled")
    return column_stats.select(
        *COLUMN_KEYS,
        "column_name",
        _inferred_type(),
        "n_rows",
        "n_columns",
        "n_filled",
        (col("n_rows") - col("n_filled")).alias("n_null"),
        *(when(is_numeric, col(name)).alias(name) for name in STATISTICS),
    )


def profile_landing_zone(spark: SparkSession, landing_dir: str) -> LandingProfile:
    """List the objects in a landing zone and profile its CSV files before any cleaning."""
    return LandingProfile(
        list_objects(spark, landing_dir), profile_files(read_cells(spark, landing_dir))
    )


def schema_drift(column_types: DataFrame) -> DataFrame:
    """Detect added columns, removed columns and type changes relative to the previous file in the same folder.

    For duplicate column names, the first occurrence is used. Column order is ignored.
    """
    file_schemas = (
        column_types.groupBy("object_key", "landed_at", "column_name")
        .agg(min_by("inferred_type", "ordinal").alias("type"))
        .groupBy("object_key", "landed_at")
        .agg(
            map_from_entries(collect_list(struct("column_name", "type"))).alias(
                "layout"
            )
        )
        .withColumns(
            {
                "folder": parent_folder(col("object_key")),
                "arrival": struct("landed_at", "object_key"),
            }
        )
    )
    # Files in a bulk upload share one arrival time, so the timestamp alone cannot split a folder into partitions.
    range_partitioned = materialize_range_partitions(
        file_schemas, ["folder", "arrival"]
    )
    schema_pairs = with_previous(
        range_partitioned, "folder", "arrival", col("_range"), ["object_key", "layout"]
    )
    column_names = array_union(map_keys("layout"), map_keys("previous.layout"))
    old_type = try_element_at("previous.layout", "column_name")
    new_type = try_element_at("layout", "column_name")
    return (
        schema_pairs.withColumn("column_name", explode(column_names))
        .where(~old_type.eqNullSafe(new_type))
        .select(
            "object_key",
            "column_name",
            col("previous.object_key").alias("previous_key"),
            first_matching_label(
                {"added": old_type.isNull(), "removed": new_type.isNull()}
            )
            .otherwise("retyped")
            .alias("change_kind"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )
