"""Landing zone jobs that run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.landing import diagnosis
from lakewright.plans.landing.bronze import load_csv_files
from lakewright.sources.landing import read_objects
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import table_path
from lakewright.workspace import scratch_folder


def _landing_path(data_dir: str) -> str:
    return table_path(data_dir, "landing_objects")


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landing zone objects with their sizes and flag duplicate uploads."""
    return diagnosis.inventory(read_objects(spark, _landing_path(data_dir)))


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file in the landing zone."""
    return diagnosis.infer_types(
        diagnosis.read_cells(spark, _landing_path(data_dir))
    ).drop("landed_at")


def landing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, types, null counts and numeric statistics of each CSV file in the landing zone."""
    return diagnosis.profile_landing_zone(spark, _landing_path(data_dir)).columns


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the schema drift table: columns added, removed or retyped between consecutive files."""
    column_types = diagnosis.infer_types(
        diagnosis.read_cells(spark, _landing_path(data_dir))
    )
    return replace_parquet(
        diagnosis.schema_drift(column_types), scratch_folder(spark, "schema-drift")
    )


def landing_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing zone CSV files into bronze and return all records, including quarantined ones."""
    records = load_csv_files(
        spark, _landing_path(data_dir), scratch_folder(spark, "bronze")
    )
    return records.select("object_key", "record_no", "field_values", "problem")
