"""Column statistics for the data catalog."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from lakewright.operators.profiling import column_statistics
from lakewright.operators.projection import union_all
from lakewright.sources.sinks import append_parquet


def record_statistics(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Append column statistics for ``tables`` to the metadata table in ``folder`` and return this run's rows."""
    run_id = uuid.uuid4().hex
    statistics = union_all(
        column_statistics(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ).withColumns({"measured_at": current_timestamp(), "run_id": lit(run_id)})
    append_parquet(statistics, folder)
    return (
        statistics.sparkSession.read.schema(statistics.schema)
        .parquet(folder)
        .filter(col("run_id") == run_id)
    )
