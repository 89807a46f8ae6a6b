"""Helpers for joining narrow lookup tables back to their source documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct

from lakewright.operators.skew import lookup
from lakewright.workspace import materialize, observe_metrics

# Broadcast lookup tables with up to this many values (32 MB as 64-bit numbers) to avoid shuffling document text.
BROADCAST_VALUES = 4_000_000
# Each row also adds about 60 bytes of hash table overhead.
MAX_BROADCAST_ROWS = 1_000_000


class MaterializedLookup:
    """A materialized lookup table of numbers and short keys, with size metrics collected during the write.

    ``values_per_row`` is required when rows contain arrays or long strings.
    """

    def __init__(self, df: DataFrame, label: str, values_per_row: Column | None = None):
        row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
        df, observation = observe_metrics(
            df, n_rows=count("*"), n_values=F.sum(row_size)
        )
        self.rows = materialize(df, label)
        self.n_rows = observation.get["n_rows"]
        self._n_values = observation.get["n_values"] or 0

    def onto(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table, broadcasting the table if it is small and otherwise salting skewed keys."""
        if self._n_values <= BROADCAST_VALUES and self.n_rows <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(self.rows), list(on), how)
        return lookup(df, self.rows, on, how)


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``row`` struct of every column but ``text``, to avoid name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    row_struct = struct(*(name for name in aliases if name != "text"))
    return docs.toDF(*aliases).select(
        col("doc_id").cast("bigint").alias("doc_id"), "text", row_struct.alias("row")
    )


def unnest_rows(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten the output of ``nest_rows`` back to the original columns of ``docs``."""
    col_paths = {"doc_id": "row.doc_id", "text": "text"}
    return df.select(
        *(col_paths.get(name, f"row.c{i}") for i, name in enumerate(docs.columns))
    ).toDF(*docs.columns)
