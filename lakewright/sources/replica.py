"""Read replicas of the source databases, over JDBC or as exported Parquet."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewright.functions.dates import in_period
from lakewright.sources.tables import read_table


class Period(NamedTuple):
    """A time range on ``column``, from ``start`` (inclusive) to ``end`` (exclusive)."""

    column: str
    start: datetime
    end: datetime

    def sql_slices(self, n_slices: int) -> list[str]:
        """Return SQL predicates that split the period into ``n_slices`` equal ranges with no gaps or overlaps."""
        boundaries = [
            self.start + (self.end - self.start) * i / n_slices
            for i in range(n_slices + 1)
        ]
        return [
            f"{self.column} >= '{start}' AND {self.column} < '{end}'"
            for start, end in pairwise(boundaries)
        ]


class Replica(Protocol):
    def table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table. ``period`` hints at which rows will be queried, so that the read can be partitioned."""


@dataclass(frozen=True)
class ParquetReplica:
    spark: SparkSession
    data_dir: str

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


@dataclass(frozen=True)
class JdbcReplica:
    """A database read over at most ``connections`` concurrent JDBC connections, one per slice of the period.

    ``properties`` holds additional JDBC options, such as credentials from a secret store.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        predicates = period.sql_slices(self.connections) if period else None
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )


def extract(
    replica: Replica, name: str, columns: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Read ``columns`` from a table, optionally within ``period``. Spark pushes down the projection and filter."""
    df = replica.table(name, period)
    if period:
        df = df.filter(
            in_period(col(period.column), str(period.start), str(period.end))
        )
    return df.select(*columns)
