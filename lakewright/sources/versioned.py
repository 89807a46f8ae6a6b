"""Versioned Parquet tables with atomic commits, for jobs that merge into their previous output.

Spark cannot safely overwrite files that it is reading, so each commit writes to a new directory and
then publishes a small JSON manifest listing the directories that make up the table. Until the
manifest exists, readers and reruns see the previous version.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakewright.errors import TableMismatchError
from lakewright.operators.dedup import deduplicate_by_max
from lakewright.operators.skew import (
    SMALL_KEY_SET_BYTES,
    among,
    fits_broadcast,
    gather_partitions,
    is_small_input,
)
from lakewright.sources.catalog import (
    create_view,
    literal,
    parquet_select_sql,
    empty_select_sql,
)
from lakewright.sources.files import Folder
from lakewright.sources.tables import empty_table
from lakewright.workspace import cached, materialize, observe_metrics

# A job-defined checkpoint of the input loaded so far. It is committed atomically with the rows.
Progress = Mapping[str, Any]

# Index inside a range-partitioned batch that holds the minimum key of each file.
_RANGES = "_index/ranges"


@dataclass(frozen=True)
class Version:
    """A committed version: the table's directories by label, the job's checkpoint and the number of rows written."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    n_written: int = 0


def _version_file(number: int) -> str:
    return f"versions/{number:08d}.json"


class VersionedTable:
    """A versioned table stored under ``root``. There is no locking, so only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, root)
        self._own_folders: set[str] = set()
        self._known = Version()

    def version(self) -> Version:
        """Return the latest version.

        Streaming jobs add a version per batch, so this uses exponential search from the last known version.
        """
        known_number = self._known.number

        def is_missing(offset: int) -> bool:
            return not self.root.exists(_version_file(known_number + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if n_newer := bisect_left(range(1, upper_bound), True, key=is_missing):
            self._known = self._load(known_number + n_newer)
        return self._known

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference. They may be expired while no job is writing."""
        referenced = {
            folder.split("/")[1] for folder in self.version().folders.values()
        }
        return [
            f"{self.root.uri}/data/{name}"
            for name in self.root.names("data")
            if name not in referenced
        ]

    def release_superseded(self, n_kept: int = 3) -> None:
        """Delete directories written by this instance that none of the last ``n_kept`` versions references."""
        latest = self.version().number
        recent = (
            self._load(number)
            for number in range(max(latest - n_kept, 0) + 1, latest + 1)
        )
        referenced = {
            "/".join(folder.split("/")[:2])
            for version in recent
            for folder in version.folders.values()
        }
        for folder in self._own_folders - referenced:
            self.root.discard(only=folder)
        self._own_folders &= referenced

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self.root.read_text(_version_file(number))))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root.uri}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _write(
        self, df: DataFrame, current: Version, *partition_by: str
    ) -> tuple[str, int]:
        """Write ``df`` to a new, uncommitted directory and return the directory and row count."""
        folder = f"data/{current.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self.root.claim(folder)
        self._own_folders.add(folder)
        df, metrics = observe_metrics(df, n_rows=count("*"))
        df.write.parquet(f"{self.root.uri}/{folder}", partitionBy=list(partition_by))
        return folder, metrics.get["n_rows"]

    def _publish(self, version: Version) -> Version:
        self.root.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        return version


class PartitionedTable(VersionedTable):
    """A copy-on-write table in which each commit rewrites only the affected partitions.

    ``partition`` computes a row's partition value, such as its date. Without it the table is a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: Column | None = None,
    ):
        super().__init__(spark, root, schema)
        self.is_partitioned = partition is not None
        self.label = (
            lit("all")
            if partition is None
            else coalesce(partition.cast("string"), lit("none"))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partition labels."""
        folders = self.version().folders
        return self._scan(
            folder
            for label, folder in folders.items()
            if partitions is None or label in partitions
        )

    def show_as(self, view: str) -> DataFrame:
        """Expose the current version as a SQL view. Readers of the view switch between versions atomically."""
        schema = StructType.fromDDL(self.schema)
        labels_by_commit = defaultdict(list)
        for label, folder in self.version().folders.items():
            labels_by_commit[f"{self.root.uri}/{folder.rpartition('/')[0]}"].append(
                literal(label)
            )
        selects = (
            f"{parquet_select_sql(Folder(self.spark, commit_dir), schema.names)} WHERE CAST(part AS STRING) IN ({', '.join(labels)})"
            for commit_dir, labels in labels_by_commit.items()
        )
        return create_view(
            self.spark,
            view,
            " UNION ALL ".join(selects) or empty_select_sql(schema),
            self.root,
        )

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        progress: Progress | None = None,
    ) -> Version:
        """Overwrite the whole table, or only the partitions in ``replacing``, with ``df``."""
        current = self.version()
        if current.progress.keys() - (progress or {}).keys():
            raise TableMismatchError(
                f"{self.root.uri} is kept by another job, which has loaded up to {current.progress}"
            )
        labelled_df = df.withColumn("part", self.label)
        if self.is_partitioned:
            labelled_df = gather_partitions(labelled_df, "part")
        folder, n_rows = self._write(labelled_df, current, "part")
        written = {
            n.removeprefix("part="): f"{folder}/{n}"
            for n in self.root.names(folder)
            if n.startswith("part=")
        }
        retained = {
            k: v
            for k, v in current.folders.items()
            if replacing is not None and k not in replacing
        }
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows fall outside the replaced partitions: {sorted(retained.keys() & written.keys())}"
            )
        return self._publish(
            Version(
                current.number + 1, retained | written, dict(progress or {}), n_rows
            )
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> Version:
        """Rewrite the partitions affected by ``updates_df``, applying ``merge_fn`` to their existing and new rows."""
        current = self.version()
        if not current.folders:
            return self.commit(merge_fn(updates_df), progress=progress)
        with cached(updates_df):
            affected = set(updates_df.agg(collect_set(self.label)).first()[0])
            if not affected and not progress:
                return current
            return self.commit(
                merge_fn(updates_df.unionByName(self.read(affected))),
                affected,
                progress,
            )


class KeyedTable(VersionedTable):
    """A merge-on-read table that holds the latest row per key, by ``order``, for updates scattered across all keys.

    Rewriting partitions would rewrite nearly the whole table each time, so an upsert writes only its own
    rows as a delta batch, and readers select the latest row per key. The base (first) batch holds nearly
    all the data and is range-partitioned by key, so changes only open the files that cover their keys.
    """

    # Deltas are compacted into the base when they reach FOLDED_SHARE of its size, and into a single
    # delta when there are MAX_BATCHES of them.
    FOLDED_SHARE = 0.5
    MAX_BATCHES = 32
    # Below this input size, scanning the whole base batch is faster than sorting it.
    RANGED_FROM_BYTES = 64 * 1024 * 1024

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, root, schema)
        self.keys, self.order = list(keys), list(order)

    def _latest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_max(df, self.keys, self.order)

    def _split_base(self, base: str, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the base batch into the files whose key range covers a key in ``keys_df`` and the remaining files.

        Each key is mapped to a file by binary search over the files' minimum keys.
        """
        if not self.root.exists(f"{base}/{_RANGES}"):
            return self._scan([base]), self._scan([])
        ranges_df = self.spark.read.parquet(f"{self.root.uri}/{base}/{_RANGES}")
        files = [
            f"{base}/{file}"
            for (file,) in ranges_df.orderBy("least").select("file").collect()
        ]
        search_df = keys_df.withColumn(
            "_least", ranges_df.agg(sort_array(collect_list("least"))).scalar()
        )
        steps = lit([1 << bit for bit in reversed(range(len(files).bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return when(
                get("_least", index + step) <= struct(*self.keys), index + step
            ).otherwise(index)

        matched = {
            files[i]
            for i in search_df.agg(
                collect_set(aggregate(steps, lit(0), advance))
            ).first()[0]
        }
        return self._scan(sorted(matched)), self._scan(sorted(set(files) - matched))

    def read(self, repeatedly: bool = False) -> DataFrame:
        """Read the current rows, merging only the files that cover changed keys.

        If the changed keys are few enough to broadcast, those files are not shuffled, and only their key and order
        columns are read to resolve the latest rows. Set ``repeatedly`` when the DataFrame will be reused, so that
        the effective changes are resolved once and stored with ``materialize``.
        """
        batches = list(self.version().folders.values())
        if len(batches) <= 1:
            return self._scan(batches)
        deltas_df = self._scan(batches[1:])
        changed_keys_df = deltas_df.select(*self.keys)
        affected_df, unaffected_df = self._split_base(batches[0], changed_keys_df)
        if not fits_broadcast(changed_keys_df, SMALL_KEY_SET_BYTES):
            return self._latest(deltas_df.unionByName(affected_df)).unionByName(
                unaffected_df
            )
        matched_df = among(
            affected_df.select(*dict.fromkeys(self.keys + self.order)), changed_keys_df
        )
        versions_df = deltas_df.withColumn("_is_later", lit(True)).unionByName(
            matched_df, allowMissingColumns=True
        )
        changes_df = (
            deduplicate_by_max(versions_df, self.keys, [*self.order, "_is_later"])
            .filter("_is_later")
            .drop("_is_later")
        )
        if repeatedly:
            changes_df = materialize(changes_df, "changes")
        unchanged_df = affected_df.join(
            broadcast(changes_df.select(*self.keys)), self.keys, "left_anti"
        )
        return changes_df.unionByName(unchanged_df).unionByName(unaffected_df)

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a snapshot, whose keys must be unique. Do nothing if the table exists."""
        current = self.version()
        if not current.number:
            self._add_batch(snapshot_df, current, {}, {})

    def replace(self, df: DataFrame, progress: Progress | None = None) -> Version:
        """Overwrite the table with the latest row per key in ``df``."""
        return self._add_batch(self._latest(df), self.version(), {}, progress or {})

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> Version:
        """Upsert rows, which may arrive out of order. A row no newer than its key's existing row has no effect."""
        current = self.version()
        return self._add_batch(
            self._latest(df), current, current.folders, progress or {}
        )

    def _add_batch(
        self,
        df: DataFrame,
        current: Version,
        retained: Mapping[str, str],
        progress: Progress,
    ) -> Version:
        partition_by_range = not retained and not is_small_input(
            df, self.RANGED_FROM_BYTES
        )
        if partition_by_range:
            df = df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        folder, n_rows = self._write(df, current)
        if partition_by_range and n_rows:
            by_file = self._scan([folder]).groupBy(
                col("_metadata.file_name").alias("file")
            )
            by_file.agg(F.min(struct(*self.keys)).alias("least")).write.parquet(
                f"{self.root.uri}/{folder}/{_RANGES}"
            )
        number = current.number + 1
        return self._publish(
            Version(number, {**retained, str(number): folder}, dict(progress), n_rows)
        )

    def last_changes(self) -> DataFrame:
        """Return the last batch's changelog: applied rows with ``weight`` 1, and the rows they replaced with -1."""
        *previous_batches, last_batch = self.version().folders.values()
        added_df = self._scan([last_batch])
        existing_df = self._scan(previous_batches[1:])
        if previous_batches:
            existing_df = existing_df.unionByName(
                self._split_base(previous_batches[0], added_df)[0]
            )
        matched_df = among(existing_df, added_df.select(*self.keys)).withColumn(
            "was_stored", lit(True)
        )
        row = struct(*added_df.columns)
        order = struct(*self.order)
        versions_by_key = added_df.unionByName(
            matched_df, allowMissingColumns=True
        ).groupBy(*self.keys)
        changes_df = versions_by_key.agg(
            max_by(row, when(col("was_stored"), order)).alias("before"),
            max_by(row, order).alias("after"),
        )
        before, after = col("before"), col("after")
        weighted = array(
            before.withField("weight", lit(-1)), after.withField("weight", lit(1))
        )
        return changes_df.filter(~before.eqNullSafe(after)).select(
            inline(array_compact(weighted))
        )

    def compact(self) -> None:
        """Compact the delta batches once they reach the size or count threshold. Rows and progress are unchanged."""
        current = self.version()
        batches = list(current.folders.values())
        if len(batches) <= 1:
            return
        base_size, *delta_sizes = map(self.root.size, batches)
        needs_full_compaction = sum(delta_sizes) >= self.FOLDED_SHARE * base_size
        if needs_full_compaction or len(delta_sizes) >= self.MAX_BATCHES:
            n_retained = 0 if needs_full_compaction else 1
            retained = dict(islice(current.folders.items(), n_retained))
            self._add_batch(
                self._latest(self._scan(batches[n_retained:])),
                current,
                retained,
                current.progress,
            )
