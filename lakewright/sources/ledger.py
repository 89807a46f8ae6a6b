"""Track the input files an incremental job has processed, so that late-arriving files are still loaded."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakewright.functions.dates import in_period, timestamp_ntz_literal
from lakewright.sources.catalog import literal
from lakewright.sources.files import Folder, input_files


def _input_paths(df: DataFrame) -> list[str]:
    """Return sorted input file paths without the URI scheme, which Spark writes with either one or three slashes."""
    return sorted(uri.partition(":")[2].lstrip("/") for uri in input_files(df))


def _is_from_files(files: Iterable[str]) -> Column:
    """Return a predicate for rows read from ``files``, given in ``_input_paths`` format.

    The predicate is built as a SQL string so that a long file list reaches Spark in a single call.
    """
    path_sql = "trim(LEADING '/' FROM substr(_metadata.file_path, instr(_metadata.file_path, ':') + 1))"
    return expr(f"{path_sql} IN ({', '.join(map(literal, files)) or 'NULL'})")


def _in_date_range(day: Column, start: str | None, end: str | None) -> Column:
    """Check whether ``day`` is between the dates of ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    start_date, end_date = (
        day if bound is None else timestamp_ntz_literal(bound).cast("date")
        for bound in (start, end)
    )
    return day.between(start_date, end_date)


class Batch(NamedTuple):
    """A set of files to load up to ``until``, exclusive.

    ``starts`` maps each file to its previous high-water mark, or to ``None`` to load it from the beginning.
    """

    number: int
    starts: dict[str, str | None]
    until: str | None
    afresh: bool

    def of(
        self, df: DataFrame, arrival_time: Column, arrival_date: Column | None = None
    ) -> DataFrame:
        """Filter ``df``, which must be read directly from files, to this batch. Other files are not opened.

        If the files are partitioned by ``arrival_date``, partitions for other dates are pruned too.
        """
        files_by_start = defaultdict(list)
        for file, start in self.starts.items():
            files_by_start[start].append(file)
        in_batch = lit(False)
        for start, files in files_by_start.items():
            is_in_period = in_period(arrival_time, start, self.until)
            if arrival_date is not None:
                is_in_period &= _in_date_range(arrival_date, start, self.until)
            in_batch |= (
                is_in_period
                if len(files_by_start) == 1
                else is_in_period & _is_from_files(files)
            )
        return df.filter(
            in_batch
            if list(self.starts) == _input_paths(df)
            else in_batch & _is_from_files(self.starts)
        )


class FileLedger:
    """A write-ahead log of numbered batches, so that an interrupted batch can be replayed exactly.

    The job commits each batch number together with its rows. Input files must be immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._batches: list[Batch] = []

    def batches(self) -> list[Batch]:
        """Return all batches in order. Batches are immutable, so each is read once and cached."""
        unread = [name for name in self._folder.names() if name.endswith(".json")][
            len(self._batches) :
        ]
        self._batches += [
            Batch(**json.loads(self._folder.read_text(name))) for name in unread
        ]
        return list(self._batches)

    def open_batch(
        self, df: DataFrame, until: str | None = None, afresh: bool = False
    ) -> Batch | None:
        """Record a batch for the unprocessed input of ``df`` before ``until``, or return ``None`` if there is none.

        ``afresh`` forces a full reload: it always records a batch of all files from the beginning, superseding
        earlier batches.
        """
        until, previous_batches, watermarks = (
            until and str(datetime.fromisoformat(until)),
            self.batches(),
            {},
        )
        for batch in [] if afresh else previous_batches:
            watermarks |= dict.fromkeys(batch.starts, batch.until)

        def needs_loading(file: str) -> bool:
            return (
                file not in watermarks
                or watermarks[file] is not None
                and (until is None or watermarks[file] < until)
            )

        starts = {
            file: watermarks.get(file)
            for file in _input_paths(df)
            if needs_loading(file)
        }
        batch = Batch(len(previous_batches) + 1, starts, until, afresh)
        if not batch.starts and not afresh:
            return None
        self._folder.create_text(
            f"{batch.number:08d}.json", json.dumps(batch._asdict())
        )
        return batch

    def finish(self, batch: Batch) -> None:
        self._folder.create_text(f"{batch.number:08d}.finished", "")

    def due(self, df: DataFrame, until: str | None = None) -> Iterator[Batch]:
        """Yield a previous run's unfinished batch, if any, then a new one. Finish each before requesting the next."""
        previous_batches = self.batches()
        if previous_batches and not self._folder.exists(
            f"{previous_batches[-1].number:08d}.finished"
        ):
            yield previous_batches[-1]
        if batch := self.open_batch(df, until, afresh=not previous_batches):
            yield batch
