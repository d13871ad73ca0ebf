"""Process an append-only request log into one result row per request, in resumable passes.

The log is split into chunks: consecutive hours of one day, or hash slices of an hour that is too
large on its own. Each completed chunk is a folder named after its time range and row count at the
time of processing, so a rerun skips it unless new requests have arrived for those hours.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.concurrency import get_shuffle_parallelism
from linksieve.functions.times import SECONDS_PER_HOUR, period_index, utc_day
from linksieve.operators.skew import hash_bucket
from linksieve.sources import files
from linksieve.sources.tables import empty_table

# An interruption loses at most one pass. Each pass scans only the files that overlap its hours.
MAX_ROWS_PER_PASS = 1_000_000_000


class _Chunk(NamedTuple):
    """A slice of the ``n_logged`` rows from ``first`` to ``last``, in epoch microseconds."""

    day: str | None
    first: int | None
    last: int | None
    n_logged: int
    slice_no: int = 0
    n_slices: int = 1

    @property
    def partition(self) -> str:
        return f"request_day={self.day or files.NULL_PARTITION}"

    @property
    def path(self) -> str:
        name = (
            f"{self.first}_{self.last}_{self.n_logged}_{self.slice_no}of{self.n_slices}"
        )
        return f"{self.partition}/piece={name}"


def _group_chunks(chunks: Iterable[_Chunk], max_rows: int) -> Iterator[list[_Chunk]]:
    """Group consecutive chunks up to ``max_rows`` log rows. A larger chunk gets its own group."""
    group, n_rows = [], 0
    for chunk in chunks:
        if group and n_rows + chunk.n_logged > max_rows:
            yield group
            group, n_rows = [], 0
        group.append(chunk)
        n_rows += chunk.n_logged
    if group:
        yield group


def _split_into_chunks(requests_df: DataFrame, max_rows: int) -> Iterator[_Chunk]:
    """Yield the log's chunks in chronological order, with null timestamps first."""
    micros = F.unix_micros("requested_at")
    hour = period_index("requested_at", SECONDS_PER_HOUR).alias("hour")
    hourly_stats_df = requests_df.groupBy(
        F.col("request_day").cast("string"), hour
    ).agg(F.min(micros), F.max(micros), F.count("*"))
    hourly_chunks = [_Chunk(*row) for row in hourly_stats_df.drop("hour").collect()]
    hourly_chunks.sort(
        key=lambda chunk: -math.inf if chunk.day is None else chunk.first
    )
    for day, day_chunks in groupby(hourly_chunks, attrgetter("day")):
        for group in _group_chunks(day_chunks, max_rows):
            n_logged = sum(chunk.n_logged for chunk in group)
            n_slices = math.ceil(n_logged / max_rows)
            for slice_no in range(n_slices):
                yield _Chunk(
                    day, group[0].first, group[-1].last, n_logged, slice_no, n_slices
                )


def _in_chunks(chunks: Sequence[_Chunk]) -> Column:
    """Build the request filter for a pass: either one hash slice or whole, consecutive chunks."""
    requested_at = F.col("requested_at")
    dated = [chunk for chunk in chunks if chunk.day]
    time_filters = [requested_at.isNull()] if len(dated) < len(chunks) else []
    if dated:
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (dated[0].first, dated[-1].last)
        )
        time_filters.append(requested_at.between(*bounds))
    in_slice = hash_bucket(["request_id"], chunks[0].n_slices) == chunks[0].slice_no
    return reduce(or_, time_filters) & in_slice


class DailyOutput:
    """Results partitioned by ``request_day=<UTC date>``. The schema must include ``request_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, request_day date"

    def read(self) -> DataFrame:
        return self._read(files.children(self._spark, self._folder))

    def catch_up(
        self,
        requests_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        max_rows_per_pass: int = MAX_ROWS_PER_PASS,
    ) -> None:
        """Apply ``transform``, which adds columns, to unprocessed requests and write the result."""
        log_df = requests_df.withColumn("request_day", utc_day("requested_at"))
        chunks = list(_split_into_chunks(log_df, max_rows_per_pass))
        stored_paths = {
            f"{day}/{name}"
            for day in files.children(self._spark, self._folder)
            for name in files.children(self._spark, f"{self._folder}/{day}")
        }
        # This run's chunks are disjoint. Only chunks from an earlier log state can overlap them.
        stale_paths = stored_paths - {chunk.path for chunk in chunks}
        for is_stored, adjacent_chunks in groupby(
            chunks, lambda chunk: chunk.path in stored_paths
        ):
            for group in (
                () if is_stored else _group_chunks(adjacent_chunks, max_rows_per_pass)
            ):
                days = {chunk.partition for chunk in group}
                stored_df = self._read(
                    [path for path in stale_paths if path.split("/")[0] in days]
                )
                new_df = log_df.where(_in_chunks(group)).join(
                    stored_df, "request_id", "left_anti"
                )
                self._publish(transform(new_df).select(*stored_df.columns), group)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*(f"{self._folder}/{path}" for path in paths)).drop(
            "piece"
        )

    def _publish(self, df: DataFrame, chunks: Sequence[_Chunk]) -> None:
        """Write the results of one pass, which has at most one chunk per day.

        Deduplication is deferred to this step so that the shuffle moves results instead of URLs.
        The same shuffle distributes each day across tasks in proportion to its share of the rows.
        """
        sizes = [chunk.n_logged for chunk in chunks]
        n_buckets = math.ceil(
            2 * get_shuffle_parallelism(self._spark) * max(sizes) / sum(sizes)
        )
        bucketed_df = df.withColumn(
            "bucket", hash_bucket([F.lit(1), "request_id"], n_buckets)
        )
        deduplicated_df = (
            bucketed_df.repartition("request_day", "bucket").distinct().drop("bucket")
        )
        with files.draft_in(self._spark, self._folder) as staging_path:
            deduplicated_df.write.partitionBy("request_day").parquet(staging_path)
            for chunk in chunks:
                partition_path = f"{staging_path}/{chunk.partition}"
                files.make_folder(self._spark, partition_path)
                files.publish(
                    self._spark, partition_path, f"{self._folder}/{chunk.path}"
                )
