"""Ingest CSV lines into a table of valid URLs, and quarantine invalid lines with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.operators.validation import after_header, validate_lines, is_accepted
from linksieve.sources.deliveries import read_all_columns
from linksieve.sources.files import require_absent, scratch_scope, stage, write_table
from linksieve.sources.stores import AppendTable

_FILE_KEY = ["file_name", "part"]
_LINE_KEY = [*_FILE_KEY, "line_no"]
_SCHEMA = (
    "file_name string, part string, line_no bigint, url string, label int, line string, "
    "status string"
)


@scratch_scope()
def import_all_columns(
    spark: SparkSession,
    input_folder: str,
    output: str,
    escaped_backslashes: bool = False,
) -> DataFrame:
    """Write CSV files with differing headers as one table with inferred types, and return it."""
    require_absent(spark, output)
    write_table(read_all_columns(spark, input_folder, escaped_backslashes), output)
    return spark.read.parquet(output)


class DeliveryStore:
    """All ingested lines, partitioned as ``batch=<n>/status=<status>``.

    Accepted and quarantined rows are partitions of one table. A load therefore writes both
    atomically, and reading one does not scan the other's files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = AppendTable(spark, folder, _SCHEMA, partition_by=["status"])

    @scratch_scope()
    def load(self, df: DataFrame) -> None:
        """Validate and append the ``file_name, line_no, line`` rows that are not yet stored.

        Lines are keyed by file, part and line number, so this is idempotent: it can be rerun after
        an interruption, or when files have been added or appended to.
        """
        if "part" not in df.columns:
            df = df.withColumn("part", F.lit(""))
        batch_id = self._table.next_batch()
        if batch_id > 0:
            pending_df = stage(self._unfinished_files(df), "unfinished-files")
            if pending_df.isEmpty():
                return
            loaded_df = self.lines().join(pending_df, _FILE_KEY, "left_semi")
            df = df.join(pending_df, _FILE_KEY, "left_semi").join(
                loaded_df, _LINE_KEY, "left_anti"
            )
        self.append(df, batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Validate lines that are known to be new, and append them as the given batch."""
        raw_if_rejected = F.when(~is_accepted(), F.col("line"))
        self._table.append(
            validate_lines(df).withColumn("line", raw_if_rejected), batch_id
        )

    def lines(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the accepted and rejected lines of the given batches, or of all by default."""
        return self._table.read(batch_ids)

    def accepted(self) -> DataFrame:
        """Return the line key, ``url`` and ``label`` of each valid record."""
        return self.lines().where(is_accepted()).select(*_LINE_KEY, "url", "label")

    def quarantine(self) -> DataFrame:
        """Return the line key, reason (``status``) and raw ``line`` of each rejected record."""
        return self.lines().where(~is_accepted()).select(*_LINE_KEY, "status", "line")

    def _unfinished_files(self, df: DataFrame) -> DataFrame:
        """Return the files whose line count or line number range differs from what is stored.

        Only these files are compared line by line.
        """

        def get_file_stats(lines_df: DataFrame) -> DataFrame:
            return lines_df.groupBy(*_FILE_KEY).agg(
                F.count("*"), F.min("line_no"), F.max("line_no")
            )

        return (
            get_file_stats(df.where(after_header()))
            .subtract(get_file_stats(self.lines()))
            .select(*_FILE_KEY)
        )
