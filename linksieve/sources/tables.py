"""Schemas and readers for the input tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from linksieve.sources import files

SCHEMAS = {
    "labeled_urls": "url_id bigint, url string, label int, feed string, added_at timestamp",
    "audit_urls": "audit_id bigint, url string, label int",
    "url_csv_lines": "file_name string, line_no bigint, line string",
    "label_updates": (
        "update_id bigint, url_id bigint, change_type string, url string, label int, "
        "decided_at timestamp, received_at timestamp"
    ),
    "url_requests": (
        "request_id bigint, url string, client_id bigint, requested_at timestamp, "
        "received_at timestamp"
    ),
    "detector_scores": (
        "scan_id bigint, url_id bigint, detector string, label int, score double, "
        "prediction int, scored_at timestamp"
    ),
    "word_bags": "bag_id bigint, words array<string>",
    "documents": "doc_id bigint, text string",
}

BYTES_PER_BATCH_SETTING = "spark.linksieve.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 32 * 2**30


def table_path(data_dir: str, table: str) -> str:
    """Return ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob matching only this file.
        path = table_path(data_dir, f"{{{table}}}")
    return file_stream(spark).schema(SCHEMAS[table]).parquet(path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes files of any age in bounded, resumable micro-batches.

    Micro-batches are capped by ``spark.linksieve.bytesPerBatch``, which defaults to 32 GiB
    regardless of cluster size. ``maxFileAge`` is raised because Spark would otherwise skip files
    moved in with a modification time more than a week old.
    """
    max_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH))
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def literal_table(spark: SparkSession, schema: str, *columns: Sequence) -> DataFrame:
    """Create a small DataFrame from one sequence per column, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrays = [pa.array(values) for values in columns]
    return spark.createDataFrame(pa.table(arrays, struct_type.names), struct_type)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)
