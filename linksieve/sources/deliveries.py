"""Read a directory of ``url,label`` CSV deliveries, splitting large files for parallel reads.

A delivery is usually a single file, whose ``file_name`` is its path relative to the directory. It
may also be a Hive-style ``file_name=<name>`` partition of part files, each with its own header.
Lines end in LF or CRLF; a carriage return anywhere else is treated as data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linksieve.errors import UnusableDataError
from linksieve.functions import csv_fields
from linksieve.functions.text import lower_case
from linksieve.sources import files
from linksieve.sources.tables import file_stream

REQUIRED_COLUMNS = ("url", "label")
MAX_COLUMNS = 1000

_FILE_KEY = ["file_name", "part"]
_PARTITION_PREFIX = "/file_name="
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _relative_uri(spark: SparkSession, path: str) -> Column:
    """Return each row's percent-encoded file path under the base directory, with a leading "/"."""
    base_dir = files.parent_path(spark, path) if files.is_file(spark, path) else path
    uri = F.col("_metadata.file_path")
    prefix = F.substring_index(
        uri, "/", files.qualify_path(spark, base_dir).count("/") + 1
    )
    return F.substr(uri, F.length(prefix) + 1)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_key_columns(relative_uri: Column) -> dict[str, Column]:
    """Derive ``file_name`` and ``part`` from a URI. ``part`` is empty for unpartitioned files."""
    is_partitioned = relative_uri.contains(_PARTITION_PREFIX)
    path = _percent_decode(F.substr(relative_uri, F.lit(2)))
    partition_suffix = F.substring_index(relative_uri, _PARTITION_PREFIX, -1)
    escaped_value = _percent_decode(F.substring_index(partition_suffix, "/", 1))
    partition_value = F.coalesce(_percent_decode(escaped_value), escaped_value)
    file_name = F.when(partition_value == files.NULL_PARTITION, "").otherwise(
        partition_value
    )
    return {
        "file_name": F.when(is_partitioned, file_name).otherwise(path),
        "part": F.when(is_partitioned, path).otherwise(""),
    }


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    return text_df.select(
        _relative_uri(text_df.sparkSession, path).alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return _with_file_metadata(spark.read.text(path, **_TEXT_OPTIONS), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with their source file and line number. See :func:`number_lines`."""
    return number_lines(_scan(spark, path))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch to :func:`number_lines`."""
    return _with_file_metadata(file_stream(spark).text(folder, **_TEXT_OPTIONS), folder)


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Return ``file_name, part, line_no, line``. The input must come directly from a file scan.

    ``line_no`` starts at 1 in each file. A task reads its split in order, even on retry, so lines
    within a split get consecutive IDs. Cumulative line counts over the splits convert these IDs to
    line numbers, so no task has to read a whole file. A second scan could use different split
    boundaries, so both the counts and the lines are read from one staged copy.
    """
    df = files.stage(scan_df.withColumn("id", F.monotonically_increasing_id()), "lines")
    splits_df = df.groupBy("uri", "split_start").agg(
        F.max("id").alias("last_id"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    offsets_df = splits_df.withColumns(
        _file_key_columns(F.col("uri")) | {"shift": last_line_no - F.col("last_id")}
    )
    line_no_error = F.raise_error(F.concat(F.lit("a line has no number in "), "uri"))
    return df.join(
        files.stage(offsets_df, "file-splits"), ["uri", "split_start"], "left"
    ).select(
        *_FILE_KEY,
        F.coalesce(F.col("id") + F.col("shift"), line_no_error).alias("line_no"),
        "line",
    )


def read_raw(spark: SparkSession, path: str, n_fields: int = 2) -> DataFrame:
    """Read the first ``n_fields`` fields of every non-blank line, including headers.

    The output columns are ``file_name, _c0, _c1, ...``.
    """
    lines_df = _scan(spark, path).where(csv_fields.has_content(F.col("line")))
    fields = csv_fields.split_fields(F.col("line"), n_fields)
    parsed_df = lines_df.withColumns(
        _file_key_columns(F.col("uri")) | {"fields": fields}
    )
    return parsed_df.select("file_name", "fields.*")


class _Records:
    """CSV records, each joined to the column names in its source file's header."""

    def __init__(self, spark: SparkSession, path: str, escaped_backslashes: bool):
        self._escaped_backslashes = escaped_backslashes
        fields = csv_fields.extract_raw_fields(F.col("line"), escaped_backslashes)
        lines_df = read_lines(spark, path).withColumn("fields", fields)
        names = F.transform(
            "fields", lambda field: lower_case(F.trim(self._unquote(field)))
        )
        headers_df = lines_df.where(F.col("line_no") == 1).select(
            *_FILE_KEY, names.alias("names")
        )
        self._headers = files.stage(headers_df, "headers")
        self._check_headers()
        is_record = (F.col("line_no") > 1) & csv_fields.has_content(F.col("line"))
        self.rows = lines_df.where(is_record).join(self._headers, _FILE_KEY, "left")

    def _unquote(self, field: Column) -> Column:
        return csv_fields.unquote(field, self._escaped_backslashes)

    def _check_headers(self) -> None:
        names = F.array_compact("names")
        has_missing = F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), names)) > 0
        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        if (
            invalid := self._headers.where(has_missing | has_duplicates)
            .orderBy(*_FILE_KEY)
            .first()
        ):
            raise UnusableDataError(
                f"the header of {invalid.file_name} must name {' and '.join(REQUIRED_COLUMNS)}, "
                f"and no column twice, but has {invalid.names}"
            )

    def column_names(self) -> list[str]:
        """Return the column names from all headers: required first, the rest alphabetically."""
        names = (
            self._headers.select(F.explode("names"))
            .dropna()
            .distinct()
            .take(MAX_COLUMNS + 1)
        )
        if len(names) > MAX_COLUMNS:
            raise UnusableDataError(f"the headers name more than {MAX_COLUMNS} columns")
        return [
            *REQUIRED_COLUMNS,
            *sorted({name for (name,) in names} - set(REQUIRED_COLUMNS)),
        ]

    def value(self, name: str) -> Column:
        """Return the named field, or null if it is empty or missing from the line or file."""
        index = F.array_position("names", name).cast("int") - 1
        return self._unquote(F.get("fields", index))


def read_labeled(
    spark: SparkSession, path: str, escaped_backslashes: bool = False
) -> DataFrame:
    """Read ``file_name, url, label`` for every record. Non-integer labels become null.

    Columns are resolved case-insensitively from each file's header. A header missing ``url`` or
    ``label`` raises ``UnusableDataError`` with the file name.
    """
    records = _Records(spark, path, escaped_backslashes)
    raw_df = records.rows.withColumns(
        {name: records.value(name) for name in REQUIRED_COLUMNS}
    )
    return raw_df.select(
        "file_name", "url", csv_fields.parse_label(F.col("label")).alias("label")
    )


def read_all_columns(
    spark: SparkSession, path: str, escaped_backslashes: bool = False
) -> DataFrame:
    """Read the union of all files' columns, inferring the narrowest type that fits each one.

    Headers are resolved and validated as in :func:`read_labeled`. The inferred type is ``int``,
    ``bigint``, ``double``, ``timestamp`` or ``string``. Columns missing from a file are null in
    that file's records.
    """
    records = _Records(spark, path, escaped_backslashes)
    names = records.column_names()
    positional_names = [f"_c{index}" for index in range(len(names))]
    raw_df = records.rows.select(*map(records.value, names)).toDF(*positional_names)
    fields = [F.col(name) for name in positional_names]
    dtypes = raw_df.agg(*map(csv_fields.inferred_type, fields)).first()
    typed_columns = [
        csv_fields.parse_time(field) if dtype == "timestamp" else field.cast(dtype)
        for field, dtype in zip(fields, dtypes, strict=True)
    ]
    return raw_df.select(*typed_columns).toDF(*names)
