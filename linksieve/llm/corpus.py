"""Shared helpers for corpus operators: tokenization, row keys, joins and scratch storage."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.sources.files import scratch_folder, scratch_scope
from linksieve.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_id", "row_hash")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored_row_position(docs: DataFrame) -> Column | None:
    """Return a sort key that recovers the row order of a sorted table Spark wrote as Parquet.

    A scan can read files in any order, so the key combines the file's part number with the row
    index within that file. Return None if the DataFrame was not read from Parquet files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return None
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return F.shiftleft(F.coalesce(part_number, F.lit(0)), 32) + metadata["row_index"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Return all ``WORD`` matches. Splitting on one literal character avoids the slower regex engine."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, regardless of locale. Pure ASCII text uses Spark's fast path."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns. The hash distinguishes different texts with the same id."""
    doc_id = F.col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, text_or_empty()).alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def join_on_row_key(
    left_df: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``ROW_KEY``, using null-safe equality for ``doc_id``."""
    right_df = right_df.withColumnsRenamed(
        {"doc_id": "fact_id", "row_hash": "fact_hash"}
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("fact_id"))
    join_condition = same_id & (F.col("row_hash") == F.col("fact_hash"))
    return left_df.join(right_df, join_condition, how).drop("fact_id", "fact_hash")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its integer grouping key, allowing skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. Joining on the key's bitwise complement prevents reuse of the aggregate's partitioning.
    """
    join_condition = F.bitwise_not(key) == F.bitwise_not("summary_key")
    agg_df = agg_df.withColumnRenamed(key, "summary_key")
    return df.join(agg_df, join_condition, how).drop("summary_key")


def join_to_documents(
    docs: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join attributes to documents, nested in a ``doc`` struct to avoid column name collisions."""
    return join_on_row_key(
        docs.select(*row_key(), F.struct("*").alias("doc")), attributes_df, how
    )


def unwrap_with_text(joined_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    doc = F.col("doc").withField("text", text)
    docs = joined_df.select(doc.alias("doc")).select("doc.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope and yield a function that saves the one result retained after it exits.

    Shuffle files are deleted after each step and staged tables when the scope exits, so a job's
    peak disk usage depends on its largest step rather than the sum of all steps.
    """
    path = f"{scratch_folder(spark, purpose)}/rows"

    def save_result(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            yield save_result
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
