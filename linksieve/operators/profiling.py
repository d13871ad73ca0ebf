"""Profiling helpers to filter, union, count and preview labeled datasets."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions.labels import is_benign, is_malicious
from linksieve.functions.text import truncate_text
from linksieve.operators.skew import top_k_per_group


def of_class(df: DataFrame, label: int) -> DataFrame:
    """Filter to the rows with the given label."""
    return df.where(F.col("label") == label)


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """Union the ``url`` and ``label`` columns of all DataFrames, keeping duplicates."""
    return reduce(DataFrame.unionByName, (df.select("url", "label") for df in dfs))


def class_balance(df: DataFrame) -> DataFrame:
    """Return one row with the count of each class and the fraction of rows that are malicious."""
    n_rows = F.count("*")
    n_malicious = F.count_if(is_malicious())
    n_benign = F.count_if(is_benign())
    return df.agg(
        n_rows.alias("n_rows"),
        n_malicious.alias("n_malicious"),
        n_benign.alias("n_benign"),
        (n_rows - n_malicious - n_benign).alias("n_other"),
        F.try_divide(n_malicious, n_rows).alias("positive_ratio"),
    )


def class_counts(df: DataFrame, stages: Column) -> DataFrame:
    """Compute ``stage, label, n_rows, stage_rows`` in one pass.

    ``stages`` is an array column listing the stages each row belongs to.
    """
    counts_df = (
        df.select(F.explode(stages).alias("stage"), "label")
        .groupBy("stage", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    totals_df = counts_df.groupBy("stage").agg(F.sum("n_rows").alias("stage_rows"))
    return counts_df.join(totals_df, "stage")


def split_sizes(df: DataFrame) -> DataFrame:
    """Return one row with the training, test and total row counts."""
    return df.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count("*").alias("n_total"),
    )


def preview(df: DataFrame, key: str, n: int = 5, width: int | None = 20) -> DataFrame:
    """Return the first ``n`` rows by ``key``, numbered, with URLs truncated to ``width`` if set."""
    preview_df = top_k_per_group(df, [F.asc(key)], n).select("row_no", *df.columns)
    return (
        preview_df
        if width is None
        else preview_df.withColumn("url", truncate_text(F.col("url"), width))
    )
