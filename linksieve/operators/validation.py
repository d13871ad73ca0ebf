"""Validate the lines of input CSV files, given as ``file_name, line_no, line``.

Each line is validated independently, so even a very large file is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions import csv_fields
from linksieve.functions.labels import CLASSES, is_benign, is_malicious

ACCEPTED = "ok"


def after_header() -> Column:
    return F.col("line_no") > 1


def is_accepted() -> Column:
    return F.col("status") == ACCEPTED


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the headers and add each line's ``status``, and its ``url`` and ``label`` if accepted.

    The status is the first that applies: ``blank``, ``malformed`` (broken quoting or not exactly
    two fields), ``no_url``, ``bad_label`` (neither 0 nor 1), and otherwise ``ok``.
    """
    line = F.col("line")
    url = F.col("fields._c0")
    label = F.trim("fields._c1")
    status = (
        F.when(F.trim(line) == "", "blank")
        .when(~csv_fields.is_well_formed(line), "malformed")
        .when(url.isNull() | (F.trim(url) == ""), "no_url")
        .when(label.isin(*map(str, CLASSES)), ACCEPTED)
        .otherwise("bad_label")
    )
    return (
        lines_df.where(after_header())
        .withColumn("fields", csv_fields.split_fields(line))
        .withColumn("status", status)
        .withColumn("url", F.when(is_accepted(), url))
        .withColumn("label", F.when(is_accepted(), label.try_cast("int")))
        .drop("fields")
    )


def counts_per_file(validated_df: DataFrame) -> DataFrame:
    """Count the malicious, benign and rejected lines in each file."""
    return validated_df.groupBy("file_name").agg(
        F.count_if(is_malicious()).alias("n_malicious"),
        F.count_if(is_benign()).alias("n_benign"),
        F.count_if(~is_accepted()).alias("n_rejected"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``n_records`` and the narrowest types that fit its URLs and labels.

    Spark infers a single schema across all files, so it cannot identify which one has bad data.
    """
    is_record = after_header() & csv_fields.has_content(F.col("line"))
    fields = F.when(is_record, csv_fields.split_fields(F.col("line")))

    def get_widest_type(field: str) -> Column:
        return csv_fields.type_name(F.max(csv_fields.type_rank(F.col("fields")[field])))

    return (
        lines_df.select("file_name", fields.alias("fields"))
        .groupBy("file_name")
        .agg(
            F.count("fields").alias("n_records"),
            get_widest_type("_c0").alias("url_type"),
            get_widest_type("_c1").alias("label_type"),
        )
    )
