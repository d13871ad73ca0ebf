"""DDSketch (Masson et al., 2019), a mergeable quantile sketch, stored as a plain DataFrame.

A sketch counts values in buckets of geometrically increasing width. Merging sums the counts, so
results are independent of partitioning and merge order, and stored sketches from earlier batches
can be merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
SMALLEST_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return ``by, bucket, n``, skipping nulls and clamping values below ``SMALLEST_VALUE``."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(SMALLEST_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    non_null = df.where(F.isnotnull(value_col))
    return non_null.groupBy(*by, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches into one per ``by`` group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's count ``n`` and named quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*by)
    cumulative = sketches.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )

    def quantile(q: float) -> Column:
        bucket = F.min(F.when(F.col("reached") >= q * F.col("total"), F.col("bucket")))
        return (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    quantile_cols = [quantile(q).alias(name) for name, q in probabilities.items()]
    return cumulative.groupBy(*by).agg(F.sum("n").alias("n"), *quantile_cols)
