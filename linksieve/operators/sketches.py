"""Aggregations that use mergeable sketches to avoid the large shuffle of a full exact count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.concurrency import get_shuffle_parallelism
from linksieve.functions.labels import is_benign, is_malicious
from linksieve.functions.text import tokenize_url
from linksieve.operators.curves import select_valid_scores
from linksieve.operators.skew import bucket_sizes, hash_bucket

PERCENTILES = (1, 10, 50, 90, 99)

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 4_000
# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_LOG2_REGISTERS = 15
# Frequent terms can occupy at most one in this many hash buckets.
_BUCKETS_PER_FREQUENT_TERM = 64
_MAX_BUCKETS = 2**22
_SKETCHES_PER_CORE = 4


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to limit how many per-partition sketches a single task must merge for each group."""
    return df.coalesce(_SKETCHES_PER_CORE * get_shuffle_parallelism(df.sparkSession))


def _class_quantiles(
    scored_df: DataFrame, by: Sequence[str], score_col: str, probabilities: Column
) -> DataFrame:
    """Return ``n_rows``, ``place`` (quantile index) and ``score`` per group, label and quantile."""
    quantiles = F.percentile_approx("score", probabilities, _QUANTILE_ACCURACY)
    return (
        _limit_partitions(select_valid_scores(scored_df, by, score_col))
        .groupBy(*by, "label")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select(
            *by, "label", "n_rows", F.posexplode("quantiles").alias("place", "score")
        )
    )


def score_percentiles(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = "score",
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles per group, class and ``pct``. Each is an observed score."""
    quantiles_df = _class_quantiles(
        scored_df, by, score_col, F.lit([pct / 100 for pct in percentiles])
    )
    pct = F.get(F.lit(list(percentiles)), "place").alias("pct")
    return quantiles_df.select(*by, "label", pct, "n_rows", "score")


def binned_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = "score",
    bins_per_class: int = 500,
) -> DataFrame:
    """Compute exact class sizes and an ``auc`` within about ``1 / bins_per_class`` in one pass.

    Each class is split into equal-frequency bins, each represented by its median. Because the bins
    are rank-based, accuracy does not depend on the scale, skew or ties of the scores.
    """
    midpoints_sql = ", ".join(
        f"{(index + 0.5) / bins_per_class!r}D" for index in range(bins_per_class)
    )
    medians_df = _class_quantiles(
        scored_df, by, score_col, F.expr(f"array({midpoints_sql})")
    )
    score_counts_df = medians_df.groupBy(*by, "score").agg(
        F.count_if(is_malicious()).alias("pos"),
        F.count_if(is_benign()).alias("neg"),
        F.max(F.when(is_malicious(), F.col("n_rows")).otherwise(0)).alias("n_positive"),
        F.max(F.when(is_benign(), F.col("n_rows")).otherwise(0)).alias("n_negative"),
    )
    cumulative_neg = F.sum("neg").over(Window.partitionBy(*by).orderBy("score"))
    return (
        score_counts_df.withColumn(
            "wins", F.col("pos") * (cumulative_neg - F.col("neg") / 2)
        )
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max("n_positive")).alias("n_positive"),
            F.zeroifnull(F.max("n_negative")).alias("n_negative"),
            F.try_divide(F.sum("wins"), F.sum("pos") * F.sum("neg")).alias("auc"),
        )
    )


def distinct_urls_and_terms(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the distinct counts of non-null URLs and of terms in a single pass."""

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _LOG2_REGISTERS))

    # Hash URLs first because the sketch skips empty strings, and an empty URL must be counted.
    url_hash = F.when(F.col("url").isNotNull(), F.xxhash64("url"))
    terms_df = _limit_partitions(df.withColumn("url_hash", url_hash)).select(
        *by, "url_hash", F.posexplode_outer(tokenize_url()).alias("place", "term")
    )
    is_first_term = F.zeroifnull("place") == 0
    return terms_df.groupBy(*by).agg(
        estimate_distinct(F.when(is_first_term, F.col("url_hash"))).alias("n_urls"),
        estimate_distinct(F.col("term")).alias("n_terms"),
    )


def frequent_terms(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``term, occurrences, total`` for terms with at least ``min_share`` of all occurrences.

    The first pass counts a fixed number of hash buckets instead of terms. A frequent term makes
    its bucket frequent, so the second pass counts only the terms in frequent buckets and prunes
    nearly all rare terms. There are no false negatives, and the reported counts are exact.
    """
    if not _BUCKETS_PER_FREQUENT_TERM / _MAX_BUCKETS <= min_share <= 1:
        raise ValueError(
            f"min_share {min_share} is out of range; count rarer terms exactly"
        )
    n_buckets = math.ceil(_BUCKETS_PER_FREQUENT_TERM / min_share)
    terms_df = df.select(F.explode(tokenize_url()).alias("term"))
    sizes = bucket_sizes(terms_df, ["term"], n_buckets)
    total = sum(sizes.values())
    frequent_buckets = [
        bucket for bucket, size in sizes.items() if size / total >= min_share
    ]
    return (
        terms_df.where(hash_bucket(["term"], n_buckets).isin(frequent_buckets))
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") / total >= min_share)
        .withColumn("total", F.lit(total).cast("bigint"))
    )
