"""Skew-resistant joins and rankings that keep tasks balanced when the data has hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.concurrency import get_shuffle_parallelism
from linksieve.sources.files import stage

_BUCKETS_PER_TASK = 64
_PARTITIONS_PER_MERGE = 32
_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def hash_bucket(keys: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")


def bucket_sizes(df: DataFrame, keys: Sequence[str], n_buckets: int) -> dict[int, int]:
    """Count the rows in each non-empty hash bucket, returning at most ``n_buckets`` entries."""
    sizes = df.groupBy(hash_bucket(keys, n_buckets).alias("bucket")).count().toArrow()
    return dict(
        zip(sizes["bucket"].to_pylist(), sizes["count"].to_pylist(), strict=True)
    )


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts a key needs so that none exceeds half of an average task's rows.

    Skew is measured per hash bucket in one pass. All but the few hot buckets need a single salt.
    """
    parallelism = get_shuffle_parallelism(df.sparkSession)
    n_buckets = _BUCKETS_PER_TASK * parallelism
    sizes = bucket_sizes(df, keys, n_buckets)
    rows_per_salt = sum(sizes.values()) / (2 * parallelism)
    hot_buckets = {
        bucket: math.ceil(n / rows_per_salt)
        for bucket, n in sizes.items()
        if n > rows_per_salt
    }
    if not hot_buckets:
        return F.lit(1)
    salts_by_bucket = F.map_from_arrays(
        F.lit(list(hot_buckets)), F.lit(list(hot_buckets.values()))
    )
    # Equal numbers of different types hash differently, and key types may differ across the join.
    cast_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    bucket = hash_bucket(cast_keys, n_buckets)
    return F.coalesce(F.try_element_at(salts_by_bucket, bucket), F.lit(1))


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table that may be too large to broadcast.

    Rows with a hot key are salted by hashing the ``spread_by`` column. Only the lookup rows for
    those keys are replicated across salts.
    """
    n_salts = _salt_count(df, join_keys)
    salted_df = df.withColumn("_salt", hash_bucket([spread_by], n_salts))
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(n_salts))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on either or both sides.

    Each side is salted as in :func:`salted_lookup` and replicated across the other side's salts,
    so each pair of salts can be joined in a separate task.
    """
    n_left_salts = _salt_count(left_df, join_keys)
    n_right_salts = _salt_count(right_df, join_keys)
    left_df = left_df.withColumn("_left_salt", hash_bucket([left_id], n_left_salts))
    right_df = right_df.withColumn(
        "_right_salt", hash_bucket([right_id], n_right_salts)
    )
    left_df = left_df.withColumn("_right_salt", _explode_salts(n_right_salts))
    right_df = right_df.withColumn("_left_salt", _explode_salts(n_left_salts))
    salt_cols = ["_left_salt", "_right_salt"]
    return left_df.join(right_df, [*join_keys, *salt_cols]).drop(*salt_cols)


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a DataFrame that is expected to be small to a large lookup table.

    Spark cannot broadcast the left side of a left join. Instead, ``df`` is staged and, if it is
    small enough, its keys are broadcast in a semi join that filters the lookup table scan.
    """
    staged_df = stage(df, "lookup")
    return staged_df.join(
        lookup_df.join(staged_df, join_key, "left_semi"), join_key, "left"
    )


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group in the given order, numbered from 1 in ``row_no``.

    No task sorts a whole group. Spark limits groups to ``k`` rows before the shuffle when there is
    only one group or ``k`` is small. Otherwise each group is salted, and the top rows per salt are
    merged over progressively fewer salts.
    """

    def keep_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_no = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("row_no", row_no).where(F.col("row_no") <= k)

    spark = df.sparkSession
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(spark.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        columns = df.columns
        n_salts = get_shuffle_parallelism(spark)
        while n_salts > 1:
            df = keep_top_k(df, *by, hash_bucket(columns, n_salts))
            n_salts //= _PARTITIONS_PER_MERGE
    return keep_top_k(df, *by)
