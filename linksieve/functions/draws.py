"""Deterministic pseudorandom numbers derived by hashing a row's key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 100


def hash_uniform(salt: str, key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of ``md5("<salt>:<seed>:<key>")``.

    Unlike ``rand(seed)``, the value is stable when rows are reordered, repartitioned or recomputed
    after executor loss. Different salts give independent values, so sampling is uncorrelated with
    split or fold assignment. A null key is treated as an empty string.
    """
    digest = F.md5(F.concat_ws("", F.lit(f"{salt}:{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
