"""Deterministic sampling, train/test splits and cross-validation folds.

Assignments are based on a hash of the ``key`` column, so no shuffle or sort is needed. Rows that
share a key stay together: keying by ``url`` keeps duplicate URLs in the same split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions.draws import DEFAULT_SEED, hash_uniform
from linksieve.functions.labels import is_benign, is_malicious
from linksieve.operators.profiling import class_balance

TRAIN_SHARE = 0.8
N_FOLDS = 5


def bernoulli_sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each key with probability ``fraction``, without replacement."""
    return df.where(hash_uniform("sample", key, seed) < fraction)


def malicious_share(df: DataFrame) -> float:
    """Return the fraction of rows that are malicious, the default benign sampling rate.

    This rate overcorrects the class imbalance, leaving malicious rows slightly in the majority.
    """
    return class_balance(df).first().positive_ratio or 0.0


def balancing_rate(df: DataFrame) -> float:
    """Return the sampling rate that keeps about as many benign rows as malicious ones."""
    balance = class_balance(df).first()
    return min(1.0, balance.n_malicious / balance.n_benign) if balance.n_benign else 1.0


def _is_sampled(key: str, benign_rate: float, seed: int) -> Column:
    return is_malicious() | (
        is_benign() & (hash_uniform("sample", key, seed) < benign_rate)
    )


def undersample(
    df: DataFrame, key: str, benign_rate: float | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all malicious rows and a sample of benign rows. Rows with other labels are dropped."""
    if benign_rate is None:
        benign_rate = malicious_share(df)
    return df.where(_is_sampled(key, benign_rate, seed))


def is_training(
    key: str, train_fraction: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    return hash_uniform("split", key, seed) < train_fraction


def _assign_split(key: str, train_fraction: float, seed: int) -> Column:
    return F.when(is_training(key, train_fraction, seed), "train").otherwise("test")


def with_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with the value ``train`` or ``test``."""
    return df.withColumn("split", _assign_split(key, train_fraction, seed))


def assign_fold(key: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Return each row's cross-validation fold, from 0 to ``n_folds - 1``."""
    return F.floor(hash_uniform("fold", key, seed) * n_folds).cast("int")


def with_fold(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    return df.withColumn("fold", assign_fold(key, n_folds, seed))


def sampling_stages(
    key: str,
    benign_rate: float,
    train_fraction: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return each row's stages: ``all``, plus ``kept`` and ``train`` or ``test`` if sampled."""
    sampled_stages = F.array(
        F.lit("all"), F.lit("kept"), _assign_split(key, train_fraction, seed)
    )
    return F.when(_is_sampled(key, benign_rate, seed), sampled_stages).otherwise(
        F.array(F.lit("all"))
    )
