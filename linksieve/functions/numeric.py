"""Numeric expressions for scores and ML vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def sigmoid(margin: Column | str) -> Column:
    """Convert a log-odds margin to a probability, saturating at 0 and 1 without producing NaN."""
    return 1 / (1 + F.exp(F.negative(margin)))


def log_loss(margin: str, label: str) -> Column:
    """Compute a 0/1 label's negative log-likelihood from a log-odds margin, avoiding overflow."""
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return softplus - F.col(label) * F.col(margin)


def sparse_vector_values(vector: Column | str) -> Column:
    """Return the stored values of a sparse vector without converting it to a dense vector."""
    return F.unwrap_udt(vector)["values"]


def vector_sum(vector: Column | str) -> Column:
    """Sum a vector's values in index order so that the result is deterministic."""
    return F.aggregate(sparse_vector_values(vector), F.lit(0.0), lambda acc, x: acc + x)
