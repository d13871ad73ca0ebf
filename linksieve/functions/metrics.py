"""Classification metrics computed from the count columns ``tp``, ``tn``, ``fp`` and ``fn``.

Each metric is null when its denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total() -> Column:
    return F.expr("tp + tn + fp + fn")


def accuracy() -> Column:
    """Return the fraction of all rows that were predicted correctly."""
    return F.expr("try_divide(tp + tn, tp + tn + fp + fn)")


def precision() -> Column:
    """Return the fraction of flagged rows that are malicious."""
    return F.expr("try_divide(tp, tp + fp)")


def recall() -> Column:
    """Return the fraction of malicious rows that were flagged."""
    return F.expr("try_divide(tp, tp + fn)")


def false_positive_rate() -> Column:
    """Return the fraction of benign rows that were flagged."""
    return F.expr("try_divide(fp, fp + tn)")


def f1() -> Column:
    """Return the F1 score, which is 0 if there are errors but no true positives."""
    return F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")


def hard_auc() -> Column:
    """Return the ROC AUC of 0/1 predictions, which equals the mean per-class recall."""
    return F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def rmse() -> Column:
    """Return the root mean squared error of 0/1 predictions."""
    return F.expr("sqrt(try_divide(fp + fn, tp + tn + fp + fn))")
