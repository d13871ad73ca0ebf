"""Binary class labels and confusion matrix outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BENIGN = 0
MALICIOUS = 1
CLASSES = (BENIGN, MALICIOUS)

# Maps each outcome to its (label, prediction) pair. Malicious is the positive class.
OUTCOMES = {
    "tp": (MALICIOUS, MALICIOUS),
    "tn": (BENIGN, BENIGN),
    "fp": (BENIGN, MALICIOUS),
    "fn": (MALICIOUS, BENIGN),
}


def is_valid_label(column: str = "label") -> Column:
    """Check whether the value is one of the two class labels. Null and other values are invalid."""
    return F.expr(f"{column} IN {CLASSES}")


def is_malicious(column: str = "label") -> Column:
    return F.col(column) == MALICIOUS


def is_benign(column: str = "label") -> Column:
    return F.col(column) == BENIGN


def has_outcome(outcome: str) -> Column:
    """Check whether a row's ``label`` and ``prediction`` match the given outcome."""
    label, prediction = OUTCOMES[outcome]
    return F.expr(f"label = {label} AND prediction = {prediction}")


def outcome_name() -> Column:
    """Return ``TP``, ``TN``, ``FP`` or ``FN``, or null if the label or prediction is invalid."""
    return F.coalesce(*[F.when(has_outcome(name), name.upper()) for name in OUTCOMES])
