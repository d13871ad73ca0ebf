"""Resolve label updates to the latest decision per URL, regardless of order or duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.functions.labels import is_valid_label

DECISION_SCHEMA = "url_id bigint, update_id bigint, decided_at timestamp, removed boolean, url string, label int"


def is_removal() -> Column:
    return F.col("change_type") == "remove"


def is_label_update() -> Column:
    return (F.col("change_type") == "set") & is_valid_label()


def is_valid() -> Column:
    """Return whether an update removes a URL or sets a valid label. Never null."""
    return F.coalesce(is_removal() | is_label_update(), F.lit(False))


def update_order_key() -> Column:
    """Return the sort key for a URL's updates: ``decided_at``, then ``update_id`` to break ties."""
    return F.struct("decided_at", "update_id")


def get_latest_decisions(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each ``url_id``. Removals have a null URL and label.

    Partial aggregation keeps one row per URL in each task, so frequently updated URLs cause no
    skew. Also supports streaming DataFrames.
    """
    decisions = updates.where(is_valid()).select(
        "url_id",
        "update_id",
        "decided_at",
        is_removal().alias("removed"),
        F.when(is_label_update(), F.col("url")).alias("url"),
        F.when(is_label_update(), F.col("label")).alias("label"),
    )
    return winners(decisions)


def winners(decided: DataFrame) -> DataFrame:
    """Deduplicate ``DECISION_SCHEMA`` rows by ``url_id``, keeping the latest decision."""
    latest = F.max_by(F.struct(*decided.drop("url_id").columns), update_order_key())
    return (
        decided.groupBy("url_id")
        .agg(latest.alias("decision"))
        .select("url_id", "decision.*")
    )
