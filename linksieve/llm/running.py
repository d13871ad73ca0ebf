"""Per-group running totals that tolerate heavily skewed group sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.concurrency import get_shuffle_parallelism
from linksieve.sources.files import stage


class RunningTotals:
    """Running sums of ``amount`` per group, with rows ordered by a 64-bit hash.

    If an integer ``position`` is given, rows are ordered by it and the hash only breaks ties. The
    sort key is split into equal-width range buckets, roughly one per task, so positions should be
    evenly distributed. Only bucket totals are aggregated per group, and results do not depend on
    the number of buckets.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_col: str,
        order_hash: Column,
        amount: Column,
        position: Column | None = None,
    ):
        sort_key = order_hash
        normalized_key = order_hash / 2.0**64 + 0.5
        if position is not None:
            sort_key = F.struct(position, order_hash)
            position_double = position.cast("double")
            low, high = rows.agg(F.min(position_double), F.max(position_double)).first()
            normalized_key = (position_double - low + normalized_key) / (
                F.lit(high) - low + 1
            )
        bucket = F.floor(
            normalized_key
            * 2 ** get_shuffle_parallelism(rows.sparkSession).bit_length()
        )
        self._group = group_col
        self._rows = rows.select(
            F.struct("*").alias("row"),
            F.struct(F.col(group_col).alias("group"), bucket.alias("range")).alias(
                "cell"
            ),
            sort_key.alias("turn"),
            amount.alias("amount"),
        )
        self._cells = stage(
            self._rows.groupBy("cell").agg(F.sum("amount").alias("amount")), "sums"
        )

    def totals(self, output_col: str) -> DataFrame:
        """Return the total for each group, including the null group."""
        by_group = self._cells.groupBy(F.col("cell.group").alias(self._group))
        return by_group.agg(F.sum("amount").alias(output_col))

    def rows(self, output_col: str) -> DataFrame:
        """Return each row as the struct ``row``, with the sum of preceding rows in its group."""
        bucket_offset = _exclusive_running_sum("cell.group", "cell.range").alias(
            "in_earlier_cells"
        )
        # The window already shuffles rows by `cell`, so a broadcast join would save nothing.
        offsets = self._cells.select("cell", bucket_offset).hint("shuffle_hash")
        joined = self._rows.join(offsets, "cell")
        running_sum = F.col("in_earlier_cells") + _exclusive_running_sum("cell", "turn")
        return joined.select("row", running_sum.alias(output_col))


def _exclusive_running_sum(partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("amount").over(window) - F.col("amount")
