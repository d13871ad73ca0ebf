"""Compute exact ROC, precision-recall and F-measure curves, AUC and decision thresholds.

Each function takes rows with a ``label`` and a score column, where higher means more malicious,
and groups by the ``by`` columns. Rows with an invalid label or a non-finite score are excluded.
Every distinct score is a threshold, and rows scoring at or above it are predicted positive.

A cumulative sum over a whole group would move it into a single partition. Instead, equal scores
are pre-aggregated and bucketed into ranges with similar row counts. Cumulative sums run within
each range, offset by the totals of the higher ranges. The input is scanned twice, once to find the
range boundaries, so persist it first if it is expensive to compute. Fixed-width ranges need no
boundary estimation and only one scan.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linksieve.concurrency import get_shuffle_parallelism
from linksieve.functions import metrics
from linksieve.functions.labels import is_benign, is_valid_label, is_malicious
from linksieve.functions.numeric import is_finite

FALSE_POSITIVE_RATES = (0.001, 0.01, 0.05)
PLOT_POINTS = 1000

_RANGES_PER_TASK = 4


def select_valid_scores(
    scored: DataFrame, by: Sequence[str], score: str, blank: bool = False
) -> DataFrame:
    """Select ``by``, ``label`` and ``score`` from rows with a valid label and a finite score.

    If ``blank`` is set, invalid rows are kept with a null label. Use this for scores that are not
    persisted, which a filter would compute twice.
    """
    is_valid = is_valid_label() & is_finite(score)
    if blank:
        df = scored.withColumn("label", F.when(is_valid, F.col("label")))
    else:
        df = scored.where(is_valid)
    return df.select(*by, "label", F.col(score).cast("double").alias("score"))


def _score_counts(
    scored: DataFrame, by: Sequence[str], score: str, range_width: float | None = None
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per group and ``threshold``, and assign a ``score_range``.

    Range boundaries are approximate quantiles unless ``range_width`` is given. They affect only
    the partitioning, never the result.
    """
    scores = select_valid_scores(scored, by, score, blank=range_width is not None)
    counts = scores.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if(is_malicious()).alias("pos"), F.count_if(is_benign()).alias("neg")
    )
    if range_width is not None:
        counts = counts.where(F.col("pos") + F.col("neg") > 0)
        return counts.withColumn(
            "score_range", F.floor(F.col("threshold") / range_width)
        )
    n_ranges = _RANGES_PER_TASK * get_shuffle_parallelism(scores.sparkSession)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(scores.approxQuantile("score", quantiles, 0.5 / n_ranges))
    ) or [0.0]
    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="threshold", outputCol="score_range"
    )
    return bucketizer.transform(counts).withColumn(
        "score_range", F.col("score_range").cast("int")
    )


def _descending_cumulative_window(
    partition_cols: Sequence[str], order_col: str
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - F.col(column)


def confusion_by_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    range_width: float | None = None,
) -> DataFrame:
    """Compute ``tp, tn, fp, fn`` at each ``threshold``.

    ``n_at_threshold`` counts the rows with exactly that score, of which
    ``n_malicious_at_threshold`` are malicious. ``point`` is the threshold's 1-based rank within its
    group, highest first.

    For rounded scores, pass a positive ``range_width`` to scan the input only once. Rounding
    bounds the number of thresholds per range regardless of the row count.
    """
    counts = _score_counts(scored, by, score, range_width)
    # A struct join key is null-safe, so groups with a null key survive the join.
    counts = counts.withColumn("piece", F.struct(*by, "score_range"))
    range_totals = counts.groupBy(*by, "score_range", "piece").agg(
        F.count("*").alias("points"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )
    across_ranges = _descending_cumulative_window(by, "score_range")
    group_window = across_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_totals.select(
        "piece",
        *[
            _exclusive_running_sum(name, across_ranges).alias(f"{name}_above")
            for name in ("points", "pos", "neg")
        ],
        F.sum("pos").over(group_window).alias("positives"),
        F.sum("neg").over(group_window).alias("negatives"),
    )

    within_range = _descending_cumulative_window(["piece"], "threshold")
    running_totals = counts.withColumns(
        {
            "points_within": F.row_number().over(within_range),
            "pos_within": F.sum("pos").over(within_range),
            "neg_within": F.sum("neg").over(within_range),
        }
    )
    tp = F.col("pos_above") + F.col("pos_within")
    fp = F.col("neg_above") + F.col("neg_within")
    return running_totals.join(offsets, "piece").select(
        *by,
        (F.col("points_above") + F.col("points_within")).alias("point"),
        "threshold",
        (F.col("pos") + F.col("neg")).alias("n_at_threshold"),
        F.col("pos").alias("n_malicious_at_threshold"),
        tp.alias("tp"),
        (F.col("negatives") - fp).alias("tn"),
        fp.alias("fp"),
        (F.col("positives") - tp).alias("fn"),
    )


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc``, which is null if a class is missing.

    AUC is the fraction of (malicious, benign) pairs that are ranked correctly, with ties counting
    as half. Pair counts use doubles because they can overflow 64-bit integers.
    """
    within_range = _descending_cumulative_window([*by, "score_range"], "threshold")
    concordant_pairs = F.col("neg") * (
        _exclusive_running_sum("pos", within_range) + F.col("pos") / 2
    )
    range_totals = (
        _score_counts(scored, by, score)
        .withColumn("wins", concordant_pairs)
        .groupBy(*by, "score_range")
        .agg(*[F.sum(name).alias(name) for name in ("pos", "neg", "wins")])
    )
    return auc_from_ranges(range_totals, by)


def auc_from_ranges(range_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`roc_auc` result from one row per ``score_range``.

    Ranges are numbered in ascending score order. Each row holds the range's ``pos`` and ``neg``
    counts and ``wins``, the number of concordant pairs within it.
    """
    pos_above = _exclusive_running_sum(
        "pos", _descending_cumulative_window(by, "score_range")
    ).cast("double")
    total_pairs = F.sum("pos").cast("double") * F.sum("neg")
    return (
        range_totals.withColumn("wins", F.col("wins") + F.col("neg") * pos_above)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("pos")).alias("n_positive"),
            F.zeroifnull(F.sum("neg")).alias("n_negative"),
            F.try_divide(F.sum("wins"), total_pairs).alias("auc"),
        )
    )


def auc_from_thresholds(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`roc_auc` result from persisted :func:`confusion_by_threshold` output."""
    pos = F.col("n_malicious_at_threshold")
    neg = F.col("n_at_threshold") - pos
    concordant_pairs = F.sum(neg * (F.col("tp") - pos / 2))
    total_pairs = F.sum(pos).cast("double") * F.sum(neg)
    return thresholds.groupBy(*by).agg(
        F.zeroifnull(F.sum(pos)).alias("n_positive"),
        F.zeroifnull(F.sum(neg)).alias("n_negative"),
        F.try_divide(concordant_pairs, total_pairs).alias("auc"),
    )


def _curve_point(
    point: Column | int, threshold: Column | None, **rates: Column | float
) -> Column:
    return F.struct(
        F.lit(point).cast("bigint").alias("point"),
        F.lit(threshold).cast("double").alias("threshold"),
        *[F.lit(rate).alias(name) for name, rate in rates.items()],
    )


def _explode_points(
    thresholds: DataFrame, by: Sequence[str], *points: Column
) -> DataFrame:
    """Explode the non-null points into one row each."""
    return thresholds.select(*by, F.inline(F.array_compact(F.array(*points))))


def roc_curve(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` from :func:`confusion_by_threshold`, adding (0, 0) and (1, 1)."""
    point = F.col("point")
    is_lowest_threshold = F.col("tn") + F.col("fn") == 0
    rates = {"fpr": metrics.false_positive_rate(), "tpr": metrics.recall()}
    return _explode_points(
        thresholds,
        by,
        F.when(point == 1, _curve_point(0, None, fpr=0.0, tpr=0.0)),
        _curve_point(point, F.col("threshold"), **rates),
        F.when(is_lowest_threshold, _curve_point(point + 1, None, fpr=1.0, tpr=1.0)),
    )


def pr_curve(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the precision-recall curve from :func:`confusion_by_threshold`, from recall 0."""
    point = F.col("point")
    precision = metrics.precision()
    return _explode_points(
        thresholds,
        by,
        F.when(point == 1, _curve_point(0, None, recall=0.0, precision=precision)),
        _curve_point(
            point, F.col("threshold"), recall=metrics.recall(), precision=precision
        ),
    )


def f_measure_curve(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute F1 at each threshold from :func:`confusion_by_threshold`."""
    return thresholds.select(*by, "point", "threshold", metrics.f1().alias("f_measure"))


def best_threshold(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold from :func:`confusion_by_threshold` that maximizes F1.

    Ties are broken in favor of the highest threshold.
    """
    candidate = F.struct(
        metrics.f1().alias("f_measure"),
        "threshold",
        metrics.precision().alias("precision"),
        metrics.recall().alias("recall"),
    )
    best = thresholds.groupBy(*by).agg(F.max(candidate).alias("best"))
    return best.select(
        *by, "best.threshold", "best.f_measure", "best.precision", "best.recall"
    )


def thresholds_at_fpr(
    thresholds: DataFrame,
    by: Sequence[str] = (),
    rates: Sequence[float] = FALSE_POSITIVE_RATES,
) -> DataFrame:
    """Return the lowest threshold whose false positive rate is within each ``max_fpr``.

    If even the highest threshold exceeds the limit, the threshold is null and no rows are
    predicted positive. Groups missing either class are excluded.
    """
    fpr = metrics.false_positive_rate()
    within_limit = fpr <= F.col("max_fpr")
    return (
        thresholds.where(fpr.isNotNull() & metrics.recall().isNotNull())
        .withColumn("max_fpr", F.explode(F.lit([float(rate) for rate in rates])))
        .groupBy(*by, "max_fpr")
        .agg(
            F.min(F.when(within_limit, F.col("threshold"))).alias("threshold"),
            F.max(F.when(within_limit, fpr).otherwise(0.0)).alias("fpr"),
            F.max(F.when(within_limit, metrics.recall()).otherwise(0.0)).alias(
                "recall"
            ),
        )
    )


def _plotted_rates() -> list[Column]:
    return [
        metrics.recall().alias("recall"),
        metrics.false_positive_rate().alias("fpr"),
        metrics.precision().alias("precision"),
    ]


def downsample_curves(
    thresholds: DataFrame, by: Sequence[str] = (), max_points: int = PLOT_POINTS
) -> DataFrame:
    """Downsample :func:`confusion_by_threshold` output to at most ``max_points`` exact points.

    A threshold is kept when the predicted positive rate reaches a new multiple of
    ``1 / max_points``. Less than that fraction of rows lies between adjacent points, and the lowest
    threshold is always kept.
    """

    def bucket_index(n_rows: Column) -> Column:
        return F.floor(n_rows * max_points / metrics.total())

    n_flagged = F.col("tp") + F.col("fp")
    sampled = thresholds.where(
        bucket_index(n_flagged) > bucket_index(n_flagged - F.col("n_at_threshold"))
    )
    return sampled.select(*by, "threshold", *_plotted_rates())


def probability_grid_curves(scored: DataFrame, steps: int = PLOT_POINTS) -> DataFrame:
    """Compute all curves at the thresholds ``0, 1 / steps, ..., 1`` of the ``probability`` column.

    A single pass aggregates rows into ``steps + 1`` bins, and cumulative sums run over those bins.
    """
    nearest = F.rint(F.col("probability") * steps).cast("int")
    bin_index = F.when(nearest / steps <= F.col("probability"), nearest).otherwise(
        nearest - 1
    )
    grid = scored.sparkSession.range(steps + 1).select(
        F.col("id").cast("int").alias("point")
    )
    bin_counts = (
        scored.select(bin_index.alias("point"), "label")
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("point")
        .agg(
            F.count_if(is_malicious()).alias("pos"),
            F.count_if(is_benign()).alias("neg"),
        )
    )
    cumulative_window = _descending_cumulative_window([], "point")
    global_window = Window.partitionBy()
    tp = F.sum("pos").over(cumulative_window)
    fp = F.sum("neg").over(cumulative_window)
    counts = bin_counts.select(
        "point",
        tp.alias("tp"),
        (F.sum("neg").over(global_window) - fp).alias("tn"),
        fp.alias("fp"),
        (F.sum("pos").over(global_window) - tp).alias("fn"),
    )
    threshold = (F.col("point") / steps).alias("threshold")
    f_measure = metrics.f1().alias("f_measure")
    return counts.select("point", threshold, "tp", "fp", *_plotted_rates(), f_measure)
