"""Mix sources into one training stream whose composition changes over the course of training.

Each source has a piecewise-linear schedule, given by its weights at evenly spaced knots from the
start of training to the end. The integral of a schedule is the source's cumulative demand in words.
Its documents are read in a fixed pseudo-random order, once per epoch, and a copy is scheduled when
the demand reaches its midpoint. Its position is the total demand of all sources at that time.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.llm.corpus import evaluate_once, split_words, text_or_empty
from linksieve.llm.running import RunningTotals
from linksieve.sources.files import stage

# Maps a source name to its weight array. Evaluated on a DataFrame with one row per source.
Schedule = Callable[[Column], Column]


def schedule_by_name(
    weights: Mapping[str, Sequence[float]], default: Sequence[float]
) -> Schedule:
    """Look up weights by source name, falling back to ``default`` for unlisted or null sources."""
    arrays = _weight_arrays([default, *weights.values()])
    names = F.lit(list(weights)).cast("array<string>")
    return lambda source: arrays[F.coalesce(F.array_position(names, source), F.lit(0))]


def round_robin_schedule(*weights: Sequence[float]) -> Schedule:
    """Assign the weight arrays round-robin to sources sorted by code point, nulls last."""
    arrays = _weight_arrays(weights)

    def assign_weights(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last()))
        return arrays[(rank - 1) % len(weights)]

    return assign_weights


def plan_mix(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return one plan row per document: ``doc, size, source_size, target, taken, positions``.

    ``doc`` holds the pass-through columns in ``carry``, ``size`` is the word count, ``taken`` the
    number of words sampled and ``positions`` the word offsets of the copies in the stream. A total
    of ``budget`` times the corpus size is allocated to sources by mean weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the others.

    A source's last copy is counted up to the word at which its target is met. With
    ``whole_documents`` that copy is included or dropped, whichever is closer to the target.
    Documents without words are never sampled, null is treated as its own source, and duplicate
    rows count as separate documents.
    """
    sized = docs.select(
        F.struct(*carry).alias("doc"),
        "source",
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn"),
    )
    # Both the source totals and the running totals read these rows. Staging is cheap without the text.
    if carry and "text" not in docs.select(*carry).columns:
        sized = stage(sized, "sizes")
    running_totals = RunningTotals(sized, "source", F.col("turn"), F.col("size"))
    sources = running_totals.totals("source_size").withColumn(
        "weights", schedule(F.col("source"))
    )
    sources = stage(_compute_source_demands(sources, budget, max_epochs), "sources")

    doc_offsets = running_totals.rows("queued").select(
        "row.doc", "row.source", "row.size", "queued"
    )
    joined = doc_offsets.join(sources, F.col("source").eqNullSafe(F.col("name")))
    size, quota = F.col("size"), F.col("needed")
    starts = F.array(
        *(F.col("queued") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )

    def count_sampled(start: Column) -> Column:
        if whole_documents:
            return F.when(2 * (quota - start) >= size, size).otherwise(0)
        return F.greatest(F.least(quota - start, size), F.lit(0))

    total_rates = _total_rates(sources)

    def compute_position(start: Column) -> Column:
        time = _invert_cumulative_demand(
            start + count_sampled(start) / 2, F.col("rates"), F.col("integrals")
        )
        return evaluate_once(time, lambda t: _demand_at(t, total_rates))

    sampled_starts = F.filter(starts, lambda start: count_sampled(start) > 0)
    n_sampled = F.aggregate(
        starts, F.lit(0).cast("long"), lambda acc, start: acc + count_sampled(start)
    )
    return joined.select(
        "doc",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        F.transform(sampled_starts, compute_position).alias("positions"),
    )


def mix_documents(docs: DataFrame, schedule: Schedule, **settings) -> DataFrame:
    """Return whole documents, one row per copy sampled by :func:`plan_mix`, range-sorted by position."""
    plan = plan_mix(docs, schedule, whole_documents=True, **settings)
    copies = plan.select("doc", F.explode("positions").alias("position"))
    return copies.orderBy("position", "doc.source").select("doc.*")


def _weight_arrays(schedules: Sequence[Sequence[float]]) -> Column:
    n_knots = len(schedules[0])
    if n_knots < 2 or any(
        len(weights) != n_knots or min(weights) < 0 for weights in schedules
    ):
        raise ValueError(
            "schedules need equally many weights, at least two and none negative"
        )
    return F.lit([[float(weight) for weight in weights] for weights in schedules])


def _compute_source_demands(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return ``name, source_size, target, needed, rates, integrals`` for each source.

    ``needed`` is the target rounded to whole words, and rates are weights scaled to words per phase.
    The budget is allocated by water-filling: sources saturate in order of their cap-to-weight
    ratio. Assuming that all sources before a given one are saturated yields a candidate level (words
    per unit weight) for the rest, and the highest candidate is the solution.
    """
    weight = F.element_at(_cumulative_demand(F.col("weights")), -1)
    cap = max_epochs * F.col("source_size")
    sources = sources.withColumns(
        {"weight": weight, "cap": F.when(weight > 0, cap).otherwise(0)}
    )
    window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(window) - F.col(name)

    remaining_words = budget * F.sum("source_size").over(full_window) - sum_preceding(
        "cap"
    )
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(
        F.col("cap").cast("double"), F.max("level").over(full_window) * F.col("weight")
    )
    scale = F.coalesce(F.try_divide(F.round("target"), "weight"), F.lit(0.0))
    rates = F.transform("weights", lambda w: w * scale)
    return levels.withColumn("target", target).select(
        F.col("source").alias("name"),
        "source_size",
        "target",
        F.round("target").cast("long").alias("needed"),
        rates.alias("rates"),
        _cumulative_demand(rates).alias("integrals"),
    )


def _total_rates(sources: DataFrame) -> Column:
    """Sum the rates across sources, using decimals so the result is independent of row order."""
    rates = sources.select(F.posexplode("rates").alias("moment", "rate"))
    totals = (
        rates.groupBy("moment")
        .agg(F.sum(F.col("rate").cast("decimal(28, 6)")))
        .collect()
    )
    return F.lit([float(total) for _, total in sorted(totals)]).cast("array<double>")


def _cumulative_demand(rates: Column) -> Column:
    """Compute the cumulative demand at each knot of the schedule using the trapezoidal rule."""

    def accumulate(acc: Column, knot: Column) -> Column:
        area = (rates[knot - 1] + rates[knot]) / 2
        return F.array_append(acc, F.element_at(acc, -1) + area)

    return F.aggregate(
        F.sequence(F.lit(1), F.size(rates) - 1), F.array(F.lit(0.0)), accumulate
    )


def _invert_cumulative_demand(
    demand: Column, rates: Column, integrals: Column
) -> Column:
    """Return the ``phase`` in which ``demand`` is reached and its elapsed fraction, ``share``."""

    def solve(phase: Column) -> Column:
        residual = demand - integrals[phase]
        start_rate = rates[phase]
        end_rate = rates[phase + 1]
        root = F.sqrt(
            F.greatest(
                start_rate * start_rate + 2 * (end_rate - start_rate) * residual,
                F.lit(0.0),
            )
        )
        return F.struct(
            phase.alias("phase"), (2 * residual / (start_rate + root)).alias("share")
        )

    return evaluate_once(
        F.size(F.filter(integrals, lambda integral: integral < demand)) - 1, solve
    )


def _demand_at(time: Column, rates: Column) -> Column:
    phase, fraction = time["phase"], time["share"]
    start_rate = rates[phase]
    end_rate = rates[phase + 1]
    return _cumulative_demand(rates)[phase] + fraction * (
        start_rate + fraction * (end_rate - start_rate) / 2
    )
