"""Quality filters with adaptive thresholds per language and source. Uses no Python UDFs.

Metrics are computed in a single scan and summarized in quantile sketches per language and source.
A document is rejected if it is an outlier relative to its group's median. The bounds are not
percentile cutoffs, so a group with no low-quality documents loses no rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm import quantiles
from linksieve.llm.corpus import (
    ROW_KEY,
    WORD,
    join_to_documents,
    evaluate_once,
    row_key,
    split_words,
    text_or_empty,
)
from linksieve.operators.skew import salted_lookup
from linksieve.sources.files import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


class QualityRule(NamedTuple):
    """An outlier check on the ratio of two metrics.

    ``min_reach`` is a floor on the allowed deviation from the median. It matters when nearly all
    documents have the same value, such as a symbol count of zero.
    """

    name: str
    numerator: str
    denominator: str
    min_reach: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 2.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.04),
    QualityRule("capitals", "n_capitals", "word_chars", 0.3),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.35),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.5),
    QualityRule("stutters", "n_stutters", "n_words", 0.25),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY, lang, source`` and the counts used by the rules (all 0 for null text).

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in
    the text, and ``n_stutters`` counts words equal to the preceding word.
    """
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    words = split_words(text_or_empty())
    parsed = docs.select(
        *row_key(), "lang", "source", words.alias("words"), lines.alias("lines")
    )
    parsed = parsed.withColumn("chars", F.concat_ws("", "words"))
    # No rule counts lowercase letters, so strip them once to shrink the input to later regexes.
    parsed = parsed.withColumn("marks", F.regexp_replace("chars", r"\p{Ll}+", ""))

    def count_chars(char_class: str) -> Column:
        return F.length("marks") - F.length(F.regexp_replace("marks", char_class, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": evaluate_once(
            evaluate_once(F.col("words"), _window_hashes),
            _count_words_in_repeated_ngrams,
        ),
        "n_stutters": evaluate_once(F.col("words"), _count_consecutive_repeats),
        "n_lines": F.size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return parsed.select(*ROW_KEY, "lang", "source", *metric_cols)


def sketch_quality_metrics(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang, source, rule``."""
    ratios = F.create_map(
        *(col for rule in rules for col in (F.lit(rule.name), _ratio(rule)))
    )
    values = metrics.select("lang", "source", F.explode(ratios).alias("rule", "value"))
    return quantiles.build_quantile_sketch(values, "value", ["lang", "source", "rule"])


def fit_outlier_bounds(
    sketches: DataFrame, spread_factor: float = 8.0, min_docs: int = 50
) -> DataFrame:
    """Fit outlier bounds per group and return ``lang, source, rule, median, reach``.

    ``reach`` is the allowed deviation from the median: ``spread_factor`` times the distance to the
    nearer quartile, which one-sided outliers cannot inflate. Groups with fewer than ``min_docs``
    documents fall back to the merged sketches for their language, then for the whole corpus.
    """
    probabilities = {"low": 0.25, "median": 0.5, "high": 0.75}
    spread = F.least(F.col("high") - F.col("median"), F.col("median") - F.col("low"))
    bound = F.struct("median", (spread_factor * spread).alias("reach"))
    levels = {
        "own": ["lang", "source", "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }

    groups = sketches.select(*levels["own"]).distinct()
    for level, keys in levels.items():
        summary = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, probabilities
        )
        eligible = summary.where(F.col("n") >= (0 if level == "corpus" else min_docs))
        bounds = eligible.select(F.struct(*keys).alias("group"), bound.alias(level))
        groups = groups.withColumn("group", F.struct(*keys)).join(
            bounds, "group", "left"
        )
    resolved = groups.withColumn("fence", F.coalesce(*levels))
    return resolved.select(*levels["own"], "fence.*")


def apply_outlier_bounds(
    metrics: DataFrame, bounds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and comma-separated ``broken_rules`` columns to the metrics.

    The base rules use fixed thresholds to reject texts that are too short or too repetitive.
    If a document's group has no bounds, only the base rules apply.
    """
    group = F.struct("lang", "source").alias("group")
    by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("median", "reach")))
    )
    by_group = stage(bounds.groupBy(group).agg(by_rule.alias("fences")), "fences")
    joined = salted_lookup(
        metrics.select("*", group), by_group, ["group"], spread_by="row_hash"
    )

    def name_if_violated(rule: QualityRule) -> Column:
        bound = F.try_element_at("fences", F.lit(rule.name))
        deviation = _ratio(rule) - bound["median"]
        distance = F.abs(deviation) if rule.two_sided else deviation
        return F.when(
            distance > F.greatest(bound["reach"], F.lit(rule.min_reach)), rule.name
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    violated_rules = F.concat_ws(",", *map(name_if_violated, rules))
    return joined.select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (violated_rules == "")).alias("kept"),
        violated_rules.alias("broken_rules"),
    )


def judge(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **fit_kwargs
) -> DataFrame:
    """Fit outlier bounds on all documents and return one row of quality results per document.

    Null and empty texts fail the base rules. A null language or source forms its own group.
    """
    metrics = stage(compute_quality_metrics(docs), "measures")
    sketches = stage(sketch_quality_metrics(metrics, rules), "sketches")
    return apply_outlier_bounds(
        metrics, fit_outlier_bounds(sketches, **fit_kwargs), rules
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **fit_kwargs
) -> DataFrame:
    """Drop documents rejected by :func:`judge`. Duplicate rows are kept or dropped together."""
    rejected = judge(docs, rules, **fit_kwargs).where(~F.col("kept"))
    groups = F.collect_set(F.struct("lang", "source")).alias("rejected_in")
    joined = join_to_documents(
        docs, stage(rejected.groupBy(*ROW_KEY).agg(groups), "rejected")
    )
    is_rejected = F.array_contains("rejected_in", F.struct("doc.lang", "doc.source"))
    return joined.where(~F.coalesce(is_rejected, F.lit(False))).select("doc.*")


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.numerator, rule.denominator)


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_ngrams(hashes: Column) -> Column:
    """Sort n-gram hashes to find duplicates, then count each word they cover once."""

    def find_duplicate_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("place"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(indexed), find_duplicate_positions),
        count_covered_words,
    )
    return F.when(all_distinct, 0).otherwise(n_covered)
