import random
from collections import Counter
from unicodedata import category

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksieve.llm import quality, quantiles, queries
from tests.llm.samples import row_counts, generate_text, table, split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_reference_on_edge_cases(docs, rows):
    verdicts_df = quality.judge(docs)
    assert row_counts(verdicts_df, "doc_id", *BASE_COLUMNS) == Counter(
        (r[0], *compute_reference_metrics(r[1])) for r in rows
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_counts_characters_by_unicode_category(docs, rows):
    def count_categories(text):
        category_codes = [category(char) for char in "".join(split_words(text))]
        return category_codes.count("Lu"), sum(
            code[0] not in "LM" for code in category_codes
        )

    actual = row_counts(
        quality.compute_quality_metrics(docs), "doc_id", "n_capitals", "n_non_letters"
    )
    assert actual == Counter((row[0], *count_categories(row[1])) for row in rows)


def test_metrics_handle_overlapping_repeated_ngrams(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(["a", "b", "c\n"], k=i % 60))) for i in range(300)]
    actual = row_counts(
        quality.compute_quality_metrics(table(spark, rows)),
        "doc_id",
        *BASE_COLUMNS[:-1],
    )
    assert actual == Counter(
        (doc_id, *compute_reference_metrics(text)[:-1]) for doc_id, text in rows
    )


def test_outlier_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def generate_markup(seed):
        return generate_text(seed, 90).replace(" ", " <b> ", 30 + seed % 9)

    rows = [(i, generate_text(i, 90), "en", "books") for i in range(200)]
    rows += [(i, generate_markup(i), "en", "markup") for i in range(200, 260)]
    rows += [
        (300, generate_markup(0), "en", "books"),
        (301, generate_markup(1), "en", "tiny"),
    ]
    rows += [
        (302, generate_markup(2), None, None),
        (303, generate_text(3, 90), None, None),
    ]
    rejected_df = quality.judge(table(spark, rows)).where("NOT kept")

    assert set(row_counts(rejected_df, "doc_id", "broken_rules")) == {
        (i, "symbols") for i in (300, 301, 302)
    }


def test_each_corruption_type_fails_its_matching_rule(spark):
    # These texts are corrupted on purpose for the test.
    words = generate_text("junk", 60).split()
    corrupted_by_rule = {
        "word_length": " ".join(word * 3 for word in words),
        "capitals": " ".join(words).upper(),
        "non_letters": " ".join(f"{word[:2]}{100 + i}" for i, word in enumerate(words)),
        "duplicate_lines": "\n".join(f"{word}\nhome\nnext" for word in words),
        "stutters": " ".join(f"{word} {word}" for word in words),
    }
    rows = list(
        enumerate(
            [*corrupted_by_rule.values(), *(generate_text(i, 60) for i in range(60))]
        )
    )
    rejected_df = quality.judge(table(spark, rows)).where("NOT kept")
    assert set(row_counts(rejected_df, "doc_id", "broken_rules")) == set(
        enumerate(corrupted_by_rule)
    )


def test_verdicts_match_ground_truth_labels(spark, large_data):
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    joined_df = queries.quality_verdicts(spark, large_data).join(labels_df, "doc_id")
    confusion_matrix = row_counts(joined_df.where("NOT base_failed"), "quality", "kept")

    assert confusion_matrix[1, False] <= 0.003 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_filter_preserves_columns_and_passing_rows(docs):
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert row_counts(filtered_df, "doc_id") == row_counts(
        quality.judge(docs).where("kept"), "doc_id"
    )
    assert filtered_df.exceptAll(docs).isEmpty()


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(size=3_000)
    df = spark.createDataFrame(
        [(i % 7, v) for i, v in enumerate(values.tolist())], ["part", "v"]
    )
    sketches_df = quantiles.build_quantile_sketch(
        df.withColumn("all", F.lit(0)), "v", ["all", "part"]
    )
    probabilities = {"low": 0.01, "median": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(
        quantiles.merge(sketches_df, ["all"]), ["all"], probabilities
    ).first()

    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_empty_table(no_docs):
    assert quality.drop_low_quality(no_docs).collect() == []
