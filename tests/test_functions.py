import math
from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from linksieve.functions import csv_fields, numeric, times
from linksieve.functions.draws import hash_uniform
from linksieve.functions.text import truncate_text, split_words, tokenize_url
from linksieve.sources.tables import literal_table, read_table
from tests import bruteforce

fast_hypothesis_settings = hypothesis_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate the expression with ``values`` as column ``x`` and return the results as a list."""
    return (
        literal_table(spark, f"x {dtype}", values)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_expression_results(spark, expression, cases, dtype="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), dtype),
                strict=True,
            )
        )
        == cases
    )


def test_tokenize_url(spark):
    cases = {
        "HTTP://Login.Example.com/a_b?x=1&x=2": "http login example com a_b x 1 x 2".split(),
        "spam-farm.example.org/%20x": ["spam", "farm", "example", "org", "20x"],
        "http://192.0.2.7:8080/": ["http", "192", "0", "2", "7", "8080"],
        "https://münchen.example/é": ["https", "m", "nchen", "example"],
        "BAN\N{KELVIN SIGN}": ["bank"],
        "://": [],
        "": [],
        None: [],
    }
    assert_expression_results(spark, tokenize_url("x"), cases)


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_tokenize_url_is_locale_independent(spark, language):
    locale_class = spark._jvm.java.util.Locale
    urls = ["LOGIN.example/é", "İÌx"]
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        assert evaluate_expression(spark, tokenize_url("x"), urls) == [
            ["login", "example"],
            ["i", "x"],
        ]
    finally:
        locale_class.setDefault(original_locale)


@fast_hypothesis_settings
@given(st.lists(st.text(), min_size=30))
def test_tokenize_url_matches_reference_on_arbitrary_text(spark, texts):
    assert evaluate_expression(spark, tokenize_url("x"), texts) == [
        bruteforce.terms_of(text) for text in texts
    ]


def test_tokenize_url_matches_mllib(spark, small_data):
    urls = read_table(spark, small_data, "labeled_urls").dropna(subset="url")
    tokenized = RegexTokenizer(
        inputCol="url", outputCol="words", pattern=r"\W"
    ).transform(urls)
    assert tokenized.where(F.col("words") != tokenize_url()).isEmpty()


@fast_hypothesis_settings
@given(st.lists(st.text(" a\t\né"), min_size=30))
def test_split_words_splits_on_single_spaces(spark, texts):
    assert evaluate_expression(spark, split_words("x"), texts) == [
        text.split(" ") for text in texts
    ]


def test_truncate_text_counts_code_points(spark):
    emoji = "\N{WRAPPED PRESENT}"
    cases = {
        "abcde": "abcde",
        "abcdef": "ab...",
        emoji * 5: emoji * 5,
        emoji * 6: emoji * 2 + "...",
    }
    assert_expression_results(spark, truncate_text(F.col("x"), 5), cases | {None: None})
    with pytest.raises(ValueError, match="width"):
        truncate_text(F.col("x"), 3)


def test_hash_uniform_hashes_purpose_seed_and_key(spark):
    numerators = {0: 736904223, 1: 2609115123, 2: 3207787720}
    assert_expression_results(
        spark, hash_uniform("split", "x") * 2**32, numerators, "bigint"
    )
    keys = [None, "", "http://münchen.example"]
    assert_expression_results(
        spark,
        hash_uniform("fold", "x", 7),
        {key: bruteforce.draw("fold", key, 7) for key in keys},
    )


def test_parse_label(spark):
    valid_cases = {
        "1": 1,
        " 0 ": 0,
        "+2": 2,
        "-1": -1,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = ["2147483648", "0.5", "1.0", "1e0", "\t1", "1\n", "", "bad", None]
    assert_expression_results(
        spark,
        csv_fields.parse_label(F.col("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_well_formed_lines(spark):
    valid = [
        "a,1",
        ",",
        '"a,b",1',
        'a,"1"',
        'a"b,1',
        r'"a\"b",1',
        '"' + r"a\"," * 50_000 + '",1',
    ]
    malformed = [
        "a",
        "a,1,2",
        '"a,1',
        '"a"b,1',
        '"a" ,1',
        'a,"1"x',
        r'"a\",1',
        '"a""b",1',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_expression_results(spark, csv_fields.is_well_formed(F.col("x")), cases)


def test_csv_parsing_matches_reference_on_all_short_lines(spark):
    lines = ["".join(chars) for n in range(7) for chars in product('a," \\', repeat=n)]
    well_formed = evaluate_expression(
        spark, csv_fields.is_well_formed(F.col("x")), lines
    )
    parsed = evaluate_expression(spark, csv_fields.split_fields(F.col("x")), lines)
    for line, is_valid, fields in zip(lines, well_formed, parsed, strict=True):
        expected, quote_status = bruteforce.split_line(line)
        assert is_valid == (quote_status == "sound" and len(expected) == 2), line
        if quote_status != "trailing":
            assert list(fields.values()) == [
                field or None for field in [*expected, ""][:2]
            ], line


def test_fields_with_escaped_backslashes_round_trip(spark):
    values = [
        "".join(chars) for n in range(1, 6) for chars in product('a,"\\', repeat=n)
    ]
    escaped = [value.replace("\\", "\\\\").replace('"', '\\"') for value in values]
    fields = csv_fields.extract_raw_fields(F.col("x"), escaped_backslashes=True)
    parsed = F.transform(
        fields, lambda field: csv_fields.unquote(field, escaped_backslashes=True)
    )
    lines = [f'"{field}",,"{field}"' for field in escaped]
    assert evaluate_expression(spark, parsed, lines) == [
        [value, None, value] for value in values
    ]


def test_field_type_inference(spark):
    cases = {
        "-7": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        " 1": "double",
        "-.5E+3": "double",
        "NaN": "string",
        "1f": "string",
        ".": "string",
        None: "string",
    }
    assert_expression_results(
        spark, csv_fields.type_name(csv_fields.type_rank(F.col("x"))), cases
    )


def test_timestamp_truncation_uses_utc(spark):
    timestamps = [
        datetime(2025, 1, 5, 23, 59, 59, 999_999, UTC),
        datetime(2025, 1, 6, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    days = [timestamp.date() for timestamp in timestamps]
    week_starts = [date(2024, 12, 30), date(2025, 1, 6), date(1969, 12, 29)]
    assert (
        evaluate_expression(spark, times.utc_hour("x"), timestamps, "timestamp")
        == hours
    )
    assert (
        evaluate_expression(spark, times.utc_day("x"), timestamps, "timestamp") == days
    )
    assert (
        evaluate_expression(spark, times.utc_week("x"), timestamps, "timestamp")
        == week_starts
    )


def test_sigmoid_and_log_loss_are_finite_for_extreme_margins(spark):
    assert_expression_results(
        spark, numeric.sigmoid("x"), {-1e6: 0.0, 0.0: 0.5, 1e6: 1.0}, "double"
    )
    df = literal_table(spark, "margin double, label int", [1e6, 1e6, 0.0], [0, 1, 1])
    losses = [
        row[0] for row in df.select(numeric.log_loss("margin", "label")).collect()
    ]
    assert losses == pytest.approx([1e6, 0.0, math.log(2)])
