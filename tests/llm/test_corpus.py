import random

import pytest
from pyspark.sql import functions as F

from linksieve.llm import corpus
from tests.llm.samples import lower_ascii, table, split_words


@pytest.fixture(scope="module")
def texts(spark):
    """Synthetic strings covering whitespace and lowercasing edge cases."""
    rng = random.Random(0)
    ascii_chars = " \t\n\v\f\r\x00\x1c@AIZ[az"
    alphabets = [ascii_chars, ascii_chars + "\x85\xa0\u2028\u212aÉİΣ😀"]
    rows = [(i, "".join(rng.choices(alphabets[i % 2], k=i % 15))) for i in range(600)]
    return table(spark, rows)


def test_splits_words_on_ascii_whitespace_only(texts):
    for text, words in texts.select(
        "text", corpus.split_words(F.col("text"))
    ).collect():
        assert words == split_words(text)


def test_lowercases_ascii_letters_only(texts):
    for text, lowercased in texts.select(
        "text", corpus.lower_ascii(F.col("text"))
    ).collect():
        assert lowercased == lower_ascii(text)
