import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linksieve.llm import fingerprints
from tests.llm.samples import generate_text


@pytest.fixture(scope="module")
def ranks(docs):
    return fingerprints.fit_entropy_ranks(docs)


def test_entropy_classes_match_shannon_entropy():
    data = (generate_text(0, 80) + "a" * 70).encode() + bytes(range(100))
    for start, entropy_class in enumerate(
        fingerprints.entropy_classes(np.frombuffer(data, np.uint8))
    ):
        probabilities = [n / 64 for n in Counter(data[start : start + 64]).values()]
        assert (
            -0.01
            < -sum(p * math.log2(p) for p in probabilities) / 6 * 1000 - entropy_class
            < 1.01
        )


def test_selects_features_meeting_popularity_threshold(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BYTES_PER_CHUNK", 500)
    rank_lookup = np.array(
        [*random.Random(0).sample(range(1001), 1001), 1001], np.uint32
    )
    data, _ = fingerprints._concat_with_padding(
        pa.array([generate_text(1, 600), "short", generate_text(2, 30)])
    )
    window_ranks = rank_lookup[fingerprints.entropy_classes(data)]
    popularity = Counter(
        i + window_ranks[i : i + 64].argmin() for i in range(len(window_ranks) - 63)
    )
    expected = sorted(
        pos for pos, n in popularity.items() if n >= 16 and window_ranks[pos] < 1001
    )

    assert (
        fingerprints._select_feature_positions(data, rank_lookup).tolist() == expected
    )


def test_digest_depends_only_on_text(docs, rows, ranks):
    def collect_digests(df):
        digests_df = df.select(
            F.coalesce("text", F.lit("")), fingerprints.similarity_digest("text", ranks)
        )
        return set(map(tuple, digests_df.collect()))

    digests = collect_digests(docs)
    assert digests == collect_digests(docs.repartition(7))
    assert len(digests) == len({row[1] or "" for row in rows})
    assert fingerprints.fingerprint_documents(docs, ranks).count() == len(rows)


def test_similarity_reflects_overlap_and_is_symmetric(spark, ranks):
    text = generate_text("text", 9_000)
    other = generate_text("other", 9_000)
    cases = {
        "equal": (text, text, 1, 1),
        "two thirds": (text, text[:36_000] + other[:18_000], 0.55, 0.75),
        "moved": (text, other[:40_000] + text[-14_000:], 0.1, 0.35),
        "unrelated": (text, other, 0, 0.02),
        "short": (text[:900], text[:600] + other[:300], 0.4, 0.85),
        "tiny": ("a", "b", 0, 0),
        "null": (None, "", 1, 1),
    }
    pairs_df = spark.createDataFrame(
        [(name, *case[:2]) for name, case in cases.items()]
    )
    first, second = (
        fingerprints.similarity_digest(F.col(name), ranks) for name in ("_2", "_3")
    )
    similarities = fingerprints.digest_similarity(
        first, second
    ), fingerprints.digest_similarity(second, first)

    for name, score, reverse_score in pairs_df.select("_1", *similarities).collect():
        assert cases[name][2] <= score <= cases[name][3], name
        assert score == pytest.approx(reverse_score)


def test_rare_classes_rank_first_and_low_entropy_classes_last(ranks):
    class_counts = Counter(
        fingerprints.entropy_classes(
            np.frombuffer(generate_text(3, 999).encode(), np.uint8)
        )
    )
    assert sorted(ranks) == list(range(1001))
    assert ranks[990] < ranks[class_counts.most_common(1)[0][0]] < ranks[0]


def test_empty_table(no_docs):
    assert fingerprints.fingerprint_documents(no_docs).collect() == []
