"""All keys, tokens and passwords in these tests are fake and grant no access."""

import hashlib
import random
import string

import pytest

from linksieve.llm import credentials
from tests.llm.samples import row_counts, generate_text, table

DICTIONARY = ["your", "here", "change", "this", "value", "please", "insert", "real"]


def generate_documents(seeds):
    """Yield ``((doc_id, text, lang, path), is_secret)`` pairs with one candidate per text."""
    for seed in seeds:
        rng = random.Random(seed)
        hex_digits = "".join(rng.choices("0123456789abcdef", k=40))
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        snippet, path, is_secret = rng.choice(
            [
                (f'token = "{hex_digits}"', "app/main.py", True),
                (f"commit {hex_digits}", "app/main.py", False),
                (f"password={key}", "deploy/prod.env", True),
                (f"password={key}", "tests/fixture.py", False),
                (
                    f"password={'_'.join(rng.choices(DICTIONARY, k=5))}",
                    "deploy/prod.env",
                    False,
                ),
                ("".join(rng.choices(DICTIONARY, k=5)), None, False),
            ]
        )
        yield (
            seed,
            f"{generate_text(seed, 9)} {snippet} {generate_text(-seed, 9)}",
            "en",
            path,
        ), is_secret


def labeled_candidates(spark, seeds):
    rows, labels = zip(*generate_documents(seeds))
    labels_df = spark.createDataFrame(
        list(zip(seeds, labels)), "doc_id long, is_secret boolean"
    )
    return credentials.find_candidates(table(spark, rows)).join(labels_df, "doc_id")


@pytest.fixture(scope="module")
def classifier(spark):
    candidates = labeled_candidates(spark, range(1_200))
    return credentials.SecretClassifier.fit(
        candidates, DICTIONARY, max_examples=700, n_trees=20
    )


def test_held_out_accuracy(spark, classifier):
    rows, labels = zip(*generate_documents(range(5_000, 5_600)))
    findings = credentials.scan_secrets(table(spark, rows), classifier)
    detected_ids = {row.doc_id for row in findings.collect()}
    expected_ids = {row[0] for row, is_secret in zip(rows, labels) if is_secret}
    assert len(expected_ids) > 150 and len(detected_ids ^ expected_ids) <= 6


def test_finding_offsets_match_value_hashes_on_edge_cases(docs, rows, classifier):
    texts = dict(row[:2] for row in rows)
    findings = credentials.scan_secrets(docs, classifier).collect()

    assert {row.doc_id for row in findings} >= {
        i for i in texts if 'token = "' in (texts[i] or "")
    }
    assert 0 < len(findings) < 0.1 * len(rows)
    for row in findings:
        value = texts[row.doc_id][row.start : row.start + row.length]
        assert hashlib.sha256(value.encode()).hexdigest() == row.value_sha256


def test_finds_candidate_offsets_and_values(spark):
    rows = [
        (1, "é PWD: 'p@ss-w0rd' x"),
        (2, "key=QUJDREVGR0hJSktMTU5PUA== short"),
        (None, None),
    ]
    candidates = credentials.find_candidates(table(spark, rows + rows[:1]))
    expected = {(1, 8, "p@ss-w0rd"): 2, (2, 4, "QUJDREVGR0hJSktMTU5PUA=="): 1}
    assert row_counts(candidates, "doc_id", "start", "value") == expected


def test_short_values_of_prefixed_names_are_candidates(spark):
    prefixes = [
        "DB_PASSWORD=",
        "client_secret: ",
        "access_token=",
        "ACCESS_KEY=",
        "dbPassword = ",
    ]
    prefixes += [
        "PGPASSWORD=",
        "X-Api-Key: ",
        "AWS_SECRET_ACCESS_KEY=",
        "MYSQL_ROOT_PASSWORD='",
    ]
    # This is a fake password for testing.
    rows = [
        (i, f"{prefix}p@ss-w0rd") for i, prefix in enumerate([*prefixes, "tokenizer="])
    ]
    candidates = credentials.find_candidates(table(spark, rows)).where("start > 0")
    expected = {(i, len(prefix), "p@ss-w0rd"): 1 for i, prefix in enumerate(prefixes)}
    assert row_counts(candidates, "doc_id", "start", "value") == expected


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    docs = table(
        spark, [(1, "beta beta. alpha, alpha alpha gamma a1bcdefg of of of"), (2, None)]
    )
    assert credentials.build_dictionary(docs, size=2) == ["alpha", "beta"]


def test_single_class_training_data_flags_every_candidate(spark):
    candidates = labeled_candidates(spark, range(30))
    untrained = credentials.SecretClassifier.fit(candidates.where("is_secret"), [])
    assert row_counts(untrained.judge(candidates), "score", "is_secret") == {
        (None, True): 30
    }


def test_empty_table(no_docs, classifier):
    assert credentials.scan_secrets(no_docs, classifier).collect() == []
