import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from linksieve.functions.text import non_null_terms, tokenize_url
from linksieve.operators.features import Featurizer
from linksieve.operators.vocabulary import (
    VocabularyRule,
    fit_vocabulary,
    term_statistics,
)
from linksieve.plans.training_set import TrainingSet
from linksieve.sources.tables import literal_table, read_table
from tests.compare import assert_same_rows

URLS = [
    "http://login.bank.example/login",
    "http://free.prize.example/login",
    "http://free.bank.example/win",
    "https://news.example/world",
    "https://news.example/bank",
    "https://docs.example/api",
]


@pytest.fixture
def urls(spark):
    return literal_table(spark, "id bigint, url string", range(len(URLS)), URLS)


def test_vocabulary_is_ranked_by_term_count_then_term(urls):
    vocabulary = fit_vocabulary(urls, tokenize_url(), VocabularyRule(min_doc_freq=2))
    rows = vocabulary.orderBy("term_index").collect()
    assert [
        (row.term_index, row.term, row.term_count, row.doc_freq) for row in rows
    ] == [
        (0, "example", 6, 6),
        (1, "bank", 3, 3),
        (2, "http", 3, 3),
        (3, "https", 3, 3),
        (4, "login", 3, 2),
        (5, "free", 2, 2),
        (6, "news", 2, 2),
    ]
    expected_idf = [0.0] + [math.log(7 / 4)] * 3 + [math.log(7 / 3)] * 3
    assert [row.idf for row in rows] == pytest.approx(expected_idf)


def test_tie_breaking_at_size_limit_is_independent_of_partitioning(urls):
    for n_partitions in (1, 5):
        featurizer = Featurizer.fit(
            urls.repartition(n_partitions), VocabularyRule(3, 2)
        )
        assert featurizer.terms == ["example", "bank", "http"]


@pytest.mark.parametrize(
    "arguments", [{"size": 0}, {"size": 10**7}, {"min_doc_freq": -1}]
)
def test_vocabulary_rule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="must be"):
        VocabularyRule(**arguments)


def test_signed_term_statistics_subtract_removed_rows(urls):
    added = urls.withColumn("sign", F.lit(1))
    removed = urls.where("id < 2").withColumn("sign", F.lit(-1))
    net = term_statistics(added.union(removed), tokenize_url(), sign=F.col("sign"))
    assert_same_rows(
        net.where("doc_freq > 0"),
        term_statistics(urls.where("id >= 2"), tokenize_url()),
    )


def test_terms_in_every_document_are_retained_with_zero_weight(spark):
    docs = literal_table(
        spark, "id int, words array<string>", [0, 1], [[*"xyz"], [*"zyyxz"]]
    )
    words = non_null_terms("words")
    weights = Featurizer.fit(docs, VocabularyRule(3, 2), words).term_weights(
        docs, "id", words
    )
    assert sorted(weights.where("id = 1").drop("id").collect()) == [
        ("x", 2, 1, 0.0),
        ("y", 0, 2, 0.0),
        ("z", 1, 2, 0.0),
    ]


@pytest.mark.parametrize("share", [None, 0.02])
def test_features_match_mllib(spark, odd_data, share):
    labeled = read_table(spark, odd_data, "labeled_urls").withColumn(
        "words", tokenize_url()
    )
    vectorizer = CountVectorizer(inputCol="words", outputCol="raw", minDF=share or 5)
    mllib_model = Pipeline(
        stages=[vectorizer, IDF(inputCol="raw", outputCol="expected")]
    ).fit(labeled)
    mllib_terms = mllib_model.stages[0].vocabulary
    rule = (
        VocabularyRule().requiring_share(share, labeled) if share else VocabularyRule()
    )
    featurizer = Featurizer.fit(labeled, rule)

    def to_term_weights(vector, terms):
        return {terms[index]: vector[int(index)] for index in vector.indices}

    for row in featurizer.with_features(mllib_model.transform(labeled)).collect():
        expected = to_term_weights(row.expected, mllib_terms)
        assert to_term_weights(row.features, featurizer.terms) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("min_doc_freq", [2, 100])
def test_featurizer_save_load_round_trip(spark, urls, tmp_path, min_doc_freq):
    fitted = Featurizer.fit(urls, VocabularyRule(min_doc_freq=min_doc_freq))
    fitted.save(spark, f"{tmp_path}/vocabulary")
    loaded = Featurizer.load(spark, f"{tmp_path}/vocabulary")
    assert loaded.terms == fitted.terms
    assert np.array_equal(loaded.idf, fitted.idf)
    assert loaded.with_features(urls).collect() == fitted.with_features(urls).collect()


def test_training_set_prepare_load_round_trip(spark, odd_data, tmp_path):
    path = f"{tmp_path}/prepared"
    prepared = TrainingSet.prepare(read_table(spark, odd_data, "labeled_urls"), path)
    loaded = TrainingSet.load(spark, path)
    assert loaded.examples.featurizer.terms == prepared.examples.featurizer.terms
    assert sorted(loaded.test.rows.collect()) == sorted(prepared.test.rows.collect())
    n_train = spark.read.parquet(f"{path}/examples/split=train").count()
    n_test = spark.read.parquet(f"{path}/examples/split=test").count()
    assert spark.read.parquet(f"{path}/counts").collect() == [
        (n_train, n_test, n_train + n_test)
    ]
