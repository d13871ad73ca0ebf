"""Tokenization, vocabulary and TF-IDF feature queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.functions.text import non_null_terms, split_words, tokenize_url
from linksieve.operators.features import Featurizer
from linksieve.operators.vocabulary import VocabularyRule, fit_vocabulary
from linksieve.sources.files import scratch_folder
from linksieve.sources.tables import read_table

WORD_BAG_RULE = VocabularyRule(size=3, min_doc_freq=2)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labeled URL into lowercase terms."""
    labeled = read_table(spark, data_dir, "labeled_urls")
    tokenized = labeled.select("url_id", tokenize_url().alias("words"))
    return tokenized.withColumn("n_words", F.array_size("words"))


def word_arrays_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document on spaces into an array of words for TF-IDF."""
    documents = read_table(spark, data_dir, "documents")
    tokenized = documents.select("doc_id", split_words("text").alias("words"))
    return tokenized.withColumn("n_words", F.array_size("words"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms among those found in at least five labeled rows."""
    terms = fit_vocabulary(read_table(spark, data_dir, "labeled_urls"), tokenize_url())
    return terms.select("term", "term_index", "term_count", "doc_freq")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed inverse document frequency of each vocabulary term."""
    terms = fit_vocabulary(read_table(spark, data_dir, "labeled_urls"), tokenize_url())
    return terms.select("term", "doc_freq", "n_rows", "idf")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each labeled URL."""
    labeled = read_table(spark, data_dir, "labeled_urls")
    return Featurizer.fit(labeled).term_weights(labeled, "url_id").drop("weight")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each labeled URL."""
    labeled = read_table(spark, data_dir, "labeled_urls")
    weights = Featurizer.fit(labeled).term_weights(labeled, "url_id")
    return weights.select("url_id", "term", "weight")


def frozen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a featurizer on the labeled set, save and reload it, and apply it to the audit URLs."""
    path = f"{scratch_folder(spark, 'features')}/vocabulary"
    Featurizer.fit(read_table(spark, data_dir, "labeled_urls")).save(spark, path)
    audit_df = read_table(spark, data_dir, "audit_urls")
    return (
        Featurizer.load(spark, path)
        .term_weights(audit_df, "audit_id")
        .drop("occurrences")
    )


def tfidf_from_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and TF-IDF for the three most frequent words in a pre-tokenized corpus."""
    word_bags = read_table(spark, data_dir, "word_bags")
    words = non_null_terms("words")
    return Featurizer.fit(word_bags, WORD_BAG_RULE, words).term_weights(
        word_bags, "bag_id", words
    )
