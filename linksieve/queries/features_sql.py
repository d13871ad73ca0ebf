"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.features`."""

from linksieve.queries.common_sql import AUDIT_ROWS, LABELED_ROWS, TERMS, with_features

URL_TERMS = (
    f"SELECT url_id, {TERMS} AS words, len(words)::INT AS n_words FROM labeled_urls"
)

DOCUMENT_WORDS = """
SELECT doc_id, string_split(text, ' ') AS words, len(words)::INT AS n_words FROM documents"""

VOCABULARY = f"""{with_features(LABELED_ROWS)}
SELECT term, term_index, term_count, doc_freq FROM vocabulary"""

IDF_WEIGHTS = f"""{with_features(LABELED_ROWS)}
SELECT term, doc_freq, n_rows, idf FROM vocabulary"""

TERM_COUNTS = f"""{with_features(LABELED_ROWS)}
SELECT id AS url_id, term, term_index, occurrences FROM features"""

LABELED_TFIDF = f"""{with_features(LABELED_ROWS)}
SELECT id AS url_id, term, weight FROM features"""

AUDIT_TFIDF = f"""{with_features(LABELED_ROWS, AUDIT_ROWS)}
SELECT id AS audit_id, term, term_index, weight FROM features"""

_BAGS = "SELECT bag_id AS id, words FROM word_bags"

WORD_BAG_TFIDF = f"""{with_features(_BAGS, terms="words", size=3, min_df=2)}
SELECT id AS bag_id, term, term_index, occurrences, weight FROM features"""
