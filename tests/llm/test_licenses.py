import math
import random
import re
from collections import Counter

import pytest

from linksieve.llm.license_templates import Template
from linksieve.llm.licenses import scan_licenses
from tests.llm.samples import row_counts, lower_ascii, generate_text, table

MENTION_COLUMNS = (
    "doc_id",
    "n_words",
    "n_mentions",
    "first_word",
    "last_word",
    "mention_labels",
)
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def expected_mentions(doc_id, text, *_):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    mentions = {
        start: label
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    bounds = min(mentions, default=None), max(mentions, default=None)
    return (
        doc_id,
        len(words),
        len(mentions),
        *bounds,
        ",".join(sorted(set(mentions.values()))),
    )


def test_mentions_match_reference_on_edge_cases(docs, rows):
    assert row_counts(scan_licenses(docs), *MENTION_COLUMNS) == Counter(
        expected_mentions(*row) for row in rows
    )


def test_mentions_match_reference_on_random_license_words(spark):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "license.",
        "License\n",
        "Apache_",
        "general-",
        "Public ",
        "é",
        "mİt ",
        "2 ",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 70))) for i in range(400)]
    result = scan_licenses(table(spark, rows))
    assert row_counts(result, *MENTION_COLUMNS) == Counter(
        expected_mentions(*row) for row in rows
    )


def test_notices_require_all_mandatory_phrases_to_align(spark):
    gpl_notice = "under the terms of the GNU General Public License as {} by "
    gpl_notice += "the Free Software Foundation"
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "CC BY-NC-SA 4.0 and all rights reserved": "all-rights-reserved,cc-by-nc-sa-4.0",
        gpl_notice.format("published")
        + ", either version 3 of the License": "gpl,gpl-3.0",
        gpl_notice.format("it was once published")
        + "; either version 2": "gpl,gpl-2.0",
        gpl_notice.format(generate_text(0, 30)) + "; either version 2": "gpl",
        "Redistribution and use in source and binary forms are forbidden": "",
        "reserved rights all": "",
    }
    rows = [
        (i, f"{generate_text(i, 20)} {text} {generate_text(-i, 20)}")
        for i, text in enumerate(cases)
    ]
    result = scan_licenses(table(spark, rows)).orderBy("doc_id").collect()

    assert [row.labels for row in result] == list(cases.values())
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in result)


def test_score_weights_matched_words_by_idf(spark):
    templates = [Template("own", "{own terms} alpha beta gamma delta the the the the")]
    texts = [
        "own terms alpha beta gamma delta",
        "own terms alpha beta gamma",
        "own terms",
    ]
    rows = [(i, f"{text} the") for i, text in enumerate(texts)]
    result = (
        scan_licenses(table(spark, rows), mentions=[], notices=templates)
        .orderBy("doc_id")
        .collect()
    )

    assert result[0].score == 1 > result[1].score > 0.6
    assert (result[2].labels, result[2].score) == ("", 0)


def test_each_text_is_read_once(counted_docs, rows):
    docs, n_read = counted_docs
    scan_licenses(docs).collect()
    assert n_read.value == len(rows)


def test_idf_includes_null_duplicate_and_unmatched_texts(spark):
    templates = [Template("own", "{Éigen terms} rare common")]
    matching_text = "x_y, ÉIGEN  terms"
    rows = [
        (1, matching_text),
        (1, matching_text),
        (1, "terms common terms"),
        (None, matching_text),
        (None, None),
    ]
    rows += [(2, ""), (3, "éigen terms"), (4, "terms Éigen")]
    result = scan_licenses(
        table(spark, rows), mentions=templates, notices=[], min_score=0.1
    )

    assert row_counts(result, *MENTION_COLUMNS) == {
        (1, 4, 1, 2, 2, "own"): 2,
        (1, 3, 0, None, None, ""): 1,
        (None, 4, 1, 2, 2, "own"): 1,
        (None, 0, 0, None, None, ""): 1,
        (2, 0, 0, None, None, ""): 1,
        (3, 2, 0, None, None, ""): 1,
        (4, 2, 0, None, None, ""): 1,
    }
    weights = [1 + math.log((len(rows) + 1) / (doc_freq + 1)) for doc_freq in (4, 6, 0)]
    scores = sorted(row.score for row in result.collect())
    assert scores == pytest.approx([0] * 5 + [sum(weights[:2]) / sum(weights)] * 3)


def test_rejects_template_without_mandatory_phrase(no_docs):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licenses(no_docs, notices=[Template("loose", "any words")])


def test_empty_table(no_docs):
    assert scan_licenses(no_docs).collect() == []
