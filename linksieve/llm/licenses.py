"""Detect licence notices with a positional index of rare words. No Python runs on executors.

A template is indexed by the words of its mandatory phrases and by its optional words with the
highest corpus IDF. A word at position ``p`` in a document and ``q`` in a template implies that the
template starts at ``p - q``. Hits with the same start are combined into a bitmask, which is used
to check that each phrase is complete and to compute the matched fraction of the template's weight.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    lower_ascii,
    row_key,
    text_or_empty,
)
from linksieve.llm.license_templates import MENTIONS, NOTICES, Template
from linksieve.sources.files import stage
from linksieve.sources.tables import literal_table

MAX_TEMPLATES = 10_000
MAX_INDEXED_WORDS = 63

# Java regexes use a lookup table for individually listed characters but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


class _TemplateIndexEntry(NamedTuple):
    """A template's indexed words. Bit ``i`` of a mask corresponds to ``words[i]``."""

    words: list[str]
    places: list[int]
    weights: list[float]
    phrase_masks: list[int]


def scan_licenses(
    docs: DataFrame,
    mentions: Sequence[Template] = MENTIONS,
    notices: Sequence[Template] = NOTICES,
    min_score: float = 0.6,
    max_drift: int = 4,
) -> DataFrame:
    """Return one row per document with the licence mentions and notices it contains.

    A template matches when all its mandatory phrases appear verbatim and at least ``min_score`` of
    its indexed IDF weight is matched. Insertions or deletions between phrases may shift the
    remaining words by up to ``max_drift`` positions.

    ``n_mentions``, ``first_word``, ``last_word`` and ``mention_labels`` summarize the ``mentions``
    matches, using zero-based word positions. ``labels`` also includes the ``notices`` matches, and
    ``score`` is the highest match score. A document with no match, such as a null text, has no
    labels, null positions and a score of 0. Duplicate rows get the same values.
    """
    templates = [*mentions, *notices]
    if not 1 <= len(templates) <= MAX_TEMPLATES:
        raise ValueError(
            f"the index is broadcast and takes 1 to {MAX_TEMPLATES} templates"
        )
    vocabulary = sorted(
        {word for template in templates for word, _ in _template_words(template)}
    )
    texts = stage(_extract_text_features(docs, templates, vocabulary), "licence-words")
    idf = _idf(texts, vocabulary)
    entries = [_index_template(template, idf) for template in templates]
    index = literal_table(
        docs.sparkSession,
        "template int, label string, words array<string>, places array<int>, "
        "weights array<double>, phrase_masks array<long>",
        range(len(templates)),
        [template.label for template in templates],
        *zip(*entries, strict=True),
    )

    matches = _align_templates(_find_word_hits(texts, entries), index, max_drift).where(
        F.col("score") >= min_score
    )
    is_mention = F.col("template") < len(mentions)
    match_summary = matches.groupBy(*ROW_KEY).agg(
        F.count_if(is_mention).alias("n_mentions"),
        F.min(F.when(is_mention, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_mention, F.col("start"))).cast("long").alias("last_word"),
        _joined(F.when(is_mention, F.col("label"))).alias("mention_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    rows = texts.select(*ROW_KEY, "n_words")
    defaults = {"n_mentions": 0, "mention_labels": "", "labels": "", "score": 0.0}
    return join_on_row_key(rows, match_summary).drop("row_hash").fillna(defaults)


def _template_words(template: Template) -> Iterator[tuple[str, int | None]]:
    """Yield each word with the index of its mandatory phrase, or None if the word is optional."""
    for i, part in enumerate(re.split("[{}]", template.text.encode().lower().decode())):
        yield from (
            (word, i // 2 if i % 2 else None) for word in re.findall(_WORD, part)
        )


def _extract_text_features(
    docs: DataFrame, templates: Sequence[Template], vocabulary: list[str]
) -> DataFrame:
    """Extract the columns the scan needs from each text: ``ROW_KEY, n_words, present, outline``.

    ``present`` lists the vocabulary words in the text. Only texts containing all mandatory words of
    some template can match, so only they get an ``outline``: the words joined by spaces, with
    out-of-vocabulary words replaced by empty strings to preserve positions.
    """
    mandatory = [
        [word for word, phrase in _template_words(template) if phrase is not None]
        for template in templates
    ]
    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0)
    texts = docs.select(*row_key(), words.alias("words"))
    texts = texts.withColumn("present", F.array_intersect("words", F.lit(vocabulary)))
    is_candidate = F.exists(
        F.lit(mandatory).cast("array<array<string>>"),
        lambda required: F.forall(
            required, lambda word: F.array_contains("present", word)
        ),
    )
    masked = F.transform(
        "words", lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return texts.select(
        *ROW_KEY,
        F.size("words").cast("long").alias("n_words"),
        "present",
        F.when(is_candidate, F.array_join(masked, " ")).alias("outline"),
    )


def _idf(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each vocabulary word's smoothed IDF. An empty-string sentinel counts documents."""
    present = F.array_append("present", "")
    counts = dict(
        texts.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    )
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((n_docs + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _index_template(
    template: Template, idf: Mapping[str, float]
) -> _TemplateIndexEntry:
    words, phrases = zip(*_template_words(template), strict=True)
    positions_by_idf = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
    mandatory = [pos for pos in positions_by_idf if phrases[pos] is not None]
    optional = [pos for pos in positions_by_idf if phrases[pos] is None]
    if not 1 <= len(mandatory) <= MAX_INDEXED_WORDS:
        raise ValueError(
            f"{template.label} needs 1 to {MAX_INDEXED_WORDS} mandatory words"
        )
    positions = (mandatory + optional[: len(optional) // 2])[:MAX_INDEXED_WORDS]
    masks = [
        sum(1 << bit for bit, pos in enumerate(positions) if phrases[pos] == phrase)
        for phrase in sorted(set(phrases) - {None})
    ]
    terms = [words[pos] for pos in positions]
    return _TemplateIndexEntry(terms, positions, [idf[word] for word in terms], masks)


def _find_word_hits(
    texts: DataFrame, entries: Sequence[_TemplateIndexEntry]
) -> DataFrame:
    """Return each occurrence of an indexed word in the candidate texts, with its ``position``."""
    terms = sorted({word for entry in entries for word in entry.words})
    exploded_words = F.posexplode(F.split("outline", " ")).alias("position", "word")
    return texts.select(*ROW_KEY, exploded_words).where(F.col("word").isin(terms))


def _align_templates(hits: DataFrame, index: DataFrame, max_drift: int) -> DataFrame:
    """Return ``ROW_KEY, template, label, start, score`` wherever all mandatory phrases match."""
    postings = index.select(
        "template", "places", F.posexplode("words").alias("bit", "word")
    )
    start = F.col("position") - F.col("places")[F.col("bit")]
    alignments = (
        hits.join(F.broadcast(postings), "word")
        .groupBy(*ROW_KEY, "template", start.alias("start"))
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        .join(F.broadcast(index), "template")
    )

    def has_phrase(mask: Column, phrase: Column) -> Column:
        return mask.bitwiseAND(phrase) == phrase

    window = Window.partitionBy(*ROW_KEY, "template").orderBy("start")
    window = window.rangeBetween(-max_drift, max_drift)
    alignments = alignments.withColumns(
        {
            "masks": F.collect_list("mask").over(window),
            "found": F.bit_or("mask").over(window),
        }
    )
    has_first_phrase = has_phrase(F.col("mask"), F.col("phrase_masks")[0])
    has_all_phrases = F.forall(
        "phrase_masks",
        lambda phrase: F.exists("masks", lambda mask: has_phrase(mask, phrase)),
    )
    matched_weights = F.filter("weights", lambda _, bit: F.getbit("found", bit) == 1)
    score = (_array_sum(matched_weights) / _array_sum(F.col("weights"))).alias("score")
    matches = alignments.where(has_first_phrase & has_all_phrases)
    return matches.select(*ROW_KEY, "template", "label", "start", score)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _joined(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
