"""Detect secrets in documents with high-recall regexes and a random forest false-positive filter.

The regexes also match long words, identifiers, checksums and placeholders. The forest is trained on
labelled findings to distinguish those from credentials, using a value's length, character class
transitions and dictionary coverage, along with the document's path and the surrounding words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import Columns, map_texts
from linksieve.llm.corpus import text_or_empty
from linksieve.sources.files import stage

MAX_DICTIONARY_SIZE = 200_000

_CONTEXT_CHARS = 40
_HASHED_FEATURES = 16
_ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)
    ["']?[ ]{0,3}[:=][ ]{0,3}["']?([^\s"']{6,})""",
    re.VERBOSE,
)
_LONG_TOKEN = re.compile(
    r"""(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![^\s"',;]))?"""
)
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")

# Keyword groups used as binary features. The forest learns how each one relates to the label.
_CONTEXT_PATTERNS = (
    "pass|pwd|secret|token|key|auth|bearer|credential",
    "commit|revision|sha[0-9]|md5|hash|checksum|digest|uuid|etag",
    "example|sample|dummy|fake|placeholder",
)
_PATH_PATTERNS = (
    "test|spec|fixture|mock|example|sample|docs|readme",
    "env|conf|setting|deploy|credential|secret",
)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return ``doc_id, path, start, value, before, after`` for each candidate secret.

    A candidate is a run of 16 or more characters from the base64 alphabets, or a value of six or
    more characters assigned to a name ending in a keyword such as ``password``, for example
    ``DB_PASSWORD`` or ``accessToken``. ``start`` is a zero-based offset in code points.
    ``path`` names the column holding the document's source. A null text has no candidates.
    """

    def extract_candidates(batch: pa.RecordBatch) -> Columns:
        columns = {name: [] for name in ("row", "start", "value", "before", "after")}
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for start, end in _candidate_spans(text):
                columns["row"].append(row_index)
                columns["start"].append(start)
                columns["value"].append(text[start:end])
                columns["before"].append(text[max(start - _CONTEXT_CHARS, 0) : start])
                columns["after"].append(text[end : end + _CONTEXT_CHARS])
        row_indices = pa.array(columns.pop("row"), pa.int64())
        return columns | {
            name: batch[name].take(row_indices) for name in ("doc_id", "path")
        }

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col(path).cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    schema = "doc_id long, path string, start long, value string, before string, after string"
    return map_texts(texts, extract_candidates, schema)


def build_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the corpus's most frequent lowercase words of 4 to 15 letters."""
    if size > MAX_DICTIONARY_SIZE:
        raise ValueError(
            f"the dictionary goes to every task and takes {MAX_DICTIONARY_SIZE} words"
        )
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{4,15}+(?![^\s.,])"), 0)
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return (
        counts.orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()["word"]
        .to_pylist()
    )


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest and its feature dictionary. ``forest`` is None unless fit on both classes."""

    dictionary: Sequence[str]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_examples: int = 20_000,
        n_trees: int = 40,
        max_depth: int = 10,
        seed: int = 0,
    ) -> "SecretClassifier":
        """Train on candidates labelled with a boolean ``is_secret``. Null labels are skipped.

        A class with more than half of ``max_examples`` findings is downsampled by hash to about
        that many.
        """
        findings = stage(findings.where(F.isnotnull("is_secret")), "findings")
        counts = dict(findings.groupBy("is_secret").count().collect())
        if len(counts) < 2:
            return cls(dictionary, None)
        class_size = F.when(F.col("is_secret"), counts[True]).otherwise(counts[False])
        hash_key = F.xxhash64(
            F.lit(seed), "doc_id", "value", "before", "after", "path", "is_secret"
        )
        sample = findings.where(F.pmod(hash_key, class_size) < max_examples // 2)
        # Bagging depends on partitioning and row order, so pin both for the bounded sample.
        sample = sample.repartition(4, hash_key).sortWithinPartitions(hash_key)
        label = F.col("is_secret").cast("double").alias("label")
        examples = (
            _with_features(sample, dictionary).select("features", label).persist()
        )
        try:
            estimator = RandomForestClassifier(
                numTrees=n_trees, maxDepth=max_depth, seed=seed
            )
            return cls(dictionary, estimator.fit(examples))
        finally:
            examples.unpersist()

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the candidates with a ``score`` from 0 to 1 and an ``is_secret`` prediction.

        Without a trained forest, scores are null and every candidate is flagged as a secret.
        """
        if self.forest is None:
            scored = candidates.withColumn("score", F.lit(None).cast("double"))
        else:
            featurized = _with_features(candidates, self.dictionary).select(
                "candidate", "features"
            )
            score = vector_to_array("probability")[1]
            scored_row = F.col("candidate").withField("score", score).alias("row")
            scored = (
                self.forest.transform(featurized).select(scored_row).select("row.*")
            )
        return scored.withColumn(
            "is_secret", F.coalesce(F.col("score") >= threshold, F.lit(True))
        )


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier, path: str = "source"
) -> DataFrame:
    """Return ``doc_id, start, length, value_sha256, score`` per secret, omitting the raw value.

    Documents without secrets produce no rows. Duplicate input rows produce duplicate findings.
    """
    predictions = classifier.judge(stage(find_candidates(docs, path), "candidates"))
    return predictions.where("is_secret").select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
    )


def _candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of assigned values and of the long tokens between them.

    Assignments are matched first so that a match on a long name cannot consume its value.
    """
    pos = 0
    for assignment in _ASSIGNMENT.finditer(text):
        yield from (
            token.span()
            for token in _LONG_TOKEN.finditer(text, pos, assignment.start(1))
        )
        yield assignment.span(1)
        pos = assignment.end()
    yield from (token.span() for token in _LONG_TOKEN.finditer(text, pos))


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector and a ``candidate`` struct holding the original row."""

    def lowercase(name: str) -> Column:
        return F.lower(F.coalesce(name, F.lit("")))

    value, length = F.col("value"), F.length("value")
    prepared = candidates.withColumn("candidate", F.struct("*")).withColumns(
        {
            "coverage": _dictionary_coverage(value, dictionary),
            "left": F.regexp_extract(lowercase("before"), r"(\w+\W*){0,2}\z", 0),
            "right": F.regexp_extract(lowercase("after"), r"\A\W*\w*", 0),
            "nearest": F.xxhash64(
                F.regexp_extract(lowercase("before"), r"([a-z0-9]*)\W*\z", 1)
            ),
            "file_type": F.xxhash64(
                F.regexp_extract(lowercase("path"), r"\.(\w+)\z", 1)
            ),
        }
    )
    transitions = [
        F.regexp_count(value, F.lit(f"{first}(?={second})"))
        for first in _CHARACTER_CLASSES
        for second in _CHARACTER_CLASSES
    ]
    features = [
        length,
        F.size(F.array_distinct(F.split(value, ""))),
        *(F.try_divide(count, length) for count in transitions),
        F.col("coverage"),
        lowercase("before").rlike(r"""[:=][ "']*\z"""),
        *(
            F.col(side).rlike(regex)
            for side in ("left", "right")
            for regex in _CONTEXT_PATTERNS
        ),
        *(lowercase("path").rlike(regex) for regex in _PATH_PATTERNS),
        *(
            F.pmod(hash_col, _HASHED_FEATURES) == bucket
            for hash_col in ("nearest", "file_type")
            for bucket in range(_HASHED_FEATURES)
        ),
    ]
    numeric_features = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    return prepared.withColumn("features", array_to_vector(F.array(*numeric_features)))


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Return the fraction of a value's characters covered by dictionary words."""

    def compute_coverage(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            automaton.add_word(word)
        automaton.make_automaton()

        def coverage_ratio(text: str) -> float:
            matches = automaton.iter(text) if dictionary else ()
            return len(
                {end - i for end, length in matches for i in range(length)}
            ) / len(text)

        for values in batches:
            ratios = [
                coverage_ratio(text.lower()) if text else 0.0
                for text in values.to_pylist()
            ]
            yield pa.array(ratios, pa.float64())

    return F.arrow_udf(compute_coverage, "double")(value)
