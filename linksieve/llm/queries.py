"""Predefined queries over the ``documents`` table, as functions of ``(spark, data_dir)``.

Where a query can be expressed in SQL, a constant holds the DuckDB equivalent for use in tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm import (
    jaccard,
    licenses,
    lines,
    mixing,
    packing,
    passages,
    quality,
    wordpiece,
)
from linksieve.llm.corpus import join_to_documents, read_documents

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Weights at the start, middle and end of training. Their means are 1, 2 and 3, and the mix shifts
# from the first source group towards the third.
CURRICULUM = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, position: Column | None = None
) -> DataFrame:
    """Return each chunk's location in 2048-token sequences, replacing token IDs with a checksum.

    If ``position`` gives the documents' training order, sequences are numbered in that order.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(docs, tokenizer_path, position=position)
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_sequences(
        checksums, order=None if position is None else "position"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the fixed and adaptive rules."""
    return quality.judge(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and report the span and byte counts removed."""
    docs = read_documents(spark, data_dir)
    spans = F.col("spans")
    n_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_to_documents(docs, passages.find_duplicate_spans(docs)).select(
        "doc_id",
        spans.isNotNull().alias("shares_passage"),
        F.coalesce(F.array_size(spans), F.lit(0)).cast("long").alias("n_removed_spans"),
        F.coalesce(n_bytes, F.lit(0)).cast("long").alias("n_removed_bytes"),
        passages.remove_spans(F.col("doc.text"), spans).alias("text"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    components = jaccard.find_near_duplicate_components(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base license families mentioned and the license notices found in each document."""
    matches = licenses.scan_licenses(read_documents(spark, data_dir))
    return matches.withColumnsRenamed(
        {"n_mentions": "n_base", "mention_labels": "base_labels"}
    )


def kept_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    text = F.coalesce("doc.text", F.lit(""))
    return join_to_documents(docs, lines.build_keep_bitmaps(docs)).select(
        "doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(lines.filter_lines(text, F.col("keep_bitmap")), 256).alias(
            "kept_sha256"
        ),
    )


KEPT_LINE_DIGESTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same_line >= 3
              AND doc_id < max(doc_id) OVER same_line AS dropped
    FROM keyed WINDOW same_line AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curriculum's per-document sampling plan, ordered by first training position."""
    schedule = mixing.round_robin_schedule(*CURRICULUM)
    plan = mixing.plan_mix(read_documents(spark, data_dir), schedule, carry=["doc_id"])
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.size("positions").alias("n_copies"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's greedy WordPiece token count."""
    vocabulary = wordpiece.read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return wordpiece.count_tokens(read_documents(spark, data_dir), vocabulary)
