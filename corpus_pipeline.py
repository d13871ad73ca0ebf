"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back by the next stage, which limits recomputation after executor loss to one stage. All
stages except the last preserve their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linksieve.llm import jaccard, lines, mixing, quality
from linksieve.llm.corpus import read_documents, stored_row_position, workspace
from linksieve.llm.queries import CURRICULUM, build_packing_manifest
from linksieve.sources.files import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, keeping all rows and updating ``n_chars``."""
    return lines.drop_common_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order whole documents for training, using each up to three times. Drop those with no words."""
    return mixing.mix_documents(docs, mixing.round_robin_schedule(*CURRICULUM))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicate rows, into 2048-token sequences.

    Sequence ids follow the stored row order, which preserves the curriculum. Rows that were not
    read from storage are packed in arbitrary order. A null or empty text counts as one token.
    """
    return build_packing_manifest(docs, position=stored_row_position(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    *upstream_stages, (_, final_transform) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark, "pipeline") as save_result:
        for name, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir), name)
        return save_result(final_transform(spark, docs, sf_dir))
