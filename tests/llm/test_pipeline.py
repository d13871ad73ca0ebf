import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linksieve.sources.files import stage
from tests.llm.samples import row_counts


@pytest.fixture(scope="module")
def data_folder(docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pipeline")
    input_df = docs.withColumn("n_chars", F.length("text").cast("long"))
    input_df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, data_folder):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    dfs = [spark.read.parquet(f"{data_folder}/documents.parquet")]
    for name, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], data_folder), name))
    return dfs


def test_intermediate_stages_keep_schema_and_char_counts_consistent(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes
        assert df.where(F.col("n_chars") != F.length("text")).isEmpty()


def test_each_stage_transforms_its_input(results):
    input_ids, filtered_ids, trimmed_ids, deduplicated_ids, mixed_ids = (
        row_counts(df, "doc_id") for df in results[:-1]
    )
    n_chars = [df.agg(F.sum("n_chars")).first()[0] for df in results[1:3]]

    assert input_ids > filtered_ids == trimmed_ids > deduplicated_ids
    assert n_chars[0] > n_chars[1]
    assert set(mixed_ids) < set(deduplicated_ids) and mixed_ids - deduplicated_ids
    assert row_counts(results[-1].where("piece = 0"), "doc_id") == mixed_ids


def test_sequences_follow_curriculum_order(results):
    *_, mixed_df, packed_df = results
    arrow_tables = [pq.read_table(path) for path in sorted(mixed_df.inputFiles())]
    first_chunks = packed_df.where("piece = 0").orderBy("position").collect()
    longest_chunks_df = packed_df.groupBy("sequence_id").agg(
        F.max(F.struct("length", "position"))
    )
    positions = [chunk.position for _, chunk in sorted(longest_chunks_df.collect())]

    assert [row.doc_id for row in first_chunks] == [
        doc_id for table in arrow_tables for doc_id in table["doc_id"].to_pylist()
    ]
    assert positions == sorted(positions)


def test_full_run_matches_stage_by_stage_output(spark, data_folder, results):
    assert row_counts(corpus_pipeline.run(spark, data_folder), "*") == row_counts(
        results[-1], "*"
    )


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
