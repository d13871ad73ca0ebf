import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from tests.llm import samples

# The property tests only check correctness, so disable timing checks that flake under load.
hypothesis_settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
hypothesis_settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample_rows(tiny_data):
    documents = pq.read_table(
        f"{tiny_data}/documents.parquet", columns=samples.SCHEMA.names
    )
    return [
        (row["doc_id"] + 100, *list(row.values())[1:]) for row in documents.to_pylist()
    ]


@pytest.fixture(scope="session")
def rows(sample_rows):
    """Sample documents plus edge cases: nulls, empty and long texts, duplicates and extreme ids."""
    return sample_rows + samples.edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    """``rows`` read from Parquet, with extra columns named like the operators' internal columns."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    extra_columns = {name: F.lit(name) for name in samples.CONFLICTING_COLUMNS}
    samples.table(spark, rows).withColumns(extra_columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no-corpus") / "documents.parquet")
    pq.write_table(samples.SCHEMA.empty_table(), path)
    return spark.read.parquet(path)


@pytest.fixture
def counted_docs(spark, docs):
    """Return ``docs`` and an accumulator that counts how many ``text`` values are read."""
    n_read = spark.sparkContext.accumulator(0)

    def count_read(text):
        n_read.add(1)
        return text

    count_read_udf = F.udf(count_read, "string").asNondeterministic()
    return docs.withColumn("text", count_read_udf("text")), n_read
