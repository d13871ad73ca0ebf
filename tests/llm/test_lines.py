import random
from collections import Counter, defaultdict

import duckdb
import pytest

from linksieve.llm import lines, queries
from tests.llm.samples import row_counts, lower_ascii, table


def reference_line_dedup(rows, min_chars=20, min_docs=3):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(ids) < min_docs
            or doc_id == max(ids - {None})
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text, *_ in rows
    )


def test_matches_reference_on_edge_cases(docs, rows):
    result = lines.drop_common_lines(docs)
    assert result.columns == docs.columns
    assert row_counts(result, "doc_id", "text") == reference_line_dedup(rows)


@pytest.mark.parametrize("min_docs", [2, 3])
def test_deduplicates_lines_across_range_partitions(spark, settings, min_docs):
    settings("spark.sql.shuffle.partitions", "41")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(min_docs)
    line_pool = [f"line {n}" for n in range(60)] + ["hot line"] * 30
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12)))) for i in range(35)
    ]

    result = lines.drop_common_lines(table(spark, rows), min_chars=3, min_docs=min_docs)
    assert row_counts(result, "doc_id", "text") == reference_line_dedup(
        rows, 3, min_docs
    )


def test_bitmaps_are_compact_and_only_built_for_changed_documents(spark):
    common_line = "twenty characters é!"
    rows = [
        (1, "\n" * 99_999 + common_line),
        (2, f"{common_line}\n{common_line[1:]}"),
        (3, common_line),
        (4, "own"),
    ]
    bitmaps = {
        row.doc_id: row
        for row in lines.build_keep_bitmaps(table(spark, rows)).collect()
    }

    assert {doc_id: row.n_dropped for doc_id, row in bitmaps.items()} == {1: 1, 2: 1}
    assert len(bitmaps[1].keep_bitmap) < 50


def test_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = Counter(connection.sql(queries.KEPT_LINE_DIGESTS_SQL).fetchall())
    assert row_counts(queries.kept_line_digests(spark, small_data), "*") == expected


def test_empty_table(no_docs):
    assert lines.drop_common_lines(no_docs).collect() == []
