import struct
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linksieve.llm import bins, packing, queries
from linksieve.llm.corpus import stored_row_position
from tests.llm.samples import row_counts

CAPACITY = 30
item_lists = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


@cache
def fewest_bins(items, rooms=()):
    if not items:
        return len(rooms)
    item, remaining = items[0], items[1:]
    candidates = [(*rooms, CAPACITY - item)]
    candidates += [
        (*rooms[:i], r - item, *rooms[i + 1 :])
        for i, r in enumerate(rooms)
        if r >= item
    ]
    return min(
        fewest_bins(remaining, tuple(sorted(candidate))) for candidate in candidates
    )


def histogram(items):
    return np.bincount(np.array(items, int), minlength=CAPACITY + 1)


def expand_patterns(patterns):
    return [
        [size for size, n in runs for _ in range(n)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


@settings(max_examples=400)
@given(item_lists)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, counts = bins.reduce_by_dominance(histogram(items))
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    fixed_bins = expand_patterns(fixed_bins)

    assert sorted(sum(fixed_bins, remaining)) == sorted(items)
    assert all(sum(bin_items) <= CAPACITY for bin_items in fixed_bins)
    assert len(fixed_bins) + fewest_bins(tuple(remaining[::-1])) == fewest_bins(
        tuple(sorted(items)[::-1])
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_bins, counts = bins.reduce_by_dominance(histogram([28, 19, 11, 10, 9, 8]))
    assert (
        expand_patterns(fixed_bins) == [[28], [19, 11], [10, 9, 8]] and not counts.any()
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    packed_bins = expand_patterns(bins.best_fit_decreasing(histogram(items)))

    assert sorted(map(sum, packed_bins)) == sorted(loads)
    assert sorted(sum(packed_bins, [])) == sorted(items)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_each_token_exactly_once(docs, rows, name):
    path = queries.resolve_tokenizer_path(name)
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected[
                doc_id,
                chunk_index,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    packed_df = packing.pack_sequences(packing.tokenize_and_chunk(docs, path))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    assert (
        row_counts(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
    n_tokens = sum(length * n for (*_, length, _), n in expected.items())
    assert sum(map(len, sequences.values())) == 4 * n_tokens
    assert max(map(len, sequences.values())) <= 4 * 2048
    assert len(sequences) <= 1.01 * n_tokens / 2048 + 1


def test_skewed_lengths_are_packed_with_contiguous_offsets(spark):
    chunks_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 > 0, 7, id % 50 + 1) AS length"
    )
    chunks_df = chunks_df.selectExpr(
        "*", "-1 AS offset", "'kept' AS rank", "'kept' AS size"
    )
    packed_rows = (
        packing.pack_sequences(chunks_df, capacity=50).orderBy("offset").collect()
    )
    end_offsets = defaultdict(int)
    for row in packed_rows:
        assert (row.offset, row.rank, row.size) == (
            end_offsets[row.sequence_id],
            "kept",
            "kept",
        )
        end_offsets[row.sequence_id] += row.length

    assert sorted(row.id for row in packed_rows) == list(range(9_000))
    assert max(end_offsets.values()) <= 50


def test_ordered_packing_follows_order_without_extra_sequences(spark):
    n_chunks = 30_000
    chunks_df = spark.range(n_chunks).selectExpr(
        "id AS due", "pmod(xxhash64(id), 30) + 1 AS length"
    )
    packed_pdf = (
        packing.pack_sequences(chunks_df, CAPACITY, order="due")
        .toPandas()
        .sort_values("offset")
    )
    sequences = packed_pdf.groupby("sequence_id")
    min_positions = sequences.due.min()
    max_positions = sequences.due.max()
    n_planned = sum(
        n_bins for _, n_bins in bins.plan_bins(histogram(packed_pdf.length))
    )

    assert sorted(packed_pdf.due) == list(range(n_chunks))
    assert (packed_pdf.offset == sequences.length.cumsum() - packed_pdf.length).all()
    assert sequences.length.sum().max() <= CAPACITY
    assert min_positions.index.tolist() == list(range(n_planned))
    assert (max_positions - min_positions).quantile(0.99) < 0.1 * n_chunks
    assert packed_pdf.due.corr(packed_pdf.sequence_id) > 0.99


def test_ordered_packing_handles_null_and_tied_sort_keys(spark):
    rows = [(None, 5), (7.5, 5), (7.5, 5), (-3.0, 5), (1e15, 5)]
    packed_df = packing.pack_sequences(
        spark.createDataFrame(rows, "row double, length long"), 5, order="row"
    )
    expected = [(0, -3.0), (1, None), (2, 7.5), (3, 7.5), (4, 1e15)]
    assert row_counts(packed_df, "sequence_id", "row") == Counter(expected)


def test_slot_assignment_is_exact_for_trillions_of_chunks(spark):
    trillion = 10**12
    slots = F.array(*(F.struct(F.lit(n * trillion).alias("n_places")) for n in (2, 1)))
    assignment = packing._assign_slot(F.col("id"), F.lit(3 * trillion), slots)
    last_ranks_df = spark.range(3 * trillion - 3, 3 * trillion)
    expected = [
        (2 * trillion, 2 * trillion - 1),
        (2 * trillion, 2 * trillion - 2),
        (trillion, trillion - 1),
    ]
    assert row_counts(
        last_ranks_df, assignment["slot"]["n_places"], assignment["turn"]
    ) == Counter(expected)


def test_stored_row_position_is_independent_of_scan_order(spark, tmp_path):
    df = spark.range(0, 600, 1, 12).withColumn(
        "_metadata", F.repeat(F.lit("x"), F.col("id"))
    )
    df.write.parquet(f"{tmp_path}/sorted")
    df.write.json(f"{tmp_path}/lines")
    parquet_df = spark.read.parquet(f"{tmp_path}/sorted")
    positions = dict(parquet_df.select("id", stored_row_position(parquet_df)).collect())

    assert sorted(positions, key=positions.get) == list(range(600))
    assert stored_row_position(df) is None
    assert stored_row_position(spark.read.json(f"{tmp_path}/lines")) is None


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length 11"):
        packing.pack_sequences(spark.range(9, 12).toDF("length"), capacity=10)


def test_empty_table(no_docs):
    assert queries.build_packing_manifest(no_docs).collect() == []
