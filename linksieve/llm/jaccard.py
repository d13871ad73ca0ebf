"""Exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

A document's sketch is an array of 64-bit blocks, and each shingle's hash is XORed into one of them.
Shared shingles cancel out, so the number of differing blocks is at most the size of the sets'
symmetric difference. If that is bounded by ``d``, any ``d + 1`` blocks include a match. Documents
are therefore joined on their ``d + 1`` rarest blocks, which excludes boilerplate blocks.
Candidate pairs are then filtered by Hamming distance on parity bits and verified by an exact count.

The number of blocks is fixed per size band. A document large enough to match one in the next band
is sketched for that band as well.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import Columns, map_texts, mix64, run_bounds
from linksieve.llm.corpus import (
    ROW_KEY,
    join_to_documents,
    join_on_row_key,
    join_aggregate,
    select_keyed_texts,
    workspace,
)
from linksieve.llm.linking import cluster_similar_sets
from linksieve.llm.postings import find_shared_postings
from linksieve.llm.shingles import ShingleSets, JaccardThreshold, text_shingles
from linksieve.operators.skew import salted_lookup
from linksieve.sources.files import stage

_FIRST_BAND_TOP = 256
_BAND_GROWTH = 4
_BLOCKS_PER_DIFFERENCE = 1.6


def find_near_duplicate_components(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Return one row per document with its connected component in the near-duplicate graph.

    The columns are ``ROW_KEY``, ``n_shingles``, ``component_id`` (the component's smallest id),
    ``component_size`` and ``is_first`` (whether this is the canonical row with that id). No similar
    pair is missed. A text shorter than the shingle width forms one shingle. A null or blank text
    has none and matches nothing. Null ids sort last, and duplicate rows get the same values.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "near-copies") as materialize:
        rows = stage(_assign_set_ids(texts, similarity.width), "rows")
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY)
        ).alias("first")
        sets = stage(
            rows.groupBy("set_id").agg(first_row, F.count("*").alias("n_rows")),
            "copies",
        )

        def fetch_texts(set_ids: DataFrame) -> DataFrame:
            row_keys = sets.join(set_ids, "set_id").select(
                "set_id", "first.doc_id", "first.row_hash"
            )
            return join_on_row_key(texts, row_keys, "inner").select("set_id", "text")

        labels = cluster_similar_sets(
            _select_blocking_keys(texts, similarity), fetch_texts, similarity
        )
        component = F.coalesce("component", "set_id").alias("component")
        labeled = sets.join(labels, "set_id", "left").select(
            "set_id", "first", "n_rows", component
        )
        component_stats = labeled.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("n_rows").alias("component_size")
        )
        lookup = join_aggregate(
            labeled.select("set_id", "component"), component_stats, "component"
        )
        has_first_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        return materialize(
            salted_lookup(rows, lookup, ["set_id"], spread_by="row_hash").select(
                *ROW_KEY,
                "n_shingles",
                F.col("first.doc_id").alias("component_id"),
                "component_size",
                (has_first_id & (F.col("row_hash") == F.col("first.row_hash"))).alias(
                    "is_first"
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicating identical rows."""
    canonical_keys = (
        find_near_duplicate_components(docs, similarity)
        .where("is_first")
        .select(*ROW_KEY)
    )
    return (
        join_to_documents(docs, canonical_keys, "left_semi")
        .dropDuplicates(list(ROW_KEY))
        .select("doc.*")
    )


def _assign_set_ids(texts: DataFrame, width: int) -> DataFrame:
    def compute_ids(batch: pa.RecordBatch) -> Columns:
        sets = text_shingles(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "row_hash": batch["row_hash"],
            # Empty sets must not match each other, so use the row hash as their set id.
            "set_id": np.where(sets.sizes > 0, sets.ids, batch["row_hash"].to_numpy()),
            "n_shingles": sets.sizes,
        }

    return map_texts(
        texts, compute_ids, "doc_id long, row_hash long, set_id long, n_shingles long"
    )


def _select_blocking_keys(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return ``set_id, size, keys`` such that any two similar sets share a blocking key.

    A set shares more than ``n_spare`` blocks with every similar set. Sets with at most that many
    shared blocks can therefore be pruned, and the rest can drop their ``n_spare`` most frequent.
    """
    build_postings = partial(
        _block_postings, width=similarity.width, ratio=similarity.ratio()
    )
    shared = find_shared_postings(
        texts, build_postings, "key long, owner long, size int, n_spare int"
    )
    set_cols = ["set_id", "size", "n_spare"]
    shared = stage(shared.withColumnRenamed("owner", "set_id"), "shared-blocks")
    candidates = shared.groupBy(*set_cols).agg(F.collect_set("key").alias("keys"))
    candidates = stage(candidates.where(F.size("keys") > F.col("n_spare")), "suspects")

    postings = candidates.select(*set_cols, F.explode("keys").alias("key"))
    with_counts = join_aggregate(postings, postings.groupBy("key").count(), "key")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))
    rarest_blocks = F.slice(by_frequency, 1, F.size(by_frequency) - F.col("n_spare"))
    keys = F.filter(rarest_blocks, lambda block: block["count"] > 1)["key"]
    return with_counts.groupBy(*set_cols).agg(keys.alias("keys")).drop("n_spare")


def _block_postings(
    batch: pa.RecordBatch, width: int, ratio: tuple[int, int]
) -> Columns:
    sets = text_shingles(batch["text"], width)
    rows, keys, n_spare = map(
        np.concatenate, zip(*_band_sketches(sets, ratio), strict=True)
    )
    return {
        "key": keys.view(np.int64),
        "owner": sets.ids[rows],
        "size": sets.sizes[rows],
        "n_spare": n_spare,
    }


def _band_sketches(
    sets: ShingleSets, ratio: tuple[int, int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each size band, yield the set index, key and set's ``n_spare`` per non-empty block."""
    numer, denom = ratio
    sizes = sets.sizes
    max_match_sizes = sizes * denom // numer
    band_min, band_max = 0, _FIRST_BAND_TOP
    while band_min <= max_match_sizes.max():
        in_band = (max_match_sizes > band_min) & (sizes <= band_max)
        pair_sizes = sizes + np.minimum(max_match_sizes, band_max)
        max_differences = pair_sizes * (denom - numer) // (denom + numer)
        n_blocks = (
            int(
                _BLOCKS_PER_DIFFERENCE
                * 2
                * band_max
                * (denom - numer)
                / (denom + numer)
            )
            + 1
        )

        hashes = sets.values[np.repeat(in_band, sizes)]
        rows = np.repeat(np.flatnonzero(in_band), sizes[in_band])
        blocks = ((hashes >> 32) * np.uint64(n_blocks)) >> 32
        starts = run_bounds(rows * n_blocks + blocks.view(np.int64))[:-1]
        keys = np.bitwise_xor.reduceat(hashes, starts) ^ mix64(
            blocks[starts] + np.uint64(band_max)
        )
        n_spare = np.bincount(rows[starts], minlength=len(sizes)) - max_differences - 1

        # Sketches this sparse may match only on empty blocks, so give them a shared sentinel key.
        sparse_rows = np.flatnonzero(in_band & (n_spare < 0))
        rows = np.concatenate([rows[starts], sparse_rows])
        keys = np.concatenate([keys, np.full(len(sparse_rows), band_max, np.uint64)])
        yield rows, keys, np.maximum(n_spare, 0)[rows]
        band_min = band_max
        band_max = band_max * _BAND_GROWTH
