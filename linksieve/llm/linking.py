"""Cluster candidate buckets into exact connected components without materializing pairs.

Each bucket selects a pivot, and buckets with the same pivot merge into one neighbourhood, so two
sets that share a hundred buckets are still compared about once. Neighbourhoods are verified in
tiles of bounded size, each of which emits at most one edge per set.

1. A neighbourhood is split into chunks that all contain the pivot. Most fit in one chunk and need
   no further work, and a large group of near-duplicates merges into one component in linear time.
2. In the others, only the sets outside the largest component are compared with every chunk.

Any two sets in the same bucket are therefore either compared or already connected.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    run_bounds,
    rebatch_by_key,
)
from linksieve.llm.components import connected_components
from linksieve.llm.corpus import join_aggregate
from linksieve.llm.shingles import ShingleSets, JaccardThreshold, text_shingles
from linksieve.sources.files import stage

SHINGLES_PER_CHUNK = 2**20
SETS_PER_CHUNK = 2**11

_PARITY_BITS_PER_SHINGLE = 8


def cluster_similar_sets(
    buckets: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return ``set_id, component`` for each set connected to a set with a smaller id.

    ``buckets`` has one row per set: ``set_id``, its ``size`` and the ``keys`` of its buckets.
    ``fetch_texts`` takes a DataFrame of ``set_id`` and returns ``set_id, text`` for every id.
    """
    members = stage(_group_by_pivot(stage(buckets, "buckets")), "neighbourhoods")
    texts = fetch_texts(members.select("set_id").distinct()).dropDuplicates(["set_id"])
    sets = stage(_shingle_sets(texts, similarity.width), "sets")
    members = join_aggregate(
        members, members.groupBy("pivot").agg(_chunk_count(F.sum("load"))), "pivot"
    )

    edges = connected_components(
        _verify_tile_pairs(_build_intra_chunk_tiles(members), sets, similarity)
    )
    unmatched_tiles = stage(
        _build_unmatched_tiles(members.where(F.col("n_chunks") > 1), edges), "strays"
    )
    if not unmatched_tiles.isEmpty():
        edges = connected_components(
            edges.union(_verify_tile_pairs(unmatched_tiles, sets, similarity))
        )
    return edges.toDF("set_id", "component")


def _group_by_pivot(buckets: DataFrame) -> DataFrame:
    """Return ``pivot, set_id, load``. The pivot is the most central set: the one in most buckets."""
    priority = F.shiftleft(F.size("keys").cast("long"), 32) + F.pmod(
        "set_id", F.lit(2**32)
    )
    load = F.greatest("size", F.lit(SHINGLES_PER_CHUNK // SETS_PER_CHUNK))
    postings = buckets.select(
        "set_id",
        load.alias("load"),
        priority.alias("standing"),
        F.explode("keys").alias("key"),
    )
    pivots = postings.groupBy("key").agg(
        F.max_by("set_id", "standing").alias("pivot"), F.count("*").alias("n_sets")
    )
    joined = join_aggregate(postings, pivots.where(F.col("n_sets") > 1), "key")
    return joined.select("pivot", "set_id", "load").distinct()


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = text_shingles(batch["text"], width)
        packed = [values[start:end].tobytes() for start, end in pairwise(offsets)]
        return {"set_id": batch["set_id"], "shingles": packed}

    return map_texts(texts, shingle_batch, "set_id long, shingles binary")


def _chunk_count(load: Column, name: str = "n_chunks") -> Column:
    return F.ceil(load / SHINGLES_PER_CHUNK).alias(name)


def _assigned_chunk_ids(count_col: str) -> Column:
    return F.array(F.pmod("set_id", count_col))


def _all_chunk_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _build_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    is_pivot = F.col("set_id") == F.col("pivot")
    chunks = F.when(is_pivot, _all_chunk_ids("n_chunks")).otherwise(
        _assigned_chunk_ids("n_chunks")
    )
    return members.withColumn("chunk", F.explode(chunks)).select(
        F.xxhash64("pivot", "chunk").alias("tile"),
        "set_id",
        F.col("set_id").alias("component"),
        F.lit(True).alias("is_probe"),
        F.lit(True).alias("is_target"),
    )


def _build_unmatched_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each chunk of sets outside a neighbourhood's largest component with each member chunk."""
    members = members.join(edges.toDF("set_id", "root"), "set_id", "left")
    members = members.withColumn("component", F.coalesce("root", "set_id"))
    loads = members.groupBy("pivot", "component").agg(F.sum("load").alias("load"))
    pivot_stats = loads.groupBy("pivot").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        _chunk_count(F.sum("load") - F.max("load"), "n_stray_chunks"),
    )
    members = join_aggregate(
        members, pivot_stats.where(F.col("n_stray_chunks") > 0), "pivot"
    )
    unmatched = members.where(F.col("component") != F.col("largest"))

    def assign_tiles(
        sets: DataFrame, rows: Column, columns: Column, as_probes: bool
    ) -> DataFrame:
        exploded = sets.withColumn("row", F.explode(rows)).withColumn(
            "column", F.explode(columns)
        )
        return exploded.select(
            F.xxhash64("pivot", "row", "column").alias("tile"),
            "set_id",
            "component",
            F.lit(as_probes).alias("is_probe"),
            F.lit(not as_probes).alias("is_target"),
        )

    probes = assign_tiles(
        unmatched,
        _assigned_chunk_ids("n_stray_chunks"),
        _all_chunk_ids("n_chunks"),
        True,
    )
    targets = assign_tiles(
        members,
        _all_chunk_ids("n_stray_chunks"),
        _assigned_chunk_ids("n_chunks"),
        False,
    )
    return probes.union(targets)


def _verify_tile_pairs(
    tiles: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Verify candidate pairs per tile and return ``node, root`` edges between matching components."""
    ratio = similarity.ratio()

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            labels = batch["component"].to_numpy()
            roots = labels.copy()
            probes = batch["is_probe"].to_numpy(zero_copy_only=False)
            targets = batch["is_target"].to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
                tile = slice(start, end)
                packed = batch["shingles"][tile].to_pylist()
                offsets = np.cumsum([0, *map(len, packed)]) // 8
                tile_sets = ShingleSets(
                    np.frombuffer(b"".join(packed), np.uint64), offsets
                )
                roots[tile] = _merge_components(
                    tile_sets, labels[tile], probes[tile], targets[tile], ratio
                )
            yield {"node": labels[labels != roots], "root": roots[labels != roots]}

    sorted_tiles = (
        tiles.join(sets, "set_id").repartition("tile").sortWithinPartitions("tile")
    )
    return map_batches(sorted_tiles, verify_batches, "node long, root long")


def parity_sketches(sets: ShingleSets) -> np.ndarray:
    """Build one bit vector per set, in which each shingle toggles one bit.

    Shingles that two sets share cancel out, so the Hamming distance between two sketches is a
    lower bound on the size of the sets' symmetric difference.
    """
    sizes = sets.sizes
    n_words = len(sets.values) * _PARITY_BITS_PER_SHINGLE // (64 * len(sizes)) + 1
    word_indices = np.repeat(np.arange(len(sizes)) * n_words, sizes)
    word_indices += ((sets.values >> 6) % np.uint64(n_words)).view(np.int64)
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (sets.values & np.uint64(63))
    )
    return sketches.reshape(len(sizes), n_words)


def _merge_components(
    sets: ShingleSets,
    components: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    ratio: tuple[int, int],
) -> np.ndarray:
    """Return component labels after merging each probe with targets that meet the Jaccard threshold."""
    numerator, denominator = ratio
    components = components.copy()
    targets = targets.copy()
    sizes = sets.sizes
    sketches = parity_sketches(sets)
    shingles = [
        sets.values[start:end] for start, end in pairwise(sets.offsets.tolist())
    ]
    for probe in np.flatnonzero(probes):
        targets[probe] = False
        candidates = np.flatnonzero(targets & (components != components[probe]))
        if not len(candidates):
            continue
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            1, np.int64
        )
        limits = (
            (sizes[candidates] + sizes[probe])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        candidates = candidates[distances <= limits]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            n_common = len(
                np.intersect1d(shingles[probe], shingles[candidate], assume_unique=True)
            )
            if (
                n_common * denominator
                >= (sizes[probe] + sizes[candidate] - n_common) * numerator
            ):
                root, merged = sorted(components[[probe, candidate]])
                components[components == merged] = root
                candidates = candidates[components[candidates] != root]
    return components
