"""Find the few keys shared between texts among many unique keys, using a single shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import (
    Columns,
    map_batches,
    run_bounds,
    slice_text_batches,
    rebatch_by_key,
)

# Reserved salts (the "lane" column). Postings with a positive salt are known to be shared and can
# go to any partition.
_UNDECIDED, _WITNESS = 0, -1

_MAX_CACHED_KEYS = 2**18


def find_shared_postings(
    texts: DataFrame, build_postings: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Return the postings whose ``key`` has more than one ``owner``.

    ``build_postings`` maps a batch of ``select_keyed_texts`` rows to columns of the given schema,
    where ``key`` and ``owner`` are int64 numpy arrays. A key emitted repeatedly by a single owner
    may also be returned.

    Postings are shuffled and sorted by key. A task that sees a key twice already knows it is
    shared, so it sends one witness row to the key's unsalted partition and salts the rest. As with
    partial aggregation, a hot key then sends only a few rows per task to that partition.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Initialize each cache slot with a value that maps to another slot, so it matches no key.
        key_cache = np.arange(1, _MAX_CACHED_KEYS + 1)
        for columns in map(build_postings, slice_text_batches(batches)):
            yield {**columns, "lane": _assign_salts(columns["key"], key_cache)}

    # Salts depend on row order, so sort to keep them deterministic across task retries.
    postings = map_batches(
        texts.sortWithinPartitions("row_hash"), emit_postings, f"{schema}, lane int"
    )
    shuffled = postings.repartition(F.col("key"), F.greatest("lane", F.lit(_UNDECIDED)))
    return map_batches(
        shuffled.sortWithinPartitions("key"), _filter_shared_keys, schema
    )


def _assign_salts(keys: np.ndarray, key_cache: np.ndarray) -> np.ndarray:
    """Return the salt for each posting, recording keys that get a witness row in ``key_cache``."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.diff(bounds)
    is_shared = key_cache[keys & (_MAX_CACHED_KEYS - 1)] == keys
    witnesses = np.minimum.reduceat(order, bounds[:-1])[counts > 1]
    witnesses = witnesses[~is_shared[witnesses]]
    key_cache[keys[witnesses] & (_MAX_CACHED_KEYS - 1)] = keys[witnesses]

    is_shared[order[np.repeat(counts > 1, counts)]] = True
    salts = np.where(is_shared, np.arange(1, len(keys) + 1), _UNDECIDED)
    salts[witnesses] = _WITNESS
    return salts


def _filter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "key"):
        owners = batch["owner"].to_numpy()
        bounds = run_bounds(batch["key"].to_numpy())
        starts, counts = bounds[:-1], np.diff(bounds)
        is_shared = owners != np.repeat(owners[starts], counts)
        is_shared |= batch["lane"].to_numpy() != _UNDECIDED
        filtered = batch.filter(
            np.repeat(np.logical_or.reduceat(is_shared, starts), counts)
        )
        yield dict(zip(filtered.column_names, filtered.columns, strict=True))
