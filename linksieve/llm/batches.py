"""Helpers for code that runs inside tasks, on Arrow batches and numpy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, Any]

_TEXT_BYTES_PER_SLICE = 2**19


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; a null is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Row ranges with about half a megabyte of text each, so that work arrays stay small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // _TEXT_BYTES_PER_SLICE))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[start:end] for start, end in slice_bounds(batch["text"]))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for work that yields plain columns, which are cast to the schema."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from pa.table(columns, arrow_fields).to_batches()

    return rows.mapInArrow(run, fields)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to small slices of rows that have a ``text``."""
    return map_batches(
        rows, lambda batches: map(work, slice_text_batches(batches)), schema
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no key's rows are divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (held and held[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_aranges(sizes: np.ndarray) -> np.ndarray:
    """``0, 1, ..., size - 1`` for each size in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, followed by the length of the array."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
