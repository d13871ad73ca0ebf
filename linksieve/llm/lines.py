"""Deduplicate lines shared by many documents, sorting line hashes instead of text.

The hashes are range-partitioned by hash, document and position, so a very common line can span
several partitions. Each task streams through its partition and buffers only the first few documents
for the current line. A partition's first and last lines may continue in adjacent partitions, so
their buffered documents are resolved in a second pass across partition boundaries.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, compress, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.llm.batches import Columns, map_batches
from linksieve.llm.corpus import (
    ROW_KEY,
    join_to_documents,
    select_keyed_texts,
    lower_ascii,
    unwrap_with_text,
    workspace,
)
from linksieve.sources.files import stage

_WHITE_SPACE = " \t\n\v\f\r"
_OCCURRENCE = ("line_hash", "doc_id", "row_hash", "line_no")
_ROWS_PER_BATCH = 10_000


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``ROW_KEY, n_dropped, keep_bitmap`` for each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` characters that occurs under ``min_docs`` or more ids is kept only under the
    largest id, including any repeats there. Null ids rank lowest, and a null text is an empty line.

    Bitmaps are DEFLATE-compressed with one bit per line, most significant bit first. Lines past the
    end of a bitmap are kept.
    """
    with workspace(docs.sparkSession, "keep-bitmaps") as materialize:
        sort_keys = [F.col("line_hash"), F.desc("doc_id"), F.col("line_no")]
        occurrences = stage(_line_occurrences(docs, min_chars), "line-hashes")
        partitioned = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        flagged = stage(
            _find_duplicates_in_ranges(partitioned, min_docs), "judged-lines"
        )

        at_boundary = F.col("at_edge")
        dropped = flagged.where(~at_boundary).union(
            _resolve_range_boundaries(flagged.where(at_boundary), min_docs)
        )
        dropped_by_doc = dropped.groupBy(*ROW_KEY).agg(
            F.collect_set("line_no").alias("lines")
        )
        return materialize(
            dropped_by_doc.select(
                *ROW_KEY,
                F.size("lines").cast("long").alias("n_dropped"),
                F.arrow_udf(_encode_bitmaps, "binary")("lines").alias("keep_bitmap"),
            )
        )


def filter_lines(text: Column, keep_bitmap: Column) -> Column:
    """Filter the text's lines by the bitmap. A null bitmap leaves the text unchanged."""
    text_to_filter = F.when(keep_bitmap.isNotNull(), text)
    return F.coalesce(
        F.arrow_udf(_apply_bitmaps, "string")(text_to_filter, keep_bitmap), text
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove the lines :func:`build_keep_bitmaps` drops, retaining documents that become empty."""
    with_bitmaps = join_to_documents(
        docs, build_keep_bitmaps(docs, min_chars, min_docs)
    )
    return unwrap_with_text(
        with_bitmaps, filter_lines(F.col("doc.text"), F.col("keep_bitmap"))
    )


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    long_lines = (
        select_keyed_texts(docs)
        .select(*ROW_KEY, lines)
        .where(F.length(stripped) >= min_chars)
    )
    hashed = long_lines.withColumn("line_hash", F.unhex(F.md5(lower_ascii(stripped))))
    return hashed.select(*_OCCURRENCE)


def _find_duplicates_in_ranges(partitioned: DataFrame, min_docs: int) -> DataFrame:
    """Return occurrences to drop, plus unresolved ones at partition boundaries (``at_edge``)."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for flagged in batched(
            _scan_sorted_occurrences(rows, min_docs), _ROWS_PER_BATCH
        ):
            yield dict(
                zip([*_OCCURRENCE, "at_edge"], zip(*flagged, strict=True), strict=True)
            )

    schema = (
        "line_hash binary, doc_id long, row_hash long, line_no int, at_edge boolean"
    )
    return map_batches(partitioned, scan_partition, schema)


def _scan_sorted_occurrences(
    occurrences: Iterable[tuple], min_docs: int
) -> Iterator[tuple]:
    buffered_docs: list[set[tuple]] = []
    for group_index, (_, line_group) in enumerate(groupby(occurrences, itemgetter(0))):
        if group_index == 1:
            yield from ((*row, True) for row in chain(*buffered_docs))
        elif len(buffered_docs) == min_docs:
            yield from ((*row, False) for row in chain(*buffered_docs[1:]))
        buffered_docs = []
        for _, doc_group in groupby(line_group, itemgetter(1)):
            if len(buffered_docs) < min_docs:
                buffered_docs.append(set(doc_group))
            else:
                yield from ((*row, False) for row in doc_group)
    yield from ((*row, True) for row in chain(*buffered_docs))


def _resolve_range_boundaries(boundary_rows: DataFrame, min_docs: int) -> DataFrame:
    """Return the boundary occurrences to drop.

    The input holds at most ``min_docs`` documents per line and partition.
    """
    window = Window.partitionBy("line_hash")
    ranked = boundary_rows.withColumn(
        "rank", F.dense_rank().over(window.orderBy(F.desc("doc_id")))
    )
    with_counts = ranked.withColumn("n_docs", F.max("rank").over(window))
    dropped = with_counts.where((F.col("rank") > 1) & (F.col("n_docs") >= min_docs))
    return dropped.select(*boundary_rows.columns)


def _encode_bitmaps(dropped_lines: pa.Array) -> pa.Array:
    def encode(line_indices: list[int]) -> bytes:
        keep_mask = np.ones(8 * (max(line_indices) // 8 + 1), bool)
        keep_mask[line_indices] = False
        return zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS)

    return pa.array(map(encode, dropped_lines.to_pylist()), pa.binary())


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: pa.Scalar, bitmap: bytes | None) -> bytes | None:
        if not text.is_valid:
            return None
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
        )
        lines = text.as_buffer().to_pybytes().split(b"\n")
        return b"\n".join(compress(lines, chain(keep_mask.tolist(), repeat(True))))

    return pa.array(map(apply_bitmap, texts, bitmaps.to_pylist()), pa.string())
