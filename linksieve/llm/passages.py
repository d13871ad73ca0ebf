"""Deduplicate passages in documents, keeping the first occurrence of each.

Paragraphs (lines) of any length are matched by MinHash LSH, verified by exact Jaccard similarity
and clustered into connected components. A long paragraph is a passage by itself. Short ones count
only together with their neighbours, so an isolated line of boilerplate is kept. Paragraph matching
misses passages that are embedded in another paragraph or have different line breaks. These are
found by exact matching of content-defined word windows, with the same first-occurrence rule.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.llm.batches import (
    Columns,
    map_texts,
    mix64,
    segment_aranges,
    run_bounds,
    sliding_min,
)
from linksieve.llm.corpus import (
    ROW_KEY,
    join_to_documents,
    evaluate_once,
    join_on_row_key,
    select_keyed_texts,
    unwrap_with_text,
    workspace,
)
from linksieve.llm.linking import cluster_similar_sets
from linksieve.llm.postings import find_shared_postings
from linksieve.llm.shingles import JaccardThreshold, TokenizedTexts, text_shingles
from linksieve.operators.skew import salted_lookup
from linksieve.sources.files import stage

_DUPLICATE_COLUMNS = (*ROW_KEY, "start", "end", "is_later")


class LshBanding(NamedTuple):
    """LSH parameters: two paragraphs collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def collision_chance(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands


def tune_banding(threshold: float, recall: float, max_hashes: int = 128) -> LshBanding:
    """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if LshBanding(bands, rows).collision_chance(threshold) >= recall:
                return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    similarity: JaccardThreshold = JaccardThreshold(),
    recall: float = 0.995,
) -> DataFrame:
    """Return ``ROW_KEY, spans`` for each document with a passage that also occurs elsewhere.

    ``spans`` lists what to remove, as sorted, disjoint ``start, end`` offsets in the UTF-8 text. It
    is empty if a document contains only first occurrences. Occurrences are ordered by document id
    (nulls last) and then by offset; duplicate rows count as one document.

    A passage has at least ``min_words`` words. It is a single matched paragraph, a chain of matched
    paragraphs that may span short unmatched lines, or a block of adjacent paragraphs that is
    similar as a whole. A paragraph pair at the threshold is found with probability ``recall``, and
    more similar pairs almost always. An exact run of ``min_words`` words shared by two documents is
    always found, although up to a fifth of that many words may remain at each end. A run shorter
    than four fifths of ``min_words`` is removed only as part of a passage.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "repeated-spans") as persist_result:
        paragraphs = _paragraph_groups(texts, min_words, similarity, recall)
        matched = stage(_find_duplicate_occurrences(paragraphs).distinct(), "matched")
        windows = find_shared_postings(
            texts,
            partial(_window_postings, min_words=min_words),
            "key long, owner long, doc_id long, start int, end int",
        ).withColumnsRenamed({"key": "group", "owner": "row_hash"})
        duplicate_dfs = [
            _find_duplicate_occurrences(windows).select(*_DUPLICATE_COLUMNS),
            _include_first_occurrences(matched.where(F.col("n_words") >= min_words)),
            _find_multi_paragraph_duplicates(texts, matched, min_words, similarity),
        ]
        return persist_result(
            _merge_spans(reduce(DataFrame.unionByName, duplicate_dfs))
        )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans from the text, or return it unchanged if ``spans`` is null."""

    def split_around_spans(encoded: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(encoded)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
        )

    return F.coalesce(
        F.array_join(evaluate_once(text.cast("binary"), split_around_spans), ""), text
    )


def drop_duplicate_passages(docs: DataFrame, **settings) -> DataFrame:
    """Return all documents, removing the spans :func:`find_duplicate_spans` finds with ``settings``."""
    joined = join_to_documents(docs, find_duplicate_spans(docs, **settings))
    return unwrap_with_text(joined, remove_spans(F.col("doc.text"), F.col("spans")))


def _find_duplicate_occurrences(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return spans whose ``group`` has multiple occurrences, adding ``first`` and ``is_later``."""
    spans = stage(spans, "places")
    occurrence = F.struct(
        F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, "start", "end", *extra_cols
    )
    bounds = spans.groupBy("group").agg(
        F.min(occurrence).alias("first"), F.max(occurrence).alias("last")
    )
    first_occurrences = bounds.where(F.col("first") != F.col("last")).drop("last")
    duplicates = salted_lookup(
        spans, first_occurrences, ["group"], spread_by="row_hash"
    )
    in_other_doc = F.col("row_hash") != F.col("first.row_hash")
    is_later = in_other_doc | (F.col("start") >= F.col("first.end"))
    return duplicates.where(F.isnotnull("first")).withColumn("is_later", is_later)


def _include_first_occurrences(duplicates: DataFrame) -> DataFrame:
    """Return ``_DUPLICATE_COLUMNS`` for the duplicates and for their first occurrences."""
    originals = duplicates.select("first.*", F.lit(False).alias("is_later")).select(
        *_DUPLICATE_COLUMNS
    )
    return duplicates.select(*_DUPLICATE_COLUMNS).unionByName(originals.distinct())


def _with_excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``text`` column with the excerpt between each span's ``start`` and ``end``."""
    fields = F.struct(*spans.drop(*ROW_KEY).columns)
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(F.collect_list(fields).alias("spans"))

    def extract_excerpts(encoded: Column) -> Column:
        def add_excerpt(span: Column) -> Column:
            text = encoded.substr(span["start"] + 1, span["end"] - span["start"])
            return span.withField("text", text.cast("string"))

        return F.transform("spans", add_excerpt)

    joined = join_on_row_key(texts, spans_by_doc, "inner")
    return joined.select(
        *ROW_KEY,
        F.inline(evaluate_once(F.col("text").cast("binary"), extract_excerpts)),
    )


def _paragraph_groups(
    texts: DataFrame, min_words: int, similarity: JaccardThreshold, recall: float
) -> DataFrame:
    """Return all rows of :func:`_list_paragraphs`, replacing ``set_id`` with its cluster, ``group``."""
    extract_paragraphs = partial(
        _list_paragraphs, min_words=min_words, width=similarity.width
    )
    schema = (
        "doc_id long, row_hash long, start int, end int, set_id long, "
        "word_no int, n_words int, block_start int, block_end int, gap_start int, gap_end int"
    )
    paragraphs = stage(map_texts(texts, extract_paragraphs, schema), "paragraphs")

    def fetch_texts(set_ids: DataFrame) -> DataFrame:
        first_span = F.min(F.struct(*ROW_KEY, "start", "end")).alias("place")
        representatives = (
            paragraphs.groupBy("set_id").agg(first_span).join(set_ids, "set_id")
        )
        return _with_excerpts(
            texts, representatives.select("set_id", "place.*")
        ).select("set_id", "text")

    banding = tune_banding(similarity.threshold, recall)
    build_postings = partial(_band_postings, similarity=similarity, banding=banding)
    collisions = find_shared_postings(
        texts, build_postings, "key long, owner long, size int"
    )
    buckets = collisions.groupBy(F.col("owner").alias("set_id"), "size")
    labels = cluster_similar_sets(
        buckets.agg(F.collect_set("key").alias("keys")), fetch_texts, similarity
    )
    labeled = salted_lookup(paragraphs, labels, ["set_id"], spread_by="row_hash")
    group = F.coalesce("component", "set_id")
    return labeled.withColumn("group", group).drop("component", "set_id")


def _find_multi_paragraph_duplicates(
    texts: DataFrame, matched: DataFrame, min_words: int, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``_DUPLICATE_COLUMNS`` for passages that span multiple paragraphs.

    A single edit changes most shingles of a short line, so it no longer matches by itself. It is
    removed if its block is similar to the first occurrence, or if it is a gap inside or at the edge
    of a chain and its unigrams are similar to those of the same gap in the first occurrence. Lines
    with different content are kept.
    """
    pairs = stage(
        _find_duplicate_occurrences(_neighbour_pairs(matched, min_words)).drop("first"),
        "pairs",
    )
    gaps = pairs.where(F.col("n_bridged") > 0).select(
        *ROW_KEY,
        "group",
        F.col("head.end").alias("start"),
        F.col("tail.start").alias("end"),
    )
    spans = _adjacent_spans(matched, min_words).unionByName(
        gaps.withColumn("is_gap", F.lit(True))
    )
    candidates = _find_duplicate_occurrences(
        _with_excerpts(texts, spans), "text"
    ).where("is_later")
    schema = (
        "doc_id long, row_hash long, start int, end int, is_later boolean, is_gap boolean, "
        "first struct<doc_id: long, row_hash: long, start: int, end: int>"
    )
    similar = stage(
        map_texts(
            candidates, partial(_filter_similar_spans, similarity=similarity), schema
        ),
        "alike",
    )
    chains = _chain_duplicate_pairs(pairs, similar.where("is_gap"), min_words)
    return chains.unionByName(
        _include_first_occurrences(similar.where(~F.col("is_gap")))
    )


def _neighbour_pairs(matched: DataFrame, min_words: int) -> DataFrame:
    """Return spans from a matched paragraph, ``head``, to a nearby one, ``tail``, keyed by both groups.

    The ``n_bridged`` words between them must be fewer than ``min_words`` and at most the combined
    word count of the two paragraphs.
    """
    window = Window.partitionBy(*ROW_KEY).orderBy("word_no")
    paragraph = F.struct("start", "end", "group", "word_no", "n_words")
    neighbours = matched.select(
        *ROW_KEY,
        F.lag(paragraph).over(window).alias("head"),
        F.collect_list(paragraph)
        .over(window.rangeBetween(0, min_words))
        .alias("tails"),
    )
    pairs = neighbours.withColumn("tail", F.explode("tails")).select(
        *ROW_KEY,
        "head",
        "tail",
        "head.start",
        "tail.end",
        F.xxhash64("head.group", "tail.group").alias("group"),
        (F.col("tail.word_no") - F.col("head.word_no") - F.col("head.n_words")).alias(
            "n_bridged"
        ),
    )
    max_gap = F.least(
        F.col("head.n_words") + F.col("tail.n_words"), F.lit(min_words - 1)
    )
    return pairs.where(F.col("n_bridged") <= max_gap)


def _adjacent_spans(matched: DataFrame, min_words: int) -> DataFrame:
    """Return the block and short line on each side of a matched paragraph, keyed by its group and side."""
    # Skip blocks with a long paragraph that is removed anyway, as it would dominate the similarity.
    is_removed = F.col("is_later") & (F.col("n_words") >= min_words)
    doc_window = Window.partitionBy(*ROW_KEY)
    prev_removed_start = F.max(F.when(is_removed, F.col("start"))).over(
        doc_window.orderBy("start")
    )
    next_removed_end = F.min(F.when(is_removed, F.col("end"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    for name, removed_bound in (
        ("block_start", prev_removed_start),
        ("block_end", next_removed_end),
    ):
        matched = matched.withColumn(
            name, F.when(~removed_bound.eqNullSafe(F.col(name)), F.col(name))
        )
    sides = [
        ("block_start", "end", False),
        ("start", "block_end", False),
        ("gap_start", "start", True),
        ("end", "gap_end", True),
    ]
    spans = [
        F.struct(
            F.xxhash64("group", F.lit(start)).alias("group"),
            F.col(start).alias("start"),
            F.col(end).alias("end"),
            F.lit(is_gap).alias("is_gap"),
        )
        for start, end, is_gap in sides
    ]
    return matched.select(*ROW_KEY, F.inline(F.array(*spans))).dropna(
        subset=["start", "end"]
    )


def _chain_duplicate_pairs(
    pairs: DataFrame, similar_gaps: DataFrame, min_words: int
) -> DataFrame:
    """Chain duplicate pairs and keep the chains with at least ``min_words`` matched words.

    Returns ``_DUPLICATE_COLUMNS`` for each part of a chain. A pair is a duplicate only if its
    paragraphs are also neighbours elsewhere, so lines that are merely frequent do not form a passage.
    """
    head_end = F.when(F.col("n_bridged") == 0, F.col("end")).otherwise(
        F.col("head.end")
    )
    head = F.struct("start", head_end.alias("end"), "head.n_words")
    tail = F.struct("tail.start", "end", "tail.n_words")
    # All pairs count toward detecting a shared chain; only later occurrences decide what is removed.
    is_later_flags = F.array_distinct(F.array(F.lit(False), "is_later"))
    parts = pairs.withColumn("is_later", F.explode(is_later_flags)).select(
        *ROW_KEY, "is_later", F.col("end").alias("reach"), F.inline(F.array(head, tail))
    )
    gaps = similar_gaps.select(
        *_DUPLICATE_COLUMNS, F.col("end").alias("reach"), F.lit(0).alias("n_words")
    )
    parts = (
        parts.unionByName(gaps)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "is_later", "start")
    )
    parts = parts.agg(
        *(F.max(name).alias(name) for name in ("end", "reach", "n_words"))
    )

    window = Window.partitionBy(*ROW_KEY, "is_later").orderBy("start")
    prev_max_end = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = parts.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    parts = parts.withColumn("stretch", F.count_if("opens").over(window))
    n_matched = F.sum("n_words").over(
        Window.partitionBy(*ROW_KEY, "is_later", "stretch")
    )
    return (
        parts.withColumn("is_long", n_matched >= min_words)
        .where("is_long")
        .select(*_DUPLICATE_COLUMNS)
    )


def _filter_similar_spans(
    batch: pa.RecordBatch, similarity: JaccardThreshold
) -> Columns:
    """Keep spans similar to their first occurrence, comparing blocks by shingles and gaps by words."""
    numerator, denominator = similarity.ratio()
    is_gap = batch["is_gap"].to_numpy(zero_copy_only=False)
    is_similar = np.zeros(len(batch), bool)
    for mask, width in ((is_gap, 1), (~is_gap, similarity.width)):
        if not mask.any():
            continue
        current = text_shingles(batch["text"].filter(mask), width)
        first = text_shingles(batch["first"].field("text").filter(mask), width)
        pairs = zip(
            *(np.split(sets.values, sets.offsets[1:-1]) for sets in (current, first))
        )
        n_common = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        is_similar[mask] = (
            n_common * denominator
            >= (current.sizes + first.sizes - n_common) * numerator
        )
    filtered = batch.filter(is_similar)
    return dict(zip(filtered.column_names, filtered.columns, strict=True))


def _line_bounds(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.line_offsets()
    has_words = np.diff(offsets) > 0
    return offsets[:-1][has_words], offsets[1:][has_words]


def _span_columns(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    rows, byte_starts, byte_ends = words.locate(starts, ends)
    return {name: batch[name].take(rows) for name in ROW_KEY} | {
        "start": byte_starts,
        "end": byte_ends,
    }


def _list_paragraphs(batch: pa.RecordBatch, min_words: int, width: int) -> Columns:
    """Return each paragraph's span, shingle set id, and outer block and gap bounds on either side.

    A block is the shortest run of paragraphs extending from a short one that totals at least
    ``min_words`` words. A gap is the single adjacent paragraph, if that paragraph is short.
    """
    words = TokenizedTexts(batch["text"])
    starts, ends = _line_bounds(words)
    rows, byte_starts, byte_ends = words.locate(starts, ends)
    is_long = ends - starts >= min_words

    def is_invalid_block(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        return (
            is_long
            | (rows[head] != rows[tail])
            | (ends[tail] - starts[head] < min_words)
        )

    def is_invalid_gap(neighbour: np.ndarray) -> np.ndarray:
        return is_long[neighbour] | (rows[neighbour] != rows) | (neighbour == indices)

    indices = np.arange(len(starts))
    prev_indices = np.maximum(indices - 1, 0)
    next_indices = np.minimum(indices + 1, len(indices) - 1)
    heads = np.maximum(np.searchsorted(starts, ends - min_words, "right") - 1, 0)
    tails = np.minimum(np.searchsorted(ends, starts + min_words), len(ends) - 1)
    return _span_columns(batch, words, starts, ends) | {
        "set_id": words.shingles(starts, ends, width).ids,
        "word_no": starts - words.offsets[rows],
        "n_words": ends - starts,
        "block_start": pa.array(
            byte_starts[heads], mask=is_invalid_block(heads, indices)
        ),
        "block_end": pa.array(byte_ends[tails], mask=is_invalid_block(indices, tails)),
        "gap_start": pa.array(
            byte_starts[prev_indices], mask=is_invalid_gap(prev_indices)
        ),
        "gap_end": pa.array(byte_ends[next_indices], mask=is_invalid_gap(next_indices)),
    }


def _band_postings(
    batch: pa.RecordBatch, similarity: JaccardThreshold, banding: LshBanding
) -> Columns:
    words = TokenizedTexts(batch["text"])
    sets = words.shingles(*_line_bounds(words), similarity.width)
    values = sets.values.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.stack(
        [np.minimum.reduceat(values * m, sets.offsets[:-1]) for m in multipliers]
    )
    keys = np.arange(banding.bands, dtype=np.uint64)[:, None] << 32
    for row in minhashes.reshape(banding.rows, banding.bands, len(sets.sizes)):
        keys = mix64(keys + row)
    # Skip sets so small that one extra shingle drops the similarity below the threshold. They can
    # only match identical sets, which already share their id.
    numerator, denominator = similarity.ratio()
    can_fuzzy_match = sets.sizes * denominator >= (sets.sizes + 1) * numerator
    return {
        "key": keys.T[can_fuzzy_match].ravel().view(np.int64),
        "owner": np.repeat(sets.ids[can_fuzzy_match], banding.bands),
        "size": np.repeat(sets.sizes[can_fuzzy_match], banding.bands),
    }


def _window_postings(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Emit a posting for the minimum-hash window in each run of ``min_words`` words (winnowing)."""
    windows_per_run = min_words // 5 + 1
    width = min_words - windows_per_run + 1
    words = TokenizedTexts(batch["text"])
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    local_offsets = segment_aranges(counts)
    starts = np.repeat(words.offsets[:-1], counts) + local_offsets
    hashes = words.hashes(starts, starts + width)

    indexed_hashes = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    run_starts = np.flatnonzero(
        local_offsets + windows_per_run <= np.repeat(counts, counts)
    )
    min_indices = sliding_min(indexed_hashes, windows_per_run)[run_starts].astype(
        np.uint32
    )
    selected = min_indices[run_bounds(min_indices)[:-1]]
    spans = _span_columns(batch, words, starts[selected], starts[selected] + width)
    return spans | {
        "key": hashes[selected].view(np.int64),
        "owner": spans["row_hash"].to_numpy(),
    }


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping duplicate spans, excluding first occurrences."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end", "is_later")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(F.when(F.col("is_later"), F.col("end"))).over(preceding_window)
    is_new_span = F.col("is_later") & (
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    occurrences = occurrences.withColumn("opened", F.when(is_new_span, F.col("start")))
    occurrences = occurrences.withColumn("start", F.max("opened").over(window))
    spans = occurrences.groupBy(*ROW_KEY, "is_later", "start").agg(
        F.max("end").alias("end")
    )
    span_to_remove = F.when(F.col("is_later"), F.struct("start", "end"))
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(span_to_remove)).alias("spans")
    )
