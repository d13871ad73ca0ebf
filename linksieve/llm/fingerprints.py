"""Similarity digests built from statistically improbable features (after Roussev, 2010).

Each 64-byte window of a text has an entropy class, and classes are ranked by rarity in a corpus.
A window is selected as a feature if it is the rarest in enough of the neighbourhoods containing it.
Features are inserted in text order into a sequence of small Bloom filters. Computing and comparing
digests requires no shuffle. Digests are comparable only if built with the same ranks.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm.batches import (
    Columns,
    map_batches,
    mix64,
    sizes_to_offsets,
    segment_aranges,
    run_bounds,
    slice_bounds,
    sliding_min,
    slice_text_batches,
    utf8,
)

WINDOW_BYTES = 64
NEIGHBOURHOOD_SIZE = 64
MIN_POPULARITY_SCORE = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 128

_N_CLASSES = 1001
_MAX_LOW_ENTROPY_CLASS = 100
_NO_CLASS = _N_CLASSES
_POSITION_BITS = 20
_BYTES_PER_CHUNK = 2**17
# Neither byte occurs in UTF-8. The first pads texts shorter than a window; the second delimits texts.
_FILLER, _SEPARATOR = b"\xfe", b"\xff"


def fit_entropy_ranks(docs: DataFrame) -> list[int]:
    """Rank each entropy class by its frequency across all windows in the corpus, 0 being rarest.

    Low-entropy windows, such as runs of dashes, carry little information and rank last.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_N_CLASSES + 1, np.int64)
        for batch in slice_text_batches(batches):
            data, _ = _concat_with_padding(batch["text"])
            for _, classes in _classes_by_chunk(data, overlap=0):
                counts += np.bincount(classes, minlength=len(counts))
        yield {"entropy_class": np.arange(_N_CLASSES), "n": counts[:_N_CLASSES]}

    partial_counts = map_batches(
        docs.select("text"), count_classes, "entropy_class int, n long"
    )
    counts = dict(partial_counts.groupBy("entropy_class").sum("n").collect())
    order = sorted(
        range(_N_CLASSES),
        key=lambda c: (c <= _MAX_LOW_ENTROPY_CLASS, counts.get(c, 0), c),
    )
    return np.argsort(order).tolist()


def similarity_digest(text: Column, ranks: Sequence[int]) -> Column:
    """Return the text's Bloom filters, base64-encoded. Identical texts have identical digests.

    A text of at most 64 bytes has a single feature, so it only matches identical texts. A null text
    is treated as empty.
    """
    rank_by_class = np.array([*ranks, _NO_CLASS], np.uint32)

    def digest_batch(texts: pa.Array) -> pa.Array:
        slices = (texts[start:end] for start, end in slice_bounds(texts))
        return pa.array(
            [
                digest
                for part in slices
                for digest in _compute_digests(part, rank_by_class)
            ],
            pa.string(),
        )

    return F.arrow_udf(digest_batch, "string")(text)


def digest_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of features two digests share, from 0 to 1, or null if either is null.

    Each Bloom filter is scored against its best match in the other digest. Only overlap beyond what
    is expected by chance counts, so identical digests score 1 and unrelated ones about 0.
    """

    def compare_batch(first_digests: pa.Array, second_digests: pa.Array) -> pa.Array:
        pairs = zip(first_digests.to_pylist(), second_digests.to_pylist(), strict=True)
        return pa.array(
            [_compare_digests(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare_batch, "double")(first, second)


def fingerprint_documents(
    docs: DataFrame, ranks: Sequence[int] | None = None
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, fitting ranks on ``docs`` if none are given."""
    fingerprint = similarity_digest(F.col("text"), ranks or fit_entropy_ranks(docs))
    return docs.select("doc_id", fingerprint.alias("fingerprint"))


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one buffer of texts, padded so that none share a neighbourhood, and their offsets."""
    gap = _SEPARATOR * NEIGHBOURHOOD_SIZE
    padded = [text.ljust(WINDOW_BYTES, _FILLER) for text in utf8(texts)]
    offsets = sizes_to_offsets(
        np.array([len(text) + len(gap) for text in padded])
    ) + len(gap)
    return np.frombuffer(gap.join([b"", *padded, b""]), np.uint8), offsets


def _classes_by_chunk(
    data: np.ndarray, overlap: int
) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(data) - WINDOW_BYTES + 1, _BYTES_PER_CHUNK):
        end = start + _BYTES_PER_CHUNK + overlap + WINDOW_BYTES - 1
        yield start, entropy_classes(data[start:end])


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window, quantized to a class from 0 to 1000.

    Adding or removing a byte with ``n`` other occurrences in the window changes the sum of
    ``count * log2(count)`` by a fixed amount. The running sums are integers, so rounding errors do
    not accumulate and a window's class never depends on the preceding bytes.
    """
    equal_ahead, equal_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_ahead[:-distance] += equal
        equal_behind[distance:] += equal

    counts = np.arange(1, WINDOW_BYTES + 1)
    terms = counts * np.log2(counts)
    full_scale = (_N_CLASSES - 1) << 16
    increments = np.diff(np.round(terms / terms[-1] * full_scale), prepend=0).astype(
        np.int32
    )
    deltas = increments.take(equal_behind)
    deltas[WINDOW_BYTES:] -= increments.take(equal_ahead[:-WINDOW_BYTES])
    classes = (full_scale - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]) >> 16
    classes[sliding_min(~data, WINDOW_BYTES) == 0] = _NO_CLASS
    return classes


def _select_feature_positions(
    data: np.ndarray, rank_by_class: np.ndarray
) -> np.ndarray:
    """Return the positions of windows with a popularity score of at least ``MIN_POPULARITY_SCORE``.

    A window's score is the number of neighbourhoods in which it is the leftmost rarest window.
    """
    positions = []
    for start, classes in _classes_by_chunk(
        data, overlap=NEIGHBOURHOOD_SIZE + MIN_POPULARITY_SCORE
    ):
        ranked = (rank_by_class.take(classes) << _POSITION_BITS) | np.arange(
            len(classes), dtype=np.uint32
        )
        minima = sliding_min(ranked, NEIGHBOURHOOD_SIZE)
        shifted = minima[MIN_POPULARITY_SCORE - 1 :]
        popular = shifted[shifted == minima[: len(shifted)]]
        popular = popular[run_bounds(popular)[:-1]]
        valid_features = popular[popular >> _POSITION_BITS != _NO_CLASS]
        positions.append(start + valid_features.astype(np.int64) % 2**_POSITION_BITS)
    return np.unique(np.concatenate(positions))


def _compute_digests(texts: pa.Array, rank_by_class: np.ndarray) -> list[bytes]:
    data, text_offsets = _concat_with_padding(texts)
    positions = _select_feature_positions(data, rank_by_class)
    hashes = np.zeros(len(positions), np.uint64)
    for lane in sliding_window_view(data, WINDOW_BYTES)[positions].view("<u8").T:
        hashes = mix64(hashes + lane)

    n_features = np.diff(np.searchsorted(positions, text_offsets))
    filter_offsets = sizes_to_offsets(
        (n_features + FEATURES_PER_FILTER - 1) // FEATURES_PER_FILTER
    )
    filter_indices = (
        np.repeat(filter_offsets[:-1], n_features)
        + segment_aranges(n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [b64encode(filters[start:end]) for start, end in pairwise(filter_offsets)]


def _compare_digests(first: str, second: str) -> float:
    decoded = [
        np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (first, second)
    ]
    matched_bits = total_bits = 0
    for queries, targets in (decoded, decoded[::-1]):
        fill_ratio = np.bitwise_count(targets).sum(1) / FILTER_BITS
        for bloom, n_bits in zip(
            queries, np.bitwise_count(queries).sum(1).tolist(), strict=True
        ):
            expected_overlap = n_bits * fill_ratio
            cutoff = np.minimum(
                expected_overlap + 3 * np.sqrt(expected_overlap), n_bits - 1
            )
            scores = (np.bitwise_count(targets & bloom).sum(1) - cutoff) / (
                n_bits - cutoff
            )
            matched_bits += n_bits * max(scores.max(), 0.0)
            total_bits += n_bits
    return matched_bits / total_bits
