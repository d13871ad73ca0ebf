"""Vectorized tokenization and shingling of text batches using 64-bit hashes.

Texts are split on ASCII whitespace, with A-Z lowercased. Words, shingles and shingle sets are
compared by hash, with a collision probability of about 2^-64 per pair.
"""

from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linksieve.llm.batches import mix64, sizes_to_offsets, segment_aranges, utf8

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class JaccardThreshold(NamedTuple):
    """Minimum Jaccard similarity over ``width``-word shingles for texts to be near-duplicates."""

    threshold: float = 0.75
    width: int = 5

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, avoiding rounding errors at the boundary."""
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``, ascending."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """The hash of each set. Identical sets have the same hash."""
        return mix64(np.diff(_prefix_sums(self.values)[self.offsets])).view(np.int64)


class TokenizedTexts:
    """A batch of texts with consecutively indexed words. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        encoded = utf8(texts)
        self._joined = b"\n".join([b"", *encoded, b" " * 8])
        self._data = np.frombuffer(
            self._joined.lower() if fold_case else self._joined, np.uint8
        )
        is_whitespace = (self._data == 0x20) | (
            (self._data >= 0x09) & (self._data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self._text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded])) + 1
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The hash of each word, computed by summing the hashes of its 8-byte blocks."""
        n_blocks = (self._ends - self._starts + 7) // 8
        block_offsets = 8 * segment_aranges(n_blocks)
        block_starts = np.repeat(self._starts, n_blocks) + block_offsets
        n_bytes = np.minimum(np.repeat(self._ends, n_blocks) - block_starts, 8)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        blocks = uint64_view[block_starts] << (64 - 8 * n_bytes).view(np.uint64)
        block_hashes = mix64(mix64(blocks) + (block_offsets + n_bytes).view(np.uint64))
        return np.diff(_prefix_sums(block_hashes)[sizes_to_offsets(n_blocks)])

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices."""
        spans = zip(
            self._starts[indices].tolist(), self._ends[indices].tolist(), strict=True
        )
        return [
            self._joined[start:end].decode(errors="replace") for start, end in spans
        ]

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of all lines in the batch, analogous to ``offsets``."""
        return np.searchsorted(self._starts, np.flatnonzero(self._data == 0x0A))

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each word range's text index and its start and end byte offsets in that text."""
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        text_starts = self._text_starts[text_indices]
        return (
            text_indices,
            self._starts[starts] - text_starts,
            self._ends[ends - 1] - text_starts,
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each non-empty word range."""
        n_words = len(self._starts)
        sums = _prefix_sums(self.word_hashes * _powers(_BASE, n_words))
        return mix64(
            (sums[ends] - sums[starts]) * _powers(_INVERSE_BASE, n_words)[starts]
        )

    def shingles(self, starts: np.ndarray, ends: np.ndarray, width: int) -> ShingleSets:
        """Return each word range's shingle set. A range shorter than ``width`` is one shingle."""
        counts = np.maximum(ends - starts - width + 1, ends > starts)
        shingle_starts = np.repeat(starts, counts) + segment_aranges(counts)
        values = self.hashes(
            shingle_starts, np.minimum(shingle_starts + width, np.repeat(ends, counts))
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        keep_mask = np.ones(len(values) + 1, bool)
        keep_mask[1:-1] = values[1:] != values[:-1]
        keep_mask[offsets] = True
        return ShingleSets(values[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets])


def text_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return the shingle set of each full text."""
    words = TokenizedTexts(texts)
    return words.shingles(words.offsets[:-1], words.offsets[1:], width)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
