"""Memoize an expensive per-word function across batches of texts."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from linksieve.llm.batches import sizes_to_offsets, segment_aranges
from linksieve.llm.shingles import TokenizedTexts

N_SLOTS = 2**21
MAX_CACHED_VALUES = 2**23

_ENTRY = np.dtype([("hash", np.uint64), ("start", np.uint32), ("size", np.uint32)])


class WordCache:
    """A direct-mapped cache of about 64 MB that maps a word's 64-bit hash to a list of integers."""

    def __init__(self, compute: Callable[[str], Sequence[int]]):
        self._compute = compute
        self._empty()

    def _empty(self) -> None:
        self._slots = np.zeros(N_SLOTS, _ENTRY)
        self._numbers = np.empty(MAX_CACHED_VALUES, np.uint32)
        self._n_numbers = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' values concatenated in order, and the offsets delimiting each text."""
        if self._n_numbers > MAX_CACHED_VALUES:
            self._empty()
        words = TokenizedTexts(texts, fold_case=False)
        entries = self._slots.take(_slot_indices(words.word_hashes))
        misses = np.flatnonzero(entries["hash"] != words.word_hashes)
        _, unique_indices, inverse = np.unique(words.word_hashes[misses], True, True)
        entries[misses] = self._add(words, misses[unique_indices])[inverse]

        sizes = entries["size"].astype(np.int64)
        values = self._numbers.take(
            np.repeat(entries["start"], sizes) + segment_aranges(sizes)
        )
        return values, sizes_to_offsets(sizes)[words.offsets]

    def _add(self, words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
        results = list(map(self._compute, words.spell(indices)))
        offsets = self._n_numbers + sizes_to_offsets(
            np.fromiter(map(len, results), np.int64)
        )
        if offsets[-1] > len(self._numbers):
            self._numbers = np.resize(self._numbers, offsets[-1])
        self._numbers[offsets[0] : offsets[-1]] = np.fromiter(
            chain(*results), np.uint32
        )
        self._n_numbers = offsets[-1]

        entries = np.rec.fromarrays(
            [words.word_hashes[indices], offsets[:-1], np.diff(offsets)], _ENTRY
        )
        self._slots.put(_slot_indices(entries["hash"]), entries)
        return entries


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int64) & (N_SLOTS - 1)
