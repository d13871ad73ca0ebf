"""Count WordPiece tokens in linear time without materializing them (based on Song et al., 2021).

Naive greedy longest-match tokenization backtracks after every token. This implementation adds
failure links to the vocabulary trie instead: on a mismatch, a link gives the number of tokens
completed so far and the trie state for the remaining suffix. Each character is read once.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from linksieve.llm.batches import (
    Columns,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from linksieve.llm.corpus import select_keyed_texts
from linksieve.llm.word_cache import WordCache

CONTINUATION = "##"

_WORD_START, _INSIDE_WORD = 0, 1
_PRETOKENIZE_PATTERN = re.compile(r"[^\W_]+|\S")


class LongestMatchAutomaton:
    """A vocabulary trie with failure links. Continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in vocabulary}
        self._failures: list[int | None] = [None] * len(self._edges)
        self._n_popped = [0] * len(self._edges)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, state in self._edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self._failures[state], self._n_popped[state] = _INSIDE_WORD, 1
                else:
                    self._failures[state], n_popped = self._step(
                        self._failures[parent], char
                    )
                    self._n_popped[state] = self._n_popped[parent] + n_popped

    def _insert(self, piece: str) -> int:
        state = _INSIDE_WORD if piece.startswith(CONTINUATION) else _WORD_START
        for char in piece.removeprefix(CONTINUATION):
            state = self._edges[state].setdefault(char, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _step(self, state: int | None, char: str) -> tuple[int | None, int]:
        """Consume a character and return the next state (or None) and the completed piece count."""
        n_popped = 0
        while state is not None:
            if char in self._edges[state]:
                return self._edges[state][char], n_popped
            state, n_popped = self._failures[state], n_popped + self._n_popped[state]
        return None, n_popped

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching fails."""
        state, n_pieces = _WORD_START, 0
        for char in word:
            state, n_popped = self._step(state, char)
            n_pieces += n_popped
        while state not in (_INSIDE_WORD, None):
            state, n_pieces = self._failures[state], n_pieces + self._n_popped[state]
        return None if state is None else n_pieces


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece ``.model``."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    wordpieces = [
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    ]
    # SentencePiece can start a word with any single character by prepending a standalone marker.
    return sorted({*wordpieces, *(piece for piece in pieces if len(piece) == 1)} - {""})


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` per row, in one map pass with no shuffle.

    Text is split into words on whitespace, then pre-tokenized into alphanumeric runs and single
    non-alphanumeric characters. Each part is matched separately with no length limit, and a part
    that cannot be tokenized counts as one unknown token. Null or empty text has no tokens.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_tokens_and_unknowns(word: str) -> tuple[int, int]:
        counts = [automaton.count(part) for part in _PRETOKENIZE_PATTERN.findall(word)]
        return sum(n_pieces or 1 for n_pieces in counts), counts.count(None)

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        word_cache = WordCache(count_tokens_and_unknowns)
        for batch in slice_text_batches(batches):
            count_pairs, offsets = word_cache(batch["text"])
            word_offsets = offsets // 2
            yield {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_offsets),
                "n_tokens": np.diff(sizes_to_offsets(count_pairs[0::2])[word_offsets]),
                "n_unknown": np.diff(sizes_to_offsets(count_pairs[1::2])[word_offsets]),
            }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(
        select_keyed_texts(docs).drop("row_hash"), count_partition_tokens, schema
    )
