"""Encode text to the same token ids as a ``tokenizers`` tokenizer, but faster.

Tokenizers spend most of their time on normalization and pre-tokenization, and most words repeat.
Two fast paths skip that work: a word cache and direct calls to the tokenizer's model. Each is
validated on probe inputs first, with a fallback to the full tokenizer if the ids differ.
"""

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linksieve.llm.batches import sizes_to_offsets, utf8
from linksieve.llm.word_cache import WordCache

_Encode = Callable[[str], list[int]]

# Latin, Greek and Cyrillic letters. No two of them compose into one character.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x460)])))
_TRAILING_PUNCTUATION = ".,;:!?)*#%&$"

_SPACING_PROBE = " Some words,\tspaced  in 7\r\n\n8 ways .\v. 'em\fall "
_WORD_PROBES = ("the", "Plain.", "camelCase,", "ÉTÉ?!", "ΟΔΟΣ...", "слово;")


def text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder that maps texts to a flat array of token ids and per-text offsets.

    No special tokens are added, and truncation and padding are disabled.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [encode(text.decode(errors="replace")) for text in utf8(texts)]
        return np.fromiter(chain(*ids), np.uint32), sizes_to_offsets(
            np.array(list(map(len, ids)))
        )

    if encode(_SPACING_PROBE) != list(chain(*map(encode, _SPACING_PROBE.split()))):
        return encode_uncached
    return WordCache(_word_encoder(tokenizer, encode))


def _word_encoder(tokenizer: Tokenizer, encode: _Encode) -> _Encode:
    """Wrap ``encode`` with a fast path for alphabetic words with optional trailing punctuation.

    The letters are passed directly to the tokenizer's model, and punctuation ids are cached.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode
    char_map = {}
    for char in _LETTERS + _TRAILING_PUNCTUATION:
        normalized = tokenizer.normalizer.normalize_str(char)
        if len(parts := tokenizer.pre_tokenizer.pre_tokenize_str(normalized)) == 1:
            char_map[ord(char)] = parts[0][0]
    letters = "".join(char for char in _LETTERS if ord(char) in char_map)
    match_simple_word = re.compile(
        f"([{letters}]+)([{_TRAILING_PUNCTUATION}]*)"
    ).fullmatch
    tokenize = tokenizer.model.tokenize
    encode_punctuation = lru_cache(encode)

    def encode_word(word: str) -> list[int]:
        if not (match := match_simple_word(word)):
            return encode(word)
        tokens = tokenize(match[1].translate(char_map))
        return [token.id for token in tokens] + encode_punctuation(match[2])

    added_probes = [
        f"a{token.content}" for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [letters, *_WORD_PROBES, *added_probes]
    return (
        encode_word
        if all(encode_word(word) == encode(word) for word in probes)
        else encode
    )
