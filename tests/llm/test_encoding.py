from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linksieve.llm import encoding, queries

parts = st.sampled_from(
    ["'s", "<|endoftext|>", " ", "\n", ".", ",", "İ", "é", "Σ", "word"]
)
alphabetic = st.text(st.characters(max_codepoint=0x500), max_size=6)
texts = st.lists(parts | alphabetic | st.text(max_size=2))


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(queries.resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return encoding.text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=1_000)
@given(text=texts.map("".join))
def test_fast_paths_match_tokenizer_ids(both_encoders, text):
    encode, tokenizer = both_encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    ids, offsets = encode(pa.array([None, text]))
    assert (ids.tolist(), offsets.tolist()) == (expected, [0, 0, len(expected)])


def test_added_token_matching_inside_words_disables_word_fast_path():
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )

    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    assert encoding._word_encoder(tokenizer, encode) is not encode
    tokenizer.add_tokens(["qqzz"])
    assert encoding._word_encoder(tokenizer, encode) is encode
