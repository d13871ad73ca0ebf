import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linksieve.llm import queries, wordpiece
from tests.llm.samples import row_counts, split_words

wordpiece_strategy = st.tuples(
    st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=5)
).map("".join)


def count_greedy_wordpieces(word, vocabulary):
    start = n_pieces = 0
    while start < len(word):
        prefix = "##" if start else ""
        candidate_ends = range(min(len(word), start + 20), start, -1)
        start = next(
            (end for end in candidate_ends if prefix + word[start:end] in vocabulary),
            None,
        )
        if start is None:
            return None
        n_pieces += 1
    return n_pieces


@settings(max_examples=500)
@given(
    st.sets(wordpiece_strategy, max_size=25),
    st.booleans(),
    st.text("abé", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_reference(vocabulary, include_letters, word):
    vocabulary |= {"a", "b", "##a", "##b", "##é"} if include_letters else set()
    assert wordpiece.LongestMatchAutomaton(vocabulary).count(
        word
    ) == count_greedy_wordpieces(word, vocabulary)


def test_token_counts_match_reference_on_edge_cases(docs, rows):
    vocabulary = set(
        wordpiece.read_vocabulary(
            queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
        )
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        counts = [
            count_greedy_wordpieces(pretoken, vocabulary)
            for pretoken in re.findall(r"[^\W_]+|\S", text or "")
        ]
        expected[
            doc_id,
            len(split_words(text)),
            sum(n or 1 for n in counts),
            counts.count(None),
        ] += 1

    assert row_counts(wordpiece.count_tokens(docs, vocabulary), "*") == expected


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##like\n##ly\n")
    vocabulary = wordpiece.read_vocabulary(str(tmp_path / "vocab.txt"))
    assert wordpiece.LongestMatchAutomaton(vocabulary).count("unlikely") == 3


def test_empty_table(no_docs):
    assert wordpiece.count_tokens(no_docs, ["a"]).collect() == []
