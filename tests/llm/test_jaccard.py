import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linksieve.llm import jaccard, linking
from linksieve.llm.components import connected_components
from linksieve.llm.shingles import JaccardThreshold, text_shingles
from tests.llm.samples import (
    row_counts,
    apply_random_edits,
    lower_ascii,
    generate_text,
    table,
    split_words,
)


def shingle_set(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_pairs_components(rows, threshold_pct=75, width=5):
    sets = [shingle_set(row[1], width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_common = len(sets[i] & sets[j])
        if n_common and 100 * n_common >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - n_common
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        zip((row[0] for row in rows), map(len, sets), component_ids, map(len, groups))
    )


def components(docs, *similarity):
    result = jaccard.find_near_duplicate_components(docs, *similarity)
    return row_counts(result, "doc_id", "n_shingles", "component_id", "component_size")


def test_components_match_all_pairs_reference(docs, rows):
    assert components(docs) == all_pairs_components(rows)


def test_links_pairs_at_threshold_across_bands_and_transitively(spark):
    texts = []
    for n_shingles in (4, 8, 256, 260, 340, 1024, 1364):
        words = generate_text(n_shingles, n_shingles + 4).split()
        texts += [words, words[: 3 * n_shingles // 4 + 4], words[n_shingles // 4 + 1 :]]
    chain = generate_text("chain", 500).split()
    texts += [chain[start : start + 100] for start in range(0, 400, 10)]
    rows = [(-i, " ".join(words)) for i, words in enumerate(texts)]

    expected = all_pairs_components(rows)
    assert Counter(size for *_, size in expected) == {1: 7, 2: 14, 40: 40}
    assert components(table(spark, rows)) == expected


def test_preserves_links_in_groups_spanning_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(linking, "SETS_PER_CHUNK", 8)
    rng = random.Random(1)
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 70)
    texts = [apply_random_edits(base, rng.randint(2, 4), i) for i in range(150)]
    texts += [apply_random_edits(text, 3, text) for text in texts[:60]]
    texts += [
        f"{boilerplate} {generate_text(i, rng.randint(5, 30))}" for i in range(80)
    ]
    rows = list(enumerate(texts + texts[:1] * 100))

    assert components(table(spark, rows)) == all_pairs_components(rows)


def test_custom_threshold_and_shingle_width(spark):
    rows = [
        (i, apply_random_edits(generate_text(i % 5, 40), i % 11, i)) for i in range(80)
    ]
    assert components(
        table(spark, rows), JaccardThreshold(0.5, 2)
    ) == all_pairs_components(rows, 50, 2)


def test_keeps_one_document_per_component(docs, rows):
    deduplicated = jaccard.drop_near_duplicates(docs)
    representatives = {key for key in all_pairs_components(rows) if key[0] == key[2]}

    assert deduplicated.columns == docs.columns
    assert row_counts(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, *_ in representatives
    )


def test_empty_table(no_docs):
    assert jaccard.drop_near_duplicates(no_docs).collect() == []


small_vocabulary_texts = st.lists(
    st.sampled_from("abcdefgh"), min_size=1, max_size=12
).map(" ".join)


@given(st.lists(small_vocabulary_texts, min_size=2, max_size=8))
def test_similar_sets_share_more_than_n_spare_blocking_keys(texts):
    def get_blocking_keys(text):
        postings = jaccard._block_postings(pa.record_batch({"text": [text]}), 1, (3, 4))
        return set(postings["key"].tolist()), postings["n_spare"].min()

    # Narrow bands have so few blocks that shingles collide, while most blocks stay empty.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard, "_FIRST_BAND_TOP", 4)
        for first, second in combinations(texts, 2):
            a, b = shingle_set(first, 1), shingle_set(second, 1)
            if 4 * len(a & b) >= 3 * len(a | b):
                (keys, n_spare), (other_keys, _) = get_blocking_keys(
                    first
                ), get_blocking_keys(second)
                assert len(keys & other_keys) > n_spare


@given(
    st.lists(st.none() | st.text("aAbé \n\t\x00 ", max_size=60), min_size=2, max_size=6)
)
def test_hashing_preserves_symmetric_difference_and_parity_gives_lower_bound(texts):
    sets = text_shingles(pa.array(texts, pa.string()), 2)
    hash_sets = [
        set(hashes.tolist()) for hashes in np.split(sets.values, sets.offsets[1:-1])
    ]
    sketches = linking.parity_sketches(sets)
    for i, j in combinations(range(len(texts)), 2):
        difference = len(shingle_set(texts[i], 2) ^ shingle_set(texts[j], 2))
        assert len(hash_sets[i] ^ hash_sets[j]) == difference
        assert (sets.ids[i] == sets.ids[j]) == (difference == 0)
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= difference


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )

    star_roots = dict.fromkeys([*range(1001, 1100), 2000], 1000)
    assert roots == dict.fromkeys(range(1, 200), 0) | star_roots
