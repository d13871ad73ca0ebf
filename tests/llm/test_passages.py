from collections import Counter
from itertools import islice

import pytest

from linksieve.llm import passages
from tests.llm.samples import (
    row_counts,
    apply_random_edits,
    lower_ascii,
    generate_text,
    table,
    split_words,
)


def deduplicated_texts(docs):
    return dict(
        passages.drop_duplicate_passages(docs).select("doc_id", "text").collect()
    )


def runs(text, ngram_size):
    words = split_words(lower_ascii(text))
    return {
        " ".join(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    }


def generate_lines(seed, line_lengths, edit_positions=()):
    """Generate lines with the given word counts, replacing the words at ``edit_positions``."""
    words = generate_text(seed, sum(line_lengths)).split()
    words = iter(
        "changed" if position in edit_positions else word
        for position, word in enumerate(words)
    )
    return "\n".join(" ".join(islice(words, length)) for length in line_lengths)


def test_banding_meets_target_recall_with_few_false_positives():
    banding = passages.tune_banding(0.75, 0.995)
    assert (
        banding.collision_chance(0.75) >= 0.995 > 0.01 > banding.collision_chance(0.2)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        passages.tune_banding(0.1, 0.999, max_hashes=4)


def test_removes_only_paragraphs_above_similarity_threshold(spark):
    rows, expected = [], {}
    for i in range(200):
        words = generate_text(i, 104).split()
        # Three spaced edits give a Jaccard similarity of 0.74, or 0.79 if the last is near the end.
        is_near_duplicate = i % 2 == 0
        edit_positions = (34, 69, 102 if is_near_duplicate else 90)
        edited_text = " ".join(
            "changed" if position in edit_positions else word
            for position, word in enumerate(words)
        )
        rows += [(i, " ".join(words)), (1000 + i, f"é before\n{edited_text}\nafter")]
        expected |= {
            i: " ".join(words),
            1000 + i: f"é before\n{'' if is_near_duplicate else edited_text}\nafter",
        }

    assert deduplicated_texts(table(spark, rows)) == expected


def test_removes_duplicate_passages_within_and_across_paragraphs(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 39)
    rows = [
        (i, f"{generate_text(i, 200)} {passage} {generate_text(-i - 0.5, 200)}")
        for i in range(30)
    ]
    rows += [
        (
            30,
            f"{generate_text(30, 99)} {passage.replace(' ', chr(10), 30)} {generate_text(31, 99)}",
        )
    ]
    rows += [
        (
            i,
            f"{generate_text(i, 99)} a{i} {short_passage} b{i} {generate_text(i + 0.5, 99)}",
        )
        for i in (40, 41)
    ]
    before = dict(rows)
    after = deduplicated_texts(table(spark, rows))

    assert [i for i in before if before[i] == after[i]] == [0, 40, 41]
    assert all(
        40 <= len(before[i].split()) - len(after[i].split()) <= 52 for i in range(1, 31)
    )


def test_detects_near_duplicates_of_short_paragraphs(spark):
    cases = [
        ((47, 13, 49, 3, 8), (37, 51, 86)),
        ((20, 20, 20), (30,)),
        ((30, 30), (35,)),
        ((30, 30), (24,)),
        ((10,) * 12, (25, 55, 85, 115)),
        ((4,) * 20, (21, 58)),
        ((10, 22, 93), (37, 65, 95)),
    ]
    rows = [
        (i, generate_lines(i, line_lengths))
        for i, (line_lengths, _) in enumerate(cases)
    ]
    rows += [(100 + i, generate_lines(i, *case)) for i, case in enumerate(cases)]
    rows += [(50, rows[0][1]), rows[-1]]
    actual = passages.find_duplicate_spans(table(spark, rows)).collect()

    expected = {i: [(0, len(text))] if i >= 50 else [] for i, text in rows}
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_preserves_boilerplate_and_unique_lines_adjacent_to_duplicates(spark):
    boilerplate = [generate_text(f"common {i}", 15) for i in range(4)]
    head, tail, long_line, unique_line = generate_lines(
        "parts", (30, 30, 60, 20)
    ).splitlines()
    rows = [
        (i, f"{generate_text(i, 30)}\n{line}\n{generate_text(i + 0.5, 30)}")
        for i, line in enumerate(boilerplate)
    ]
    rows += [(10, "\n".join(boilerplate))]
    rows += [
        (i, f"{boilerplate[0]}\n{generate_text(i, 25)}\n{boilerplate[1]}")
        for i in (11, 12)
    ]
    rows += [
        (20, f"{head}\n{generate_text('old', 20)}\n{tail}"),
        (21, f"{head}\n{unique_line}\n{tail}"),
    ]
    rows += [(30, long_line), (31, f"{long_line}\n{boilerplate[2]}")]
    rows += [(i, f"A heading\nnews{i}\n{generate_text('body', 200)}") for i in (40, 41)]

    expected_changes = {
        21: f"\n{unique_line}\n",
        31: f"\n{boilerplate[2]}",
        41: "\nnews41\n",
    }
    assert deduplicated_texts(table(spark, rows)) == dict(rows) | expected_changes


def test_deduplicates_paragraphs_within_a_document(spark):
    paragraph = generate_text("twice", 60)
    text = f"{paragraph}\nbetween\n{apply_random_edits(paragraph, 1, 0)}"
    assert deduplicated_texts(table(spark, [(1, text)])) == {
        1: f"{paragraph}\nbetween\n"
    }


def test_deduplicates_long_passages_and_preserves_unique_documents(docs, rows):
    result_df = passages.drop_duplicate_passages(docs)
    result_counts = row_counts(result_df, "doc_id", "text")
    distinct_docs = {row[:2] for row in rows}
    doc_frequencies = Counter(
        ngram for _, text in distinct_docs for ngram in runs(text, 12)
    )
    unique_docs = {
        row
        for row in distinct_docs
        if all(doc_frequencies[ngram] == 1 for ngram in runs(row[1], 12))
    }
    repetitive_docs = {
        row
        for row in unique_docs
        if len(runs(row[1], 12)) < len(split_words(row[1])) - 11
    }

    assert result_df.columns == docs.columns
    assert result_counts.total() == len(rows)
    assert (
        max(
            Counter(
                ngram for _, text in result_counts for ngram in runs(text, 50)
            ).values()
        )
        == 1
    )
    assert len(unique_docs) > 50 and unique_docs - repetitive_docs <= set(result_counts)
    assert result_counts[6, dict(row[:2] for row in rows)[6]] == 2


def test_empty_table(no_docs):
    assert deduplicated_texts(no_docs) == {}
