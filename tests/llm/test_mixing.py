from collections import Counter

import pytest

from linksieve.llm import mixing, queries
from tests.llm.samples import row_counts, generate_text, table, split_words

CURRICULUM = queries.CURRICULUM


def redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_each_source_meets_its_capped_target(docs, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistributed_targets(sizes)
    plan = mixing.plan_mix(docs, mixing.round_robin_schedule(*CURRICULUM)).collect()

    assert len(plan) == len(rows)
    for row in plan:
        source = row.doc.source
        sampled_words[source] += row.taken
        assert (row.size, row.source_size) == (
            len(split_words(row.doc.text)),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source], rel=1e-12)
        assert row.taken <= len(row.positions) * row.size <= 3 * row.size
    assert 0 < sum(targets[name] == 3 * sizes[name] for name in sizes) < len(sizes)
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 for name in sizes)


def test_output_order_follows_schedule(spark):
    rows = [
        (i, generate_text(i, 10), "en", ("fading", "rising")[i % 2]) for i in range(800)
    ]
    schedule = mixing.schedule_by_name({"fading": [1, 0]}, default=[0, 1])
    sources = [
        row.source
        for row in mixing.mix_documents(table(spark, rows), schedule).collect()
    ]
    plan = mixing.plan_mix(table(spark, rows), schedule).collect()
    positions = sorted(position for row in plan for position in row.positions)

    assert len(sources) == 800
    for n_seen in range(0, 801, 50):
        assert abs(sources[:n_seen].count("rising") - 400 * (n_seen / 800) ** 2) <= 1
    assert all(
        abs(position - (10 * i + 5)) <= 10 for i, position in enumerate(positions)
    )


def test_zero_weights_delay_or_exclude_a_source(spark):
    rows = [
        (i, generate_text(i, 5), "en", ("late", "never", "always")[i % 3])
        for i in range(300)
    ]
    schedule = mixing.schedule_by_name(
        {"late": [0, 0, 4], "never": [0, 0, 0]}, [1, 1, 1]
    )
    sources = [
        row.source
        for row in mixing.mix_documents(table(spark, rows), schedule).collect()
    ]

    assert Counter(sources) == {"late": 150, "always": 150}
    assert set(sources[:75]) == {"always"}


def test_partitioning_does_not_change_the_mix(docs, settings):
    def collect_mixed_ids(df):
        mixed_df = mixing.mix_documents(df, mixing.round_robin_schedule(*CURRICULUM))
        assert mixed_df.columns == docs.columns
        return [row.doc_id for row in mixed_df.collect()]

    expected = collect_mixed_ids(docs)
    settings("spark.sql.shuffle.partitions", "37")
    assert collect_mixed_ids(docs.repartition(5)) == expected


def test_plan_without_text_passthrough_reads_each_text_once(counted_docs, rows):
    docs, n_read = counted_docs
    mixing.plan_mix(
        docs, mixing.round_robin_schedule(*CURRICULUM), carry=["doc_id"]
    ).collect()
    assert n_read.value == len(rows)


@pytest.mark.parametrize("carry", [["doc_id"], []])
def test_passthrough_columns_do_not_change_plan_on_edge_cases(docs, no_docs, carry):
    def collect_plan(df, passthrough_cols):
        plan_df = mixing.plan_mix(
            df, mixing.round_robin_schedule(*CURRICULUM), carry=passthrough_cols
        )
        plan_cols = (
            "size",
            "source_size",
            "target",
            "taken",
            plan_df.positions.cast("string"),
        )
        return row_counts(plan_df, *(f"doc.{name}" for name in carry), *plan_cols)

    assert collect_plan(docs, carry) == collect_plan(docs, ["*"])
    assert not collect_plan(no_docs, carry)


def test_blank_texts_and_empty_table(spark, no_docs):
    schedule = mixing.round_robin_schedule(*CURRICULUM)
    plan_df = mixing.plan_mix(table(spark, [(1, None), (2, " ")]), schedule)
    assert row_counts(plan_df, "size", "target", "taken") == {(0, 0.0, 0): 2}
    assert mixing.mix_documents(no_docs, schedule).collect() == []


def test_rejects_mismatched_schedule_lengths(spark):
    with pytest.raises(ValueError, match="equally many"):
        mixing.round_robin_schedule([1, 2], [1, 2, 3])
