from datetime import timedelta

import pytest

from linksieve.operators.naive_bayes import unpivot_by_label
from linksieve.plans.label_store import LabelStore
from linksieve.plans.refresh import NaiveBayesState
from linksieve.queries import bayes_sql, upkeep_sql
from linksieve.sources import files
from linksieve.sources.tables import read_table
from tests import odd_rows
from tests.compare import assert_same_rows, load_rows, run_sql


@pytest.fixture
def updates(spark, odd_data):
    return read_table(spark, odd_data, "label_updates")


@pytest.fixture
def store(spark, odd_data, tmp_path):
    store = LabelStore(spark, f"{tmp_path}/labels")
    store.import_rows(read_table(spark, odd_data, "labeled_urls"))
    return store


def test_merge_is_order_independent_and_idempotent(store, updates, odd_data):
    for batch_filter in ("update_id % 3 = 2", "update_id % 3 > 0", "update_id % 3 = 0"):
        store.merge(updates.where(batch_filter))
    version = store.version()
    store.merge(updates)
    assert store.version() == version
    assert_same_rows(store.read(), run_sql(upkeep_sql.MERGED_LABELS, odd_data))

    invalid_ids = {
        row["update_id"]
        for row in load_rows(odd_data, "label_updates")
        if row["change_type"] != "remove"
        and (row["change_type"], row["label"]) not in [("set", 0), ("set", 1)]
    }
    assert sorted(row.update_id for row in store.quarantine().collect()) == sorted(
        invalid_ids
    )


def test_failed_merge_leaves_rows_unchanged_and_can_be_retried(
    store, updates, odd_data, crash
):
    before = store.read().toArrow()
    with crash(files, "publish", after=1):
        store.merge(updates)
    assert_same_rows(store.read(), before)
    store.merge(updates)
    assert_same_rows(store.read(), run_sql(upkeep_sql.MERGED_LABELS, odd_data))
    assert store.quarantine().count() == store.quarantine().distinct().count()


def test_deleted_url_is_restored_only_by_newer_update(spark, store):
    url_id, _, _, feed, _ = store.read().where("feed = 'trap'").first()

    def merge_and_read(update_id, change, day):
        ts = odd_rows.START_TIME + timedelta(days=day)
        update = odd_rows.table(
            "label_updates", [(update_id, url_id, change, "new", 1, ts, ts)]
        )
        store.merge(spark.createDataFrame(update))
        return store.read().where(f"url_id = {url_id}").collect()

    assert merge_and_read(1, "remove", day=5) == []
    assert merge_and_read(2, "set", day=4) == []
    assert merge_and_read(3, "set", day=5) == [(url_id, "new", 1, feed, 3)]


def test_merge_requires_initial_import(spark, updates, tmp_path):
    with pytest.raises(FileNotFoundError, match="imported"):
        LabelStore(spark, str(tmp_path)).merge(updates)


def test_incremental_refresh_matches_full_refit(
    spark, store, updates, odd_data, tmp_path, crash
):
    state = NaiveBayesState(spark, f"{tmp_path}/counts")
    state.catch_up(store)
    assert_same_rows(
        unpivot_by_label(state.estimates()), run_sql(bayes_sql.MODEL, odd_data)
    )

    store.merge(updates.where("update_id % 3 = 0"))
    state.catch_up(store)
    store.merge(updates.where("update_id % 3 = 1"))
    with crash(files, "publish"):
        state.catch_up(store)
    for _ in range(2):
        store.merge(updates)
        state.catch_up(store)
        assert state.version() == 3
    assert_same_rows(
        unpivot_by_label(state.estimates()),
        run_sql(upkeep_sql.REFRESHED_MODEL, odd_data),
    )


def test_incremental_imports_match_full_rebuild_of_labels_and_model(
    spark, updates, odd_data, tmp_path
):
    store = LabelStore(spark, f"{tmp_path}/labels")
    state = NaiveBayesState(spark, f"{tmp_path}/nb")
    labeled = read_table(spark, odd_data, "labeled_urls")
    for snapshot in (labeled.where("url_id % 2 = 0"), labeled):
        store.import_rows(snapshot)
        store.merge(updates)
        state.catch_up(store)
    assert_same_rows(store.read(), run_sql(upkeep_sql.MERGED_LABELS, odd_data))
    assert_same_rows(
        unpivot_by_label(state.estimates()),
        run_sql(upkeep_sql.REFRESHED_MODEL, odd_data),
    )
