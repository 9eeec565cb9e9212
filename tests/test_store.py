"""Tests for the table store and its atomic multi-table commits."""

from random import Random

import pytest

from namewatch.storage import store as store_module
from namewatch.storage.store import Store
from tests.support.builders import make_df, rows

KEY_VALUE_SCHEMA = "key int, value int"


def test_uncommitted_writes_are_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", make_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    store.commit()
    store.replace("a", make_df(spark, KEY_VALUE_SCHEMA, [(1, 2)]))
    store.replace("b", make_df(spark, KEY_VALUE_SCHEMA, []))

    before_commit = Store(spark, tmp_path)
    store.commit()
    after_commit = Store(spark, tmp_path)
    assert (rows(before_commit.read("a")), "b" in before_commit) == ([(1, 1)], False)
    assert (rows(after_commit.read("a")), "b" in after_commit) == ([(1, 2)], True)


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(10):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit()


def test_compaction_merges_small_appends_without_rewriting_large_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_INCREMENTS", 3)
    store, rng = Store(spark, tmp_path), Random(1)
    for num_rows in (200_000, 20_000):
        store.append(
            "a",
            make_df(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, rng.randrange(10**9)) for key in range(num_rows)],
            ),
        )
    large_folders = store.folders("a")
    for step in range(3):
        store.append(
            "a", make_df(spark, KEY_VALUE_SCHEMA, [(step, step)]), order=["key"]
        )
    assert store.folders("a")[:-1] == large_folders
    assert store.read("a").count() == 220_003


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("a", make_df(spark, KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="columns"):
        store.append("a", make_df(spark, "key int, value string", []))


@pytest.mark.parametrize("base_rows", [5, 20_000])
def test_upserts_and_deletes_behave_like_a_dict_across_compactions(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(store_module, "MAX_INCREMENTS", 2)
    rng, store = Random(1), Store(spark, tmp_path)
    expected = {key: rng.randrange(10**9) for key in range(base_rows)}
    store.replace("a", make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    for step in range(4):
        deleted_keys, upserts = rng.sample(range(-3, 5), 3), dict.fromkeys(
            rng.sample(range(-3, 5), 3), step
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        store.upsert(
            "a",
            make_df(spark, KEY_VALUE_SCHEMA, upserts.items()),
            ["key"],
            delete=make_df(spark, "key int", zip(deleted_keys)),
        )
    assert len(store.folders("a")) <= 3
    assert rows(store.read("a")) == sorted(expected.items())


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.replace(
        "a",
        make_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 1), (3, 1)]),
        partition_by="key",
    )
    store.replace_partitions(
        "a", make_df(spark, KEY_VALUE_SCHEMA, [(2, 9)]), "key", [2, 3]
    )
    assert rows(store.read("a")) == [(1, 1), (2, 9)]


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(
        "a", make_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 1)]), partition_by="key"
    )
    store.commit()
    unchanged_folder, superseded_folder = store.folders("a")
    store.replace_partitions(
        "a", make_df(spark, KEY_VALUE_SCHEMA, [(2, 9)]), "key", [2]
    )
    store.commit()
    assert unchanged_folder in store.folders("a")
    assert store.superseded_folders() == [superseded_folder]
    assert rows(spark.read.parquet(superseded_folder)) == [(2, 1)]
