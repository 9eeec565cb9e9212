"""Tests for the main job's diagnostics, stored output and cleanup."""

from pathlib import Path

import pytest

from namewatch import cli
from namewatch.entity_types import DICTIONARY_FILES
from namewatch.functions import wording
from namewatch.jobs.feed_run import MAX_LOGGED_DIAGNOSTICS, RunStopped
from namewatch.queries import inputs, runs, stored
from namewatch.storage.store import Store
from tests.support.builders import (
    child,
    fetch,
    listing_json,
    rows,
    subscriptions_json,
    write_tables,
)


def write_feed_tables(folder: Path, *urls: str, selftext: str = "alder") -> str:
    return write_tables(
        folder,
        subscription_files=[("list", subscriptions_json(*urls))],
        feed_fetches=[fetch(1, listing_json(child(selftext)))],
        dictionary_files=[("dict/current", "places.txt", "Alder")],
    )


@pytest.mark.parametrize(
    ("urls", "error"), [([], wording.NO_SUBSCRIPTIONS), (["u"], wording.NO_POSTS)]
)
def test_failed_run_preserves_last_successful_ranking(
    spark, tmp_path, monkeypatch, urls, error
):
    store_dir = str(tmp_path / "store")
    invalid_data_dir = write_feed_tables(tmp_path / "bad", *urls, selftext="")
    previous_ranking = rows(
        runs.feed_entity_ranking(
            spark, write_feed_tables(tmp_path / "good", "u"), store_dir
        )
    )
    with pytest.warns(RunStopped, match=error):
        assert rows(runs.feed_entity_ranking(spark, invalid_data_dir, store_dir)) == []
    assert rows(Store(spark, store_dir).read("ranking")) == previous_ranking != []
    assert (error, "error", 1) in rows(Store(spark, store_dir).read("diagnostics"))

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(
            [
                "query",
                "feed_entity_ranking",
                "--data-dir",
                invalid_data_dir,
                "--store",
                store_dir,
            ]
        )
        == 1
    )


@pytest.mark.parametrize("query", [inputs.load_dictionary, runs.ranking_per_dictionary])
def test_warns_for_each_missing_dictionary_file(spark, tmp_path, caplog, query):
    folders = [f"folder{i}" for i in range(6)]
    query(
        spark,
        write_tables(
            tmp_path, dictionary_files=[(folder, "notes.md", "") for folder in folders]
        ),
        (),
    )
    assert caplog.messages == [
        wording.DICTIONARY_FILE_MISSING % (folder, name)
        for folder in folders
        for name in sorted(DICTIONARY_FILES)
    ]


@pytest.mark.parametrize("query", [runs.top_entities_report, runs.entity_type_report])
def test_reports_missing_folder_when_feed_failures_exceed_log_limit(
    spark, tmp_path, caplog, query
):
    unreachable_urls = [f"dead{i}" for i in range(2 * MAX_LOGGED_DIAGNOSTICS)]
    store_dir = str(tmp_path / "store")
    query(
        spark,
        write_feed_tables(tmp_path, "u", *unreachable_urls),
        store_dir,
        "dict/mistyped",
    )
    assert wording.FOLDER_NOT_FOUND % "dict/mistyped" in caplog.messages
    (diagnostics_dir,) = Store(spark, store_dir).folders("diagnostics")
    assert any(message.endswith(diagnostics_dir) for message in caplog.messages)
    assert spark.read.parquet(diagnostics_dir).count() == len(unreachable_urls) + 1


@pytest.mark.parametrize(
    "query",
    [
        runs.top_entities_report,
        runs.run_diagnostics,
        stored.recount_after_dictionary_change,
    ],
)
def test_store_backed_query_cleans_up_intermediate_data(spark, tmp_path, query):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/rows-*"))
    query(spark, write_feed_tables(tmp_path, "u")).collect()
    assert set(checkpoint_dir.glob("*/rows-*")) == existing_paths
