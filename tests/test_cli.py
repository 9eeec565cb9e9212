"""CLI tests for the main job. Feeds are synthetic files downloaded via file: URLs."""

import json
from pathlib import Path

import pytest

from namewatch import cli
from namewatch.entity_types import DICTIONARY_FILES
from namewatch.functions import wording
from namewatch.sources.download import download_feeds
from namewatch.storage.store import Store
from tests.support.builders import (
    child,
    fetch,
    make_df,
    listing_json,
    rows,
    write_parquet_file,
)

PLACES = [f"Town{letter}" for letter in "ABCDEFGHIJKL"]
LISTING = listing_json(
    child(" ".join(PLACES)), child("townl, TOWNL"), child(" "), {"data": {}}
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def feed(tmp_path) -> dict[str, str]:
    (tmp_path / "feed").write_text(LISTING)
    return {"name": "towns", "url": (tmp_path / "feed").as_uri()}


@pytest.fixture
def entities_dir(tmp_path) -> Path:
    folder = tmp_path / "entities"
    folder.mkdir()
    for name in DICTIONARY_FILES:
        (folder / name).write_text(
            "\n".join(PLACES) if name == "places.txt" else "# none yet"
        )
    return folder


@pytest.fixture
def run(tmp_path, entities_dir, capsys):
    """Provide a function that runs the job on a subscription document and returns the exit code and stdout lines."""

    def run_cli(subscriptions: list | str, *options: object) -> tuple[int, list[str]]:
        subscription_file = tmp_path / "subscriptions.json"
        subscription_file.write_text(
            subscriptions
            if isinstance(subscriptions, str)
            else json.dumps(subscriptions)
        )
        base_args = [
            "--subscription-file",
            subscription_file,
            "--entities-dir",
            entities_dir,
            "--schemes",
            "file",
        ]
        exit_code = cli.main(["run", *map(str, [*base_args, *options])])
        return exit_code, capsys.readouterr().out.splitlines()

    return run_cli


def entity_lines(stdout_lines: list[str]) -> list[str]:
    return [line for line in stdout_lines if line.startswith("[Type=")]


def test_run_prints_and_stores_report(spark, run, feed, tmp_path):
    exit_code, stdout_lines = run(
        [feed, feed], "--top-k", 2, "--output", tmp_path / "out"
    )
    expected_stats = [
        "Feeds descargados exitosamente: 2",
        "Feeds fallidos: 0",
        "Posts descargados exitosamente: 6",
        "Posts fallidos: 0",
        "Posts filtrados (vacíos/nulos): 2",
        "Largo promedio en posts: 46",
    ]
    expected_top_k = [
        "[Type=Place] TownL: 4 apariciones",
        "[Type=Place] TownA: 2 apariciones",
    ]
    assert exit_code == 0
    assert stdout_lines[:7] == [wording.STATISTICS_HEADING, *expected_stats]
    assert {"Entidades totales: 26", "    [Place]: 26", "    [Person]: 0"} < set(
        stdout_lines
    )
    assert stdout_lines[-3:] == [wording.TOP_ENTITIES_HEADING, *expected_top_k]

    store = Store(spark, tmp_path / "out")
    (report_file,) = Path(*store.folders("report")).glob("part-*")
    assert (
        report_file.read_text("utf-8").splitlines() == expected_stats + expected_top_k
    )
    assert [row.rank for row in store.read("ranking").collect()] == list(
        range(1, len(PLACES) + 1)
    )


def test_whole_ranking_flag_prints_all_entities(run, feed):
    _, stdout_lines = run([feed], "--whole-ranking")
    expected_ranking = [
        "[Place] TownL: 2 apariciones",
        *(f"[Place] {name}: 1 apariciones" for name in PLACES[:-1]),
    ]
    assert stdout_lines[-len(PLACES) :] == expected_ranking


def test_skips_invalid_inputs_with_warnings(run, feed, entities_dir, caplog):
    (entities_dir / "people.txt").unlink()
    unreachable_feed = {"name": "dead", "url": feed["url"] + "-gone"}
    exit_code, stdout_lines = run([feed, unreachable_feed, {"title": "no name"}])
    assert exit_code == 0
    assert "Feeds fallidos: 1" in stdout_lines
    assert len(entity_lines(stdout_lines)) == 10
    assert {
        wording.MALFORMED_SUBSCRIPTION,
        f"Warning: Failed to download from 'dead' ({unreachable_feed['url']})",
        f"Warning: Failed to parse posts from 'towns' ({feed['url']})",
        f"Warning: Could not load {entities_dir}/people.txt",
    } <= set(caplog.messages)


def test_run_fails_fast_without_valid_subscriptions(run, tmp_path, caplog):
    assert run("not a list") == (1, [])
    assert caplog.messages == [
        f"Error: Could not load {tmp_path}/subscriptions.json - invalid JSON format",
        "Error: No valid subscriptions found",
    ]


def test_run_without_valid_posts_prints_statistics_then_fails(run, tmp_path, caplog):
    write_parquet_file(
        tmp_path / "log.parquet",
        "feed_fetches",
        [fetch(1, LISTING), fetch(2, listing_json(child("")))],
    )
    exit_code, stdout_lines = run(
        [{"name": "n", "url": "u"}], "--fetches", tmp_path / "log.parquet"
    )
    assert exit_code == 1
    assert stdout_lines[-2:] == ["Largo promedio en posts: 0", ""]
    assert caplog.messages[-1] == "Error: No valid posts downloaded after filtering"


def test_missing_dictionary_folder_produces_empty_ranking(run, feed, tmp_path, caplog):
    exit_code, stdout_lines = run([feed], "--entities-dir", tmp_path / "nowhere")
    assert (exit_code, entity_lines(stdout_lines)) == (0, [])
    assert (
        f"Error: entities directory '{tmp_path}/nowhere' not found" in caplog.messages
    )


def test_validates_top_k_before_reading_inputs(run, capsys):
    with pytest.raises(SystemExit):
        run([], "--top-k", 0)
    assert "--top-k must be positive" in capsys.readouterr().err


def test_subscription_cannot_read_local_files_by_default(spark, feed):
    urls_df = make_df(
        spark, "url string", [(feed["url"],), ("no url at all",), ("http://[",)]
    )
    assert rows(download_feeds(urls_df), "body") == [(None,)] * 3


def test_lists_builtin_queries_and_writes_query_output(
    spark, empty_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "count_by_type: Detections per entity type" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "count_by_type",
                "--data-dir",
                empty_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [("total", 0)]


def test_streaming_job_ingests_only_new_files(spark, tmp_path):
    command = [
        "query",
        "stream_processing_stats",
        "--data-dir",
        str(tmp_path),
        "--store",
        str(tmp_path / "store"),
    ]
    for run_number in (1, 2):
        write_parquet_file(
            tmp_path / f"feed_fetches.parquet/{run_number}.parquet",
            "feed_fetches",
            [fetch(run_number, None, hours=0)],
        )
        assert cli.main(command) == 0
        assert rows(Store(spark, tmp_path / "store").read("hours"), "feeds_failed") == [
            (run_number,)
        ]
