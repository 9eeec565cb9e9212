"""Tests that table maintenance jobs handle reruns, late-arriving batches and crashes safely."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from namewatch.entity_types import DICTIONARY_FILES
from namewatch.jobs import (
    export,
    gazetteer_table,
    landing,
    name_index,
    post_table,
    publishing,
    reach,
    recount,
    running_counts,
    snapshots,
)
from namewatch.plans.lineage import materialize
from namewatch.storage.filesystem import Location
from tests.support.builders import (
    at,
    child,
    make_dictionary,
    fetch,
    make_df,
    listing_json,
    post,
    rows,
)
from tests.support.faults import SimulatedCrash, stop_at_commit


def test_reloading_a_day_overwrites_only_that_partition(spark, tmp_path):
    monday = fetch(1, listing_json(child("a"), child(""), 3), hours=0)
    tuesday = fetch(2, listing_json(child("b"), child("c"), 3), hours=24)
    landing.land_fetches(
        make_df(spark, "feed_fetches", [monday, monday, tuesday]), tmp_path
    )
    landing.land_fetches(
        make_df(spark, "feed_fetches", [fetch(2, None, hours=24)]), tmp_path
    )
    assert rows(landing.reconcile(spark, tmp_path)) == [
        (date(2025, 1, 6), 1, 0, 1, 1, 1),
        (date(2025, 1, 7), 1, 1, 0, 0, 0),
    ]


def test_post_upsert_is_atomic_and_idempotent(spark, tmp_path):
    archived = [
        post("older", "stored", fetched_at=at(1)),
        post("newer", "stored", fetched_at=at(9)),
    ]
    body = listing_json(
        *(child("fetched", id=post_id) for post_id in ("older", "newer", "unseen"))
    )
    fetches = make_df(spark, "feed_fetches", [fetch(5, body)])

    def read_stored_posts() -> list[tuple]:
        return rows(
            post_table.read_post_table(spark, tmp_path),
            "post_id",
            "selftext",
            "outcome",
        )

    post_table.create_post_table(make_df(spark, "posts", archived), tmp_path)
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        post_table.upsert_fetched_posts(fetches, tmp_path)
    assert read_stored_posts() == [
        ("newer", "stored", "unchanged"),
        ("older", "stored", "unchanged"),
    ]

    for _ in range(2):
        post_table.upsert_fetched_posts(fetches, tmp_path)
    assert read_stored_posts() == [
        ("newer", "stored", "unchanged"),
        ("older", "fetched", "updated"),
        ("unseen", "fetched", "inserted"),
    ]


def test_late_batch_backfills_body_without_overwriting_newer_attempt(spark, tmp_path):
    for batch in (fetch(3, None), fetch(2, ""), fetch(1, "oldest"), fetch(3, None)):
        snapshots.merge_snapshots(make_df(spark, "feed_fetches", [batch]), tmp_path)
    assert rows(snapshots.read_snapshots(spark, tmp_path)) == [
        ("u", 3, at(3), 2, "", True)
    ]


def test_running_counts_resume_after_crash_and_skip_replayed_weeks(spark, tmp_path):
    posts = make_df(
        spark,
        "posts",
        [post("a", "alder", fetched_at=at(hours)) for hours in (0, 167, 168)],
    )
    weeks = running_counts.list_capture_weeks(posts)
    dictionary = make_dictionary(spark, "Alder")
    assert running_counts.add_weeks(posts, weeks[:1], dictionary, tmp_path) == weeks[:1]
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        running_counts.add_weeks(posts, weeks, dictionary, tmp_path)
    assert running_counts.add_weeks(posts, weeks * 2, dictionary, tmp_path) == weeks[1:]
    counts = running_counts.read_running_counts(spark, tmp_path)
    assert rows(counts) == [("Place", "Alder", 3, at(0), at(168), 2)]


def test_only_changed_weeks_are_recounted(spark, tmp_path):
    def ingest_posts(*hours: int, names: tuple = ("Alder",)) -> list[int]:
        posts = make_df(
            spark, "posts", [post("a", "alder", fetched_at=at(hour)) for hour in hours]
        )
        weeks = running_counts.add_weeks(
            posts,
            running_counts.list_capture_weeks(posts),
            make_dictionary(spark, *names),
            tmp_path,
        )
        return [week.monday.day for week in weeks]

    assert ingest_posts(5, 170, 340) == [6, 13, 20]
    assert ingest_posts(2, 5, 170, 340, 340) == [6, 20]
    assert rows(running_counts.read_running_counts(spark, tmp_path)) == [
        ("Place", "Alder", 5, at(2), at(340), 3)
    ]
    assert ingest_posts(170, names=("Alder", "Alder")) == [13]


def test_recount_includes_new_posts(spark, tmp_path):
    posts = [post("a", "alder"), post("b", "alder birch")]
    dictionary = make_dictionary(spark, "Alder", "Birch")
    for current_posts in (posts[:1], posts):
        recount.apply_dictionary(
            make_df(spark, "posts", current_posts), dictionary, tmp_path
        )
    assert rows(recount.read_counts(spark, tmp_path)) == [
        ("Place", "Alder", 2),
        ("Place", "Birch", 1),
    ]


def test_recount_skips_text_scan_when_dictionary_has_no_new_names(spark, tmp_path):
    posts = materialize(make_df(spark, "posts", [post("a", "alder birch cedar")]))
    unreadable_posts = posts.withColumn(
        "selftext", F.raise_error("the posts were read").cast("string")
    )
    recount.apply_dictionary(
        posts, make_dictionary(spark, "Alder", "Birch", "Cedar"), tmp_path
    )
    revised_dictionary = make_dictionary(
        spark, "Alder", "Alder", ("Person", "Birch"), "Cedar"
    )
    assert rows(
        recount.apply_dictionary(unreadable_posts, revised_dictionary, tmp_path),
        "entity_name",
        "effect",
    ) == [
        ("Alder", "changed"),
        ("Birch", "added"),
        ("Birch", "removed"),
        ("Cedar", "same"),
    ]
    counts = recount.read_counts(spark, tmp_path)
    assert rows(counts) == [
        ("Person", "Birch", 1),
        ("Place", "Alder", 2),
        ("Place", "Cedar", 1),
    ]


def test_late_put_does_not_restore_deleted_entry(spark, tmp_path):
    initial_entries = [(1, "Place", "Alder", None), (2, "Place", "Birch", 1)]
    deletes = [
        (10, 1, at(5), "delete"),
        (11, 2, at(5), "delete"),
        (12, 2, at(9), "DELETE"),
    ]
    puts = [
        (13, 1, at(4), "put", "Place", "Too late"),
        (14, 2, at(6), "put", None, " Back "),
    ]
    gazetteer_table.create_gazetteer_table(
        make_df(spark, "gazetteer", initial_entries), tmp_path
    )
    for edits in (deletes, puts, deletes + puts):
        gazetteer_table.merge_edits(make_df(spark, "gazetteer_edits", edits), tmp_path)
    assert rows(gazetteer_table.read_gazetteer_table(spark, tmp_path)) == [
        (2, None, " Back ", 1, 14)
    ]
    assert rows(gazetteer_table.read_quarantined_edits(spark, tmp_path), "edit_id") == [
        (12,)
    ]


def test_republishing_replaces_all_dictionary_files(spark, tmp_path):
    for entries in (
        [(1, "Person", "Old")],
        [(9, "Place", "Émile"), (2, "Place", "Zoo"), (10, "Place", "Zoo")],
    ):
        publishing.publish_dictionary(make_df(spark, "gazetteer", entries), tmp_path)
    files = Path(publishing.get_published_folder(spark, tmp_path)).glob("[!.]*")
    expected = dict.fromkeys(DICTIONARY_FILES, "") | {"places.txt": "Zoo\nÉmile\nZoo\n"}
    assert {file.name: file.read_text("utf-8") for file in files} == expected


def test_dictionary_file_is_written_in_parallel_and_concatenated_in_order(
    spark, as_if_large, tmp_path, monkeypatch
):
    part_line_counts = []
    original_remove = Location.remove

    def count_and_remove(staging_dir: Location) -> None:
        part_line_counts.extend(
            part.read_bytes().count(b"\n")
            for part in Path(staging_dir.path).glob("part-*.txt")
        )
        original_remove(staging_dir)

    monkeypatch.setattr(Location, "remove", count_and_remove)
    entries = [
        (entry_id, "Place", f"Île {entry_id * 37 % 400}") for entry_id in range(400)
    ]
    publishing.publish_dictionary(make_df(spark, "gazetteer", entries[::-1]), tmp_path)
    files = Path(publishing.get_published_folder(spark, tmp_path)).glob("[!.]*")
    expected = dict.fromkeys(DICTIONARY_FILES, "") | {
        "places.txt": "".join(f"{name}\n" for *_, name in entries)
    }
    assert {file.name: file.read_text("utf-8") for file in files} == expected
    assert sum(part_line_counts) == len(entries) > 2 * max(part_line_counts)


def test_export_replaces_previous_export(spark, tmp_path):
    dictionary = make_dictionary(spark, "Alder", ("Person", "Birch"))
    export.export_posts(
        make_df(spark, "posts", [post("old", "alder", created_at=None)]),
        dictionary,
        tmp_path,
    )
    (folder,) = export.export_posts(
        make_df(spark, "posts", [post("new", "alder birch")]), dictionary, tmp_path
    )
    (file,) = Path(folder).glob("part-*")
    assert json.loads(file.read_text()) == {
        "post_id": "new",
        "feed_url": "f",
        "created_day": "2025-01-06",
        "title": "title",
        "selftext": "alder birch",
        "tags": ["[Person] Birch", "[Place] Alder"],
    }
    assert rows(export.read_export(spark, tmp_path), "post_id") == [("new",)]


def test_index_lookup_prunes_files_by_name(spark, tmp_path):
    posts = [
        post("undated", "émile birch", created_at=None),
        post("early", "cedar", title="Émile", created_at=at(1)),
        post("late", "émile", created_at=at(2)),
    ]
    name_index.build_index(
        make_df(spark, "posts", posts),
        make_dictionary(spark, "Émile", "Birch", "Cedar"),
        tmp_path,
    )
    matches = name_index.look_up(spark, tmp_path, "ÉMILE")
    assert rows(matches, "post_no", "post_id", "in_title") == [
        (1, "late", False),
        (2, "early", True),
        (3, "undated", False),
    ]
    assert len(matches.inputFiles()) < len(
        name_index.read_index(spark, tmp_path).inputFiles()
    )


def test_sketches_deduplicate_authors_across_overlapping_batches(spark, tmp_path):
    def make_post(author: str | None, hours: int) -> dict:
        return post("p", "alder", author=author, created_at=at(hours))

    for batch in (
        [make_post("ann", 0), make_post("", 0)],
        [make_post("ann", 1), make_post("ann", 30), make_post(None, 60)],
    ):
        reach.add_daily_sketches(
            make_df(spark, "posts", batch), make_dictionary(spark, "Alder"), tmp_path
        )
    assert rows(reach.estimate_weekly_reach(spark, tmp_path)) == [
        ("alder", date(2025, 1, 6), 2, 2)
    ]
