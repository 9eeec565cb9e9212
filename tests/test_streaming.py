"""Batch-by-batch tests of the streaming jobs. Each delivery restarts the job from its checkpoints."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from namewatch.queries import streams, streams_sql
from namewatch.sources.tables import SCHEMAS, table_path
from namewatch.storage.store import Store
from namewatch.streaming import fetches, live_gazetteer, posts
from namewatch.streaming.replay import process_available_data, read_parquet_stream
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    at,
    child,
    make_dictionary,
    fetch,
    make_df,
    listing_json,
    post,
    rows,
    write_parquet_file,
)
from tests.support.comparison import assert_matches_sql
from tests.support.faults import stop_at_commit, unreadable_rows


class FileStreamSource:
    """A directory of Parquet files for one table, and the streaming DataFrame that reads it."""

    def __init__(self, spark, tmp_path, table: str):
        self._folder = tmp_path / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self._folder), SCHEMAS[table])

    def deliver(self, job, *new_rows) -> None:
        write_parquet_file(
            self._folder / f"{next(self._numbers)}.parquet", self._table, new_rows
        )
        process_available_data(job)


@pytest.fixture
def post_inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "posts")


@pytest.fixture
def fetch_inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "feed_fetches")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def trees(spark):
    return make_dictionary(spark, "Alder", "Birch")


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_interrupted_batch_is_processed_exactly_once(spark, fetch_inbox, path, after):
    job = fetches.keep_hourly_statistics(fetch_inbox.stream, path)
    first_fetch = fetch(1, listing_json(child("abc"), child("")), hours=0)
    with stop_at_commit(after=after), pytest.raises(StreamingQueryException):
        fetch_inbox.deliver(job, first_fetch)
    fetch_inbox.deliver(job, first_fetch, fetch(2, None, hours=0.5))
    assert rows(fetches.read_hourly_statistics(spark, path)) == [(at(0), 1, 1, 2, 1, 8)]


def test_entity_counts_include_only_new_fetches_of_subscribed_feeds(
    spark, fetch_inbox, path, trees
):
    subscriptions = make_df(spark, "url string", [("u",), ("u",)])
    body = listing_json(child("alder"))
    job = fetches.keep_entity_counts(fetch_inbox.stream, subscriptions, trees, path)
    with stop_at_commit(after=True), pytest.raises(StreamingQueryException):
        fetch_inbox.deliver(
            job, fetch(1, body), fetch(2, body[:-1]), fetch(3, body, "unsubscribed")
        )
    assert rows(fetches.read_entity_counts(spark, path)) == [("Place", "Alder", 1)]
    fetch_inbox.deliver(job, fetch(1, body), fetch(4, body, hours=-9000))
    assert rows(fetches.read_entity_counts(spark, path)) == [("Place", "Alder", 2)]


def test_mention_is_emitted_once_and_never_retracted(spark, fetch_inbox, path, trees):
    job = fetches.announce_new_mentions(fetch_inbox.stream, trees, path)
    fetch_inbox.deliver(
        job, fetch(1, listing_json(child("alder", id="p"), child("birch")))
    )
    assert rows(fetches.read_new_mentions(spark, path)) == [("u", "p", "alder")]
    fetch_inbox.deliver(
        job, fetch(9000, listing_json(child("birch", id="p"), child("alder", id="p")))
    )
    assert rows(fetches.read_new_mentions(spark, path)) == [
        ("u", "p", "alder"),
        ("u", "p", "birch"),
    ]


def test_late_successful_fetch_shifts_alert(spark, fetch_inbox, path):
    job = fetches.keep_alerts(fetch_inbox.stream, path)
    fetch_inbox.deliver(job, *(fetch(n, None) for n in (1, 3, 4, 5)))
    fetch_inbox.deliver(job, fetch(6, None), fetch(7, ""))
    assert rows(fetches.read_alerts(spark, path), "fetch_id", "alert") == [
        (4, "down"),
        (7, "recovered"),
    ]
    fetch_inbox.deliver(job, fetch(2, ""))
    assert rows(fetches.read_alerts(spark, path), "fetch_id", "alert") == [
        (5, "down"),
        (7, "recovered"),
    ]


def test_late_and_undated_captures_are_quarantined(spark, post_inbox, path, trees):
    post_inbox.deliver(
        posts.keep_hourly_counts(post_inbox.stream, trees, path),
        post("in time", "alder", fetched_at=at(24)),
        post("late", "alder", fetched_at=at(24, 1)),
        post("undated", "alder", created_at=None),
    )
    assert rows(posts.read_hourly_counts(spark, path)) == [
        (at(0), "Place", "Alder", 1, 1)
    ]
    quarantined = posts.read_quarantined_posts(spark, path)
    assert rows(quarantined, "post_id", "reason") == [
        ("late", "late"),
        ("undated", "undated"),
    ]


def test_entity_outside_top_k_can_reach_first_rank(spark, post_inbox, path, trees):
    job = posts.keep_sliding_top(post_inbox.stream, trees, path, k=1)
    post_inbox.deliver(job, post("a", "alder birch"))
    post_inbox.deliver(job, post("b", "birch", fetched_at=at(-13)))
    top_entities = posts.read_sliding_top(spark, path)
    assert rows(top_entities, "window_start", "entity_name", "n")[3:5] == [
        (at(-18), "Birch", 2),
        (at(-12), "Alder", 1),
    ]


def test_late_mention_merges_two_discussions(spark, post_inbox, path, trees):
    def make_mention(hours: int) -> dict:
        return post(f"p{hours}", "alder", created_at=at(hours))

    def collect_discussions() -> list[tuple]:
        return rows(
            posts.read_discussions(spark, path), "first_at", "last_at", "n_posts"
        )

    job = posts.keep_discussions(post_inbox.stream, trees, path)
    post_inbox.deliver(job, *map(make_mention, (0, 20, 24, 36)))
    assert collect_discussions() == [
        (at(0), at(0), 1),
        (at(20), at(24), 2),
        (at(36), at(36), 1),
    ]
    post_inbox.deliver(job, make_mention(30), make_mention(36))
    assert collect_discussions() == [(at(0), at(0), 1), (at(20), at(36), 4)]


def test_edit_retracts_mentions_and_stale_capture_is_ignored(
    spark, post_inbox, path, trees
):
    job = posts.keep_current_counts(post_inbox.stream, trees, path)
    post_inbox.deliver(job, post("a", "alder birch"), post("b", "birch"))
    assert rows(posts.read_current_counts(spark, path)) == [
        ("f", "alder", 1),
        ("f", "birch", 2),
    ]
    post_inbox.deliver(
        job, post("a", "", fetched_at=at(2)), post("b", "alder", fetched_at=at(0))
    )
    assert rows(posts.read_current_counts(spark, path)) == [("f", "birch", 1)]


def test_posts_in_same_state_group_are_tracked_independently(
    spark, post_inbox, path, trees
):
    job = posts.keep_current_counts(post_inbox.stream, trees, path, state_groups=4)
    post_inbox.deliver(job, *(post(str(i), "alder") for i in range(200)))
    post_inbox.deliver(
        job,
        post("0", "alder"),
        post("1", "birch", fetched_at=at(0)),
        post("2", "birch", fetched_at=at(2)),
        post("2", None, fetched_at=at(3)),
        post("3", "alder birch", fetched_at=at(1, 1), feed_url="g"),
    )
    assert rows(posts.read_current_counts(spark, path)) == [
        ("f", "alder", 198),
        ("g", "alder", 1),
        ("g", "birch", 1),
    ]
    states = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{path}/_checkpoints/store")
    )
    assert states.count() == 4


def test_late_gazetteer_edit_corrects_counts_for_earlier_posts(
    spark, post_inbox, tmp_path, path
):
    edit_inbox = FileStreamSource(spark, tmp_path, "gazetteer_edits")
    gazetteer = make_df(
        spark, "gazetteer", [(1, "Place", "Alder"), (2, "Place", "Alder")]
    )
    job = live_gazetteer.keep_entry_counts(
        post_inbox.stream, edit_inbox.stream, gazetteer, path
    )
    post_inbox.deliver(
        job, *(post("p", "alder birch", fetched_at=at(hours)) for hours in (1, 2, 3))
    )
    assert rows(live_gazetteer.read_entry_counts(spark, path)) == [
        (1, 3, at(3)),
        (2, 3, at(3)),
    ]
    edits = [
        (7, 1, at(2), "delete"),
        (8, 2, at(0), "delete"),
        (9, 3, at(2), "put", "Place", "Birch"),
    ]
    edit_inbox.deliver(job, *edits)
    assert rows(live_gazetteer.read_entry_counts(spark, path)) == [
        (1, 1, at(1)),
        (3, 2, at(3)),
    ]


def test_post_with_two_creation_times_counts_once_per_discussion(
    spark, post_inbox, path, trees
):
    job = posts.keep_discussions(post_inbox.stream, trees, path)
    post_inbox.deliver(job, post("a", "alder"), post("a", "alder", created_at=at(10)))
    assert rows(posts.read_discussions(spark, path), "n_posts") == [(1,), (1,)]
    post_inbox.deliver(job, post("b", "alder", created_at=at(5)))
    assert rows(
        posts.read_discussions(spark, path), "first_at", "last_at", "n_posts"
    ) == [(at(0), at(10), 2)]


def test_batch_without_edits_does_not_rebuild_versions_or_read_earlier_posts(
    spark, post_inbox, tmp_path, path
):
    edit_inbox = FileStreamSource(spark, tmp_path, "gazetteer_edits")
    gazetteer = make_df(spark, "gazetteer", [(1, "Place", "Ash")])
    job = live_gazetteer.keep_entry_counts(
        post_inbox.stream, edit_inbox.stream, gazetteer, path
    )
    post_inbox.deliver(job, post("a", "ash"))
    version_folders = Store(spark, path).folders("versions")
    with unreadable_rows(Store(spark, path).folders("posts")):
        post_inbox.deliver(job, post("b", "ash", fetched_at=at(9)))
        assert Store(spark, path).folders("versions") == version_folders
        edit_inbox.deliver(job, (7, 1, at(5), "delete"))
    assert rows(live_gazetteer.read_entry_counts(spark, path)) == [(1, 1, at(1))]


def test_batch_of_new_fetches_does_not_read_existing_attempts_or_alerts(
    spark, fetch_inbox, path
):
    job = fetches.keep_alerts(fetch_inbox.stream, path)
    fetch_inbox.deliver(job, *(fetch(n, None) for n in range(1, 20)))
    with unreadable_rows(
        [*Store(spark, path).folders("attempts"), *Store(spark, path).folders("alerts")]
    ):
        fetch_inbox.deliver(job, fetch(900, ""))
    assert rows(fetches.read_alerts(spark, path), "fetch_id", "alert") == [
        (3, "down"),
        (900, "recovered"),
    ]


@pytest.mark.parametrize(
    ("keep", "read", "table", "n_posts"),
    [
        (posts.keep_discussions, posts.read_discussions, "discussions", [(1,), (1,)]),
        (posts.keep_current_counts, posts.read_current_counts, "counts", [(2,)]),
    ],
)
def test_batch_of_new_posts_does_not_read_existing_rows(
    spark, post_inbox, path, trees, keep, read, table, n_posts
):
    job = keep(post_inbox.stream, trees, path)
    post_inbox.deliver(job, post("a", "alder"))
    with unreadable_rows(Store(spark, path).folders(table)):
        post_inbox.deliver(
            job, post("b", "alder", created_at=at(99), fetched_at=at(99))
        )
    assert rows(read(spark, path), "n_posts") == n_posts


@pytest.mark.parametrize(
    "in_place", [False, True], ids=["in deliveries", "from where it lies"]
)
def test_streams_multi_file_table(spark, tmp_path, path, monkeypatch, in_place):
    if in_place:
        monkeypatch.setattr(
            "namewatch.streaming.replay._stage",
            lambda *_: pytest.fail("the table was copied"),
        )
    tables = generate_edge_case_tables(seed=2)
    num_files = 3 * spark.sparkContext.defaultParallelism
    for name in SCHEMAS:
        for file_index in range(num_files):
            write_parquet_file(
                f"{table_path(tmp_path, name)}/{file_index}.parquet",
                name,
                tables[name][file_index::num_files],
            )
    alerts = streams.stream_feed_alerts(
        spark, str(tmp_path), path if in_place else None
    )
    assert_matches_sql(alerts, streams_sql.STREAM_FEED_ALERTS, str(tmp_path))
