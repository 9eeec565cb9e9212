"""Tests for parsing subscriptions, listings and dictionaries. The malformed documents are synthetic."""

import json

from namewatch.operators import dictionary, listings, subscriptions
from namewatch.sources.fetch_logs import read_fetch_log, write_fetch_log
from namewatch.sources.files import read_dictionary_folders, read_subscription_files
from tests.support.builders import (
    at,
    child,
    fetch,
    make_df,
    listing_json,
    rows,
    subscriptions_json,
)


def test_malformed_subscription_does_not_affect_other_entries(spark):
    elements = [
        {"name": " a\t", "url": "u"},
        {"url": "u"},
        {"name": "\n", "url": "u"},
        {"name": True, "url": ["u"]},
        json.dumps({"name": "a", "url": "u"}),
        None,
        {"name": 7, "url": "u", "other": {}},
    ]
    files = make_df(spark, "subscription_files", [("list", json.dumps(elements))])
    assert rows(
        subscriptions.parse_subscription_entries(files),
        "pos",
        "name",
        "url",
        "is_valid",
    ) == [
        (0, "a", "u", True),
        (1, None, "u", False),
        (2, None, "u", False),
        (3, None, None, False),
        (4, None, None, False),
        (5, None, None, False),
        (6, "7", "u", True),
    ]


def test_distinguishes_missing_files_from_invalid_json(spark, tmp_path):
    contents = {
        "good [1].json": subscriptions_json("u").replace(",", ",\n").encode(),
        "none.json": b"[]",
        "empty.json": b"",
        "object.json": b"{}",
        "binary.json": b"\xff\xfe",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = read_subscription_files(spark, str(tmp_path), str(tmp_path / "absent.json"))
    parsed_rows = rows(
        subscriptions.parse_documents(files), "file_path", "file_fault", "url"
    )
    assert [
        (path.removeprefix(f"{tmp_path}/"), *rest) for path, *rest in parsed_rows
    ] == [
        ("absent.json", "file_not_found", None),
        ("binary.json", "invalid_json", None),
        ("empty.json", "invalid_json", None),
        ("good [1].json", None, "u"),
        ("none.json", None, None),
        ("object.json", "invalid_json", None),
    ]


def test_every_listing_child_is_parsed_or_rejected(spark):
    body = listing_json(
        child("text", id="a"),
        {"data": {"title": "no body"}},
        3,
        child(None, 5, id=9),
        child("text", True),
        json.dumps(child("text")),
    )
    fetches = make_df(spark, "feed_fetches", [fetch(1, body)] * 2)
    assert rows(
        listings.parse_fetched_posts(fetches), "pos", "post_id", "title", "selftext"
    ) == [
        (0, "a", "title", "text"),
        (3, None, "5", None),
    ]
    assert rows(listings.extract_fetch_rejects(fetches), "pos", "reason") == [
        (1, "missing_field"),
        (2, "missing_field"),
        (4, "wrong_type"),
        (5, "missing_field"),
    ]


def test_json_like_strings_are_parsed_as_strings(spark):
    json_strings = ["-1", "[1]", "null", "true", '{"a": 1}']
    non_string_id_children = [
        child("text", id=json.loads(text)) for text in json_strings
    ]
    body = listing_json(
        *(child(text, text, id=text) for text in json_strings), *non_string_id_children
    )
    posts = rows(
        listings.parse_fetched_posts(make_df(spark, "feed_fetches", [fetch(1, body)])),
        "post_id",
        "title",
        "selftext",
    )
    assert posts == [(None, "title", "text")] * len(non_string_id_children) + [
        (text, text, text) for text in json_strings
    ]


def test_bodies_without_posts_are_rejected_only_if_malformed(spark):
    empty_bodies = [None, "{}", "null", '{"data": {"children": null}}', listing_json()]
    malformed_bodies = [
        "",
        listing_json(child("text"))[:-2],
        json.dumps({"data": {"children": {"a": child("text")}}}),
    ]
    fetches = make_df(
        spark,
        "feed_fetches",
        [fetch(n, body) for n, body in enumerate(malformed_bodies + empty_bodies)],
    )
    assert rows(listings.parse_fetched_posts(fetches)) == []
    assert rows(
        listings.extract_fetch_rejects(fetches), "fetch_id", "pos", "reason"
    ) == [
        (0, -1, "invalid_json"),
        (1, -1, "invalid_json"),
        (2, -1, "children_not_array"),
    ]


def test_latest_fetch_is_selected_even_if_it_failed(spark):
    log = [
        fetch(9, "old", hours=1),
        fetch(2, "tied", hours=2),
        *[fetch(3, None, hours=2)] * 2,
        fetch(1, "", "v"),
    ]
    latest = listings.get_latest_fetches(make_df(spark, "feed_fetches", log))
    assert rows(latest, "url", "fetch_id", "body") == [("u", 3, None), ("v", 1, "")]


def test_fetch_log_round_trips_through_json_lines(spark, tmp_path):
    log = [
        (1, "u", at(0, 1), None, None),
        (2, "u", at(0), 200, ""),
        (3, "ü", at(5), 200, '"\r\n\u2028😀'),
    ]
    write_fetch_log(make_df(spark, "feed_fetches", log), str(tmp_path / "log"))
    assert rows(read_fetch_log(spark, str(tmp_path / "log"))) == log


def test_dictionary_loader_skips_and_reports_missing_or_corrupt_files(spark, tmp_path):
    contents = {
        "places.txt": b"Alder\rAlder",
        "people.txt": " Émile \r\n\n  # a comment\nF# minor\n".encode(),
        "languages.txt": b"",
        "universities.txt": b"\xff",
        "notes.txt": b"Ignored",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = read_dictionary_folders(
        spark, {"here": str(tmp_path), "gone": str(tmp_path / "gone")}
    )
    assert rows(
        dictionary.load_folder_entries(files), "entry_no", "entity_type", "entity_name"
    ) == [
        (1, "Person", "Émile"),
        (2, "Person", "F# minor"),
        (3, "Place", "Alder"),
        (4, "Place", "Alder"),
    ]
    assert list(dictionary.iter_folder_diagnostics(files, ["here", "gone"])) == [
        "Error: entities directory 'gone' not found",
        "Warning: Could not load here/organizations.txt",
        "Warning: Could not load here/universities.txt",
    ]


def test_unknown_entity_type_defaults_to_person(spark):
    raw = [
        (1, "Technology", " Loom "),
        (2, "place", "Alder"),
        (3, None, "Birch"),
        (4, "Place", " #x"),
        (5, "", None),
    ]
    entries = dictionary.parse_typed_entries(make_df(spark, "gazetteer", raw))
    assert rows(
        entries, "entry_id", "entity_type", "entity_name", "type_defaulted"
    ) == [
        (1, "Technology", "Loom", False),
        (2, "Person", "Alder", True),
        (3, "Person", "Birch", True),
    ]


def test_named_listing_url_defaults_to_unknown(spark):
    named_listings = make_df(
        spark, "name string, body string", [("n", listing_json(child("a"), 7))]
    )
    posts, warnings = listings.parse_named_listings(named_listings)
    assert rows(posts, "name", "url", "selftext") == [("n", "unknown", "a")]
    assert rows(warnings) == [("Warning: Failed to parse posts from 'n' (unknown)", 1)]


def test_documents_exceeding_parser_limits_are_rejected(spark):
    def make_listing_with_field(raw_json: str) -> str:
        return listing_json(child("a", other="VALUE")).replace('"VALUE"', raw_json)

    too_deep = make_listing_with_field("[" * 1100 + "]" * 1100)
    too_large = make_listing_with_field(json.dumps("x" * 21_000_000))
    bodies = [
        too_deep,
        too_large,
        make_listing_with_field("[" * 900 + "]" * 900),
        listing_json(child("a", title=10**39)),
    ]
    fetches = make_df(spark, "feed_fetches", map(fetch, range(4), bodies))
    assert rows(listings.extract_fetch_rejects(fetches), "fetch_id", "reason") == [
        (0, "invalid_json"),
        (1, "invalid_json"),
    ]
    assert rows(listings.parse_fetched_posts(fetches), "fetch_id", "title") == [
        (2, "title"),
        (3, "1.0E39"),
    ]
