"""Check query results on a small synthetic dataset against hand-computed expected values."""

import json
from datetime import date
from math import log

import pytest

from namewatch.queries import (
    analytics,
    archive,
    curation,
    graphs,
    monitoring,
    runs,
    stored,
)
from tests.support.builders import (
    at,
    child,
    fetch,
    listing_json,
    post,
    subscriptions_json,
    write_tables,
)
from tests.support.prefetch import prefetch_query_results

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
NEXT_MONDAY = date(2025, 1, 13)

TABLES = {
    "dictionary_files": [
        ("dict/current", "places.txt", "Ash\nAsh"),
        ("dict/current", "people.txt", "Bo"),
    ],
    "subscription_files": [
        ("twice", subscriptions_json("u", "u", "dead")),
        ("quiet", json.dumps([{"name": "Q", "url": "q"}, {"name": "no url"}])),
        ("none", "[]"),
        ("gone", None),
    ],
    "feed_fetches": [
        *[fetch(1, listing_json(child("old", id="a"), child("old", id="b")))] * 2,
        fetch(2, None),
        fetch(3, None),
        fetch(
            25,
            listing_json(
                child("ash bo", id="b"), child("bo", id="c"), child("", id="d"), 7
            ),
        ),
        fetch(4, None, "dead"),
        fetch(5, "<html>", "q"),
        fetch(6, "{}", "stray"),
    ],
    "entities": [
        ("Place", "Ash"),
        ("Place", "Ash"),
        ("University", "Bo"),
        ("Organization", "Cy"),
    ],
    "gazetteer": [
        (1, "Place", "Ash", None),
        (2, "Place", " Bo ", 1),
        (3, "odd", "Cy", None),
        (4, "Place", "# no"),
    ],
    "gazetteer_edits": [
        (1, 5, at(0), "put", "Technology", "Loom"),
        (2, 6, at(0), "put", "Place", "two\nlines"),
        (3, 1, at(0), "delete"),
    ],
    "posts": [
        *[post("p1", "ash ash bo Zed", title="Ash", score=10)] * 2,
        post("p2", "ash cy", score=1),
        post("p2", "ash bo zed", fetched_at=at(2), score=-3),
        post(
            "p3",
            "ash bo Zed",
            feed_url="g",
            created_at=at(168),
            crosspost_of="p1",
            score=10,
        ),
        post("p4", "bo cy", feed_url="g", created_at=at(169), crosspost_of="p3"),
        post("p5", "bo", feed_url="h", created_at=at(170), score=4),
        post("p6", "nothing", feed_url="h"),
    ],
}


def expected_pagerank_scores() -> list[float]:
    """Compute PageRank for a graph where Bo shares three posts with Ash and two with Cy, with no Ash-Cy edge."""
    ash = bo = cy = 1 / 3
    for _ in range(20):
        ash, bo, cy = (
            0.05 + 0.85 * incoming_rank
            for incoming_rank in (0.6 * bo, ash + cy, 0.4 * bo)
        )
    return [ash, bo, cy]


EXPECTED = {
    runs.run_outcomes_per_file: [
        ("gone", "file_not_found", 0, 0, 0, 0, 0, 0),
        ("none", "no_subscriptions", 0, 0, 0, 0, 0, 0),
        ("quiet", "no_posts", 1, 1, 0, 0, 0, 0),
        ("twice", "ok", 0, 2, 1, 6, 2, 9),
    ],
    runs.run_diagnostics: [
        ("gone", "Error: Could not load gone - file not found", "error", 1),
        ("gone", "Error: No valid subscriptions found", "error", 1),
        ("none", "Error: No valid subscriptions found", "error", 1),
        ("quiet", "Error: No valid posts downloaded after filtering", "error", 1),
        ("quiet", "Warning: Failed to parse posts from 'Q' (q)", "warning", 1),
        (
            "quiet",
            "Warning: Skipping malformed subscription (missing 'name' or 'url' field)",
            "warning",
            1,
        ),
        ("twice", "Warning: Failed to download from 'DEAD' (dead)", "warning", 1),
        ("twice", "Warning: Failed to parse posts from 'U' (u)", "warning", 2),
    ],
    runs.top_entities_per_file: [
        ("twice", 1, "Person", "Bo", 4),
        ("twice", 2, "Place", "Ash", 4),
    ],
    monitoring.feed_health_daily: [
        ("dead", MONDAY, 1, 1, 0, 0, 0, 1.0),
        ("q", MONDAY, 1, 0, 1, 0, 0, 0.0),
        ("stray", MONDAY, 1, 0, 0, 0, 0, 0.0),
        ("u", MONDAY, 3, 2, 0, 2, 2, 2 / 3),
        ("u", TUESDAY, 1, 0, 0, 3, 2, 0.0),
    ],
    monitoring.feed_outages: [
        ("dead", 4, at(4), at(4), 1, None),
        ("u", 2, at(2), at(3), 2, at(25)),
    ],
    monitoring.listing_turnover: [
        (1, "u", None, 2, 2, 0, False),
        (25, "u", 1, 3, 2, 1, False),
    ],
    monitoring.polling_advice: [("u", 2, 2, 0, 24.0, 18.0)],
    monitoring.subscription_audit: [
        ("dead", 1, 1, 0, 1, "never_downloaded"),
        ("q", 1, 1, 0, 1, "active"),
        ("stray", 0, 0, 0, 1, "unsubscribed"),
        ("u", 2, 1, 1, 4, "active"),
    ],
    monitoring.listing_schema_profile: [
        ("$", "invalid", 1, 1, 1, at(5), at(5)),
        ("$", "object", 3, 3, 2, at(1), at(25)),
        ("$.data", "object", 2, 2, 1, at(1), at(25)),
        ("$.data.children", "array", 2, 2, 1, at(1), at(25)),
        ("$.data.children[]", "number", 1, 1, 1, at(25), at(25)),
        ("$.data.children[]", "object", 5, 2, 1, at(1), at(25)),
        ("$.data.children[].data", "object", 5, 2, 1, at(1), at(25)),
        *(
            (f"$.data.children[].data.{key}", "string", 5, 2, 1, at(1), at(25))
            for key in ("id", "selftext", "title")
        ),
    ],
    analytics.daily_entity_trend: [
        ("ash", MONDAY, 2, 0, False),
        ("ash", NEXT_MONDAY, 1, 2, False),
        ("bo", MONDAY, 2, 0, False),
        ("bo", NEXT_MONDAY, 3, 2, True),
        ("cy", MONDAY, 1, 0, False),
        ("cy", NEXT_MONDAY, 1, 1, False),
    ],
    analytics.weekly_rank_movement: [
        (MONDAY, "Organization", "Cy", 1, 3, None, None),
        (MONDAY, "Place", "Ash", 8, 1, None, None),
        (MONDAY, "University", "Bo", 3, 2, None, None),
        (NEXT_MONDAY, "Organization", "Cy", 1, 3, 3, 0),
        (NEXT_MONDAY, "Place", "Ash", 2, 2, 1, -1),
        (NEXT_MONDAY, "University", "Bo", 3, 1, 2, 1),
    ],
    analytics.entity_spread: [
        ("ash", "f", at(0), 1, 0),
        ("ash", "g", at(168), 2, 168 * 3600),
        ("bo", "f", at(0), 1, 0),
        ("bo", "g", at(168), 2, 168 * 3600),
        ("bo", "h", at(170), 3, 170 * 3600),
        ("cy", "f", at(0), 1, 0),
        ("cy", "g", at(169), 2, 169 * 3600),
    ],
    analytics.entity_engagement: [
        ("ash", 3, 17, 10.0, "p1"),
        ("bo", 5, 21, 7.0, "p1"),
        ("cy", 1, None, None, None),
    ],
    analytics.top_entities_per_feed: [
        ("f", 1, "Place", "Ash", 8, 8 / 12),
        ("f", 2, "University", "Bo", 3, 3 / 12),
        ("f", 3, "Organization", "Cy", 1, 1 / 12),
        ("g", 1, "Place", "Ash", 2, 0.4),
        ("g", 2, "University", "Bo", 2, 0.4),
        ("g", 3, "Organization", "Cy", 1, 0.2),
        ("h", 1, "University", "Bo", 1, 1.0),
    ],
    analytics.feed_type_profile: [
        ("f", 4, 4, 1.0, 0, 1, 3, 8, 0, 0),
        ("g", 2, 2, 1.0, 0, 1, 2, 2, 0, 0),
        ("h", 2, 1, 0.5, 0, 0, 1, 0, 0, 0),
    ],
    analytics.distinctive_entities_per_feed: [
        ("f", 1, "ash", 2, 2, 2 * log(1.5)),
        ("f", 2, "cy", 1, 2, log(1.5)),
        ("g", 1, "ash", 1, 2, log(1.5)),
        ("g", 2, "cy", 1, 2, log(1.5)),
    ],
    analytics.entity_association_rules: [
        ("ash", "bo", 3, 3, 1.0, 1.2),
        ("bo", "ash", 5, 3, 0.6, 1.2),
    ],
    graphs.entity_pagerank: list(
        zip(["ash", "bo", "cy"], [1, 2, 1], expected_pagerank_scores())
    ),
    graphs.canonical_entity_counts: [(1, 5, 2), (3, 2, 1)],
    graphs.crosspost_cascades: [("ash", 3, 2, 1), ("bo", 5, 3, 2), ("cy", 1, 1, 2)],
    archive.type_hierarchy_rollup: [
        ("all", "total", 18, 3, 5),
        ("family", "Organization", 8, 2, 5),
        ("family", "Place", 10, 1, 3),
        ("type", "Organization", 2, 1, 2),
        ("type", "Place", 10, 1, 3),
        ("type", "University", 6, 1, 5),
    ],
    archive.latest_version_ranking: [
        (1, "University", "Bo", 5, 6),
        (2, "Place", "Ash", 3, 10),
        (3, "Organization", "Cy", 1, 2),
    ],
    archive.entity_occurrences: [
        ("ash", 5, 2, 7, 3),
        ("bo", 6, 0, 6, 1),
        ("cy", 2, 0, 2, 1),
    ],
    curation.candidate_entities: [("zed", 3, 2, 3, 2)],
    stored.publish_dictionary_folder: [
        (2, "Place", "Bo", "written", "places.txt", 1),
        (3, "Person", "Cy", "written", "people.txt", 1),
        (4, "Place", "# no", "no_name", None, None),
        (5, "Technology", "Loom", "no_file", None, None),
        (6, "Place", "two\nlines", "line_break", None, None),
    ],
}


class TestWorkedExamples:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, tmp_path_factory):
        yield from prefetch_query_results(
            request, spark, write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
        )

    @pytest.mark.parametrize("query", EXPECTED)
    def test_query_returns_expected_rows(self, result_of, query):
        expected = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in EXPECTED[query]
        ]
        assert (
            sorted(tuple(row.values()) for row in result_of(query).to_pylist())
            == expected
        )
