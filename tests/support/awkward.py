"""Generate small, random synthetic tables in which nearly every row is an edge case.

Low-cardinality IDs, names and timestamps make ties, duplicates and collisions common. Keys are skewed:
a third of the rows share one post, feed or entry.
"""

import json
from random import Random

from namewatch.entity_types import DICTIONARY_FILES, ENTITY_TYPES, NOT_ENTITY
from tests.support.builders import at, child, listing_json

NAMES = [
    *(
        "Alder",
        "ALDER",
        "Birch",
        "Cedar",
        "it",
        "Émile",
        "Straße",
        "Жасмин",
        "霧",
        "C++",
        "F#",
        "a_b",
        "x.y",
    ),
    *(
        "Alder Birch",
        "Birch  Cedar",
        "Alder Birch Cedar",
        "Cedar\tCedar",
        "++",
        "\\E(",
        "Ａ",
        "😀",
        "Juniper",
    ),
    *("Junipers", "Magnólia", "Willow😀", "no break", "Unused"),
]
WORDS = [
    *NAMES[:-1],
    *(
        "alder,",
        "(birch)",
        "cedars",
        "c++x",
        "c+++",
        "_alder",
        "birch2",
        "x-y",
        "the",
        "Rowan",
        "Rowan",
        "rowan",
    ),
    *(
        "Ñandú",
        "junper",
        "juniperr",
        "junipet",
        "jnuiper",
        "magnolia",
        "willow",
        "жасмии",
        "\x01",
        "alder ",
    ),
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", " ", ""]
URLS = ["hot", "hot", "hot", "a", "A", "b", "c", "7"]
TYPE_LABELS = [*ENTITY_TYPES, "place", " Place", "", None]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table. Only each table's key constraints are guaranteed to hold."""
    rng = Random(seed)
    return {
        "subscription_files": [
            (f"lists/{n}.json", _random_subscription_document(rng)) for n in range(30)
        ],
        "feed_fetches": _with_duplicates(
            rng, [_random_fetch(rng, n) for n in rng.sample(range(-9, 999), 150)]
        ),
        "posts": _with_duplicates(rng, _random_captures(rng, 260)),
        "dictionary_files": _random_dictionary_files(rng),
        "entities": [
            (rng.choice([*ENTITY_TYPES, "total", "Planet"]), name)
            for name in [*NAMES, *rng.choices(NAMES, k=25), "", " ", " Alder", "Birch "]
        ],
        "gazetteer": [
            (
                n,
                *_random_entry_values(rng),
                rng.choice([None, None, 0, 0, n - 1, n, rng.randrange(70)]),
            )
            for n in range(60)
        ],
        "gazetteer_edits": _with_duplicates(
            rng, [_random_edit(rng, n) for n in rng.sample(range(999), 90)]
        ),
        "mention_labels": [
            (
                n,
                _random_text(rng),
                rng.choice(WORDS),
                _random_text(rng),
                rng.choice([*ENTITY_TYPES, NOT_ENTITY, None]),
            )
            for n in range(-5, 60)
        ],
        "documents": [
            (n, _random_text(rng), "en", rng.choice(["web", "", None]), 0)
            for n in range(30)
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_timestamp(rng: Random):
    return at(
        6 * rng.choice([rng.randrange(10), rng.randrange(110)]),
        rng.choice([0, 0, 0, 1, -1]),
    )


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " ", "\t\x01\n", " "])
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randint(1, 12))
    )


def _random_captures(rng: Random, max_rows: int) -> list[dict]:
    def random_post_id() -> str:
        return rng.choice(["hot", f"p{rng.randrange(120)}", f"p{rng.randrange(120)}"])

    return [
        {
            "post_id": post_id,
            "fetched_at": fetched_at,
            "feed_url": rng.choice(URLS),
            "created_at": rng.choice(
                [None, *(_random_timestamp(rng) for _ in range(6))]
            ),
            "author": rng.choice([None, "", "ann", "Ann", "bo"]),
            "title": _random_text(rng),
            "selftext": _random_text(rng),
            "score": rng.choice([None, -3, 0, 1, 2, 2**31 - 1]),
            "crosspost_of": rng.choice(
                [None, random_post_id(), random_post_id(), post_id]
            ),
        }
        for post_id, fetched_at in dict.fromkeys(
            (random_post_id(), _random_timestamp(rng)) for _ in range(max_rows)
        )
    ]


def _random_child(rng: Random):
    if rng.random() < 0.15:
        malformed = [
            None,
            3,
            [],
            {},
            {"data": "gone"},
            {"data": {"title": "x"}},
            {"data": {"Title": "x", "selftext": "y"}},
        ]
        return rng.choice(
            [
                *malformed,
                json.dumps(child("Alder")),
                [child("Alder")],
                child({"a": 1}),
                child("x", True),
            ]
        )
    post_id = rng.choice(
        [None, 5, "", "hot", *(f"p{rng.randrange(115, 125)}" for _ in range(6))]
    )
    return child(
        _random_text(rng),
        rng.choice([_random_text(rng), _random_text(rng), -12]),
        id=post_id,
    )


def _random_fetch(rng: Random, fetch_id: int) -> tuple:
    valid_json = listing_json(*(_random_child(rng) for _ in range(rng.randrange(7))))
    invalid_bodies = [
        "",
        " ",
        "null",
        "[]",
        "{}",
        "<html>",
        '{"data": 1}',
        valid_json[:-3],
    ]
    non_array_listings = [
        json.dumps({"data": {"children": value}})
        for value in (None, "[]", 0, {"a": child("Alder")})
    ]
    body = rng.choices(
        [valid_json, None, rng.choice(invalid_bodies + non_array_listings)], [5, 4, 2]
    )[0]
    url = rng.choice([*URLS, f"feed{rng.randrange(12)}", f"feed{rng.randrange(12)}"])
    return fetch_id, url, _random_timestamp(rng), rng.choice([200, 500, None]), body


def _random_subscription_document(rng: Random) -> str | None:
    def random_subscription():
        name = rng.choice(["n", "n", "it's", " %s\t", 4, "", "\n", None, True])
        url = rng.choice(
            [*URLS, *(f"feed{n}" for n in range(10)), " hot\n", 7, "never", "", ["a"]]
        )
        malformed = rng.choice(
            [None, 1, "x", [], {"Name": "n", "URL": "a"}, '{"name": "n", "url": "a"}']
        )
        return rng.choices([{"name": name, "url": url}, malformed], [9, 1])[0]

    valid_json = json.dumps([random_subscription() for _ in range(rng.randrange(9))])
    return rng.choices(
        [valid_json, rng.choice([None, "", "null", "{}", '"[]"', valid_json[:-1]])],
        [3, 1],
    )[0]


def _random_dictionary_line(rng: Random) -> str:
    template = rng.choice(
        ["{}", "{}", "{}", " {}\t", "\x01{}", "# {}", " #{}", "{} # x", ""]
    )
    return template.format(rng.choice(NAMES))


def _random_dictionary_files(rng: Random) -> list[tuple]:
    def random_file_content() -> str:
        return "".join(
            _random_dictionary_line(rng) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(12)
        ) + _random_dictionary_line(rng)

    valid_files = [
        (folder, name, random_file_content())
        for folder in ("dict/current", "dict/next")
        for name in DICTIONARY_FILES
    ]
    edge_case_files = [
        ("../a [b]*", "people.txt", None),
        ("../a [b]*", "places.txt", random_file_content()),
        ("", "people.txt", ""),
    ]
    return [
        *valid_files,
        *edge_case_files,
        ("dict/current", "Places.txt", "it"),
        ("dict/stray", "notes.md", "it"),
    ]


def _random_entry_values(rng: Random) -> tuple:
    return rng.choice(TYPE_LABELS), rng.choice(
        [None, "It", "It", *(_random_dictionary_line(rng) for _ in range(7))]
    )


def _random_edit(rng: Random, edit_id: int) -> tuple:
    entry_id = rng.choice([0, rng.randrange(70), rng.randrange(70)])
    operation = rng.choice(["put", "put", "put", "delete", "PUT", None])
    return (
        edit_id,
        entry_id,
        _random_timestamp(rng),
        operation,
        *_random_entry_values(rng),
    )
