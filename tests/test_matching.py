"""Tests for filtering, matching, counting and ranking, using inputs that are easy to verify by hand."""

from random import Random

import pytest

from namewatch.operators import counting, curation, phrases, reports
from namewatch.operators.matching import detections
from namewatch.operators.posts import compute_feed_post_statistics, filter_valid_posts
from tests.support.builders import make_dictionary, make_df, post, rows

COUNTS_SCHEMA = "entity_type string, entity_name string, n bigint"


def make_posts_df(spark, *texts: str):
    return make_df(
        spark, "posts", [post(str(index), text) for index, text in enumerate(texts)]
    )


def test_post_filter_keeps_whitespace_title_and_drops_whitespace_body(spark):
    cases = [
        ("", "x"),
        (None, "x"),
        ("t", None),
        ("t", " \t\n"),
        ("  ", "x"),
        ("t", "\u00a0"),
    ]
    posts = make_df(spark, "title string, selftext string", cases)
    assert rows(filter_valid_posts(posts)) == [("  ", "x"), ("t", "\u00a0")]


def test_mean_length_rounds_down_and_is_zero_without_valid_posts(spark):
    posts = [
        post("a", "xx", title="t"),
        post("b", "x😀", title="t"),
        post("c", "", feed_url="silent"),
    ]
    statistics = compute_feed_post_statistics(make_df(spark, "posts", posts))
    assert rows(statistics, "feed_url", "total_chars", "avg_chars") == [
        ("f", 7, 3),
        ("silent", 0, 0),
    ]


def test_matches_only_whole_tokens_once_per_post(spark):
    posts = make_posts_df(
        spark,
        "Alder, alder ALDER birchwood",
        "an alder.",
        "C++\tbirch\u00a0tree",
        "Old Town",
    )
    dictionary = make_dictionary(
        spark, "Alder", "Birch", "Birchwood", "C++", "Old Town"
    )
    matches = detections(posts, dictionary, "post_id")
    assert rows(matches, "post_id", "entity_name") == [
        ("0", "Alder"),
        ("0", "Birchwood"),
        ("2", "C++"),
    ]


def test_long_text_is_fully_scanned_and_matches_are_deduplicated(spark):
    posts = make_posts_df(spark, "alder filler " * 50_000 + "birch")
    assert rows(
        detections(posts, make_dictionary(spark, "Alder", "Birch")), "entity_name"
    ) == [("Alder",), ("Birch",)]


def test_counts_include_duplicate_entries_and_type_and_case_variants(spark):
    dictionary = make_dictionary(
        spark, "Alder", "Alder", "ALDER", ("University", "Alder")
    )
    counts = counting.count_entities(
        make_posts_df(spark, "alder", "alder alder"), dictionary
    )
    assert rows(counts) == [
        ("Place", "ALDER", 2),
        ("Place", "Alder", 4),
        ("University", "Alder", 2),
    ]


def test_ranking_breaks_ties_by_type_then_utf16_name_order(spark):
    counts = [
        ("Place", "Ａ", 1),
        ("Place", "😀", 1),
        ("Person", "z", 1),
        ("Place", "b", 5),
    ]
    ranking = reports.build_ranking_report(
        make_df(spark, COUNTS_SCHEMA, counts),
        make_dictionary(spark, *(row[:2] for row in counts)),
    )
    assert rows(ranking, "rank", "line") == [
        (1, "[Place] b: 5 apariciones"),
        (2, "[Person] z: 1 apariciones"),
        (3, "[Place] 😀: 1 apariciones"),
        (4, "[Place] Ａ: 1 apariciones"),
    ]


def test_top_k_report_limits_rows_and_requires_positive_k(spark):
    counts = make_df(spark, COUNTS_SCHEMA, [("Place", "a", 2), ("Place", "b", 2)])
    assert rows(reports.build_top_k_report(counts, 1), "line") == [
        ("[Type=Place] a: 2 apariciones",)
    ]
    assert reports.build_top_k_report(counts).count() == 2
    with pytest.raises(ValueError, match="must be positive"):
        reports.build_top_k_report(counts, 0)


def test_type_report_does_not_roll_up_subtypes_into_parent_type(spark):
    report = reports.build_type_report(
        make_df(spark, COUNTS_SCHEMA, [("University", "a", 2), ("Place", "b", 1)])
    )
    assert [row[1:] for row in rows(report)] == [
        ("total", 3),
        ("Person", 0),
        ("Organization", 0),
        ("University", 2),
        ("Place", 1),
        ("Technology", 0),
        ("ProgrammingLanguage", 0),
    ]


def test_whole_words_match_next_to_punctuation_but_not_across_title_and_body(spark):
    posts = [post("a", "(old\n town), c++!"), post("b", "town old_town", title="Old")]
    counts = phrases.count_whole_words(
        make_df(spark, "posts", posts),
        make_dictionary(spark, "Old Town", "Town", "C++"),
    )
    assert rows(counts, "entity_name", "n", "n_token") == [
        ("C++", 1, 0),
        ("Old Town", 1, 0),
        ("Town", 2, 1),
    ]


def test_longest_spans_match_sequential_scan_on_long_text(spark):
    names = ["a", "a b", "b a a", "b b", "c a b c"]
    words = Random(1).choices("abc", k=30_000)
    expected, start = [], 0
    while start < len(words):
        lookahead = " ".join(words[start : start + 4])
        longest_match = max(
            (name for name in names if lookahead.startswith(name)), key=len, default=""
        )
        if longest_match:
            expected.append((start, longest_match))
        start += longest_match.count(" ") + 1
    spans = phrases.find_longest_spans(
        make_posts_df(spark, " ".join(words)), make_dictionary(spark, *names)
    )
    assert rows(spans, "start_token", "name") == expected


def test_misspellings_allow_one_code_point_edit_but_no_transposition(spark):
    posts = make_posts_df(
        spark, "junper juniperr júniper jnuiper juniper junipers juniper2 aldr"
    )
    misspellings = curation.find_misspellings(
        posts, make_dictionary(spark, "Juniper", "Junipers", "Alder")
    )
    assert rows(misspellings, "word", "name") == [
        ("juniperr", "juniper"),
        ("juniperr", "junipers"),
        ("junper", "juniper"),
        ("júniper", "juniper"),
    ]


def test_acronym_matching_common_word_is_flagged(spark):
    posts = make_posts_df(spark, *["it it it IT Alder Alder alder sed sed sed"] * 4)
    flagged_entries = curation.find_common_word_entries(
        posts, make_dictionary(spark, "IT", "It", "Alder", "sed")
    )
    assert rows(flagged_entries) == [("it", 2, 16, 12)]


def test_dictionary_accuracy_counts_false_positives_and_false_negatives(spark):
    label_rows = [
        ("Alder", "Place"),
        ("alder", "NotEntity"),
        ("Old Town", "Place"),
        ("Ann", "Person"),
        ("Alder", None),
    ]
    labels = make_df(spark, "mention string, true_type string", label_rows)
    accuracy = curation.evaluate_dictionary_accuracy(
        labels, make_dictionary(spark, "Alder", "Alder", "Old Town")
    )
    assert rows(accuracy) == [
        ("Person", 1, 0, 0, None, 0.0),
        ("Place", 2, 2, 1, 0.5, 0.5),
    ]
