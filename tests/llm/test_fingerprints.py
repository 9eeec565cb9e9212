from collections import Counter

import pytest
from pyspark.sql import functions as F

from namewatch.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words
from tests.support.builders import executed_plan, rows

# Term frequencies for pairs of texts. Most pairs have the same word set, so unweighted MinHash would treat them as equal.
WEIGHT_PAIRS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1, 9], [9, 1]),
    ([1], [2]),
    ([3, 2, 1, 1], [2, 3, 1, 5]),
    ([400, 1, 1], [100, 1, 30]),
    ([1] * 150 + [40], [2] * 150 + [5]),
]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    texts = [
        (
            2 * case + side,
            " ".join(Counter(dict(zip(words(case, len(weights)), weights))).elements()),
        )
        for case, pair in enumerate(WEIGHT_PAIRS)
        for side, weights in enumerate(pair)
    ]
    fingerprints = fingerprint_documents(documents(spark, texts), samples=8192)
    similarities = fingerprints.groupBy(F.floor(F.col("doc_id") / 2)).agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    expected = [sum(map(min, *pair)) / sum(map(max, *pair)) for pair in WEIGHT_PAIRS]
    assert [rate for _, rate in rows(similarities)] == pytest.approx(expected, abs=0.02)


def test_fingerprints_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b A a"),
        (4, "b A a"),
        (None, "a b\ta"),
        (4, "a b"),
        (5, long_text),
        (6, long_text + " " + generate_text("tail", 100_000)),
    ]
    result = fingerprint_documents(
        with_clashing_columns(documents(spark, edge_cases)).repartition(3)
    )
    assert "Python" not in executed_plan(result)
    actual = rows(result)
    assert [doc_id for doc_id, _ in actual] == [None, 1, 2, 3, 4, 4, 5, 6]
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    assert sorted(Counter(fingerprint for _, fingerprint in actual).values()) == [
        1,
        1,
        1,
        2,
        3,
    ]


def test_key_columns_can_share_names_with_intermediate_columns(spark):
    docs = with_clashing_columns(documents(spark, [(1, "a")]))
    assert rows(fingerprint_documents(docs, ["weight", "key"]).drop("fingerprint")) == [
        ("mine", "mine")
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
