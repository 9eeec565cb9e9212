from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from namewatch.llm import posting_join, queries, queries_sql
from namewatch.llm.batches import map_groups
from namewatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from namewatch.llm.shingles import MinHash
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support.builders import rows
from tests.support.comparison import assert_same_table


def replace_random_words(original: list[str], n_edits: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            Random(seed).sample(range(len(original)), n_edits),
            words(("edit", seed), n_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def brute_force_components(texts: list[list[str]]) -> list[int]:
    shingle_sets = [
        {tuple(text[start : start + 5]) for start in range(max(len(text) - 4, 1))}
        for text in texts
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 10 * len(shingle_sets[i] & shingle_sets[j]) >= 8 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def test_sample_matches_sql(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(
        actual, run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    )


def test_transitive_matches_and_near_misses_across_blocks_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(posting_join, "BLOCK_SHINGLES", 5 * posting_join.LEAST_WEIGHT)
    chain = [words("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(words("crowd", 150), 1 + seed % 4, seed)
        for seed in range(100, 170)
    ]
    texts = (
        chain
        + variants
        + [
            replace_random_words(text, 2, 500 + seed)
            for seed, text in enumerate(variants[:20])
        ]
    )
    Random(1).shuffle(texts)
    expected = brute_force_components(texts)
    assert 10 < len(set(expected)) < 60
    result = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert rows(result, "doc_id", "component_id") == list(enumerate(expected))


def test_shuffle_volume_is_bounded_for_many_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def map_groups_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(posting_join, "BLOCK_SHINGLES", 20 * posting_join.LEAST_WEIGHT)
    monkeypatch.setattr(posting_join, "map_groups", map_groups_spy)
    original = words("original", 150)
    texts = [
        replace_random_words(original, 1 + seed % 8, seed) for seed in range(600)
    ] + [original]
    result = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert rows(result, "doc_id", "component_id") == list(
        enumerate(brute_force_components(texts))
    )
    assert sum(shuffled_row_counts) < 2 * len(texts)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    boundary_words = words("border", 104)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One  TWO"),
        (4, "One  TWO"),
        (5, "\x0bone\rtwo "),
        (None, "one two"),
        (6, "one\xa0two"),
        (7, "É"),
        (8, "é"),
        (None, "alone"),
        (9, long_text),
        (10, long_text + " more"),
        (9, "other text"),
        (11, " ".join(boundary_words)),
        (12, " ".join(boundary_words[:84])),
        (13, " ".join(boundary_words[21:])),
        (14, "a " * 99),
    ]
    docs = with_clashing_columns(documents(spark, edge_cases))
    assert rows(find_near_duplicates(docs)) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
        (9, 199_996, 9, True),
        (10, 199_997, 9, False),
        (11, 100, 11, True),
        (12, 80, 11, False),
        (13, 79, 13, True),
        (14, 1, 14, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows(deduplicated, "doc_id", "key") == [
        (n, "mine") for n in (None, 1, 2, 3, 4, 6, 7, 8, 9, 9, 11, 13, 14)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_collisions_follow_binomial_distribution():
    minhash = MinHash()
    texts = [
        " ".join(words(seed, 104)[part])
        for seed in range(1500)
        for part in (slice(94), slice(10, None))
    ]
    signatures = np.stack(
        list(map(minhash.signature, minhash.shingles(pa.array(texts))))
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= minhash.matches


@pytest.mark.parametrize("threshold", [0, 0.05, 1.1])
def test_minhash_rejects_unsupported_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold)
