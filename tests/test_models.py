"""Tests for the ML models, using held-out sample data, brute-force baselines and small synthetic cases."""

from collections import Counter, defaultdict
from random import Random
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from namewatch.learning import contexts, feeds, recommender, vectors
from namewatch.operators.counting import count_entities
from namewatch.operators.dictionary import Dictionary
from namewatch.plans.joins import BROADCAST_LIMIT_SETTING
from namewatch.plans.lineage import materialize
from namewatch.queries import data
from namewatch.queries.data_sql import matching_ctes
from namewatch.storage.store import Store
from tests.support.builders import make_dictionary, make_df, post, rows
from tests.support.comparison import run_sql

LABELED_EXAMPLES = [
    ("we travelled to", "Avon", "by train", "Place"),
    ("we talked with", "Bree", "who laughed", "Person"),
    ("we felled an", "elm", "for firewood", "NotEntity"),
]


def make_mention_labels_df(spark, *extra_rows: tuple):
    base_rows = [
        (index, *example) for index, example in enumerate(LABELED_EXAMPLES * 10)
    ]
    return make_df(spark, "mention_labels", [*base_rows, *extra_rows])


def held_out_accuracy(predictions: list[tuple]) -> float:
    return mean(
        label == predicted
        for _, split, label, predicted in predictions
        if split == "test"
    )


@pytest.fixture(scope="module")
def feed_vectors(large_sample_dir) -> pd.DataFrame:
    sql = f"WITH {matching_ctes()} SELECT feed_url, name, count(DISTINCT post_id) AS n FROM mentions GROUP BY ALL"
    mention_counts = run_sql(sql, large_sample_dir).to_pandas()
    count_matrix = mention_counts.pivot(
        index="feed_url", columns="name", values="n"
    ).fillna(0)
    return count_matrix.div(np.linalg.norm(count_matrix, axis=1), axis=0)


def test_bootstrapping_recovers_held_out_names(spark, large_sample_dir):
    entities = data.entities(spark, large_sample_dir).table
    posts = data.posts(spark, large_sample_dir)
    is_held_out = F.xxhash64("name") % 5 == 0
    new_entries = contexts.expand_dictionary(
        posts, Dictionary(entities.where(~is_held_out))
    )
    expected_entities = count_entities(
        posts, Dictionary(entities.where(is_held_out))
    ).where("n >= 5")
    predicted_types = dict(rows(new_entries, "name", "entity_type"))
    true_types = defaultdict(set)
    for name, entity_type in rows(expected_entities, "entity_name", "entity_type"):
        true_types[name.lower()].add(entity_type)
    assert mean(name in predicted_types for name in true_types) >= 0.8
    assert (
        mean(
            predicted_types[name] in true_types[name]
            for name in true_types
            if name in predicted_types
        )
        >= 0.9
    )
    assert new_entries.select("iteration").distinct().count() >= 3


def test_bootstrapping_uses_discovered_names_as_seeds(spark):
    seed_names = ["Ash", "Beech", "Cedar"]
    first_round_names = ["Damson", "Elm", "Fir"]
    second_round_names = ["Gum"]
    texts = [f"to {name} by" for name in seed_names + first_round_names]
    texts += [f"near {name} harbour" for name in first_round_names + second_round_names]
    posts = make_df(
        spark,
        "posts",
        [post(str(n), text, title=str(n)) for n, text in enumerate(texts)],
    )
    new_entries = contexts.expand_dictionary(posts, make_dictionary(spark, *seed_names))
    assert rows(new_entries, "name", "entity_type", "iteration") == [
        ("damson", "Place", 1),
        ("elm", "Place", 1),
        ("fir", "Place", 1),
        ("gum", "Place", 2),
    ]


def test_nearest_neighbours_match_brute_force_and_mostly_share_entity_type(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(vectors, "TILE_ROWS", 40)
    dictionary = data.entities(spark, sample_dir)
    neighbours = rows(
        contexts.find_similar_names(data.posts(spark, sample_dir), dictionary, tmp_path)
    )

    name_vectors = rows(Store(spark, tmp_path).read("name_vectors"))
    matrix = (
        pd.DataFrame(
            dict(zip(dimensions, weights)) for _, dimensions, weights in name_vectors
        )
        .fillna(0)
        .values
    )
    expected_similarities = -np.sort(np.eye(len(name_vectors)) * 2 - matrix @ matrix.T)[
        :, :5
    ]
    assert [row[3] for row in neighbours] == pytest.approx(
        expected_similarities.ravel()
    )

    types = defaultdict(set)
    for name, entity_type in rows(dictionary.table, "name", "entity_type"):
        types[name].add(entity_type)
    assert (
        mean(
            bool(types[name] & types[neighbour]) for name, _, neighbour, _ in neighbours
        )
        >= 0.5
    )


def test_approximate_neighbours_are_close_to_exact_with_100_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 30)
    rng = np.random.default_rng(1)
    topics = rng.dirichlet(np.full(600, 0.05), 40)
    counts = np.array(
        [
            rng.multinomial(25, topics[rng.choice(40, 2)].mean(axis=0))
            for _ in range(3000)
        ]
    )
    nonzero_entries = [
        (str(row), int(column), int(counts[row, column]))
        for row, column in np.argwhere(counts)
    ]
    counts_df = make_df(spark, "owner string, dimension int, n int", nonzero_entries)
    vectors_df = materialize(
        vectors.build_unit_vectors(counts_df, "owner", F.col("dimension"), F.col("n"))
    )
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    exact_similarity_sum = np.sort(
        unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    )[:, -5:].sum()
    assert (
        sum(row[3] for row in rows(vectors.find_approximate_neighbours(vectors_df, 5)))
        >= 0.97 * exact_similarity_sum
    )


def test_feeds_with_proportional_counts_share_a_cluster(spark):
    texts = {
        "a": ["alder birch"],
        "b": ["alder birch"] * 3,
        "c": ["birch"],
        "silent": ["none"],
    }
    posts = [
        post(f"{feed}{n}", text, feed_url=feed)
        for feed in texts
        for n, text in enumerate(texts[feed])
    ]
    clusters = feeds.cluster_feeds(
        make_df(spark, "posts", posts), make_dictionary(spark, "Alder", "Birch")
    )
    a, b, c = (cluster for _, cluster in rows(clusters, "feed_url", "cluster_no"))
    assert a == b != c


def test_single_file_input_is_repartitioned_before_candidate_generation(
    spark, monkeypatch
):
    monkeypatch.setattr(recommender, "PLACES_PER_TASK", 200)
    urls_by_file = {
        str(n): Random(n).sample([f"feed{feed_id:02d}" for feed_id in range(40)], 5)
        for n in range(400)
    }
    subscriptions = [(file, url) for file, urls in urls_by_file.items() for url in urls]
    subscriptions_df = materialize(
        make_df(spark, "file_path string, url string", subscriptions).coalesce(1)
    )
    actual = rows(
        recommender.recommend_most_popular(subscriptions_df).withColumn(
            "task", F.spark_partition_id()
        )
    )

    popularity = Counter(url for _, url in subscriptions)
    ranked_urls = sorted(popularity, key=lambda url: (-popularity[url], url))
    expected = {
        file: [url for url in ranked_urls if url not in urls][:10]
        for file, urls in sorted(urls_by_file.items())
    }
    assert [row[:3] for row in actual] == [
        (file, *entry) for file in expected for entry in enumerate(expected[file], 1)
    ]
    assert max(Counter(row[3] for row in actual).values()) <= 300


def test_recommendations_are_independent_of_subscription_order(spark):
    url_lists = [
        Random(n).sample([f"subject{n % 3}/{feed_id}" for feed_id in range(40)], 25)
        for n in range(60)
    ]

    def get_recommendations(seed: int) -> list[tuple]:
        shuffled_lists = [
            [*Random(seed).sample(urls[:-1], 24), urls[-1]] for urls in url_lists
        ]
        subscriptions = [
            (str(n), url, pos)
            for n, urls in enumerate(shuffled_lists)
            for pos, url in enumerate(urls)
        ]
        return rows(
            recommender.recommend_and_evaluate(
                make_df(spark, "file_path string, url string, pos int", subscriptions)
            )
        )

    baseline = get_recommendations(1)
    assert baseline == get_recommendations(2)
    assert all(
        url.startswith(f"subject{int(file) % 3}/") for file, _, url, _ in baseline
    )
