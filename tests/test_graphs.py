"""Test graph algorithms against Python reference implementations on graphs with long paths, cycles and hubs."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from namewatch.graph.chains import resolve_roots
from namewatch.graph.communities import find_communities, find_name_communities
from namewatch.graph.components import connected_components
from namewatch.graph.names import NameGraph
from namewatch.operators.cooccurrence import (
    Baskets,
    mine_association_rules,
    count_pairs,
)
from namewatch.plans.joins import Lookup
from tests.support.builders import make_dictionary, executed_plan, make_df, post, rows


def walk_to_root(parents: dict, start: int) -> tuple:
    path = [start]
    while parents[path[-1]] in parents:
        parent = parents[path[-1]]
        if parent in path:
            return start, min(path[path.index(parent) :]), None, "loop"
        path.append(parent)
    return (
        start,
        path[-1],
        len(path) - 1,
        "ok" if parents[path[-1]] is None else "dangling",
    )


def test_resolve_roots_matches_reference_traversal(spark):
    rng = Random(1)
    ids = rng.sample(range(1000), 1000)
    parents = dict(pairwise(ids))
    parents |= {
        ids[299]: None,
        ids[399]: -1,
        ids[699]: ids[636],
        ids[730]: ids[730],
        ids[759]: ids[757],
    }
    parents |= {node: rng.choice(ids) for node in ids[760:]}
    roots_df = resolve_roots(
        make_df(spark, "id bigint, parent bigint", parents.items())
    )
    assert rows(roots_df) == [walk_to_root(parents, node) for node in range(1000)]


def test_pair_counts_are_exact_for_large_baskets(spark):
    rng = Random(1)
    names = [f"n{i}" for i in range(400)]
    baskets = [sorted(rng.sample(names, size)) for size in (400, 300, 150, *[9] * 60)]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    mentions = [(str(i), name) for i, basket in enumerate(baskets) for name in basket]
    pairs_df = count_pairs(make_df(spark, "post_id string, name string", mentions))
    assert rows(pairs_df) == sorted((*pair, n) for pair, n in counts.items() if n >= 2)


def test_association_rules_are_exact_for_mixed_basket_sizes(spark, as_if_large):
    rng = Random(1)
    names = [f"n{i:02d}" for i in range(12)]
    baskets = [sorted(rng.sample(names, size)) for size in (12, 12, 9, 7, *[4] * 20)]
    counts = Counter(triple for basket in baskets for triple in combinations(basket, 3))
    posts_df = make_df(
        spark,
        "posts",
        [post(str(i), " ".join(basket)) for i, basket in enumerate(baskets)],
    )
    rules_df = mine_association_rules(
        Baskets(posts_df, make_dictionary(spark, *names)),
        premises_per_case=len(baskets),
    )
    actual = {
        (*antecedent.split(), consequent): n
        for antecedent, consequent, n in rows(
            rules_df, "premise", "conclusion", "n_all"
        )
    }
    assert [actual.get(triple) for triple in counts] == [
        n if n >= 3 else None for n in counts.values()
    ]


def test_count_pairs_rejects_min_posts_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        count_pairs(make_df(spark, "post_id string, name string", []), min_posts=1)


def test_connected_components_handles_long_paths(spark):
    names = [f"n{i}" for i in Random(1).sample(range(120), 120)]
    paths = [names[:100], names[100:]]
    edges_df = make_df(
        spark,
        "low string, high string",
        [sorted(edge) for path in paths for edge in pairwise(path)],
    )
    components_df = connected_components(
        edges_df, Lookup(make_df(spark, "name string", zip(names)), "name")
    )
    assert rows(components_df) == sorted(
        (name, min(path)) for path in paths for name in path if name != min(path)
    )


def test_detects_communities_despite_hub_linked_to_all_nodes(spark):
    cliques = [{f"{prefix}{i}" for i in range(6)} for prefix in "abc"]
    pairs = [(*pair, 5) for names in cliques for pair in combinations(sorted(names), 2)]
    pairs += [(name, "the", 3) for names in cliques for name in names]
    communities_df = find_communities(
        NameGraph(make_df(spark, "name_a string, name_b string, n_both bigint", pairs))
    )
    communities = {}
    for name, community in rows(
        communities_df.filter("name <> 'the'"), "name", "community"
    ):
        communities.setdefault(community, set()).add(name)
    assert list(communities.values()) == cliques


def test_relabel_uses_sort_merge_join_for_large_graphs(spark):
    pairs = [(f"a{i}", f"b{i}", 2) for i in range(6000)]
    graph = NameGraph(
        make_df(spark, "name_a string, name_b string, n_both bigint", pairs)
    )
    relabelled_df = graph.relabel(
        graph.links, "neighbour", graph.nodes.table.select("node", "name")
    )
    assert "SortMergeJoin [neighbour" in executed_plan(relabelled_df)
    assert rows(relabelled_df, "neighbour") == sorted(
        (name,) for pair in pairs for name in pair[:2]
    )


def test_communities_match_with_and_without_broadcast(spark, monkeypatch):
    texts = (
        ["ash beech oak"] * 6 + ["cod dace"] * 7 + ["oak cod"] * 2 + ["ash elm", "lone"]
    )
    posts_df = make_df(
        spark, "posts", [post(str(i), text) for i, text in enumerate(texts)]
    )
    baskets = Baskets(posts_df, make_dictionary(spark, *set(" ".join(texts).split())))
    expected = rows(find_name_communities(baskets))
    monkeypatch.setattr("namewatch.graph.names.BROADCAST_NAMES", 0)
    assert rows(find_name_communities(baskets)) == expected


def test_groups_frequent_and_rare_names_by_topic_despite_hub_node(spark):
    texts = (
        ["it ash beech oak"] * 60
        + ["it cod dace"] * 70
        + ["it gull hawk"] * 70
        + ["it ash elm", "lone"]
    )
    posts_df = make_df(
        spark, "posts", [post(str(i), text) for i, text in enumerate(texts)]
    )
    communities_df = find_name_communities(
        Baskets(posts_df, make_dictionary(spark, *set(" ".join(texts).split())))
    )
    communities = {}
    for name, community in rows(communities_df, "name", "community"):
        communities.setdefault(community, set()).add(name)
    assert [names - {"it"} for names in communities.values()] == [
        {"ash", "beech", "oak", "elm"},
        {"cod", "dace"},
        {"gull", "hawk"},
        {"lone"},
    ]
    assert any("it" in names for names in communities.values())
