from collections import Counter
from hashlib import md5
from itertools import combinations, pairwise

import pytest

from puzzleshelf.operators import communities
from puzzleshelf.operators.graphs import final_labels, find_roots
from puzzleshelf.plans import network, reviews
from tests.helpers import create_df, collect_sorted


def create_setter_credits(spark, teams):
    rows = [
        (puzzle_id, name, None) for puzzle_id, team in enumerate(teams) for name in team
    ]
    return create_df(spark, "puzzle_setter", rows)


def test_identity_resolution_handles_long_chains_cycles_and_shared_aliases(spark):
    chain = [f"n{i:03}" for i in range(200)]
    rows = [(1000 + i // 2, a, b) for i, (a, b) in enumerate(pairwise(chain))]
    rows += [(1, "Ann", "duo"), (1, "Bob", "duo"), (2, "Cy", "Di"), (3, "Di", "Cy")]
    rows += [(4, "Eve", "Eve"), (5, "Fay", ""), (6, "", None)]
    assert collect_sorted(
        network.resolve_identities(create_df(spark, "puzzle_setter", rows))
    ) == [
        ("", "", 1, 1),
        ("Ann", "Ann", 3, 1),
        ("Bob", "Ann", 3, 1),
        ("Cy", "Cy", 2, 2),
        ("Di", "Cy", 2, 2),
        ("Eve", "Eve", 1, 1),
        ("Fay", "Fay", 1, 1),
        ("duo", "Ann", 3, 1),
        *((name, "n000", 200, 100) for name in chain),
    ]


def test_find_roots_maps_forest_nodes_to_their_roots(spark):
    edges_df = create_df(
        spark, "src int, dst int", [*pairwise(range(12)), (20, 21), (22, 21)]
    )
    assert collect_sorted(find_roots(edges_df)) == [
        *((node, 11) for node in range(11)),
        (20, 21),
        (22, 21),
    ]


def test_pagerank_on_star_graph_with_salted_edges(spark, as_if_large):
    teams = [("hub", f"leaf{i}") for i in range(9)] + [("alone",)]
    hub_rank = leaf_rank = 0.1
    for _ in range(network.PAGERANK_ITERATIONS):
        hub_rank, leaf_rank = 0.015 + 0.85 * 9 * leaf_rank, 0.015 + 0.85 * hub_rank / 9
    assert collect_sorted(
        network.compute_setter_pagerank(create_setter_credits(spark, teams))
    ) == [
        ("hub", 9, 9, pytest.approx(hub_rank)),
        *((f"leaf{i}", 1, 1, pytest.approx(leaf_rank)) for i in range(9)),
    ]


def test_communities_linked_by_hub_are_not_merged(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "abcd"]
    teams = [pair for members in cliques for pair in combinations(members, 2)] * 2
    teams += [("a0", name) for members in cliques[1:] for name in members[:3]]
    members_by_community = {}
    for setter, community, *_ in collect_sorted(
        network.detect_setter_communities(create_setter_credits(spark, teams))
    ):
        members_by_community.setdefault(community, []).append(setter)
    assert sorted(members_by_community.values()) == cliques


@pytest.mark.parametrize("kind", ["ordered names", "hashed names", "rising weights"])
def test_long_path_graph_reaches_high_modularity_in_few_passes(
    spark, monkeypatch, kind
):
    def node_name(index: int) -> str:
        return (
            md5(bytes(index)).hexdigest() if kind == "hashed names" else f"{index:05}"
        )

    def final_labels_with_pass_limit(passes):
        assert len(passes) <= 25
        return final_labels(passes)

    forward_edges = [
        (node_name(i), node_name(i + 1), 3000 + i * (kind == "rising weights"))
        for i in range(3000)
    ]
    edges = forward_edges + [(dst, src, weight) for src, dst, weight in forward_edges]
    monkeypatch.setattr(communities, "final_labels", final_labels_with_pass_limit)
    edges_df = create_df(spark, "src string, dst string, weight int", edges)
    labels = dict(collect_sorted(communities.detect_communities(edges_df)))
    volumes = Counter()
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    for src, _, weight in edges:
        volumes[labels[src]] += weight
    total_weight = volumes.total()
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        > 0.95
    )


def test_network_without_collaborators_or_aliases(spark):
    credits_df = create_setter_credits(spark, [("Ann",), ("Ann",)])
    assert collect_sorted(network.resolve_identities(credits_df)) == [
        ("Ann", "Ann", 1, 2)
    ]
    assert (
        collect_sorted(network.compute_setter_pagerank(credits_df))
        == collect_sorted(network.detect_setter_communities(credits_df))
        == []
    )


def test_consensus_counts_votes_per_pair_and_flags_conflicts(spark):
    votes = [
        ("a", "b", "same"),
        ("b", "a", "same"),
        ("a", "b", "different"),
        ("c", "b", "same"),
    ]
    votes += [("a", "c", "different"), ("a", "d", "different"), ("d", "e", None)]
    votes += [("a", "a", "different"), (None, "a", "same")]
    reviews_df = create_df(
        spark, "setter_reviews", [(i, None, *vote) for i, vote in enumerate(votes)]
    )
    assert collect_sorted(reviews.compute_consensus(reviews_df)) == [
        ("a", "b", 2, 1, "same", False),
        ("a", "c", 0, 1, "different", True),
        ("a", "d", 0, 1, "different", False),
        ("b", "c", 1, 0, "same", False),
        ("d", "e", 0, 0, "unsure", False),
    ]
