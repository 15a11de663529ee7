"""Tests for set, string and vector matching operators against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest

from puzzleshelf.operators.containment import containment_join, set_id
from puzzleshelf.operators.edit_distance import (
    find_one_edit_pairs,
    find_two_edit_candidates,
    find_two_edit_pairs,
)
from puzzleshelf.operators.itemsets import find_frequent_itemsets
from puzzleshelf.operators.neighbours import find_nearest_neighbours
from puzzleshelf.operators.pairs import count_co_occurrences
from puzzleshelf.operators.set_similarity import find_long_candidates, find_similar_sets
from tests.helpers import create_df, collect_sorted

LIST_SCHEMA = "id bigint, items array<string>"


def random_sets(count: int, vocab_size: int, sizes: range) -> list[list[str]]:
    rng = random.Random(count)
    items = ["", *map(str, range(1, vocab_size))]
    return [sorted(rng.sample(items, rng.choice(sizes))) for _ in range(count)]


def test_co_occurrences_include_lists_exceeding_block_size(spark):
    item_lists = [*random_sets(50, 5, range(4)), *random_sets(1, 150, range(150, 151))]
    expected = Counter(
        pair for items in item_lists for pair in product(items, repeat=2)
    )
    counts_df = count_co_occurrences(
        create_df(spark, LIST_SCHEMA, enumerate([*item_lists, None])), "items"
    )
    assert collect_sorted(counts_df) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


@pytest.mark.parametrize("is_large, sizes", [(False, range(9)), (True, range(1, 4))])
def test_containment_join_matches_rows_to_their_subsets(
    spark, request, is_large, sizes
):
    if is_large:
        request.getfixturevalue("as_if_large")
    row_sets = random_sets(80, 9, range(10))
    query_sets = [*random_sets(60, 10, sizes), ["2", "1", "2"], ["1", "2"]]
    queries_df = create_df(
        spark, "request bigint, items array<string>", enumerate(query_sets)
    )
    matches_df = containment_join(
        create_df(spark, LIST_SCHEMA, enumerate(row_sets)), queries_df, "items", "id"
    )
    joined_df = queries_df.withColumn("set_id", set_id("items")).join(
        matches_df, "set_id"
    )
    assert collect_sorted(joined_df, "request", "id") == [
        (i, j)
        for (i, a), (j, b) in product(enumerate(query_sets), enumerate(row_sets))
        if {*a} <= {*b}
    ]


def test_finds_all_one_edit_pairs(spark):
    def is_one_edit_pair(a: str, b: str) -> bool:
        if len(a) == len(b):
            return a < b and sum(x != y for x, y in zip(a, b)) == 1
        return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    names = [
        "".join(letters) for n in range(4) for letters in product("aA é😀", repeat=n)
    ]
    names += ["x" * 700 + "a", "x" * 700 + "b"]
    pairs_df = find_one_edit_pairs(
        create_df(spark, "name string", [(name,) for name in names]), "name"
    )
    expected = sorted(
        pair for pair in product(names, repeat=2) if is_one_edit_pair(*pair)
    )
    assert collect_sorted(pairs_df.selectExpr("a.name AS a", "b.name AS b")) == expected


def test_finds_all_pairs_within_two_edits(spark):
    names = ["".join(letters) for n in range(5) for letters in product("abc", repeat=n)]
    names += [
        f"{prefix}{'xyz' * 200}{suffix}"
        for prefix, suffix in product(["", "a", "ab"], repeat=2)
    ]
    pairs_df = find_two_edit_pairs(create_df(spark, "name string", zip(names)), "name")
    reference_sql = (
        "FROM unnest($1) x(a), unnest($1) y(b) WHERE a < b AND levenshtein(a, b) <= 2"
    )
    assert collect_sorted(pairs_df.selectExpr("a.name AS a", "b.name AS b")) == sorted(
        duckdb.execute(reference_sql, [names]).fetchall()
    )


def test_long_common_prefix_yields_few_candidates_per_name(spark):
    rng = random.Random(0)
    prefix = "The Worshipful Guild of Setters "
    names = {prefix + "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1000)}
    for name, pos in zip(sorted(names), range(40)):
        names |= {f"{name[:pos]}#{name[pos:-1]}", f"{name[1:pos]}{name[pos + 1 :]}"}
        names.add(f"#{name[1:pos]}#{name[pos + 1 :]}")
    candidates_df = find_two_edit_candidates(
        create_df(spark, "name string", zip(names)), "name"
    )
    candidates = set(
        collect_sorted(candidates_df.selectExpr("a.name AS a", "b.name AS b"))
    )
    reference_sql = (
        "FROM unnest($1) x(a), unnest($1) y(b) WHERE a < b AND levenshtein(a, b) <= 2"
    )
    assert set(duckdb.execute(reference_sql, [list(names)]).fetchall()) <= candidates
    assert 100 < len(candidates) < 5 * len(names)


def test_dissimilar_long_sets_yield_few_candidates(spark):
    df = create_df(spark, LIST_SCHEMA, enumerate(random_sets(2000, 240, range(16, 17))))
    assert find_long_candidates(df, Fraction(3, 4), max_short_size=15).count() < 20


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_set_similarity_is_exact_for_short_and_long_sets(spark, threshold):
    samples = [*random_sets(120, 8, range(1, 9)), *random_sets(60, 22, range(10, 23))]
    sets = [set(items) for items in dict.fromkeys(map(tuple, samples))]
    df = create_df(spark, LIST_SCHEMA, enumerate(map(sorted, sets)))
    pairs_df = find_similar_sets(df, "id", "items", threshold)
    assert collect_sorted(pairs_df.selectExpr("a.id AS a", "b.id AS b", "jaccard")) == [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]


@pytest.mark.parametrize("count", [0, 2, 70])
def test_finds_frequent_itemsets_of_every_size(spark, count):
    baskets = random_sets(count, 6, range(1, 7))
    counts = Counter(
        c for items in baskets for n in range(1, 7) for c in combinations(items, n)
    )
    frequent = {
        items: n for items, n in counts.items() if n >= 3 and n * 10 >= count * 3
    }
    itemsets_df = find_frequent_itemsets(
        create_df(spark, LIST_SCHEMA, enumerate(baskets)), "items", 3, Fraction(3, 10)
    )
    assert {
        (tuple(items), n, is_maximal)
        for items, n, is_maximal in collect_sorted(itemsets_df)
    } == {
        (items, n, not any({*items} < {*other} for other in frequent))
        for items, n in frequent.items()
    }


def test_finds_nearest_neighbours_across_many_small_blocks(spark):
    rng = np.random.default_rng(0)
    feature_probs = rng.dirichlet(np.full(60, 0.05), 40)
    counts = np.array([rng.multinomial(12, feature_probs[i % 40]) for i in range(1500)])
    counts[::3] = counts[0]
    sparse_vectors = [
        [(str(f), int(n)) for f, n in enumerate(row) if n] for row in counts
    ]
    df = create_df(
        spark, "id bigint, vector map<string, bigint>", enumerate(sparse_vectors)
    )
    result_pdf = find_nearest_neighbours(
        df, "id", "vector", 5, block_rows=32
    ).toPandas()
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    assert len(result_pdf) == 5 * len(counts)
    assert np.allclose(
        result_pdf["similarity"], cosines[result_pdf["id"], result_pdf["neighbour"]]
    )
    assert (
        np.mean(
            result_pdf["similarity"] >= np.sort(cosines)[result_pdf["id"], -5] - 0.05
        )
        >= 0.9
    )


def test_nearest_neighbours_with_fewer_than_k_rows(spark):
    df = create_df(
        spark, "id string, vector map<string, int>", [("a", {"x": 1}), ("b", {"y": 2})]
    )
    assert collect_sorted(find_nearest_neighbours(df, "id", "vector", 5)) == [
        ("a", 1, "b", 0.0),
        ("b", 1, "a", 0.0),
    ]
    assert collect_sorted(find_nearest_neighbours(df.limit(1), "id", "vector", 5)) == []
