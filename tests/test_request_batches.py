"""Batched requests return exact results without shuffling a row per (request, block) pair."""

import random
from itertools import combinations

from puzzleshelf.operators import bitmaps
from puzzleshelf.operators.facets import Facet, get_top_values
from tests.helpers import create_df, collect_sorted, work_done


def test_intersections_avoid_shuffling_a_row_per_group_and_block(spark):
    members_df = spark.range(64 * 500).selectExpr("id", "int(id % 32) AS name")
    pairs = list(combinations(range(32), 2))
    groups_df = create_df(
        spark, "pair int, name int", [(n, s) for n, p in enumerate(pairs) for s in p]
    )
    with work_done(spark) as metrics:
        intersections_df = bitmaps.intersect_by_group(
            bitmaps.pack(members_df, "id", ["name"]), groups_df, ["pair"]
        )
        assert collect_sorted(intersections_df) == []
    assert metrics.shuffled_rows < len(pairs) * 500 / 3


def test_intersections_are_exact_across_shards_and_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bitmaps, "_ROWS_PER_SHARD", 20)
    monkeypatch.setattr(bitmaps, "_GROUPS_PER_BATCH", 9)
    rng = random.Random(0)
    sizes = {"a": 3, "b": 40, "c": 500, "d": 1500}
    sets = {
        name: set(rng.sample(range(-900, 900), size)) for name, size in sizes.items()
    }
    groups = [
        names for n in (1, 2, 3) for names in combinations([*sets, "unknown", None], n)
    ]
    members_df = create_df(
        spark, "name string, id bigint", [(s, n) for s in sets for n in sets[s]]
    )
    groups_df = create_df(
        spark, "no int, name string", [(n, s) for n, g in enumerate(groups) for s in g]
    )
    intersections_df = bitmaps.intersect_by_group(
        bitmaps.pack(members_df, "id", ["name"]), groups_df, ["no"]
    )
    assert collect_sorted(bitmaps.unpack(intersections_df, "id")) == [
        (group_id, member)
        for group_id, names in enumerate(groups)
        for member in sorted(
            set.intersection(*(sets.get(name, set()) for name in names))
        )
    ]


def test_top_values_keep_ranks_and_totals_of_full_ranking(spark, as_if_large):
    tags = [(1, [f"t{n}" for n in range(size)]) for size in range(1, 40)]
    tags += [(2, [f"t{n}" for n in range(30)]), (3, list("abcdef")), (3, list("abcd"))]
    df = create_df(spark, "no int, tags array<string>", tags)
    facets = [Facet("Tags", "tags")]
    is_top_or_tied = "place <= 2 OR no = 2 OR (no = 3 AND n_rows = 2)"
    expected_df = get_top_values(df, facets, 20, ["no"]).where(is_top_or_tied)
    assert collect_sorted(
        get_top_values(df, facets, 20, ["no"], leading=2)
    ) == collect_sorted(expected_df)
