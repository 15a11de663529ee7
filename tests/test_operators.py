"""Test joins, ordering and merges against brute force on the code paths for large, skewed data."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from puzzleshelf.operators import checks, ordering
from puzzleshelf.operators.skew import find_hot_keys, lookup
from tests.helpers import executed_plan, create_df, collect_sorted


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    keys = [7] * 60 + [None] * 30 + [99] * 30 + list(range(20))
    df = create_df(spark, "id bigint, key int", enumerate(keys))
    lookup_df = create_df(
        spark, "key bigint, name string", [(k, f"n{k}") for k in (None, *range(10))]
    )
    salted_df = lookup(df, lookup_df, ["key"], how, spread_by=["id"])
    assert "_piece" in executed_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, as_if_large, configure):
    configure(
        {"spark.puzzleshelf.hotKeyRows": "10000", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(150_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert len(find_hot_keys(df, ["key"]).pieces_by_hash) == 1
    joined_df = lookup(df, df.select("key").distinct(), ["key"], spread_by=["id"])
    partition_sizes = [
        n for _, n in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 150_000 / 6


@pytest.mark.parametrize("size", [0, 3, 500])
def test_positions_follow_global_sort_order(spark, as_if_large, size):
    rows = [(i, i * 7 % 5) for i in range(size)]
    df = create_df(spark, "id int, value int", rows)
    result_df = ordering.with_position(df, [desc("value"), "id"], "position")
    expected = enumerate(sorted(rows, key=lambda row: (-row[1], row[0])), 1)
    assert collect_sorted(result_df, "position", "id", "value") == [
        (n, *row) for n, row in expected
    ]


def test_sequence_columns_span_partitions_of_hot_keys(spark, as_if_large):
    groups = ["hot"] * 150 + [None] * 80 + [f"g{i // 3}" for i in range(90)]
    steps = random.Random(0).sample(range(1000), len(groups))
    rows = [
        (group, step, f"v{step}" if step % 4 else None)
        for group, step in zip(groups, steps)
    ]
    df = create_df(spark, "name string, step int, note string", rows)
    assert len(find_hot_keys(df, ["name"]).pieces_by_hash) == 2
    expected = {}
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        records = [
            {"step": step, "note": note}
            for step, note in sorted(row[1:] for row in group_rows)
        ]
        padded = [None, *records, None]
        for position, record in enumerate(records, 1):
            expected[record["step"]] = (
                position,
                padded[position - 1],
                padded[position + 1],
            )
    result_df = ordering.with_sequence_columns(df, ["name"], ["step"], ["note"])
    assert collect_sorted(result_df, "step", "place", "previous", "following") == [
        (step, *expected[step]) for step in sorted(expected)
    ]


@pytest.mark.parametrize("k", [3, 1201])
def test_top_k_applies_partial_limit_before_final_shuffle(spark, k):
    df = spark.range(5000).selectExpr("id", "id < 2 AS is_small")
    top_df = ordering.top_k(df, ["is_small"], [desc("id")], k)
    assert "Partial" in executed_plan(top_df) or "xxhash64" in executed_plan(top_df)
    assert collect_sorted(top_df, "is_small", "place", "id") == [
        *((False, rank, 5000 - rank) for rank in range(1, k + 1)),
        *((True, 1, 1), (True, 2, 0)),
    ]


def test_fingerprint_detects_value_changes_and_ignores_row_order(spark):
    def fingerprint(*rows) -> tuple:
        df = create_df(spark, "a string, b string, c array<string>", rows)
        totals_df = df.agg(*checks.totals_aggregates(checks.row_hash(df)))
        return collect_sorted(totals_df.select("n_rows", checks.fingerprint()))[0]

    row_a = ("x", None, ["p", "q"])
    row_b = ("y", "z", None)
    assert fingerprint(row_a, row_b) == fingerprint(row_b, row_a)
    fingerprints = [
        *(
            fingerprint(),
            fingerprint(row_a),
            fingerprint(row_a, row_b),
            fingerprint(row_a, row_a),
            fingerprint(row_b, row_b),
        ),
        *(
            fingerprint(("x", "", ["p", "q"])),
            fingerprint((None, "x", ["p", "q"])),
            fingerprint(("x", None, ["pq"])),
        ),
    ]
    assert len(set(fingerprints)) == len(fingerprints)


def test_row_hash_detects_values_moved_between_arrays_or_struct_fields(spark):
    rows = [
        (["p", "q"], ["r"], ("x", None)),
        (["p"], ["q", "r"], ("x", None)),
        (["p"], ["q", "r"], (None, "x")),
        ([], None, (None, None)),
        (None, [], (None, None)),
        (None, [], None),
    ]
    df = create_df(
        spark, "a array<string>, b array<string>, c struct<d: string, e: string>", rows
    )
    assert df.select(checks.row_hash(df)).distinct().count() == len(rows)


def test_profiles_text_columns(spark):
    rows = [
        ("b ", None),
        ("b ", ""),
        ("a", None),
        ("a", None),
        ("😀😀😀", None),
        ("", None),
    ]
    df = create_df(spark, "x string, y string", rows)
    assert collect_sorted(checks.profile_text_columns(df, ["x", "y"])) == [
        ("x", 0, 1, 2, 3, 3, "a", 2),
        ("y", 5, 1, 0, 0, 0, None, 0),
    ]
    assert collect_sorted(checks.profile_text_columns(df.limit(0), ["x"])) == [
        ("x", 0, 0, 0, 0, 0, None, 0)
    ]
