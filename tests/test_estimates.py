"""Tests that approximate results match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date

import pytest

from puzzleshelf.plans import estimates
from puzzleshelf.plans.specs import SUDOKU_PUZZLES
from puzzleshelf.queries import reports
from puzzleshelf.sources.tables import read_base_tables
from tests.helpers import (
    base_tables,
    create_df,
    with_row_numbers,
    puzzle,
    collect_sorted,
    sheet_row,
    sql_rows,
    video,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT subtype, video_year, count(DISTINCT puzzle_id), count(DISTINCT setter),
                  count(DISTINCT video_id)
           FROM listed JOIN constrained USING (puzzle_id) LEFT JOIN puzzle_setter USING (puzzle_id)
           GROUP BY subtype, ROLLUP (video_year)""",
    )
    actual = collect_sorted(reports.approx_facet_sizes(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        errors = [
            (abs(a[column] - b[column]), b[column]) for a, b in zip(actual, expected)
        ]
        assert all(error <= max(0.15 * n, 5) for error, n in errors)
        assert sum(error <= max(0.05 * n, 2) for error, n in errors) >= 0.95 * len(
            errors
        )


def test_sketches_count_empty_strings_but_not_null_setters(spark):
    base = base_tables(
        spark,
        video=[video(""), video("B", video_date=date(2024, 1, 1))],
        puzzle=[puzzle(1, ""), puzzle(2, "B")],
        puzzle_subtype=[(1, "Arrow"), (1, "Arrow"), (2, "Arrow")],
        puzzle_setter=[(1, "", None), (1, "Sam", None)],
    )
    assert collect_sorted(
        estimates.estimate_sizes_from_sketches(estimates.yearly_sketches(base))
    ) == [
        ("Arrow", None, 2, 2, 2),
        ("Arrow", 2023, 1, 2, 1),
        ("Arrow", 2024, 1, 0, 1),
    ]


def test_approx_quantiles_are_observed_lengths_within_rank_error(spark, data_dir):
    lengths_by_subtype = sql_rows(
        data_dir,
        """SELECT subtype, list(length_seconds ORDER BY length_seconds)
           FROM (SELECT DISTINCT subtype, video_id, length_seconds
                 FROM listed JOIN constrained USING (puzzle_id) WHERE length_seconds IS NOT NULL)
           GROUP BY subtype""",
    )
    actual = collect_sorted(reports.approx_length_quantiles(spark, data_dir))
    for (subtype, lengths), (*summary, p50, p90, p99) in zip(
        lengths_by_subtype, actual, strict=True
    ):
        n = len(lengths)
        assert summary == [subtype, n, lengths[0], lengths[-1]]
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect_left(lengths, value) + 1
            max_rank = bisect_right(lengths, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_top_setters_include_all_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        sql_rows(
            data_dir,
            """SELECT setter, count(*) FROM (SELECT unnest(setters) AS setter FROM typed_sheet)
               GROUP BY setter""",
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted(reports.approx_top_setters(spark, data_dir))
    assert {name for name, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, n_credits in actual:
        assert n_credits == total
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_top_setters_when_cardinality_exceeds_sketch_capacity(spark):
    setter_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'at the threshold' "
        "WHEN id % 600 IN (5, 7) THEN 'too rare' ELSE string(id) END AS setter_1"
    )
    blank_exprs = [f"'' AS setter_{slot}" for slot in range(2, 6)]
    sheet_df = spark.range(600_000).selectExpr(setter_expr, *blank_exprs)
    actual = dict(
        collect_sorted(
            estimates.find_most_credited_setters(sheet_df), "setter", "approx_credits"
        )
    )
    assert actual == pytest.approx({"hot": 200_000, "at the threshold": 3000}, abs=600)


def test_top_setters_are_empty_without_credits(spark):
    sheet_df = create_df(
        spark, "sheet_rows", with_row_numbers([sheet_row(1, None, setter_2=None)])
    )
    assert collect_sorted(estimates.find_most_credited_setters(sheet_df)) == []


def test_facet_preview_is_within_tolerance_and_independent_of_row_order(
    spark, data_dir
):
    count_rows = sql_rows(
        data_dir,
        "SELECT facet, facet_value, count(*) FROM sudoku JOIN tags USING (puzzle_id) GROUP BY ALL",
    )
    exact_counts = {(facet, value): n for facet, value, n in count_rows}
    actual = collect_sorted(reports.approx_facet_preview(spark, data_dir))
    assert {key for key, n in exact_counts.items() if n >= 250} <= {
        row[:2] for row in actual
    }
    for facet, value, n_sampled, approx_rows in actual:
        n = exact_counts[facet, value]
        assert 1 <= n_sampled <= n and approx_rows == 10 * n_sampled
        assert abs(approx_rows - n) <= 15 * math.sqrt(n) + 50

    base = read_base_tables(spark, data_dir)
    repartitioned_base = replace(base, puzzle=base.puzzle.repartition(5))
    assert (
        collect_sorted(
            estimates.estimate_facet_counts(repartitioned_base, SUDOKU_PUZZLES)
        )
        == actual
    )
