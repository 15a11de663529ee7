"""Tests for filtering, faceting and pagination on a small table with ties, blanks and nulls."""

from datetime import date

import pytest

from puzzleshelf.operators import facets, paging
from puzzleshelf.operators.facets import Facet, Selection
from puzzleshelf.operators.filters import Filter, FilterError, apply_filters
from puzzleshelf.operators.paging import Sort
from puzzleshelf.plans import requests, saved_filters
from puzzleshelf.plans.browse import BrowseRequest, browse
from puzzleshelf.plans.request_sql import build_request_sql
from puzzleshelf.plans.specs import TableSpec
from puzzleshelf.plans.view import build_wide_view
from tests.helpers import (
    at,
    base_tables,
    executed_plan,
    create_df,
    puzzle,
    collect_sorted,
    values_of,
    video,
)

SCHEMA = "puzzle_id bigint, title string, n bigint, day date, tags array<string>"
ROWS = [
    (1, "Otter 50%_", 10, date(2023, 1, 1), ["a", "b", "a"]),
    (2, "ÉCOLE\\otter", 9, date(2023, 1, 2), ["a", ""]),
    (3, "", 10, None, None),
    (4, None, None, date(2023, 1, 1), ["b", "c"]),
    (5, " ", None, date(2024, 1, 1), ["a"]),
    (6, "two\nlines", 9, None, []),
]
TAGS_FACET = Facet("Tags", "tags")
SPEC = TableSpec("sample", facets=(TAGS_FACET,))


@pytest.fixture
def table(spark):
    return create_df(spark, SCHEMA, ROWS)


def run_as_sql(df, request: BrowseRequest) -> list:
    df.createOrReplaceTempView(SPEC.name)
    return df.sparkSession.sql(*build_request_sql(df, SPEC, request)).collect()


@pytest.mark.parametrize(
    "line, expected",
    [
        (("n", "eq", "10"), [1, 3]),
        (("n", "ne", "10"), [2, 6]),
        (("n", "gt", "9"), [1, 3]),
        (("n", "not_in", "9,-1"), [1, 3]),
        (("day", "gte", "2023-01-02"), [2, 5]),
        (("day", "on_date", "2023-01-01"), [1, 4]),
        (("title", "lt", "a"), [1, 3, 5]),
        (("title", "lte", ""), [3]),
        (("title", "in", ", "), [3, 5]),
        (("title", "contains", "OTTER"), [1, 2]),
        (("title", "contains", "école"), []),
        (("title", "not_contains", "%_"), [2, 3, 5, 6]),
        (("title", "starts_with", "Éc"), [2]),
        (("title", "ends_with", "_"), [1]),
        (("title", "like", "_cole\\%"), [2]),
        (("title", "not_like", "T%S"), [1, 2, 3, 5]),
        (("title", "matches", "[Oo]t+er$"), [2]),
        (("title", "is_null"), [4]),
        (("title", "is_blank"), [3, 4]),
        (("n", "not_blank", "ignored"), [1, 2, 3, 6]),
        (("day", "not_null"), [1, 2, 4, 5]),
        (("tags", "array_has", ""), [2]),
        (("tags", "array_lacks", "a"), [3, 4, 6]),
    ],
)
def test_filters(table, line, expected):
    assert values_of(apply_filters(table, [Filter(*line)]), "puzzle_id") == expected
    sql_result = run_as_sql(table, BrowseRequest(filters=[Filter(*line)]))
    assert [row.puzzle_id for row in sql_result] == expected[::-1]


def test_request_sql_matches_browse_rows_and_order(table):
    request = BrowseRequest(
        filters=[Filter("title", "ne", "' OR 1 = 1 --"), Filter("title", "ne", ":n_1")],
        selections=[Selection("Tags", "a")],
        where=["n = 9 OR n IS DISTINCT FROM 9 -- always"],
        exclude=["n", "day"],
        sort=Sort("n"),
    )
    page_rows = (
        browse(table, SPEC, request).page.select("puzzle_id", "title", "tags").collect()
    )
    assert run_as_sql(table, request) == page_rows and [
        row.puzzle_id for row in page_rows
    ] == [5, 2, 1]
    day_request = BrowseRequest(
        added_facets=["day"], selections=[Selection("day", "2023-01-01")]
    )
    assert [row.puzzle_id for row in run_as_sql(table, day_request)] == [4, 1]


@pytest.mark.parametrize(
    "line",
    [
        ("Title", "is_null"),
        ("title", "sounds_like", "x"),
        ("title", "eq"),
        ("title", "matches", "("),
        ("title", "array_has", "x"),
        ("n", "contains", "1"),
        ("n", "in", "9,x"),
        ("n", "lt", "9" * 19),
        ("day", "eq", "2023-02-30"),
        ("tags", "eq", "a"),
    ],
)
def test_rejects_invalid_filters(table, line):
    with pytest.raises(FilterError):
        apply_filters(table, [Filter(*line)])


def test_facets_sort_numbers_numerically_and_report_truncation(table):
    facet_specs = [TAGS_FACET, Facet("N", "n", unit="minute")]
    values_df = facets.with_labels(
        facets.get_top_values(table, facet_specs, size=3), facet_specs
    )
    assert collect_sorted(
        values_df, "facet", "place", "label", "n_rows", "total_text"
    ) == [
        ("N", 1, "9 minute", 2, "2"),
        ("N", 2, "10 minute", 2, "2"),
        ("Tags", 1, "a", 3, ">3"),
        ("Tags", 2, "b", 2, ">3"),
        ("Tags", 3, "-", 1, ">3"),
    ]
    assert (
        values_of(facets.get_top_values(table, [TAGS_FACET], size=4), "is_truncated")
        == [False] * 4
    )


def test_facet_counts_match_drill_down_row_counts(table):
    facet_specs = [TAGS_FACET, Facet("Day", "day"), Facet("N", "n")]
    for facet, value, n_rows in collect_sorted(facets.count_values(table, facet_specs)):
        assert (
            facets.drill_down(table, facet_specs, [Selection(facet, value)]).count()
            == n_rows
        )


def test_facet_shortlist_and_search(table):
    selections = [Selection("Tags", value) for value in "abcb"]
    values_df = facets.mark_selected(
        facets.get_top_values(table, [TAGS_FACET]), facets.toggle_selections(selections)
    )
    assert values_of(facets.get_shortlist(values_df, size=2), "facet_value") == [
        "a",
        "b",
        "c",
    ]
    for search_term, expected in (
        ("B", [("b", False)]),
        ("", [("", True), ("b", False)]),
        ("a", []),
    ):
        matches_df = facets.search_values(values_df, {"Tags": search_term})
        assert collect_sorted(matches_df, "facet_value", "is_exact") == expected


@pytest.mark.parametrize(
    "sort, key, size, expected",
    [
        (Sort("n"), ["puzzle_id"], 1, [4, 5, 2, 6, 1, 3]),
        (Sort("n", descending=True), ["puzzle_id"], 1, [1, 3, 2, 6, 4, 5]),
        (Sort("puzzle_id", descending=True), ["puzzle_id"], 4, [6, 5, 4, 3, 2, 1]),
        (Sort("day"), ["is_odd", "puzzle_id"], 3, [6, 3, 4, 1, 2, 5]),
        (Sort("tags"), ["puzzle_id"], 3, [3, 6, 5, 2, 1, 4]),
    ],
)
def test_cursor_pagination_matches_global_sort_order(table, sort, key, size, expected):
    table = table.withColumn("is_odd", table.puzzle_id % 2)
    pages = [paging.page(table, sort, key, size)]
    while cursor := paging.next_cursor(pages[-1]):
        pages.append(paging.page(table, sort, key, size, cursor))
    actual = [
        [row[1] for row in collect_sorted(page_df, "place", "puzzle_id")]
        for page_df in pages
    ]
    assert actual == [
        expected[start : start + size] for start in range(0, len(ROWS), size)
    ]


def test_count_facets_and_page_use_same_filtered_rows(table):
    request = BrowseRequest(
        filters=[Filter("day", "not_null")],
        selections=[Selection("Tags", "a")],
        where=["n > 0 OR false"],
        exclude=["n"],
        sort=Sort("n"),
        page_size=1,
    )
    result = browse(table, SPEC, request)
    values_df, page_df = result.facets, result.page
    assert collect_sorted(result.count) == [(2,)]
    assert (
        result.heading()
        == '2 rows where day is not null, Tags contains "a" and n > 0 OR false'
    )
    assert collect_sorted(values_df.where("is_selected"), "facet_value", "n_rows") == [
        ("a", 2)
    ]
    assert (
        collect_sorted(page_df, "puzzle_id", "has_next") == [(2, True)]
        and "n" not in page_df.columns
    )
    unfaceted = browse(table, TableSpec("plain"), BrowseRequest(page_size=2))
    assert collect_sorted(unfaceted.facets) == []
    assert "TakeOrderedAndProject" in executed_plan(unfaceted.page)


@pytest.fixture
def base(spark):
    return base_tables(
        spark,
        video=[video("A")],
        video_host=[("A", "Al")],
        puzzle=[
            puzzle(1),
            puzzle(2),
            puzzle(3, super_category="Pencil Puzzles"),
            puzzle(4, "X"),
        ],
        puzzle_subtype=[(1, "x=y"), (4, "x=y")],
    )


def test_request_log_handles_duplicates_nulls_and_invalid_selections(spark, base):
    cases = [
        ("sudoku_puzzles", None, [2, 1]),
        (
            "sudoku_puzzles",
            [("Solver", "Al"), ("Constraints", "x=y"), ("Solver", "Al")],
            [1],
        ),
        ("pencil_puzzles", [("Type", "Sudoku")], [3]),
        ("sudoku_puzzles", [("Type", "Sudoku")], []),
        ("sudoku_puzzles", [("Constraints=x", "y")], []),
        ("sudoku_puzzles", [("Solver", None)], []),
        ("sudoku_puzzles", [None], []),
        ("gas_puzzles", [], []),
        (None, [], []),
    ]
    rows = [
        (i, at(0), name, selections) for i, (name, selections, _) in enumerate(cases)
    ]
    requests_df = create_df(spark, "browse_requests", rows * 2)
    wide_df = build_wide_view(base)
    counts_df = requests.count_per_request(wide_df, requests_df)
    assert collect_sorted(counts_df, "request_id", "n_rows") == [
        (i, len(c[2])) for i, c in enumerate(cases)
    ]
    assert collect_sorted(
        requests.get_first_page_per_request(wide_df, requests_df, page_size=1)
    ) == [(i, 1, ids[0], len(ids) > 1) for i, (_, _, ids) in enumerate(cases) if ids]


def test_counts_matches_per_saved_filter_set(spark, base):
    filter_rows = [
        (1, "host", "array_has", "Al"),
        (2, "subtype", "array_lacks", "x=y"),
        (2, "puzzle_id", "lt", "3"),
        (2**40, "video_title", "not_null", None),
        (4, None, None, None),
        (5, "puzzle_title", "matches", "["),
    ]
    counts_df = saved_filters.count_per_filter_set(
        base, create_df(spark, "saved_filters", filter_rows)
    )
    assert collect_sorted(counts_df) == [
        (1, 3, 3),
        (2, 1, 2),
        (4, 0, None),
        (5, 0, None),
        (2**40, 0, None),
    ]
