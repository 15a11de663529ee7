"""Test queries against hand-calculated expected results on small input tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from puzzleshelf.queries import discover_queries, fetches, sheet
from puzzleshelf.sources.tables import table_path
from tests.helpers import (
    EXTRA_TITLE,
    HEADER,
    WATCH_URL,
    arrow_table,
    with_row_numbers,
    payload,
    puzzle,
    collect_sorted,
    sheet_row,
    video,
)

JULY_2021 = date(2021, 7, 1)
MAY_2023 = date(2023, 5, 1)
DAY_A = date(2021, 7, 20)
DAY_B = date(2023, 5, 10)
DAY_C = date(2024, 5, 2)
DECOMPOSED_NAME = "ZOE\N{COMBINING ACUTE ACCENT}"
DUPLICATE_SETTERS = {"setter_1": "Sam", "setter_2": "Sam"}
CLICKS = [("Solver", '"A"'), ("Type", ""), ("Solver", '"A"'), ("Setter", "%s")]


def to_csv_text(*rows: dict) -> str:
    return "\r\n".join(
        ["A banner", ",".join(HEADER), *(",".join(row.values()) for row in rows)]
    )


TABLES = {
    "video": [
        video("A", video_date=DAY_A, length_seconds=1200),
        video("B", video_date=DAY_B, length_seconds=None),
        video("C", video_date=DAY_C, length_seconds=3601),
        video("", video_date=date(2021, 7, 31), length_seconds=5),
    ],
    "video_host": [("A", "Al"), ("A", "Bo"), ("B", "Al"), ("", "Al"), ("gone", "al ")],
    "puzzle": [
        puzzle(1, "A", puzzle_title="Otter", gas_date=date(2021, 6, 1), gas_num="001"),
        puzzle(
            2,
            video_offset="2m5s",
            gas_date=date(2021, 7, 21),
            gas_num="5",
            source_name="",
        ),
        puzzle(
            3,
            "B",
            puzzle_title=" OTTER",
            video_offset="",
            source_name="Daily",
            gas_num="5",
        ),
        puzzle(4, "C", video_offset="5s1m", gas_num="7", collection_name=""),
        puzzle(
            5, "A", super_category="Pencil Puzzles", puzzle_type="", video_offset="125"
        ),
        puzzle(6, "gone", puzzle_title="otter", gas_num="9", collection_name="Pack"),
        puzzle(
            7,
            "B",
            puzzle_title="Otter",
            super_category="Misc",
            video_offset="1h",
            gas_num="3",
        ),
    ],
    "puzzle_subtype": [
        *((n, "x") for n in (1, 2, 3, 4)),
        (1, ""),
        (4, ""),
        (6, "z"),
        (99, "z"),
    ],
    "puzzle_setter": [
        (1, "Zoé"),
        (2, "Zoé"),
        (2, "Kit"),
        (3, "Zoé"),
        (6, "Zoé"),
        (99, DECOMPOSED_NAME),
    ],
    "sheet_rows": with_row_numbers(
        [
            sheet_row(
                1,
                "v=A",
                EXTRA_TITLE,
                video_date="x",
                length_seconds="",
                host_1="Al",
                host_2="Bo",
            ),
            sheet_row(
                "01",
                f"{WATCH_URL}v=A",
                "Video A",
                video_date="20-jul-2021",
                host_1="Al",
                host_2=None,
            ),
            sheet_row(
                2, "v=A", None, host_3="Al", subtype_1=" ", subtype_4=" ", gas_date=" "
            ),
            sheet_row(
                "3a",
                "v=N",
                video_date="30-Feb-2023",
                length_seconds="1,0",
                **DUPLICATE_SETTERS,
            ),
            sheet_row(
                4, "v=O", EXTRA_TITLE, puzzle_title=None, host_1="Al", host_2="Al"
            ),
            sheet_row(4, "/shorts/P", video_date="x"),
            sheet_row(4, None),
            sheet_row(
                5,
                f"{WATCH_URL}v=B",
                "Video B",
                video_date="10-May-2023",
                length_seconds=None,
            ),
        ]
    ),
    "sheet_fetches": [
        {"fetch_id": 1, "payload": payload(sheet_row(1, "v=A"))},
        {"fetch_id": 2, "payload": None},
        {"fetch_id": 3, "payload": payload(header=[*HEADER, "Date"])},
    ],
    "sheet_downloads": [
        (
            1,
            to_csv_text(
                sheet_row(1, "v=A"),
                sheet_row(2, "v=A", EXTRA_TITLE),
                sheet_row(3, "/shorts/"),
            ),
        ),
        (2, to_csv_text(sheet_row(1, "v=A"), sheet_row(2, "v=A"))),
        (3, to_csv_text(sheet_row("x", "v=A"))),
        (4, "A banner"),
        (5, '"never closed'),
    ],
    "display_cells": [
        (row_id, "t", "Setter", text)
        for row_id, text in enumerate(
            ['["b", "a", "b"]', r'["\u0062", ""]', '["a", 1]', "b", None]
        )
    ],
    "browse_requests": [
        (1, None, "gas_puzzles", None),
        *[(2, None, "pencil_puzzles", CLICKS)] * 2,
        (3, None, "gas_puzzles", [("Type", "C")]),
        (4, None, "gas_puzzles", [None]),
        (5, None, None, []),
    ],
}


def make_ranked_rows(
    prefix: tuple, entries: list[tuple[str, int]], *suffix
) -> list[tuple]:
    return [(*prefix, rank, *entry, *suffix) for rank, entry in enumerate(entries, 1)]


EXAMPLES = {
    "primary_first_order": [
        (row, row in (2, 6), position)
        for row, position in enumerate([7, 1, 2, 3, 8, 4, 5, 6], 2)
    ],
    "sort_by_column": [
        (1, "Otter", 20, 2, 2),
        (2, "Puzzle 2", 20, 3, 3),
        (3, " OTTER", None, 1, 5),
        (4, "Puzzle 4", 61, 4, 1),
        (5, "Puzzle 5", 20, 5, 4),
    ],
    "expand_labels": [
        ("puzzle", "B", "3", "Video B"),
        ("puzzle", "B", "7", "Video B"),
        ("puzzle", "gone", "6", None),
        ("puzzle_setter", "3", "Zoé", " OTTER"),
        ("puzzle_setter", "99", DECOMPOSED_NAME, None),
        ("puzzle_subtype", "3", "x", " OTTER"),
        ("puzzle_subtype", "99", "z", None),
        ("video_host", "B", "Al", "Video B"),
        ("video_host", "gone", "al ", None),
    ],
    "clustered_write": [
        ("puzzle", "collection_name", 0, 7, 5, 2),
        ("puzzle", "puzzle_type", 0, 7, 0, 2),
        ("puzzle", "source_name", 0, 7, 5, 2),
        ("puzzle", "super_category", 1, 7, 0, 3),
        ("puzzle_setter", "setter", 0, 6, 0, 3),
        ("puzzle_subtype", "subtype", 0, 8, 0, 3),
        ("video", "super_category", 0, 4, 0, 1),
        ("video", "video_date", 0, 4, 0, 4),
        ("video", "video_type", 0, 4, 0, 1),
        ("video_host", "host", 0, 5, 0, 3),
    ],
    "json_array_facet": [
        ("t", "Setter", "", 1, 2, False),
        ("t", "Setter", "a", 1, 3, False),
        ("t", "Setter", "b", 2, 1, False),
    ],
    "key_check": [
        ("puzzle", "1", "", 2, 2, 3),
        ("puzzle_subtype", "2", " ", 2, 4, 4),
        ("video", "A", "", 2, 3, 4),
        ("video_host", "A", "Al", 2, 3, 4),
    ],
    "not_null_check": [
        ("puzzle", "puzzle_id", 6, 1, 5),
        ("puzzle", "puzzle_title", 6, 1, 6),
        ("puzzle", "puzzle_type", 6, 0, None),
        ("puzzle", "super_category", 6, 0, None),
        ("video", "length_seconds", 4, 1, 9),
        ("video", "super_category", 4, 0, None),
        ("video", "video_date", 4, 1, 5),
        ("video", "video_title", 4, 1, 4),
        ("video", "video_type", 4, 0, None),
    ],
    "orphan_audit": [
        ("puzzle", "gone", "6"),
        ("puzzle_setter", "99", DECOMPOSED_NAME),
        ("puzzle_subtype", "99", "z"),
        ("video_host", "gone", "al "),
    ],
    "unreadable_cells": [
        (4, "gas_date", " "),
        (5, "length_seconds", "1,0"),
        (5, "serial_no", "3a"),
        (5, "video_date", "30-Feb-2023"),
    ],
    "extra_row_conflicts": [
        (2, "host_2", "A", 3, "Bo", None),
        (2, "video_date", "A", 3, "x", "20-jul-2021"),
    ],
    "facet_spelling_variants": [
        ("Setter", DECOMPOSED_NAME, 1, 5, "Zoé"),
        ("Setter", "Zoé", 4, 5, "Zoé"),
        ("Solver", "Al", 3, 4, "Al"),
        ("Solver", "al ", 1, 4, "Al"),
    ],
    "repeated_puzzles": [(1, 1, 3, 3), (3, 1, 3, 3), (6, 1, 3, 3)],
    "page_cursors": [
        ("gas_puzzles", 1, 2, 2, 1, False),
        ("not_gas_puzzles", 1, 2, 4, 3, False),
        ("pencil_puzzles", 1, 1, 5, 5, False),
        ("sudoku_puzzles", 1, 4, 4, 1, False),
    ],
    "extra_where": [(0, 1, 1), (1, 2, 3), (2, 1, 1), (3, 1, 1)],
    "catalogue_summary": [
        ("hidden", 6, 31, "31 rows in 6 hidden tables"),
        ("view", 1, None, "1 view"),
        ("visible", 5, 9, "9 rows in 5 tables"),
    ],
    "rebuild_video_diff": [
        ("", "dropped", None),
        ("A", "changed", "length_seconds"),
        ("C", "dropped", None),
        ("N", "added", None),
    ],
    "solver_top_constraints": [
        ("Al", "", 1, 2, 3, 1 / 3),
        ("Al", "x", 3, 1, 3, 1),
        ("Bo", "", 1, 2, 2, 1 / 2),
        ("Bo", "x", 2, 1, 2, 1),
    ],
    "constraint_cooccurrence": [("", "x", 2, 2, 4, 1.5, 0.5)],
    "constraint_trends": [
        ("", 2021, 1, 0.5, 2, None, None, 2021),
        ("", 2024, 1, 1, 1, None, None, 2021),
        ("x", 2021, 2, 1, 1, None, None, 2021),
        ("x", 2023, 1, 1, 1, None, None, 2021),
        ("x", 2024, 1, 1, 1, 1, 1, 2021),
    ],
    "setter_profiles": [
        ("Kit", 1, 1, 1, DAY_A, DAY_A, 1, "x", "Al"),
        ("Zoé", 3, 2, 2, DAY_A, DAY_B, 1, "x", "Al"),
    ],
    "solver_monthly_activity": [
        ("Al", JULY_2021, 2, 3, 1205, 0, 1205),
        ("Al", MAY_2023, 1, 2, 0, 1, 1205),
        ("Bo", JULY_2021, 1, 3, 1200, 0, 1200),
    ],
    "gas_series_gaps": [("", 2, 4, 3), ("", 6, 6, 1)],
    "gas_solve_lag": [(JULY_2021, 2, 1, 24, -1, 49, 49)],
    "video_chapters": [
        (1, "A", 0, 1, 125),
        (2, "A", 125, 2, 125),
        (3, "B", 0, 1, 3600),
        (4, "C", None, None, None),
        (5, "A", 125, 3, 1200),
        (7, "B", 3600, 2, None),
    ],
    "build_downloaded_sheets": [
        (1, "built", None, 2, 1),
        (2, "duplicate_key", "repeated_video", None, None),
        (3, "bad_row", "bad_serial", None, None),
        (4, "bad_header", "no_header", None, None),
        (5, "unreadable", "unreadable", None, None),
    ],
    "describe_requests": [
        (1, True, ""),
        (2, True, 'where Solver contains ""A"", Type = "" and Setter contains "%s"'),
        *((request_id, False, None) for request_id in (3, 4, 5)),
    ],
    "facet_panel": [
        ("not_gas_puzzles", "Constraints", "", 3, 1, 2, 2, False),
        ("not_gas_puzzles", "Constraints", "x", 3, 2, 1, 2, False),
        ("not_gas_puzzles", "Setter", "Zoé", 2, 1, 1, 1, False),
        ("not_gas_puzzles", "Solver", "Al", 1, 1, 1, 1, False),
        ("pencil_puzzles", "Solver", "Al", 2, 1, 1, 2, False),
        ("pencil_puzzles", "Solver", "Bo", 2, 1, 2, 2, False),
        ("pencil_puzzles", "Type", "", 1, 1, 1, 1, False),
    ],
    "facet_cube": [
        (None, None, None, None, 5, 3),
        (None, None, None, "", 2, 2),
        (None, None, None, "x", 4, 3),
        (None, None, "Al", None, 4, 2),
        (None, None, "Al", "", 1, 1),
        (None, None, "Al", "x", 3, 2),
        (None, None, "Bo", None, 3, 1),
        (None, None, "Bo", "", 1, 1),
        (None, None, "Bo", "x", 2, 1),
        ("Sudoku", 2024, None, None, 1, 1),
        ("Sudoku", 2024, None, "", 1, 1),
        ("Sudoku", 2024, None, "x", 1, 1),
    ],
    "one_click_facets": [
        *make_ranked_rows(("Constraints", "", "Constraints"), [("", 2), ("x", 2)], 2),
        *make_ranked_rows(("Constraints", "", "Setter"), [("Zoé", 1)], 2),
        *make_ranked_rows(("Constraints", "", "Solver"), [("Al", 1), ("Bo", 1)], 2),
        *make_ranked_rows(("Solver", "Bo", "Constraints"), [("x", 2), ("", 1)], 2),
        *make_ranked_rows(("Solver", "Bo", "Setter"), [("Zoé", 2), ("Kit", 1)], 2),
        *make_ranked_rows(("Solver", "Bo", "Solver"), [("Al", 2), ("Bo", 2)], 2),
    ],
}
# For larger result sets, the expected values cover only the rows matching these filters.
RESULT_FILTERS = {
    "expand_labels": "parent_key IN ('B', 'gone', '3', '99')",
    "facet_panel": "table_name IN ('not_gas_puzzles', 'pencil_puzzles', 'crossword_puzzles')",
    "facet_cube": "coalesce(super_category, string(video_year)) IS NULL "
    "OR super_category = 'Sudoku' AND video_year = 2024",
    "one_click_facets": "clicked_value IN ('', 'Bo')",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        pq.write_table(arrow_table(name, rows), table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def comparisons(run_cases, folder):
    queries = discover_queries()

    def assert_query_result(spark, name: str) -> None:
        result_df = queries[name](spark, folder)
        assert (
            collect_sorted(result_df.where(RESULT_FILTERS.get(name, "true")))
            == EXAMPLES[name]
        )

    return run_cases(assert_query_result)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(comparisons, request, name):
    comparisons[request.node.name].result()


def test_route_rows_warns_on_invalid_links_but_not_shorts(
    spark, folder, root, monkeypatch
):
    monkeypatch.setattr(sheet, "new_folder", lambda *_: root)
    sheet.route_rows(spark, folder)
    warnings_df = spark.read.parquet(table_path(root, "link_warnings"))
    assert collect_sorted(warnings_df) == [(8, None, "The link has no video id.")]


def test_bind_records_quarantines_invalid_fetches(spark, folder, root, monkeypatch):
    monkeypatch.setattr(fetches, "new_folder", lambda *_: root)
    assert collect_sorted(
        fetches.bind_records(spark, folder), "fetch_id", "serial_no"
    ) == [(1, "1")]
    assert collect_sorted(spark.read.parquet(table_path(root, "set_aside"))) == [
        (2, "unreadable", None, None, None),
        (3, "repeated_name", 53, "Count", "Date"),
    ]
