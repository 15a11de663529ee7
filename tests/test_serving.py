"""Tests for serving published catalogues: pagination, SQL, exports, deployments and corrections."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from puzzleshelf.operators.paging import Sort
from puzzleshelf.plans import (
    browse,
    edits,
    publish,
    records,
    releases,
    requests,
    storage,
)
from puzzleshelf.plans.browse import BrowseRequest
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.corrections import apply_corrections, diff_category_tables
from puzzleshelf.plans.deployment import Deployment
from puzzleshelf.plans.export import EXPORT_FORMATS, export_table
from puzzleshelf.plans.specs import SUDOKU_PUZZLES
from puzzleshelf.queries import browsing, load_reference_sql, serving
from puzzleshelf.sources.changelog import ChangeLog
from tests.helpers import (
    at,
    base_tables,
    make_edit,
    executed_plan,
    create_df,
    payload,
    puzzle,
    collect_sorted,
    run_sql,
    sheet_row,
    sql_rows,
    values_of,
    video,
)

LONGEST_FIRST_REQUEST = BrowseRequest(
    sort=Sort("video_minutes", descending=True), exclude=["video_minutes"], page_size=2
)


def stop(*_):
    raise OSError("stopped by the test")


@pytest.fixture(scope="module")
def base(spark):
    return base_tables(
        spark,
        video=[
            video("A"),
            video("B", length_seconds=None),
            video("C", length_seconds=600),
        ],
        puzzle=[
            *(
                puzzle(puzzle_id, video_id)
                for puzzle_id, video_id in enumerate("BABAC", 1)
            ),
            puzzle(6, "B", puzzle_title="", gas_date=date(2023, 1, 1)),
        ],
        puzzle_setter=[(1, "Sam")],
    )


def test_cursor_pagination_handles_ties_and_nulls_in_excluded_sort_column(base):
    catalogue, request, paged_rows = Catalogue.derive(base), LONGEST_FIRST_REQUEST, []
    for page_no in (1, 2, 3):
        result = catalogue.browse("sudoku_puzzles", request)
        assert "video_minutes" not in result.page.columns
        paged_rows += [(page_no, *row) for row in collect_sorted(result.page)]
        request = replace(request, after=result.next_cursor())
    assert [row[2] for row in paged_rows] == [
        5,
        2,
        4,
        1,
        3,
        6,
    ] and request.after is None
    sudoku_df = catalogue.table("sudoku_puzzles")
    assert (
        collect_sorted(
            browse.get_all_pages(sudoku_df, SUDOKU_PUZZLES, LONGEST_FIRST_REQUEST)
        )
        == paged_rows
    )
    date_sort_request = BrowseRequest(sort=Sort("video_date"), after=paged_rows[0][-1])
    with pytest.raises(ValueError, match="no cursor of a page sorted by video_date"):
        catalogue.browse("gas_puzzles", date_sort_request)


@pytest.mark.parametrize("export_format", EXPORT_FORMATS)
def test_export_preserves_order_when_sort_and_key_columns_are_excluded(
    base, root, export_format
):
    request = replace(LONGEST_FIRST_REQUEST, exclude=["video_minutes", "puzzle_id"])
    export_table(Catalogue.derive(base), "sudoku_puzzles", request, root, export_format)
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(Path(root).rglob("part-*"))
    ]
    row_extractors = {
        "ndjson": lambda row: [row],
        "default": lambda page: [
            dict(zip(page["columns"], r, strict=True)) for r in page["rows"]
        ],
        "array": list,
        "object": dict.values,
    }
    if export_format == "csv":
        rows = [row for lines in lines_per_file for row in csv.DictReader(lines)]
    else:
        documents = [json.loads(line) for lines in lines_per_file for line in lines]
        rows = [
            row
            for document in documents
            for row in row_extractors[export_format](document)
        ]
    titles = [*(f"Puzzle {puzzle_id}" for puzzle_id in (5, 2, 4, 1, 3)), "Sudoku #6"]
    assert [(row["Puzzle Title"], len(row)) for row in rows] == [
        (title, 7) for title in titles
    ]


def test_out_of_order_corrections_match_full_rebuild(spark, base, root, monkeypatch):
    newer_edits = [
        make_edit(1, 1, 20, "super_category", "Crossword"),
        make_edit(2, 2, 20),
        make_edit(3, 3, 20),
    ]
    newer_edits += [
        make_edit(4, 6, 20, "source_name", "Daily"),
        make_edit(5, 4, 20, "gas_num", "9"),
    ]
    late_edits = [
        make_edit(6, 1, 10, "super_category", "Other"),
        make_edit(7, 2, 10, "puzzle_title", "Too early"),
    ]
    late_edits += [
        make_edit(8, 3, 30, "puzzle_title", "Back"),
        make_edit(9, 404, 0, "puzzle_title", "Unknown"),
    ]

    def apply_edits(*rows: dict) -> list[tuple]:
        apply_corrections(root, create_df(spark, "cell_edits", rows))
        return collect_sorted(Catalogue.open(spark, root).manifest)

    initial_manifest = collect_sorted(publish.package(base, root))
    initial_catalogue = Catalogue.open(spark, root)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_stamp", stop)
        apply_edits(*newer_edits)
    assert (
        collect_sorted(Catalogue.open(spark, root).manifest)
        == initial_manifest
        != apply_edits(*newer_edits)
    )

    patched_df = edits.patch_puzzles(
        base.puzzle, create_df(spark, "cell_edits", newer_edits + late_edits)
    )
    rebuilt_manifest = collect_sorted(
        publish.package(replace(base, puzzle=patched_df), f"{root}-in-full")
    )
    assert (
        apply_edits(*late_edits)
        == rebuilt_manifest
        == apply_edits(*newer_edits, *late_edits)
    )
    changes_df = diff_category_tables(
        initial_catalogue, Catalogue.open(spark, root), ["puzzle_title", "setters"]
    )
    assert collect_sorted(changes_df.where("table_name <> 'not_gas_puzzles'")) == [
        ("crossword_puzzles", 1, "inserted", "Puzzle 1", "Sam"),
        ("gas_puzzles", 6, "updated", "Sudoku #6 (Daily)", None),
        ("sudoku_puzzles", 1, "deleted", "Puzzle 1", "Sam"),
        ("sudoku_puzzles", 2, "deleted", "Puzzle 2", None),
        ("sudoku_puzzles", 3, "updated", "Back", None),
        ("sudoku_puzzles", 4, "unchanged", "Puzzle 4", None),
        ("sudoku_puzzles", 5, "unchanged", "Puzzle 5", None),
        ("sudoku_puzzles", 6, "updated", "Sudoku #6 (Daily)", None),
    ]


def test_record_lookup_reports_missing_records_and_excludes_orphan_rows(spark):
    tables = base_tables(
        spark,
        video=[video("")],
        video_host=[("", "Bo"), ("", "Al"), ("lost", "Cy")],
        puzzle=[
            puzzle(1, "", puzzle_title="", super_category="Other"),
            puzzle(2, "lost"),
        ],
        puzzle_setter=[(2, "Sam"), (3, "Kit")],
    )
    result_df = records.get_puzzle_records(Catalogue.derive(tables), [1, 2, 2, 3])
    assert collect_sorted(
        result_df, "puzzle_id", "outcome", "puzzle_title", "solvers", "setters"
    ) == [
        (1, "found", "", ["Al", "Bo"], None),
        (2, "no_video", "Puzzle 2", None, ["Sam"]),
        (3, "no_puzzle", None, None, None),
    ]
    assert records.get_puzzle_records(Catalogue.derive(tables), []).isEmpty()


def test_selected_facet_values_appear_beyond_top_five_up_to_size_limit(spark):
    setters = [(puzzle_id, name) for puzzle_id in (1, -70) for name in "ABCDEFGH"] + [
        (3, "H")
    ]
    puzzles = [puzzle(1), puzzle(3), puzzle(-70, gas_date=date(2023, 1, 1))]
    tables = base_tables(
        spark, video=[video("A")], puzzle=puzzles, puzzle_setter=setters
    )
    request_log = [(1, at(0), "sudoku_puzzles", [("Setter", "F"), ("Setter", "G")])] * 2
    request_log += [(2, at(0), "sudoku_puzzles", [("Setter", "F"), ("Setter", "Z")])]
    request_log += [(3, at(0), "gas_puzzles", [("Type", "Sudoku")])]
    requests_df = create_df(spark, "browse_requests", request_log)
    result_df = requests.compute_facets_per_request(
        Catalogue.derive(tables), requests_df, size=7
    )
    assert collect_sorted(result_df) == [
        (1, "Setter", name, rank, 2, name in "FG", 7, True, 2)
        for rank, name in enumerate("ABCDEFG", 1)
    ]


def test_deployment_serves_latest_valid_fetch_per_sheet(spark, root, monkeypatch):
    def make_fetch(fetch_id: int, sheet_id: int, minutes: int, *hosts: str) -> tuple:
        rows = [sheet_row(1, "v=A", host_1=host) for host in hosts]
        return fetch_id, sheet_id, at(minutes), payload(*rows)

    def deploy(*rows: tuple) -> None:
        deployment.deploy(create_df(spark, "sheet_fetches", rows))

    def get_live_solvers() -> list[tuple]:
        return collect_sorted(
            deployment.read_all(lambda catalogue: catalogue.wide), "sheet_id", "solvers"
        )

    deployment = Deployment(spark, root)
    first_batch = [
        make_fetch(1, 1, 10, "Al"),
        make_fetch(2, 2, 10, "Bo"),
        make_fetch(3, 3, 10, "Al", "Bo"),
    ]
    second_batch = [
        make_fetch(4, 1, 5, "Old"),
        make_fetch(5, 1, 20, "Al", "Bo"),
        make_fetch(6, 2, 10, "Al"),
    ]
    second_batch += [make_fetch(7, 4, 0)]
    deploy(*first_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ChangeLog, "commit", stop)
        deploy(*second_batch)
    assert get_live_solvers() == [(1, ["Al"]), (2, ["Bo"])]

    deploy(*first_batch, *second_batch)
    assert get_live_solvers() == [(1, ["Al"]), (2, ["Al"])]
    combined_view_plan = executed_plan(
        deployment.read_all(lambda catalogue: catalogue.wide)
    )
    assert combined_view_plan.count("partial_collect_list") == 3
    assert values_of(
        deployment.read_all(lambda catalogue: catalogue.stamp), "sheet_id"
    ) == [1, 2, 4]
    changes_df = releases.compare(deployment.open(1), deployment.open(4))
    assert values_of(changes_df, "change_kind") == ["dropped"] * 5
    assert collect_sorted(deployment.live_fetches(), "sheet_id", "fetch_id") == [
        (1, 1),
        (2, 6),
        (4, 7),
    ]
    failures = collect_sorted(deployment.failures(), "fetch_id", "outcome")
    assert failures == [(3, "duplicate_key"), (5, "duplicate_key")]
    manifests_df = deployment.read_all(
        lambda catalogue: catalogue.manifest.where("table_name = 'puzzle'")
    )
    _, counts, tokens = zip(
        *collect_sorted(manifests_df, "sheet_id", "n_rows", "release_token")
    )
    assert counts == (1, 1, 0) and tokens[0] == tokens[1] != tokens[2]
    assert collect_sorted(deployment.open(2).sql("SELECT * FROM video_host")) == [
        ("A", "Al")
    ]
    with pytest.raises(ValueError, match="no live catalogue"):
        deployment.open(3)


def test_sample_deployment_matches_reference_sql(spark, data_dir):
    live_fetches_sql = f"""
        SELECT sheet_id, fetch_id, n_puzzles
        FROM ({load_reference_sql("build_fetched_sheets")}) JOIN sheet_fetches USING (fetch_id)
        WHERE outcome = 'built'
        QUALIFY rank() OVER (PARTITION BY sheet_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
    expected_sql = f"""
        SELECT sheet_id, fetch_id, cell['Sr. No.']::BIGINT, cell['Supercat'], n_puzzles
        FROM ({live_fetches_sql}) JOIN fetched_records USING (fetch_id) WHERE contains(cell['Link YT'], 'v=')
        QUALIFY cell['Supercat'] IN ('Sudoku', 'Crossword', 'Pencil Puzzles')
            AND NOT bool_and(contains(cell['Video Title'], '[extra puzzle]'))
                OVER (PARTITION BY fetch_id, regexp_extract(cell['Link YT'], 'v=([^&]*)', 1))"""
    result_df = serving.deploy_live_catalogues(spark, data_dir)
    columns = ("sheet_id", "fetch_id", "puzzle_id", "super_category", "n_stored")
    assert collect_sorted(result_df, *columns) == sql_rows(data_dir, expected_sql)


def test_sample_sheet_is_paginated_without_gaps(spark, data_dir):
    counts = dict(
        zip(
            *run_sql(data_dir, load_reference_sql("build_catalogue"))
            .to_pydict()
            .values()
        )
    )
    pages = (
        serving.serve_catalogue(spark, data_dir)
        .toPandas()
        .sort_values(["page_no", "place"])
    )
    assert (
        pages["table_name"].nunique() == 5
        and pages["solvers"].str.contains("Brannoc").all()
    )
    for name, rows in pages.groupby("table_name"):
        assert (100 * rows["page_no"] + rows["place"] - 101).tolist() == list(
            range(len(rows))
        )
        assert set(rows["table_rows"]) == {counts[name]}
        cursor_counts = rows.groupby("page_no")["next_cursor"].nunique().tolist()
        assert cursor_counts == [1] * (len(cursor_counts) - 1) + [0]


def test_parameterized_request_sql_reruns_with_new_value(spark, data_dir):
    expected_sql = """
        SELECT run_name, puzzle_id, video_date, video_minutes
        FROM sudoku JOIN hosted USING (video_id) JOIN constrained USING (puzzle_id)
        JOIN (VALUES ('original', 'Lantern Lines'), ('edited', '"Quiet" Cages'))
            runs(run_name, subtype) USING (subtype)
        WHERE host = 'Velmira' AND video_date >= '2020-01-01' AND video_minutes <= 90"""
    result_df = browsing.rerun_request_sql(spark, data_dir)
    assert collect_sorted(result_df.drop("sql_text", "sql_params")) == sql_rows(
        data_dir, expected_sql
    )
    [sql_text] = set(values_of(result_df, "sql_text"))
    assert not any(value in sql_text for value in ("Velmira", "Lantern", "2020", "90"))
