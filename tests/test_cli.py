import csv
import json
import re
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from puzzleshelf.cli import main
from tests.helpers import (
    EXTRA_TITLE,
    HEADER,
    arrow_table,
    make_edit,
    with_row_numbers,
    collect_sorted,
    sheet_row,
)

ROWS = [
    sheet_row(
        1, "v=A", "Morning", puzzle_title="Otter", host_1="Al", subtype_1="Arrow"
    ),
    sheet_row(2, "v=A&t=5s", EXTRA_TITLE, puzzle_title="Heron", subtype_1="Arrow"),
    sheet_row(3, "v=B", "Evening", puzzle_title="Badger", host_1="Bo"),
]


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("cli")
    pq.write_table(
        arrow_table("sheet_rows", with_row_numbers(ROWS)),
        tmp_dir / "sheet_rows.parquet",
    )
    main(["build", str(tmp_dir), str(tmp_dir / "catalogue")])
    return str(tmp_dir / "catalogue")


def read_output_lines(output_dir: str) -> list[str]:
    files = sorted(Path(output_dir).rglob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_browse_second_page(catalogue, capsys):
    args = [
        "browse",
        catalogue,
        "sudoku_puzzles",
        "--select",
        "Solver",
        "Al",
        "--page-size=1",
    ]
    main(args)
    first_page = capsys.readouterr().out
    assert first_page.startswith('2 rows where Solver contains "Al"\n')
    main(
        [*args, *shlex.split(re.search("Next page: (.*)", first_page)[1]), "--show-sql"]
    )
    second_page = capsys.readouterr().out
    assert (
        "Arrow" in second_page
        and "Otter" in second_page
        and "--param solvers_1 Al" in second_page
    )
    assert (
        "Heron" not in second_page
        and "Badger" not in second_page
        and "Next page" not in second_page
    )


def test_list_tables(catalogue, capsys):
    main(["tables", catalogue])
    assert re.search(
        r"\|sudoku_puzzles *\|3 *\|false *\|[0-9a-f]{64}", capsys.readouterr().out
    )


def test_get_records(catalogue, capsys):
    main(["get", catalogue, "puzzle", "2", "9"])
    main(["get", catalogue, "video", "B"])
    output = capsys.readouterr().out
    assert (
        re.search(r"\|2 *\|found *\|Heron.*Morning.*Al.*Arrow", output)
        and "no_puzzle" in output
    )
    assert re.search(r"\|B *\|found *\|Evening.*Bo", output)


def test_compare_version_with_corrected_release(spark, catalogue, tmp_path, root):
    release_dir = tmp_path / "release"
    edits = [make_edit(1, 3, 0, "source_name", "Daily")]
    pq.write_table(arrow_table("cell_edits", edits), tmp_path / "cell_edits.parquet")
    main(["package", catalogue, str(release_dir)])
    [first_version] = release_dir.glob("0*")
    main(["correct", str(tmp_path), str(release_dir)])
    main(["compare", f"{first_version}/", str(release_dir), "--output", root])
    assert collect_sorted(spark.read.parquet(root)) == [
        ("puzzle", "3", "", "changed", "source_name")
    ]


def test_search_facet_values(catalogue, capsys):
    main(
        ["browse", catalogue, "video_host", "--facet", "host", "--search", "host", "b"]
    )
    entries = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|host")
    ]
    assert len(entries) == 1 and "Bo" in entries[0]


def test_export_one_page(catalogue, root):
    main(
        [
            "export",
            catalogue,
            "sudoku_puzzles",
            root,
            "--format",
            "ndjson",
            "--page-size",
            "2",
        ]
    )
    rows = [json.loads(line) for line in read_output_lines(root)]
    assert [(row["Id"], len(row)) for row in rows] == [(3, 9), (2, 9)]


def test_export_base_table_with_labels(catalogue, root):
    main(["export", catalogue, "video_host", root, "--labels", "--sort-desc", "host"])
    assert read_output_lines(root) == [
        "video_id,host,parent_label",
        "B,Bo,Evening",
        "A,Al,Morning",
    ]


def test_export_filtered_rows_keyed_by_id(catalogue, root):
    filter_args = ["--filter", "puzzle_title", "contains", "HER", "--exclude", "video"]
    main(["export", catalogue, "all_puzzles", root, "--format", "object", *filter_args])
    [document] = map(json.loads, read_output_lines(root))
    assert list(document) == ["2"] and "Video" not in document["2"]
    assert document["2"]["Solver"] == ["Al"]


def test_parameterized_sql(spark, catalogue, root):
    query = "SELECT video_id FROM video_host WHERE host = :host"
    main(["sql", catalogue, query, "--param", "host", "Bo", "--output", root])
    assert collect_sorted(spark.read.parquet(root)) == [("B",)]


def test_build_from_csv_directory(spark, tmp_path, root, capsys):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, rows in (
        ("good", ROWS),
        ("other", [sheet_row(1, "v=A", puzzle_title="Stoat")]),
    ):
        with (input_dir / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([[], HEADER, *(row.values() for row in rows)])
    # Deliberately invalid UTF-8.
    (input_dir / "bad.csv").write_bytes(b"\xff\xfe")
    main(["build-files", str(input_dir), root, "--format", "csv"])
    lines = capsys.readouterr().out.splitlines()
    assert any("good.csv" in line and "|built" in line for line in lines)
    assert any("bad.csv" in line and "|unreadable" in line for line in lines)

    [other_sheet_id] = (
        line.split("|")[1].strip() for line in lines if "other.csv" in line
    )
    main(["browse", root, "all_puzzles", "--sheet", other_sheet_id])
    output = capsys.readouterr().out
    assert output.startswith("1 row\n") and "Stoat" in output and "Otter" not in output
    with pytest.raises(SystemExit, match="choose one by its file"):
        main(["browse", root, "all_puzzles"])


def test_invalid_input_exits_with_error_message(catalogue, root):
    with pytest.raises(SystemExit, match="Unknown column 'rating'"):
        main(["browse", catalogue, "puzzle", "--filter", "rating", "not_null"])
    with pytest.raises(SystemExit, match="Nothing has been published"):
        main(["browse", root, "puzzle"])
