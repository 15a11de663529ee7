"""Tests for reading CSV files in byte-range splits. All files, valid or not, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from puzzleshelf.cli import main
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.headers import read_large_sheet
from puzzleshelf.sources.grids import explode_grid_rows, read_sheet_files
from puzzleshelf.sources.large_csv import read_csv_grids
from tests.helpers import HEADER, collect_sorted, sheet_row, values_of

CELLS = [
    "",
    "a",
    "é😀",
    '"',
    '""\n',
    "x,y",
    "\n",
    "\r\n\n",
    '\n"a",b\n',
    "\r",
    " ",
    "long\n" * 40,
]


def file_split_settings(n_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
        # Cap the partition count so each task reads many splits, across files and out of order.
        "spark.sql.files.maxPartitionNum": "12",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


def to_csv_bytes(rows: list[list[str]]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize("n_bytes", [37, 2000])
def test_row_numbers_are_correct_across_partitions(spark, configure, tmp_path, n_bytes):
    configure(file_split_settings(n_bytes))
    rng = random.Random(0)
    csv_path = tmp_path / "sheet.csv"
    rows = [rng.choices(CELLS, k=rng.randint(1, 4)) for _ in range(400)]
    csv_path.write_bytes(to_csv_bytes(rows))
    assert spark.read.text(str(csv_path)).rdd.getNumPartitions() > 8
    result = read_csv_grids(spark, str(csv_path))
    assert collect_sorted(result.rows, "row_no", "cells") == list(enumerate(rows))
    assert result.broken.isEmpty()


def test_split_read_matches_whole_file_read(spark, configure, tmp_path):
    rng = random.Random(0)
    bom_prefixes = ["", "", "﻿", "﻿﻿"]
    fragments = ["a", ",", ",", '"', '""', '"\n"', "\n", "\n", "\r\n", "\r"]
    for i in range(120):
        text = rng.choice(bom_prefixes) + "".join(
            rng.choices(fragments, k=rng.randint(1, 7))
        )
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    (tmp_path / "latin.csv").write_bytes(b"a\n\xe9\n")
    unsplit_df = read_sheet_files(spark, str(tmp_path), "csv")
    expected_rows = collect_sorted(explode_grid_rows(unsplit_df))
    malformed = collect_sorted(unsplit_df.where("grid IS NULL"), "file")
    configure(file_split_settings(4))
    result = read_csv_grids(spark, str(tmp_path))
    assert (collect_sorted(result.rows), collect_sorted(result.broken)) == (
        expected_rows,
        malformed,
    ) and 20 < len(malformed) < 100


def test_builds_catalogue_from_single_large_file(spark, configure, tmp_path, root):
    configure(file_split_settings(500))
    titles = [f'Line one\r\n"{i}", line two' for i in range(40)]
    rows = [
        list(sheet_row(n, f"v={n}", puzzle_title=t).values())
        for n, t in enumerate(titles)
    ]
    # Swap the title and link columns, and append a truncated row.
    csv_rows = [
        [row[0], row[2], row[1], *row[3:]] for row in (HEADER, *rows, rows[0][:5])
    ]
    (tmp_path / "sheet.csv").write_bytes(to_csv_bytes([["A banner"], *csv_rows]))
    main(["build-csv", str(tmp_path / "sheet.csv"), root])
    puzzles_df = Catalogue.open(spark, root).table("sudoku_puzzles")
    assert collect_sorted(puzzles_df, "puzzle_id", "puzzle_title") == list(
        enumerate(titles)
    )
    [rejects_path] = Path(root).glob("*/rejects.parquet")
    assert values_of(spark.read.parquet(str(rejects_path)), "row_no") == [42]


@pytest.mark.parametrize(
    ("text", "verdict"),
    [(b'a\n"b\nc', "unreadable"), (b"a\n", "no_header"), (b"a\nb", "count_moved")],
)
def test_invalid_file_raises_value_error(spark, tmp_path, text, verdict):
    (tmp_path / "sheet.csv").write_bytes(text)
    with pytest.raises(ValueError, match=verdict):
        read_large_sheet(spark, str(tmp_path / "sheet.csv"))
