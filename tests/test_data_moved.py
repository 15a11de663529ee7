"""Tests that jobs on a multi-partition catalogue minimize shuffling of wide columns."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import concat, expr

from puzzleshelf.operators import key_filter, paging
from puzzleshelf.plans import publish, releases
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.corrections import apply_corrections, diff_category_tables
from puzzleshelf.queries import serving
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.tables import BaseTables, write_table
from tests.helpers import (
    WATCH_URL,
    base_tables,
    make_edit,
    create_df,
    with_row_numbers,
    puzzle,
    collect_sorted,
    sheet_row,
    video,
    work_done,
)

N_PUZZLES, TITLE_BYTES = 6000, 1024
TOTAL_TITLE_BYTES = N_PUZZLES * TITLE_BYTES


@pytest.fixture
def base(spark, as_if_large) -> BaseTables:
    """Return base tables of sudoku puzzles with long, incompressible synthetic titles."""
    tables = base_tables(
        spark, video=[video("A")], puzzle=map(puzzle, range(N_PUZZLES))
    )
    hash_exprs = (
        expr(f"sha2(puzzle_id || '-{n}', 512)") for n in range(TITLE_BYTES // 128)
    )
    return replace(
        tables, puzzle=tables.puzzle.withColumn("puzzle_title", concat(*hash_exprs))
    )


@pytest.mark.parametrize("n_moved", [1000, 5800])
def test_release_diff_compares_unmatched_rows_by_key_only(spark, base, root, n_moved):
    last_id = N_PUZZLES - 1
    column_updates = {
        "puzzle_id": expr(
            f"if(puzzle_id < {n_moved}, puzzle_id + {N_PUZZLES}, puzzle_id)"
        ),
        "puzzle_title": expr(f"if(puzzle_id = {last_id}, 'New', puzzle_title)"),
    }
    publish.package(base, root)
    publish.package(
        replace(base, puzzle=base.puzzle.withColumns(column_updates)), f"{root}-new"
    )
    old = Catalogue.open(spark, root)
    new = Catalogue.open(spark, f"{root}-new")
    with work_done(spark) as metrics:
        changes = collect_sorted(releases.compare(old, new).drop("slot_value"))
    expected = [(str(n), "dropped", None) for n in range(n_moved)]
    expected += [(str(n + N_PUZZLES), "added", None) for n in range(n_moved)]
    expected += [(str(last_id), "changed", "puzzle_title")]
    tables = ("not_gas_puzzles", "puzzle", "sudoku_puzzles")
    assert changes == [
        (name, *change) for name in tables for change in sorted(expected)
    ]
    assert metrics.shuffled_bytes < TOTAL_TITLE_BYTES


def test_serving_prunes_unused_columns_before_sorting_pages(spark, root, monkeypatch):
    sort_input_columns = set()
    original_with_position = paging.with_position

    def record_columns(df, *args):
        sort_input_columns.update(df.columns)
        return original_with_position(df, *args)

    monkeypatch.setattr(paging, "with_position", record_columns)
    sheet_rows = with_row_numbers([sheet_row(1, f"{WATCH_URL}v=A", host_1="Brannoc")])
    write_table(create_df(spark, "sheet_rows", sheet_rows), root, "sheet_rows")
    pages_df = serving.serve_catalogue(spark, root).where(
        "table_name = 'sudoku_puzzles'"
    )
    assert collect_sorted(pages_df, "puzzle_id", "href") == [(1, f"{WATCH_URL}v=A")]
    assert "video_minutes" in sort_input_columns and not sort_input_columns & {
        "video",
        "video_length",
    }


def test_correction_diff_does_not_shuffle_unaffected_rows(spark, base, root):
    publish.package(base, root)
    before = Catalogue.open(spark, root)
    edits = [make_edit(1, 5, 0, "puzzle_title", "New"), make_edit(2, 4000, 0)]
    apply_corrections(root, create_df(spark, "cell_edits", edits))
    with work_done(spark) as metrics:
        changes_df = diff_category_tables(
            before, Catalogue.open(spark, root), ["puzzle_title"]
        )
        actions = collect_sorted(changes_df.drop("puzzle_title"))
    assert actions == [
        (name, n, {5: "updated", 4000: "deleted"}.get(n, "unchanged"))
        for name in ("not_gas_puzzles", "sudoku_puzzles")
        for n in range(N_PUZZLES)
    ]
    assert metrics.shuffled_bytes < TOTAL_TITLE_BYTES / 10


def test_large_key_set_prefilters_rows_before_join(spark, base, monkeypatch):
    # Use few slots so the key filter produces many false positives.
    monkeypatch.setattr(key_filter, "_SLOTS", 4096)
    keys = KeySet.of(base.puzzle.select("puzzle_id").where("puzzle_id % 10 = 0"))
    with work_done(spark) as metrics:
        matched = collect_sorted(keys.pick(base.puzzle))
        unmatched = collect_sorted(keys.omit(base.puzzle))
    assert matched == collect_sorted(base.puzzle.where("puzzle_id % 10 = 0"))
    assert unmatched == collect_sorted(base.puzzle.where("puzzle_id % 10 > 0"))
    assert metrics.shuffled_bytes < TOTAL_TITLE_BYTES


def test_publish_does_not_reshuffle_puzzles_per_category_table(spark, base, root):
    with work_done(spark) as metrics:
        publish.package(base, root)
    # Each puzzle is shuffled three times: for its base table, the video join and output partitioning.
    assert metrics.shuffled_bytes < 3.5 * TOTAL_TITLE_BYTES
    sudoku_table = Catalogue.open(spark, root).contents.tables["sudoku_puzzles"]
    assert sudoku_table.totals.n_rows == N_PUZZLES
    assert (
        len(sudoku_table.read(spark).inputFiles())
        == sudoku_table.partitioning.count
        > 1
    )
