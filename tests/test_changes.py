"""Tests for merges, corrections and refreshes, including idempotency."""

from puzzleshelf.plans import edits, refresh, sheet, sync
from puzzleshelf.sources.tables import read_table
from puzzleshelf.sources.versions import VersionedFolder
from tests.helpers import (
    HEADER,
    at,
    make_edit,
    create_df,
    with_row_numbers,
    payload,
    puzzle,
    collect_sorted,
    sheet_row,
)


def route_sheet_rows(spark, *rows):
    return sheet.route(create_df(spark, "sheet_rows", with_row_numbers(rows)))


def read_published_table(spark, root, name):
    return read_table(spark, VersionedFolder(spark, root).current(), name)


def test_upsert_is_idempotent(spark, root):
    source_df = route_sheet_rows(
        spark,
        sheet_row(1, "v=A", puzzle_title="Superseded"),
        sheet_row("01", "v=A", puzzle_title="Corrected"),
        sheet_row(1, "v=A", puzzle_title=None),
        sheet_row(3, "v=B"),
    )
    target_df = create_df(spark, "puzzle", [puzzle(1, gas_num="7"), puzzle(2)])
    columns = ("puzzle_id", "puzzle_title", "gas_num", "merge_action")
    assert collect_sorted(
        sync.upsert_puzzles(source_df, target_df, root), *columns
    ) == [
        (1, "Corrected", None, "updated"),
        (2, "Puzzle 2", None, "kept"),
        (3, "", None, "inserted"),
    ]
    first_run_df = read_published_table(spark, root, "puzzle")
    second_run_df = sync.upsert_puzzles(source_df, first_run_df, root)
    assert collect_sorted(second_run_df, "merge_action") == [
        ("kept",),
        ("unchanged",),
        ("unchanged",),
    ]
    assert collect_sorted(
        read_published_table(spark, root, "puzzle")
    ) == collect_sorted(first_run_df)


def test_replaces_subtypes_only_for_puzzles_in_sheet(spark, root):
    source_df = route_sheet_rows(
        spark,
        sheet_row(1, "v=A", subtype_1="a", subtype_5="c", subtype_6="c"),
        sheet_row(2, "v=B"),
    )
    target_df = create_df(
        spark, "puzzle_subtype", [(1, "a"), (1, "b"), (2, "a"), (3, "a")]
    )
    assert collect_sorted(sync.replace_subtypes(source_df, target_df, root)) == [
        (1, "a", "unchanged"),
        (1, "b", "deleted"),
        (1, "c", "inserted"),
        (2, "a", "deleted"),
        (3, "a", "kept"),
    ]
    sync.replace_subtypes(
        source_df, read_published_table(spark, root, "puzzle_subtype"), root
    )
    assert collect_sorted(read_published_table(spark, root, "puzzle_subtype")) == [
        (1, "a"),
        (1, "c"),
        (3, "a"),
    ]


def test_latest_edit_wins_and_set_overrides_earlier_delete(spark, root):
    edit_log = [
        make_edit(2, 1, 0, "puzzle_title", "Later id"),
        make_edit(1, 1, 0, "puzzle_title", "Earlier id"),
        make_edit(3, 1, 1),
        make_edit(4, 1, 2, "setter_1", "Sam"),
        make_edit(5, 2, 0, "gas_num", ""),
        make_edit(6, 2, 0, "source_name", None),
        make_edit(7, 3, 0),
        make_edit(8, 3, 1, "puzzle_title", "Not a set", edit_kind="note"),
        make_edit(9, 404, 0, "puzzle_title", "Unknown"),
    ]
    edits_df = create_df(spark, "cell_edits", edit_log * 2)
    target_df = create_df(
        spark, "puzzle", [puzzle(1), puzzle(2, gas_num="7"), puzzle(3)]
    )
    result_df = edits.publish_patched(target_df, edits_df, root)
    assert collect_sorted(
        result_df, "puzzle_id", "puzzle_title", "source_name", "gas_num", "n_changed"
    ) == [
        (1, "Later id", None, None, 1),
        (2, "Puzzle 2", "", None, 2),
    ]
    first_run_df = read_published_table(spark, root, "puzzle")
    assert collect_sorted(
        edits.patch_puzzles(first_run_df, edits_df)
    ) == collect_sorted(first_run_df)
    quarantine_df = spark.read.parquet(
        f"{VersionedFolder(spark, root).current()}/quarantine.parquet"
    )
    assert collect_sorted(quarantine_df, "edit_id") == [(9,)]


def test_cell_history_with_hot_key(spark, as_if_large):
    values = [None, "a", "", "a"] * 5
    edit_log = [make_edit(i, 1, i // 2, "gas_num", values[i // 3]) for i in range(60)]
    history_df = edits.build_cell_history(
        create_df(spark, "cell_edits", [*edit_log, *edit_log[::7], make_edit(99, 1, 5)])
    )
    start_times = [at(3 * n // 2) for n in range(20)]
    assert collect_sorted(history_df) == [
        (1, "gas_num", n + 1, 3 * n, values[n], start, end)
        for n, (start, end) in enumerate(zip(start_times, [*start_times[1:], None]))
    ]


ONE = sheet_row(1, "v=A")
TWO = sheet_row(2, "v=B")
# The error page and the null payload are synthetic test data.
FETCHES = [
    (5, 1, at(0), payload(ONE, TWO, TWO)),
    (3, 1, at(1), payload(TWO, ONE, TWO)),
    (4, 1, at(1), payload(TWO, [])),
    (1, 1, at(2), "<html>"),
    (6, 2, at(0), None),
    (7, 3, at(0), payload()),
    (8, 3, at(1), payload(header=[*HEADER, "Notes"])),
]


def test_refresh_keeps_latest_valid_fetch_regardless_of_arrival_order(spark, root):
    live_sheets = refresh.LiveSheets(spark, root)
    live_sheets.refresh(create_df(spark, "sheet_fetches", FETCHES[1:2]))
    assert live_sheets.records().count() == 3
    for batch in (FETCHES[1:4], FETCHES, FETCHES):
        live_sheets.refresh(create_df(spark, "sheet_fetches", batch))
    assert collect_sorted(live_sheets.status()) == [
        (1, 4, 1, 4, 2, True),
        (2, 1, 1, None, None, True),
        (3, 2, 0, 8, 0, False),
    ]
    assert collect_sorted(live_sheets.records(), "fetch_id", "row_no", "serial_no") == [
        (4, 2, "2"),
        (4, 3, None),
    ]
    assert collect_sorted(live_sheets.failures(), "fetch_id", "verdict") == [
        (1, "unreadable"),
        (6, "unreadable"),
    ]


def test_fetches_are_compared_as_row_multisets(spark):
    assert collect_sorted(
        refresh.compare_with_previous(create_df(spark, "sheet_fetches", FETCHES))
    ) == [
        (3, 1, 5, 0, 0, False),
        (4, 1, 3, 1, 2, True),
        (5, 1, None, 3, 0, True),
        (7, 3, None, 0, 0, True),
        (8, 3, 7, 0, 0, True),
    ]
