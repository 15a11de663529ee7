"""Tests for streaming jobs with late data, duplicate input and failures around commits."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from puzzleshelf.sources import versions
from puzzleshelf.streaming.edits import EditSessions, HourlyEdits, LiveCategoryCounts
from puzzleshelf.streaming.requests import TrendingSelections
from puzzleshelf.streaming.sheet import AttachedExtras, LiveFacetCounts, SheetIngest
from puzzleshelf.streaming.sources import read_inbox, replay
from tests.helpers import (
    EXTRA_TITLE,
    arrow_table,
    at,
    make_edit,
    create_df,
    puzzle,
    collect_sorted,
    sheet_row,
)


@pytest.fixture
def deliver(spark, configure, tmp_path: Path):
    """Return a function that writes rows to the inbox, runs the job and collects its result.

    Each call creates a new job instance that resumes from the same checkpoint.
    """
    configure({"spark.sql.shuffle.partitions": "2"})
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job(job_factory, table_name: str, *rows) -> list[tuple]:
        if rows:
            pq.write_table(
                arrow_table(table_name, rows),
                inbox / f"{len([*inbox.iterdir()])}.parquet",
            )
        job = job_factory(spark, str(tmp_path / "job"))
        return collect_sorted(job.catch_up(read_inbox(spark, str(inbox), table_name)))

    return run_job


def test_ingest_appends_each_row_once(spark, tmp_path, deliver):
    run_batch = partial(deliver, SheetIngest, "sheet_rows")
    row = sheet_row(1, "v=A", subtype_1="a", subtype_2="a", setter_3="Sam")
    assert run_batch() == []
    run_batch({**row, "row_no": 5}, {**row, "row_no": 6, "video_link": None})
    run_batch({**row, "row_no": 2})
    assert run_batch() == [
        ("accepted", False, 2, 4, 2, 2, 5),
        ("bad_link", False, 1, 0, 0, 6, 6),
    ]
    read_table = SheetIngest(spark, str(tmp_path / "job")).table
    assert collect_sorted(read_table("puzzle"), "row_no", "puzzle_id", "video_id") == [
        (2, 1, "A"),
        (5, 1, "A"),
    ]
    assert (
        collect_sorted(read_table("puzzle_subtype"), "puzzle_id", "subtype")
        == [(1, "a")] * 4
    )
    assert (
        collect_sorted(read_table("puzzle_setter"), "puzzle_id", "setter", "aka")
        == [(1, "Sam", "")] * 2
    )
    assert collect_sorted(read_table("rejects"), "row_no", "setter_3") == [(6, "Sam")]
    assert len([*(tmp_path / "job").rglob("commits")]) == 1


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, root):
    table_dir = tmp_path / "sheet_rows.parquet"
    table_dir.mkdir()
    for i in range(7):
        rows = arrow_table("sheet_rows", [sheet_row(i, "v=A", row_no=i)])
        pq.write_table(rows, table_dir / f"{i}.parquet")
    job = SheetIngest(spark, root)
    query = job.start(replay(spark, str(tmp_path), "sheet_rows", job.INPUT_COLUMNS))
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 2, 1]
    assert str(table_dir) in query.lastProgress.sources[0].description
    assert collect_sorted(job.result()) == [("accepted", False, 7, 0, 0, 0, 6)]


def test_extras_join_to_earliest_primary_row_as_rows_arrive(deliver):
    run_batch = partial(deliver, AttachedExtras, "sheet_rows")
    assert run_batch(sheet_row(1, "v=A", EXTRA_TITLE, row_no=1)) == [
        (1, "A", "1", None, None, None)
    ]
    assert run_batch(sheet_row(2, "v=A", "Late", row_no=8)) == [
        (1, "A", "1", 8, "Late", "3-Jul-2023")
    ]
    run_batch(sheet_row(3, "v=A", None, row_no=4, video_date="soon"))
    assert run_batch(
        sheet_row(4, "v=A", "Later", row_no=9),
        sheet_row(5, "v=A", EXTRA_TITLE, row_no=2),
    ) == [
        (1, "A", "1", 4, None, "soon"),
        (2, "A", "5", 4, None, "soon"),
    ]


def test_facet_counts_deduplicate_puzzles_across_restarts(deliver):
    run_batch = partial(deliver, LiveFacetCounts, "sheet_rows")
    run_batch(sheet_row(7, "v=A", setter_1="Sam", setter_2="Sam", subtype_1="Arrow"))
    assert run_batch(
        sheet_row("007", "v=A", setter_1="Sam"), sheet_row(8, "v=B", setter_5="Sam")
    ) == [
        ("Sudoku", "Constraints", "Arrow", 1),
        ("Sudoku", "Setter", "Sam", 2),
    ]


def test_late_edit_does_not_overwrite_newer_edit(spark, deliver):
    puzzles_df = create_df(spark, "puzzle", [puzzle(1), puzzle(2)])
    run_batch = partial(
        deliver, partial(LiveCategoryCounts, puzzles=puzzles_df), "cell_edits"
    )
    assert run_batch() == [("Sudoku", 2, 2, 0)]
    assert run_batch(
        make_edit(1, 1, 10, "super_category", "Other"),
        make_edit(2, 2, 10),
        make_edit(3, 404, 0),
    ) == [
        ("Other", 0, 1, 1),
        ("Sudoku", 2, 0, 0),
    ]
    late_edits = make_edit(4, 1, 5, "super_category", "Stale"), make_edit(
        5, 2, 5, "super_category", None
    )
    newer_edits = make_edit(6, 1, 20, "super_category", "Sudoku"), make_edit(
        7, 2, 20, "gas_num", "1"
    )
    assert run_batch(*late_edits, *newer_edits) == [("", 0, 1, 1), ("Sudoku", 2, 1, 0)]


def test_late_edit_merges_two_sessions(deliver):
    run_batch = partial(deliver, EditSessions, "cell_edits")
    edit_after_gap = make_edit(3, 1, 0, edited_at=at(100) + timedelta(microseconds=1))
    separate_session = (
        1,
        edit_after_gap["edited_at"],
        edit_after_gap["edited_at"],
        1,
        1,
    )
    assert run_batch(
        make_edit(1, 1, 10),
        make_edit(2, 2, 70),
        edit_after_gap,
        make_edit(4, 1, 40, editor_id=None),
    ) == [
        (1, at(10), at(10), 1, 1),
        (1, at(70), at(70), 1, 1),
        separate_session,
    ]
    assert run_batch(make_edit(5, 1, 40), make_edit(1, 1, 10)) == [
        (1, at(10), at(70), 3, 2),
        separate_session,
    ]
    assert run_batch(make_edit(6, 3, 0), make_edit(7, 3, 20)) == [
        (1, at(0), at(70), 5, 3),
        separate_session,
    ]


@pytest.mark.parametrize("is_committed", [False, True])
def test_exactly_once_with_failure_before_or_after_commit(
    deliver, monkeypatch, is_committed
):
    run_batch = partial(deliver, HourlyEdits, "cell_edits")
    create_marker = versions.create_empty_file

    def inject_failure(*args):
        if is_committed:
            create_marker(*args)
        raise OSError("stopped by the test")

    first_edit = make_edit(1, 1, 0, synced_at=at(60))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(versions, "create_empty_file", inject_failure)
        run_batch(first_edit, make_edit(2, 2, 60, "gas_num"))
    assert run_batch(
        first_edit, make_edit(3, 1, 59, "gas_num", synced_at=at(10_000))
    ) == [
        (at(0), 2, 1, 1, 1),
        (at(60), 1, 0, 1, 0),
    ]


def test_selection_is_counted_in_seven_sliding_windows(deliver):
    run_batch = partial(deliver, TrendingSelections, "browse_requests")
    selection = ("Solver", "Al")
    request = (1, at(24 * 60), None, [selection, selection, None, ("Solver", None)])
    run_batch(request, (2, at(0), None, None))
    assert run_batch(request, (3, at(24 * 60 - 1), "unknown", [selection])) == [
        (
            date(2025, 12, 30) + timedelta(days),
            *selection,
            1 if days in (0, 7) else 2,
            1,
        )
        for days in range(8)
    ]
