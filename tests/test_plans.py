"""Check physical query plans for unnecessary reads and shuffles."""

import pytest

from puzzleshelf.operators.paging import Cursor, Sort, page
from puzzleshelf.queries import browsing, publishing, quality, reports, sheet
from puzzleshelf.sources.tables import read_table
from tests.helpers import executed_plan


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_normalisation_prunes_columns_and_pushes_filters_without_shuffle(
    spark, data_dir
):
    plan = executed_plan(sheet.unpivot_hosts(spark, data_dir))
    assert "Exchange" not in plan and "subtype_1" not in plan
    assert "StringContains(video_link,v=)" in plan


def test_report_does_not_join_unused_child_tables(spark, data_dir):
    plan = executed_plan(reports.gas_solve_lag(spark, data_dir))
    assert plan.count("FileScan") == 2 and "video_title" not in plan
    assert "EqualTo(super_category,Sudoku)" in plan


def test_large_view_scans_each_table_once_and_salts_hot_video_key(
    spark, data_dir, as_if_large
):
    plan = executed_plan(publishing.all_puzzles(spark, data_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert plan.count("FileScan") == 5 and "Broadcast" not in plan
    assert len(shuffles) == 7 and sum("_piece" in line for line in shuffles) == 2


def test_cursor_predicate_is_pushed_down_to_scan(spark, data_dir):
    puzzles_df = read_table(spark, data_dir, "puzzle")
    cursor = Cursor("Sudoku", [50])
    plan = executed_plan(
        page(puzzles_df, Sort("puzzle_type"), ["puzzle_id"], after=cursor)
    )
    assert "GreaterThan(puzzle_type,Sudoku)" in plan and "TakeOrderedAndProject" in plan


def test_facet_filters_are_pushed_down_to_child_table_scans(
    spark, data_dir, as_if_large
):
    plan = executed_plan(browsing.facet_drilldown(spark, data_dir))
    for facet_filter in (
        "host,Brannoc",
        "subtype,Lantern Lines",
        "subtype,Pebble Loops",
    ):
        assert f"EqualTo({facet_filter})" in plan


def test_all_keys_are_checked_in_one_scan_and_one_shuffle(spark, data_dir):
    plan = executed_plan(quality.key_check(spark, data_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
