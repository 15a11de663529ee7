"""Apply changes from the sheet and the edit log to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.plans import edits, sync
from puzzleshelf.plans.sheet import read_routed
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_table, write_table


def upsert_sheet_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sheet into a copy of the stored puzzles, keyed by serial number."""
    target_df = read_table(spark, data_dir, "puzzle")
    root = new_folder(spark, "merged-puzzles")
    return sync.upsert_puzzles(read_routed(spark, data_dir), target_df, root)


def sync_puzzle_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the stored constraint rows with the sheet."""
    target_df = read_table(spark, data_dir, "puzzle_subtype")
    root = new_folder(spark, "synced-subtypes")
    return sync.replace_subtypes(read_routed(spark, data_dir), target_df, root)


def rebuild_video_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that a rebuild from the sheet would add, drop or change."""
    target_df = read_table(spark, data_dir, "video")
    return sync.diff_videos(read_routed(spark, data_dir), target_df)


def apply_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch a copy of the stored puzzles with the latest edit to each cell."""
    puzzles_df, edits_df = (
        read_table(spark, data_dir, name) for name in ("puzzle", "cell_edits")
    )
    patched_df = edits.publish_patched(
        puzzles_df, edits_df, new_folder(spark, "patched-puzzles")
    )
    return patched_df.select("puzzle_id", *edits.EDITABLE_COLUMNS, "n_changed")


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every edited cell."""
    history_df = edits.build_cell_history(read_table(spark, data_dir, "cell_edits"))
    return write_table(history_df, new_folder(spark, "history"), "cell_history")
