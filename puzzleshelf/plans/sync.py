"""Sync the stored tables with the sheet incrementally, or preview a full rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, isnull, size, when

from puzzleshelf.functions.cells import non_empty_values
from puzzleshelf.functions.links import ACCEPTED
from puzzleshelf.operators import merge
from puzzleshelf.operators.filters import any_of
from puzzleshelf.operators.reshape import first_per_key
from puzzleshelf.plans import sheet
from puzzleshelf.sources.layout import SHEET_COLUMNS, SUBTYPE_SLOTS
from puzzleshelf.sources.scratch import materialize, short_lived_steps
from puzzleshelf.sources.tables import write_table
from puzzleshelf.sources.versions import VersionedFolder

REQUIRED_PUZZLE_CELLS = ("puzzle_title", "video_type", "super_category")

# Partition by merge action so that the data files contain only the table's own columns.
_MERGE_ACTION_COLUMNS = ["merge_action"]


def _rejection_reason() -> Column:
    return (
        when(col("route") != ACCEPTED, col("route"))
        .when(any_of(map(isnull, REQUIRED_PUZZLE_CELLS)), "missing_cell")
        .when(isnull("puzzle_id"), "bad_serial")
    )


def _get_latest_per_puzzle(df: DataFrame) -> DataFrame:
    """Keep the last row per ``puzzle_id``, since corrections are added further down the sheet."""
    return first_per_key(df, ["puzzle_id"], ["row_no"], descending=True).drop("row_no")


def upsert_puzzles(routed_df: DataFrame, target_df: DataFrame, root: str) -> DataFrame:
    """Upsert the sheet's puzzles into ``target_df`` and publish the result as a new version.

    Invalid rows go to the ``quarantine`` table. Returns the merged rows with ``merge_action``.
    """
    validated_df = routed_df.withColumn("reason", _rejection_reason())
    rejected_df = validated_df.where(isnotnull("reason")).select(
        "row_no", "reason", *SHEET_COLUMNS
    )
    source_df = _get_latest_per_puzzle(
        sheet.extract_puzzles(validated_df.where(isnull("reason")), ["row_no"])
    )
    merged_df = merge.upsert(target_df, source_df, ["puzzle_id"])
    with VersionedFolder(target_df.sparkSession, root).new_version() as version_dir:
        write_table(rejected_df, version_dir, "quarantine")
        return write_table(merged_df, version_dir, "puzzle", _MERGE_ACTION_COLUMNS)


def replace_subtypes(
    routed_df: DataFrame, target_df: DataFrame, root: str
) -> DataFrame:
    """Replace the constraints in ``target_df`` for each puzzle on the sheet and publish the result.

    Returns the union of the new table and the ``deleted`` table, with ``merge_action``.
    """
    source_df = _get_latest_per_puzzle(
        routed_df.where(sheet.is_accepted() & isnotnull("puzzle_id")).select(
            "puzzle_id", "row_no", non_empty_values(SUBTYPE_SLOTS).alias("subtypes")
        )
    )
    spark = target_df.sparkSession
    is_deleted = col("merge_action") == merge.DELETED
    merged_df = merge.replace_children(
        target_df, source_df, "puzzle_id", "subtype", "subtypes"
    )
    with short_lived_steps(spark), VersionedFolder(
        spark, root
    ).new_version() as version_dir:
        materialized_df = materialize(merged_df)
        retained_df = write_table(
            materialized_df.where(~is_deleted),
            version_dir,
            "puzzle_subtype",
            _MERGE_ACTION_COLUMNS,
        )
        return retained_df.unionByName(
            write_table(materialized_df.where(is_deleted), version_dir, "deleted")
        )


def diff_videos(routed_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the videos a rebuild from the sheet would add, drop or change, with changed columns."""
    rebuilt_df = first_per_key(
        sheet.videos(routed_df, ["row_no"]), ["video_id"], ["row_no"]
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(size("changed") > 0, "changed")
    )
    changed_columns = when(change_kind == "changed", array_join("changed", ","))
    return (
        merge.compare_by_key(target_df, rebuilt_df, ["video_id"])
        .select(
            "video_id",
            change_kind.alias("change_kind"),
            changed_columns.alias("changed_columns"),
        )
        .where(isnotnull("change_kind"))
    )
