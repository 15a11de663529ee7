"""Queries for the full sheet load and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.plans import build, sheet
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_table, write_table


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the full catalogue from the sheet and return its table row counts."""
    return build.build(
        read_table(spark, data_dir, "sheet_rows"), new_folder(spark, "catalogue")
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a build would reject, with reasons, so they can be fixed beforehand."""
    return build.find_rejects(sheet.read_routed(spark, data_dir))


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a route to each sheet row and write a warning for each invalid link."""
    routed = sheet.read_routed(spark, data_dir)
    warnings = sheet.link_warnings(routed, ["row_no"])
    write_table(warnings, new_folder(spark, "routing"), "link_warnings")
    return routed.select("row_no", "is_extra", "route", "video_id", "video_offset")


def video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed video record for each accepted primary row, before key validation."""
    return sheet.videos(sheet.read_routed(spark, data_dir), ["row_no"])


def puzzle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed puzzle record for each accepted row, before key validation."""
    return sheet.extract_puzzles(sheet.read_routed(spark, data_dir), ["row_no"])


def unpivot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty host slot in the accepted primary rows."""
    return sheet.hosts(sheet.read_routed(spark, data_dir))


def unpivot_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty constraint slot in the accepted rows."""
    return sheet.subtypes(sheet.read_routed(spark, data_dir))


def unpivot_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty setter slot in the accepted rows, with the setter's alias."""
    return sheet.setters(sheet.read_routed(spark, data_dir))


def primary_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all sheet rows in load order: primary rows, then extra rows."""
    return sheet.with_load_order(sheet.read_routed(spark, data_dir))
