"""Data quality checks for invalid, missing and duplicate data in the sheet and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.operators.checks import profile_text_columns
from puzzleshelf.plans import audits, duplicates
from puzzleshelf.plans.sheet import read_routed
from puzzleshelf.sources.layout import SHEET_COLUMNS
from puzzleshelf.sources.tables import read_base_tables, read_table


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate primary keys that loading the sheet would produce."""
    return audits.find_duplicate_primary_keys(read_routed(spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sheet rows that would load a null into each required column."""
    return audits.find_missing_values(read_routed(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty date and numeric cells that cannot be parsed."""
    return audits.find_unparseable_cells(read_routed(spark, data_dir))


def extra_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells in extra rows that conflict with the primary row and are discarded on load."""
    return audits.find_discarded_cells(read_routed(spark, data_dir))


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sheet column to help detect shifted or emptied columns."""
    return profile_text_columns(
        read_table(spark, data_dir, "sheet_rows"), SHEET_COLUMNS
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored child rows whose parent is missing."""
    return audits.find_orphans(read_base_tables(spark, data_dir))


def facet_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one facet value into several."""
    return duplicates.find_spelling_variants(read_base_tables(spark, data_dir))


def setter_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of setter names with an edit distance of one."""
    return duplicates.find_typo_pairs(read_table(spark, data_dir, "puzzle_setter"))


def repeated_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate puzzles catalogued under different IDs."""
    base = read_base_tables(spark, data_dir)
    return duplicates.find_duplicate_puzzles(base.puzzle, base.puzzle_setter)
