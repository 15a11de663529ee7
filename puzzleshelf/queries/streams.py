"""Replay a stored table through each streaming job and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_table
from puzzleshelf.streaming.edits import EditSessions, HourlyEdits, LiveCategoryCounts
from puzzleshelf.streaming.requests import TrendingSelections
from puzzleshelf.streaming.sheet import AttachedExtras, LiveFacetCounts, SheetIngest
from puzzleshelf.streaming.sources import replay


def stream_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sheet rows as a stream and return the output row counts."""
    job = SheetIngest(spark, new_folder(spark, "sheet-ingest"))
    return job.catch_up(replay(spark, data_dir, "sheet_rows", job.INPUT_COLUMNS))


def stream_attach_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each extra puzzle to its video's primary row, regardless of arrival order."""
    job = AttachedExtras(spark, new_folder(spark, "attached-extras"))
    return job.catch_up(replay(spark, data_dir, "sheet_rows", job.INPUT_COLUMNS))


def stream_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update setter and constraint counts per category as sheet rows arrive."""
    job = LiveFacetCounts(spark, new_folder(spark, "facet-counts"))
    return job.catch_up(replay(spark, data_dir, "sheet_rows", job.INPUT_COLUMNS))


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update row counts per category as corrections move or delete puzzles."""
    puzzles = read_table(spark, data_dir, "puzzle")
    job = LiveCategoryCounts(spark, new_folder(spark, "category-counts"), puzzles)
    return job.catch_up(replay(spark, data_dir, "cell_edits"))


def stream_edit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per hour to show how quickly a published catalogue goes stale."""
    job = HourlyEdits(spark, new_folder(spark, "hourly-edits"))
    return job.catch_up(replay(spark, data_dir, "cell_edits"))


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each editor's corrections into sessions as they arrive."""
    job = EditSessions(spark, new_folder(spark, "edit-sessions"))
    return job.catch_up(replay(spark, data_dir, "cell_edits"))


def stream_trending_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most clicked facet values over one-week sliding windows."""
    job = TrendingSelections(spark, new_folder(spark, "trending"))
    return job.catch_up(replay(spark, data_dir, "browse_requests"))
