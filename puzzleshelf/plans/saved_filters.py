"""Evaluate users' saved filter sets."""

from pyspark.sql import DataFrame

from puzzleshelf.operators.predicate_index import count_matching_rows
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.plans.specs import KEY
from puzzleshelf.plans.view import is_listed, join_puzzle_details
from puzzleshelf.sources.tables import BaseTables


def _get_filterable_puzzles(base: BaseTables) -> DataFrame:
    """Return the listed puzzles' stored values under the column names that saved filters use."""
    details = join_puzzle_details(base, is_listed())
    list_columns = alias_columns(host="solvers", setter="setters", subtype="subtypes")
    return details.select(
        *base.puzzle.columns, "video_date", "length_seconds", *list_columns
    )


def count_per_filter_set(base: BaseTables, saved_filters: DataFrame) -> DataFrame:
    """Return the count and newest id of the listed puzzles matching all filters of each ``set_id``."""
    counts = count_matching_rows(_get_filterable_puzzles(base), KEY, saved_filters)
    return counts.withColumnRenamed("highest_key", "newest_id")
