"""Count, rank, truncate and search the facets of the catalogue's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from puzzleshelf.functions.display import list_text
from puzzleshelf.functions.json_text import string_array
from puzzleshelf.operators import facets
from puzzleshelf.operators.facets import Facet, Selection
from puzzleshelf.plans import browse, reports, view
from puzzleshelf.plans.browse import BrowseRequest
from puzzleshelf.plans.specs import (
    FACET_SIZE,
    PENCIL_PUZZLES,
    SUDOKU_PUZZLES,
    CategorySpec,
)
from puzzleshelf.sources.tables import read_base_tables, read_table

PLAIN_COLUMNS = (
    "puzzle_type",
    "super_category",
    "gas_date",
    "gas_num",
    "puzzle_title",
    "video_date",
    "video_minutes",
)

_FACET_VALUE_COLUMNS = ("facet", "facet_value")


def _get_facets_for_selections(
    spark: SparkSession, data_dir: str, spec: CategorySpec, *selections: Selection
) -> DataFrame:
    category_df = view.build_category_table(
        read_base_tables(spark, data_dir), spec, selections
    )
    return browse.browse(category_df, spec, BrowseRequest(selections=selections)).facets


def facet_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the configured facets of all five category tables."""
    facets_df = browse.compute_configured_facets(
        view.build_wide_view(read_base_tables(spark, data_dir))
    )
    return facets_df.select(
        "table_name",
        *_FACET_VALUE_COLUMNS,
        "facet_no",
        "n_rows",
        "place",
        "n_kept",
        "is_truncated"
    )


def column_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled facets that a user can add for scalar columns of the wide view."""
    column_facets = browse.build_column_facets(PLAIN_COLUMNS)
    top_values_df = facets.get_top_values(
        view.build_wide_view(read_base_tables(spark, data_dir)), column_facets
    )
    labelled_df = facets.with_labels(top_values_df, column_facets)
    return labelled_df.select(
        *_FACET_VALUE_COLUMNS, "label", "n_rows", "place", "is_truncated"
    )


def facet_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pencil table's initially visible facet values, with a type and a host selected."""
    selections = Selection("Type", "Mosswalk"), Selection("Solver", "Velmira")
    return facets.get_shortlist(
        _get_facets_for_selections(spark, data_dir, PENCIL_PUZZLES, *selections)
    ).select(
        *_FACET_VALUE_COLUMNS,
        "place",
        "n_rows",
        "is_selected",
        "label",
        "count_text",
        "total_text"
    )


def facet_value_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the sudoku table's facet values, with one constraint selected."""
    selection = Selection("Constraints", "Lantern Lines")
    search_terms = {"Solver": "Quillon", "Setter": "KORV", "Constraints": "lantern"}
    matching_df = facets.search_values(
        _get_facets_for_selections(spark, data_dir, SUDOKU_PUZZLES, selection),
        search_terms,
    )
    return matching_df.select(*_FACET_VALUE_COLUMNS, "n_rows", "place", "is_exact")


def one_click_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sudoku table's drill-down facets for each possible first selection."""
    sudokus_df = view.build_category_table(
        read_base_tables(spark, data_dir), SUDOKU_PUZZLES
    )
    return browse.compute_drill_down_facets(sudokus_df, SUDOKU_PUZZLES)


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count puzzles and videos by category, year, solver and constraint, with all subtotals."""
    return reports.build_puzzle_cube(read_base_tables(spark, data_dir))


def json_array_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facets for array columns that another catalogue stores as JSON strings."""
    cells_df = read_table(spark, data_dir, "display_cells")
    parsed_df = cells_df.withColumn("list", string_array("cell_text"))
    group_keys = ["table_name", "column_name"]
    top_values_df = facets.get_top_values(
        parsed_df, [Facet("list", "list")], FACET_SIZE, by=group_keys
    )
    return top_values_df.select(
        *group_keys, "facet_value", "n_rows", "place", "is_truncated"
    )


def json_array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format JSON string arrays as comma-separated text, leaving other cells unchanged."""
    return (
        read_table(spark, data_dir, "display_cells")
        .withColumn("list_text", list_text(string_array("cell_text")))
        .select(
            "cell_id",
            "list_text",
            coalesce("list_text", "cell_text").alias("shown_text"),
        )
    )
