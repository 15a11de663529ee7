"""Build, publish and export the catalogue's user-facing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from puzzleshelf.operators.reshape import union_with_label
from puzzleshelf.plans import audits, publish, specs, view
from puzzleshelf.plans.specs import HIDDEN_COLUMNS, WIDE_VIEW, CategorySpec
from puzzleshelf.sources import exports
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_base_tables, read_table

_IDENTITY_COLUMNS = ("puzzle_id", "puzzle_title", "video_date")
_LIST_COLUMNS = ("solvers", "setters", "subtypes")


def all_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the wide view as a temp view and return it with nested columns flattened."""
    wide_df = view.build_wide_view(read_base_tables(spark, data_dir))
    wide_df.createOrReplaceTempView(WIDE_VIEW)
    return view.flatten_nested_columns(wide_df).drop("alt")


def _build_flat_category_table(
    spark: SparkSession, data_dir: str, spec: CategorySpec
) -> DataFrame:
    return view.flatten_nested_columns(
        view.build_category_table(read_base_tables(spark, data_dir), spec)
    ).drop("alt")


def sudoku_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sudokus."""
    return _build_flat_category_table(spark, data_dir, specs.SUDOKU_PUZZLES)


def gas_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sudokus in the GAS series, with their series date and number."""
    return _build_flat_category_table(spark, data_dir, specs.GAS_PUZZLES)


def not_gas_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sudokus outside the GAS series."""
    return _build_flat_category_table(spark, data_dir, specs.NOT_GAS_PUZZLES)


def pencil_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pencil puzzles, with their type."""
    return _build_flat_category_table(spark, data_dir, specs.PENCIL_PUZZLES)


def crossword_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all crosswords."""
    return _build_flat_category_table(spark, data_dir, specs.CROSSWORD_PUZZLES)


def publish_category_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five category tables, read them back and return their union."""
    base = read_base_tables(spark, data_dir)
    published = publish.publish_categories(base, new_folder(spark, "category-tables"))
    columns = (
        *_IDENTITY_COLUMNS,
        "gas_date",
        "gas_num",
        "puzzle_type",
        *_LIST_COLUMNS,
        "href",
        "video_minutes",
    )
    combined_df = union_with_label(published.tables, "table_name")
    return view.flatten_nested_columns(combined_df).select("table_name", *columns)


def package_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package the catalogue for serving, and return the manifest of row counts and tokens."""
    return publish.package(
        read_base_tables(spark, data_dir), new_folder(spark, "releases")
    )


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and row counts for the home page."""
    return publish.summarise(read_base_tables(spark, data_dir))


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered base tables and measure the selectivity of a lookup per clustering column."""
    lookup_values = {
        ("video", "video_type"): "Pocket Sudoku",
        ("video", "super_category"): "Crossword",
        ("video_host", "host"): "Yvaro",
        ("puzzle", "puzzle_type"): "Mosswalk",
        ("puzzle", "super_category"): "Pencil Puzzles",
        ("puzzle", "source_name"): "Teapot Gazette",
        ("puzzle", "collection_name"): "Harbour Pack",
        ("puzzle_subtype", "subtype"): "Ember Dots",
        ("puzzle_setter", "setter"): "Muglim Droswikorv",
    }
    predicates = {
        (table, column): col(column) == value
        for (table, column), value in lookup_values.items()
    }
    date_range = date(2024, 3, 1), date(2024, 3, 31)
    predicates["video", "video_date"] = col("video_date").between(*date_range)
    clustered_tables = publish.publish_clustered_tables(
        read_base_tables(spark, data_dir), new_folder(spark, "clustered")
    )
    return publish.measure_lookup_selectivity(clustered_tables, predicates)


def expand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the four child tables with the parent's title next to the foreign key."""
    return audits.get_children_with_parent_labels(read_base_tables(spark, data_dir))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the GAS table as CSV without its hidden column, then read it back."""
    gas_df = view.build_category_table(
        read_base_tables(spark, data_dir), specs.GAS_PUZZLES
    )
    export_df = view.rename_to_headings(gas_df.drop(*HIDDEN_COLUMNS))
    path = new_folder(spark, "csv")
    exports.write_csv(export_df, path)
    round_trip_df = view.rename_from_headings(
        exports.read_csv(spark, path, export_df.schema)
    )
    return view.flatten_nested_columns(round_trip_df).select(
        *_IDENTITY_COLUMNS, "gas_date", "gas_num", *_LIST_COLUMNS, "caption"
    )


def export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crossword table as newline-delimited JSON, then read it back."""
    crosswords_df = view.build_category_table(
        read_base_tables(spark, data_dir), specs.CROSSWORD_PUZZLES
    )
    export_df = view.rename_to_headings(crosswords_df)
    path = new_folder(spark, "ndjson")
    exports.write_ndjson(export_df, path)
    round_trip_df = view.rename_from_headings(
        exports.read_ndjson(spark, path, export_df.schema)
    )
    return view.flatten_nested_columns(round_trip_df).select(
        "puzzle_id",
        "n_keys",
        "puzzle_title",
        "video_date",
        *_LIST_COLUMNS,
        "href",
        "video_minutes"
    )


def export_json_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all videos as paginated JSON documents in each of the three shapes."""
    documents_df = exports.build_json_documents(
        read_table(spark, data_dir, "video"), ["video_id"]
    )
    exports.write_json_documents(documents_df, new_folder(spark, "json"))
    return documents_df
