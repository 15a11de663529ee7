"""Filter, sort and paginate the stored catalogue, for a single request or an entire request log."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from puzzleshelf.operators.facets import Selection, toggle_selections
from puzzleshelf.operators.filters import Filter
from puzzleshelf.operators.ordering import with_position
from puzzleshelf.operators.paging import Sort, sort_order
from puzzleshelf.operators.reshape import union_by_name, union_with_label
from puzzleshelf.plans import browse, requests, saved_filters, view
from puzzleshelf.plans.browse import BrowseRequest
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.request_sql import build_request_sql
from puzzleshelf.plans.specs import HIDDEN_COLUMNS, KEY, SUDOKU_PUZZLES
from puzzleshelf.session import run_concurrently
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import read_base_tables, read_table

_PRESENTATION_COLUMNS = ("video", "video_length")

# The view has no video ID, so count videos by thumbnail, which is unique per video.
SOLVER_PUZZLES_SQL = """
    SELECT super_category, puzzle_type,
           count(*) AS n_puzzles,
           count(DISTINCT video.img_src) AS n_videos,
           count(setters) AS n_with_setter,
           count(subtypes) AS n_with_subtype,
           max(video_date) AS latest_date,
           max(video_minutes) AS max_minutes
    FROM all_puzzles
    WHERE array_contains(solvers, :solver)
      AND video_date >= :since
      AND video_minutes >= :min_minutes
      AND contains(video.caption, :word)
    GROUP BY super_category, puzzle_type
"""


def browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, facets and first page of one host's recent sudokus of up to an hour."""
    request = BrowseRequest(
        filters=[
            Filter("video_date", "gte", "2020-01-01"),
            Filter("video_minutes", "lte", "60"),
        ],
        selections=[Selection("Solver", "Brannoc")],
        sort=Sort("video_date", descending=True),
    )
    base = read_base_tables(spark, data_dir)
    sudokus_df = view.build_category_table(base, SUDOKU_PUZZLES, request.selections)
    result = browse.browse(
        sudokus_df.drop(*_PRESENTATION_COLUMNS),
        SUDOKU_PUZZLES,
        request,
        is_stored=False,
    )
    sections = [
        result.count.withColumns({"section": lit("count"), "place": lit(1)}),
        result.facets.withColumns(
            {"section": col("facet"), "label": col("facet_value")}
        ),
        result.page.withColumns({"section": lit("page"), "label": col("puzzle_title")}),
    ]
    return union_by_name(sections).select(
        "section", "place", "label", "n_rows", "is_selected", KEY
    )


def facet_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sudokus that match a sequence of facet clicks, including one deselection."""
    clicks = [
        Selection("Solver", "Brannoc"),
        Selection("Constraints", "Lantern Lines"),
        Selection("Constraints", "Ripple Cages"),
        Selection("Constraints", "Pebble Loops"),
        Selection("Constraints", "Ripple Cages"),
    ]
    request = BrowseRequest(
        selections=toggle_selections(clicks),
        exclude=(*HIDDEN_COLUMNS, *_PRESENTATION_COLUMNS),
    )
    base = read_base_tables(spark, data_dir)
    sudokus_df = view.build_category_table(base, SUDOKU_PUZZLES, request.selections)
    return view.flatten_nested_columns(
        browse.get_matching_rows(sudokus_df, SUDOKU_PUZZLES, request)
    )


def column_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed puzzles that match each saved filter set."""
    filters_df = read_table(spark, data_dir, "saved_filters")
    return saved_filters.count_per_filter_set(
        read_base_tables(spark, data_dir), filters_df
    )


def extra_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sudokus by three SQL predicates, then with each predicate left out in turn."""
    predicates = [
        "video_minutes BETWEEN 20 AND 60",
        "zeroifnull(array_size(subtypes)) >= zeroifnull(array_size(setters))",
        "source_name <> '' OR datediff(video_date, gas_date) > 30",
    ]
    sudokus_df = view.build_listed_puzzles(
        read_base_tables(spark, data_dir), SUDOKU_PUZZLES
    )
    return browse.filter_leave_one_out(sudokus_df, predicates)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL query against the catalogue's named tables and view."""
    parameters = {
        "solver": "Velmira",
        "since": date(2021, 1, 1),
        "min_minutes": 20,
        "word": "Tonight's",
    }
    return Catalogue.derive(read_base_tables(spark, data_dir)).sql(
        SOLVER_PUZZLES_SQL, parameters
    )


def rerun_request_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a browse request as SQL, then rerun it with a different constraint parameter."""
    request = BrowseRequest(
        filters=[
            Filter("video_date", "gte", "2020-01-01"),
            Filter("video_minutes", "lte", "90"),
        ],
        selections=[
            Selection("Solver", "Velmira"),
            Selection("Constraints", "Lantern Lines"),
        ],
    )
    catalogue = Catalogue.derive(read_base_tables(spark, data_dir))
    sql_text, original_parameters = build_request_sql(
        catalogue.table(SUDOKU_PUZZLES.name), SUDOKU_PUZZLES, request
    )
    parameters_by_run = {
        "original": original_parameters,
        "edited": {**original_parameters, "subtypes_1": '"Quiet" Cages'},
    }
    results = {
        name: catalogue.sql(sql_text, parameters)
        .select(KEY, "video_date", "video_minutes")
        .withColumns(
            {"sql_text": lit(sql_text), "sql_params": lit(json.dumps(parameters))}
        )
        for name, parameters in parameters_by_run.items()
    }
    return union_with_label(results, "run_name")


def sort_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed puzzle's sort position by title and by descending video length."""
    sorts = {
        "title_place": Sort("puzzle_title"),
        "length_place": Sort("video_minutes", descending=True),
    }
    wide_df = view.build_wide_view(read_base_tables(spark, data_dir))
    df = wide_df.select(KEY, "puzzle_title", "video_minutes")
    for name, sort in sorts.items():
        df = with_position(df, sort_order(sort, [KEY]), name)
    return df


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page boundaries of every category table."""
    return browse.get_default_pages(
        view.build_wide_view(read_base_tables(spark, data_dir))
    )


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use cursor pagination to fetch the first five sudoku pages by length, in both sort orders."""
    sudokus_df = view.build_category_table(
        read_base_tables(spark, data_dir), SUDOKU_PUZZLES
    )
    lengths_df = materialize(sudokus_df.select(KEY, "video_minutes"))
    sorts = {
        "asc": Sort("video_minutes"),
        "desc": Sort("video_minutes", descending=True),
    }
    pagination_jobs = [
        partial(browse.follow_pages, lengths_df, sort, n_pages=5)
        for sort in sorts.values()
    ]
    return union_with_label(
        dict(zip(sorts, run_concurrently(spark, pagination_jobs))), "direction"
    )


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows for each logged browse request."""
    wide_df = view.build_wide_view(read_base_tables(spark, data_dir))
    return requests.count_per_request(
        wide_df, read_table(spark, data_dir, "browse_requests")
    )


def request_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each logged browse request, for cache warming after a rebuild."""
    wide_df = view.build_wide_view(read_base_tables(spark, data_dir))
    return requests.get_first_page_per_request(
        wide_df, read_table(spark, data_dir, "browse_requests")
    )


def describe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's description, shown after the row count in the page heading."""
    return requests.describe_each(read_table(spark, data_dir, "browse_requests"))
