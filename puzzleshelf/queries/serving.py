"""End-to-end queries, from sheets and corrections to results served from a published catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from puzzleshelf.operators.facets import Selection
from puzzleshelf.operators.paging import Sort
from puzzleshelf.operators.reshape import union_with_label
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans import (
    browse,
    build,
    corrections,
    publish,
    records,
    releases,
    requests,
    view,
)
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.deployment import Deployment
from puzzleshelf.plans.specs import CATEGORY_TABLES, HIDDEN_COLUMNS, KEY, LIST_COLUMNS
from puzzleshelf.session import run_concurrently
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_base_tables, read_table


def _publish_base_tables(spark: SparkSession, data_dir: str, label: str) -> str:
    """Publish the stored base tables as a release and return its root path."""
    root = new_folder(spark, label)
    publish.package(read_base_tables(spark, data_dir), root)
    return root


def serve_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and open the catalogue, then paginate one host's puzzles by descending video length.

    The sort column is excluded from the output, but each page's cursor still points to the next.
    """
    root = new_folder(spark, "served-catalogue")
    build.build(read_table(spark, data_dir, "sheet_rows"), root)
    catalogue = Catalogue.open(spark, root)
    request = browse.BrowseRequest(
        selections=[Selection("Solver", "Brannoc")],
        sort=Sort("video_minutes", descending=True),
        exclude=HIDDEN_COLUMNS,
    )

    def paginate_table(name: str) -> DataFrame:
        output_columns = (KEY, "puzzle_title", *LIST_COLUMNS, "href")
        # Pagination sorts and materializes whole rows, so prune to the output and sort columns.
        candidates = catalogue.candidates(name, request).withColumn(
            "href", col("video.href")
        )
        projected = candidates.select(*output_columns, request.sort.column)
        pages = browse.get_all_pages(projected, CATEGORY_TABLES[name], request)
        row_count = catalogue.row_count(name).scalar().alias("table_rows")
        return view.flatten_nested_columns(pages).select(
            "page_no", "place", *output_columns, row_count, "next_cursor"
        )

    results = run_concurrently(
        spark, [partial(paginate_table, name) for name in CATEGORY_TABLES]
    )
    return union_with_label(dict(zip(CATEGORY_TABLES, results)), "table_name")


def deploy_live_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sheet's latest valid fetch and return the wide view of every live catalogue."""
    deployment = Deployment(spark, new_folder(spark, "deployment"))
    deployment.deploy(read_table(spark, data_dir, "sheet_fetches"))

    def with_release_metadata(catalogue: Catalogue) -> DataFrame:
        release_metadata = (
            catalogue.manifest.where(col("table_name") == "puzzle")
            .join(deployment.live_fetches(), "sheet_id")
            .withColumnRenamed("n_rows", "n_stored")
        )
        puzzles = view.flatten_nested_columns(catalogue.wide)
        return lookup(
            puzzles,
            release_metadata,
            ["sheet_id"],
            spread_by=[KEY],
            sample_from=catalogue.base.puzzle,
        )

    return deployment.read_all(with_release_metadata).select(
        *(
            "sheet_id",
            "fetch_id",
            KEY,
            "super_category",
            "puzzle_title",
            "video_date",
            "gas_date",
        ),
        *(*LIST_COLUMNS, "href", "video_minutes", "n_stored", "release_token"),
    )


def refresh_category_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue, apply the correction log, and return a row-level diff."""
    root = _publish_base_tables(spark, data_dir, "corrected-catalogue")
    before = Catalogue.open(spark, root)
    corrections.apply_corrections(root, read_table(spark, data_dir, "cell_edits"))
    output_columns = (
        "puzzle_title",
        "video_date",
        "gas_num",
        "puzzle_type",
        *LIST_COLUMNS,
    )
    return corrections.diff_category_tables(
        before, Catalogue.open(spark, root), output_columns
    )


def serve_facet_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and open the catalogue, then compute the facets for each logged request."""
    catalogue = Catalogue.open(
        spark, _publish_base_tables(spark, data_dir, "indexed-catalogue")
    )
    return requests.compute_facets_per_request(
        catalogue, read_table(spark, data_dir, "browse_requests")
    )


def lookup_puzzle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and open the catalogue, then look up the stored puzzles referenced by corrections."""
    catalogue = Catalogue.open(
        spark, _publish_base_tables(spark, data_dir, "keyed-catalogue")
    )
    edits = read_table(spark, data_dir, "cell_edits")
    return view.flatten_nested_columns(records.get_puzzle_records(catalogue, edits))


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between releases built from the sheet and the stored tables."""
    new_root = new_folder(spark, "new-release")
    actions = [
        partial(_publish_base_tables, spark, data_dir, "old-release"),
        partial(build.build, read_table(spark, data_dir, "sheet_rows"), new_root),
    ]
    old_root, _ = run_concurrently(spark, actions)
    return releases.compare_published(spark, old_root, new_root)
