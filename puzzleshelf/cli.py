"""Build, browse, query and export a catalogue from the command line."""

import shlex
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.operators.facets import Selection, search_values, get_shortlist
from puzzleshelf.operators.filters import Filter
from puzzleshelf.operators.paging import DEFAULT_PAGE_SIZE, Sort
from puzzleshelf.plans import browse, build, headers, publish, records, releases, view
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.corrections import apply_corrections
from puzzleshelf.plans.deployment import Deployment
from puzzleshelf.plans.export import EXPORT_FORMATS, export_table
from puzzleshelf.plans.refresh import LiveSheets
from puzzleshelf.plans.request_sql import build_request_sql
from puzzleshelf.plans.specs import TABLE_SPECS
from puzzleshelf.plans.storage import get_build_time
from puzzleshelf.queries import discover_queries
from puzzleshelf.session import create_session, persisted
from puzzleshelf.sources.grids import DECODERS, read_sheet_files
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import read_table

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame, n_rows: int = MAX_DISPLAY_ROWS) -> None:
    df.show(n_rows, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _build_browse_request(args: Namespace) -> browse.BrowseRequest:
    if any(len(parts) not in (2, 3) for parts in args.filter):
        raise ValueError("--filter takes a column, an operator and at most one value.")
    sort_column = args.sort or args.sort_desc
    return browse.BrowseRequest(
        filters=[Filter(*parts) for parts in args.filter],
        selections=[Selection(*parts) for parts in args.select],
        where=args.where,
        added_facets=args.facet,
        exclude=args.exclude,
        sort=Sort(sort_column, descending=args.sort is None) if sort_column else None,
        page_size=DEFAULT_PAGE_SIZE if args.page_size is None else args.page_size,
        after=args.after,
    )


def _open(
    spark: SparkSession, args: Namespace, location: str | None = None
) -> Catalogue:
    location = location or args.catalogue
    deployment = Deployment(spark, location)
    if not deployment.exists():
        return Catalogue.open(spark, location, args.sheet)
    if args.sheet is None:
        raise ValueError(
            "This deployment holds several sheets; choose one by its sheet_id."
        )
    return deployment.open(int(args.sheet))


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Build the catalogue from the sheet_rows table, quarantining invalid rows."""
    _show(build.build(read_table(spark, args.data, "sheet_rows"), args.catalogue))


def _run_build_csv(spark: SparkSession, args: Namespace) -> None:
    """Build the catalogue from one CSV file of any size, quarantining invalid rows."""
    _show(
        build.build(
            materialize(headers.read_large_sheet(spark, args.file)), args.catalogue
        )
    )


def _run_build_files(spark: SparkSession, args: Namespace) -> None:
    """Run an all-or-nothing build for each sheet file in a directory."""
    validated_df = headers.check_headers(
        read_sheet_files(spark, args.files, args.format)
    )
    _show(build.build_sheets(validated_df, "file", args.output))


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest new rows from the sheet_fetches table and list stale sheets."""
    live_sheets = LiveSheets(spark, args.output)
    live_sheets.refresh(read_table(spark, args.data, "sheet_fetches"))
    _show(live_sheets.status().where("is_stale"))


def _run_deploy(spark: SparkSession, args: Namespace) -> None:
    """Publish each sheet's latest valid fetch from the sheet_fetches table and list failures."""
    deployment = Deployment(spark, args.output)
    deployment.deploy(read_table(spark, args.data, "sheet_fetches"))
    _show(deployment.failures())


def _run_correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections from the cell_edits table to a published catalogue."""
    apply_corrections(args.catalogue, read_table(spark, args.data, "cell_edits"))
    _show(Catalogue.open(spark, args.catalogue).manifest.drop("fingerprint"))


def _run_tables(spark: SparkSession, args: Namespace) -> None:
    """List the catalogue's tables with their stored row counts and the release token."""
    _show(
        _open(spark, args)
        .manifest.drop("fingerprint")
        .orderBy("is_hidden", "table_name")
    )


def _run_package(spark: SparkSession, args: Namespace) -> None:
    """Copy the latest build into a release, with its row counts and content tokens."""
    _show(publish.package(_open(spark, args).base, args.output))


def _run_get(spark: SparkSession, args: Namespace) -> None:
    """Look up stored puzzle or video records by id."""
    if args.kind == "puzzle":
        records_df = records.get_puzzle_records(_open(spark, args), map(int, args.ids))
    else:
        records_df = records.get_video_records(_open(spark, args), args.ids)
    _write_or_show(view.flatten_nested_columns(records_df), args.output)


def _run_compare(spark: SparkSession, args: Namespace) -> None:
    """List the rows added, dropped or changed between two catalogues or versions."""
    old, new = (_open(spark, args, location) for location in (args.old, args.new))
    _write_or_show(releases.compare(old, new), args.output)


def _run_browse(spark: SparkSession, args: Namespace) -> None:
    """Show a table's heading, facets, one page of rows and the next-page cursor."""
    catalogue = _open(spark, args)
    request = _build_browse_request(args)
    result = catalogue.browse(args.table, request)
    facets = result.facets
    entries = (
        search_values(facets, dict(args.search))
        if args.search
        else get_shortlist(facets)
    )
    display_columns = ("facet", "total_text", "label", "count_text", "is_selected")
    print(result.heading())
    _show(entries.orderBy("facet", "place").select(*display_columns))
    with persisted(result.page) as page:
        _show(
            view.flatten_nested_columns(page).drop("alt", "img_src", "next_cursor"),
            request.page_size,
        )
        if cursor := result.next_cursor():
            print("Next page:", shlex.join(["--after", cursor]))
    if args.show_sql:
        table = catalogue.table(args.table)
        sql, parameters = build_request_sql(table, TABLE_SPECS[args.table], request)
        print(sql)
        print(
            *(
                shlex.join(["--param", name, str(value)])
                for name, value in parameters.items()
            )
        )
    print(f"Last updated {get_build_time(catalogue.stamp):%Y-%m-%d %H:%M:%S} UTC")


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's matching rows as CSV or JSON. With --page-size, export a single page."""
    export_table(
        _open(spark, args),
        args.table,
        _build_browse_request(args),
        args.output,
        args.format,
        one_page=args.page_size is not None,
        with_labels=args.labels,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run one read-only SQL query over the catalogue's tables and view."""
    _write_or_show(_open(spark, args).sql(args.text, dict(args.param)), args.output)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _add_browse_arguments(command: ArgumentParser) -> None:
    def add_repeatable(flag: str, **options) -> None:
        command.add_argument(flag, action="append", default=[], **options)

    command.add_argument("table", choices=TABLE_SPECS)
    add_repeatable(
        "--filter",
        nargs="+",
        metavar="WORD",
        help="a column, an operator and its value",
    )
    add_repeatable("--select", nargs=2, metavar=("FACET", "VALUE"))
    add_repeatable("--where", metavar="SQL")
    add_repeatable("--facet", metavar="COLUMN", help="add a facet")
    add_repeatable("--exclude", metavar="COLUMN")
    sort_group = command.add_mutually_exclusive_group()
    sort_group.add_argument("--sort", metavar="COLUMN")
    sort_group.add_argument("--sort-desc", metavar="COLUMN")
    command.add_argument("--page-size", type=int)
    command.add_argument(
        "--after", metavar="CURSOR", help="as shown below the previous page"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="puzzleshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None], *arg_names
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for arg_name in arg_names:
            command.add_argument(arg_name)
        return command

    add_command("build", _run_build, "data", "catalogue")
    add_command("build-csv", _run_build_csv, "file", "catalogue")
    build_files_cmd = add_command("build-files", _run_build_files, "files", "output")
    build_files_cmd.add_argument("--format", choices=DECODERS, required=True)
    add_command("refresh", _run_refresh, "data", "output")
    add_command("deploy", _run_deploy, "data", "output")
    add_command("correct", _run_correct, "data", "catalogue")
    package_cmd = add_command("package", _run_package, "catalogue", "output")
    tables_cmd = add_command("tables", _run_tables, "catalogue")
    compare_cmd = add_command("compare", _run_compare, "old", "new")
    get_cmd = add_command("get", _run_get, "catalogue")
    get_cmd.add_argument("kind", choices=("puzzle", "video"))
    get_cmd.add_argument("ids", nargs="+", metavar="id")

    browse_cmd = add_command("browse", _run_browse, "catalogue")
    _add_browse_arguments(browse_cmd)
    browse_cmd.add_argument(
        "--search", nargs=2, action="append", metavar=("FACET", "TEXT")
    )
    browse_cmd.add_argument(
        "--show-sql", action="store_true", help="also print the request as SQL"
    )

    export_cmd = add_command("export", _run_export, "catalogue")
    _add_browse_arguments(export_cmd)
    export_cmd.add_argument("output")
    export_cmd.add_argument("--format", choices=EXPORT_FORMATS, default="csv")
    export_cmd.add_argument(
        "--labels", action="store_true", help="add the title of each row's parent"
    )

    sql_cmd = add_command("sql", _run_sql, "catalogue", "text")
    sql_cmd.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query_cmd = add_command("query", _run_query, "data")
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    for command in (sql_cmd, query_cmd, get_cmd, compare_cmd):
        command.add_argument(
            "--output", help="write the whole result here instead of showing it"
        )
    for command in (
        package_cmd,
        tables_cmd,
        browse_cmd,
        export_cmd,
        sql_cmd,
        get_cmd,
        compare_cmd,
    ):
        command.add_argument(
            "--sheet", help="the sheet to open, where several were built"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.run(create_session(), args)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"puzzleshelf: {error}")
