"""Execute browse requests and precompute pages and facets for all category tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    transform,
    when,
)

from puzzleshelf.functions.display import count_text
from puzzleshelf.operators import facets, paging
from puzzleshelf.operators.facets import Facet, Selection
from puzzleshelf.operators.filters import (
    Filter,
    apply_filters,
    count_matches,
    describe_filter,
    build_sql_predicate,
)
from puzzleshelf.operators.ordering import top_k, with_position
from puzzleshelf.operators.paging import DEFAULT_PAGE_SIZE, Cursor, Sort
from puzzleshelf.operators.pairs import count_co_occurrences
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.plans.specs import (
    ALL_FACETS,
    CATEGORY_TABLES,
    FACET_SIZE,
    HEADINGS,
    KEY,
    UNITS,
    TableSpec,
)
from puzzleshelf.plans.view import category_table_names
from puzzleshelf.sources.scratch import materialize


@dataclass(frozen=True)
class BrowseRequest:
    """A user's query on a table. Filters, selections and SQL clauses are combined with AND.

    ``after`` is the cursor returned with the previous page.
    """

    filters: Sequence[Filter] = ()
    selections: Sequence[Selection] = ()
    where: Sequence[str] = ()
    added_facets: Sequence[str] = ()
    exclude: Sequence[str] = ()
    sort: Sort | None = None
    page_size: int = DEFAULT_PAGE_SIZE
    after: Cursor | str | None = None

    @property
    def narrows(self) -> bool:
        return bool(self.filters or self.selections or self.where)


@dataclass(frozen=True)
class BrowseResult:
    """The lazily evaluated row count, facets and page, with a description of the request."""

    count: DataFrame
    facets: DataFrame
    find_page: Callable[[], DataFrame]
    description: str

    @cached_property
    def page(self) -> DataFrame:
        return self.find_page()

    def heading(self) -> str:
        """Return the page heading, e.g. ``1,200 rows where Solver contains "Brannoc"``."""
        rows_text = self.count.select(count_text("n_rows", "row")).first()[0]
        return " ".join(filter(None, [rows_text, self.description]))

    def next_cursor(self) -> str | None:
        """Return the ``after`` cursor for the next page. It is also a column of this page."""
        return paging.next_cursor(self.page)


def build_column_facets(columns: Sequence[str]) -> list[Facet]:
    """Build user-added facets, each named after its column."""
    return [Facet(column, column, UNITS.get(column)) for column in columns]


def get_available_facets(spec: TableSpec, request: BrowseRequest) -> list[Facet]:
    return [*spec.facets, *build_column_facets(request.added_facets)]


def _apply_request_filters(
    table: DataFrame, spec: TableSpec, request: BrowseRequest
) -> DataFrame:
    filtered = apply_filters(table, request.filters).where(
        build_sql_predicate(request.where)
    )
    return facets.drill_down(
        filtered, get_available_facets(spec, request), request.selections
    )


def get_matching_rows(
    table: DataFrame, spec: TableSpec, request: BrowseRequest
) -> DataFrame:
    """Return all rows matching the request, unpaginated and without its excluded columns."""
    return _apply_request_filters(table, spec, request).drop(*request.exclude)


def describe_request(table: DataFrame, spec: TableSpec, request: BrowseRequest) -> str:
    """Describe the request's conditions for the page heading; empty if there are none."""
    columns = {
        facet.name: facet.column for facet in get_available_facets(spec, request)
    }
    clauses = [
        describe_filter(f, HEADINGS.get(f.column, f.column)) for f in request.filters
    ]
    for facet, value in request.selections:
        op = "array_has" if facets.is_array_column(table, columns[facet]) else "eq"
        clauses.append(
            describe_filter(
                Filter(columns[facet], op, value), HEADINGS.get(facet, facet)
            )
        )
    *leading, last = dict.fromkeys([*clauses, *request.where]) or [""]
    return last and "where " + " and ".join(filter(None, [", ".join(leading), last]))


def browse(
    table: DataFrame, spec: TableSpec, request: BrowseRequest, *, is_stored: bool = True
) -> BrowseResult:
    """Return the row count, facets and page for a request, all from the same matching rows.

    For a stored table, each result runs its own column-pruned scan. For a computed table, the
    matching rows are materialized once and reused.
    """
    rows = _apply_request_filters(table, spec, request)
    if not is_stored:
        rows = materialize(rows)
    available_facets = get_available_facets(spec, request)
    values = facets.get_top_values(rows, available_facets, spec.facet_size)
    page = paging.page(
        rows, request.sort or spec.sort, spec.key, request.page_size, request.after
    )
    return BrowseResult(
        count=rows.agg(F.count("*").alias("n_rows")),
        facets=facets.with_labels(
            facets.mark_selected(values, request.selections), available_facets
        ),
        find_page=lambda: page.drop(*request.exclude),
        description=describe_request(table, spec, request),
    )


def get_all_pages(
    table: DataFrame, spec: TableSpec, request: BrowseRequest
) -> DataFrame:
    """Return all pages for the request, each with its ``page_no`` and cursor."""
    rows = _apply_request_filters(table, spec, request)
    sort = request.sort or spec.sort
    return paging.paginate_all(rows, sort, spec.key, request.page_size).drop(
        *request.exclude
    )


def follow_pages(
    table: DataFrame, sort: Sort, n_pages: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Fetch the first ``n_pages`` pages in sequence, using only the previous page's cursor."""
    pages, cursor = [], None
    for page_no in range(1, n_pages + 1):
        page = paging.page(table, sort, [KEY], page_size, cursor)
        pages.append(page.select(lit(page_no).alias("page_no"), "*").toArrow())
        cursor = next(iter(pages[-1]["next_cursor"].to_pylist()), None)
        if cursor is None:
            break
    return table.sparkSession.createDataFrame(pa.concat_tables(pages)).drop(
        "next_cursor"
    )


def filter_leave_one_out(table: DataFrame, clauses: Sequence[str]) -> DataFrame:
    """Count matches for all SQL clauses (``removed_clause`` 0) and with each omitted in turn."""
    predicates = {
        removed: build_sql_predicate(
            clause for n, clause in enumerate(clauses, 1) if n != removed
        )
        for removed in range(len(clauses) + 1)
    }
    return count_matches(table, predicates, KEY).toDF(
        "removed_clause", "n_rows", "newest_id"
    )


def _explode_table_names(wide: DataFrame) -> DataFrame:
    return wide.withColumn("table_name", explode(category_table_names()))


def get_default_pages(wide: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return each category table's page bounds in default order; ``last_id`` is the cursor."""
    table_keys = _explode_table_names(wide).select("table_name", KEY)
    ordered = with_position(table_keys, ["table_name", desc(KEY)], "position")
    # One row per category table.
    bounds = ordered.groupBy("table_name").agg(
        *alias_columns(start=F.min("position"), end=F.max("position"))
    )
    page_no = paging.page_number(col("position") - col("start") + 1, page_size)
    return (
        ordered.join(broadcast(bounds), "table_name")
        .groupBy("table_name", page_no.alias("page_no"))
        .agg(
            *alias_columns(
                n_rows=F.count("*").cast("int"),
                first_id=F.max(KEY),
                last_id=F.min(KEY),
                has_next=F.max("position") < F.max("end"),
            )
        )
    )


def compute_configured_facets(wide: DataFrame, size: int = FACET_SIZE) -> DataFrame:
    """Compute facets for all category tables in one pass, numbered per table by ``facet_no``."""
    facet_names = coalesce(
        *(
            when(col("table_name") == name, lit([facet.name for facet in spec.facets]))
            for name, spec in CATEGORY_TABLES.items()
        )
    )
    return (
        facets.get_top_values(
            _explode_table_names(wide), ALL_FACETS, size, by=["table_name"]
        )
        .withColumn("facet_no", array_position(facet_names, col("facet")).cast("int"))
        .where("facet_no > 0")
    )


def compute_drill_down_facets(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each facet's top values for every possible first drill-down selection."""

    def build_entries(facet: Facet) -> Column:
        values = coalesce(facets.facet_values(table, facet), array())
        return transform(
            values, lambda value: record(facet=lit(facet.name), value=value)
        )

    co_occurrences = count_co_occurrences(
        table.select(concat(*map(build_entries, spec.facets)).alias("entries")),
        "entries",
    )
    counts = co_occurrences.select("left.*", "right.*", "n").toDF(
        "clicked_facet", "clicked_value", "facet", "facet_value", "n_rows"
    )
    selection_keys = ["clicked_facet", "clicked_value"]
    order = [desc("n_rows"), "facet_value"]
    # Every selected row has the clicked value, so the maximum count equals the selected row count.
    n_selected = F.max("n_rows").over(Window.partitionBy(*selection_keys))
    return top_k(
        counts, [*selection_keys, "facet"], order, facets.SHORTLIST_SIZE
    ).select(
        *selection_keys,
        "facet",
        "place",
        "facet_value",
        "n_rows",
        n_selected.alias("n_selected")
    )
