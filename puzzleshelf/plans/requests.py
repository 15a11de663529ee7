"""Evaluate a log of browse requests in one batch. Identical requests are evaluated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    forall,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from puzzleshelf.functions.display import count_text
from puzzleshelf.operators import bitmaps
from puzzleshelf.operators.containment import containment_join, set_id
from puzzleshelf.operators.facets import (
    SHORTLIST_SIZE,
    Facet,
    facet_values,
    get_shortlist,
    get_top_values,
)
from puzzleshelf.operators.filters import any_of
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.paging import DEFAULT_PAGE_SIZE
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.facet_index import MATCH_ALL_TERM, term
from puzzleshelf.plans.specs import (
    ALL_FACETS,
    CATEGORY_TABLES,
    FACET_SIZE,
    KEY,
    LIST_COLUMNS,
    SUBTABLES,
    TableSpec,
)
from puzzleshelf.plans.view import union_subtables, category_table_names
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.scratch import materialize

_QUERY_KEY = ["set_id", "table_name"]


def _selections_or_empty() -> Column:
    return coalesce("selections", array())


def _is_valid() -> Column:
    """Check that a request targets a category table and selects only non-null values of its facets."""

    def matches_spec(spec: TableSpec) -> Column:
        names = [facet.name for facet in spec.facets]
        all_valid = forall(
            _selections_or_empty(),
            lambda s: s["facet"].isin(names) & s["choice"].isNotNull(),
        )
        return (col("table_name") == spec.name) & all_valid

    return coalesce(any_of(map(matches_spec, CATEGORY_TABLES.values())), lit(False))


def _normalise_queries(requests: DataFrame) -> DataFrame:
    """Convert each request's selections to index terms in ``items``; null for invalid requests."""
    items = when(
        _is_valid(),
        transform(_selections_or_empty(), lambda s: term(s["facet"], s["choice"])),
    )
    return requests.select("request_id", "table_name", items.alias("items")).withColumn(
        "set_id", set_id("items")
    )


def _match_queries(wide_view: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per distinct query and matching puzzle."""

    def build_facet_terms(facet: Facet) -> Column:
        values = coalesce(facet_values(wide_view, facet), array())
        return transform(values, lambda value: term(lit(facet.name), value))

    tagged = wide_view.select(
        KEY, category_table_names().alias("tables"), *(f.column for f in ALL_FACETS)
    )
    all_terms = concat(*map(build_facet_terms, ALL_FACETS))
    puzzles = repartition_small_input(tagged, KEY).select(
        KEY, "tables", all_terms.alias("items")
    )
    valid_queries = queries.where(isnotnull("items"))
    matches = containment_join(puzzles, valid_queries, "items", KEY)
    return matches.select("set_id", explode("tables").alias("table_name"), KEY)


def _join_query_results(queries: DataFrame, results: DataFrame, how: str) -> DataFrame:
    distinct_requests = queries.select("request_id", *_QUERY_KEY).distinct()
    return lookup(distinct_requests, results, _QUERY_KEY, how, spread_by=["request_id"])


def count_per_request(wide_view: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the puzzles matching each request and format the count as a page heading."""
    queries = _normalise_queries(requests)
    counts = (
        _match_queries(wide_view, queries)
        .groupBy(*_QUERY_KEY)
        .agg(count("*").alias("n_rows"))
    )
    return (
        _join_query_results(queries, counts, "left")
        .select("request_id", zeroifnull("n_rows").alias("n_rows"))
        .withColumn("heading", count_text("n_rows", "row"))
    )


def get_first_page_per_request(
    wide_view: DataFrame, requests: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the ids on each request's first page, newest first, with ``place`` and ``has_next``."""
    queries = _normalise_queries(requests)
    latest_matches = top_k(
        _match_queries(wide_view, queries), _QUERY_KEY, [desc(KEY)], page_size + 1
    )
    pages = latest_matches.groupBy(*_QUERY_KEY).agg(
        sort_array(collect_list(KEY), False).alias("ids")
    )
    return (
        _join_query_results(queries, pages, "inner")
        .select(
            "request_id",
            posexplode(F.slice("ids", 1, page_size)).alias("place", KEY),
            (F.size("ids") > page_size).alias("has_next"),
        )
        .withColumn("place", col("place") + 1)
    )


def _match_queries_with_index(catalogue: Catalogue, queries: DataFrame) -> DataFrame:
    """Return a bitmap of matching puzzles for each distinct query and ``subtable``."""
    subtables = coalesce(
        *(
            when(col("table_name") == name, lit(list(SUBTABLES[name])))
            for name in CATEGORY_TABLES
        )
    )
    selected_terms = queries.withColumn("subtable", explode(subtables)).select(
        "question_no", "subtable", explode_outer("items").alias("term")
    )
    terms = selected_terms.fillna(MATCH_ALL_TERM, "term")
    return bitmaps.intersect_by_group(
        catalogue.facet_index(), terms, ["question_no", "subtable"]
    )


def compute_facets_per_request(
    catalogue: Catalogue, requests: DataFrame, size: int = FACET_SIZE
) -> DataFrame:
    """Compute each request's initially displayed facet entries and ``n_matching`` puzzle count.

    The selections of each distinct request are intersected in the index. Puzzles matching any
    request are read once and joined to the bitmaps. A request without matches produces no rows.
    """
    queries = _normalise_queries(requests).where(isnotnull("items"))
    distinct_queries = queries.drop("request_id").dropDuplicates(_QUERY_KEY)
    numbered_queries = materialize(
        distinct_queries.withColumn("question_no", monotonically_increasing_id())
    )
    matches = materialize(
        _match_queries_with_index(catalogue, numbered_queries).drop("subtable")
    )
    union_bitmap = matches.groupBy("block").agg(bit_or("bits").alias("bits"))
    matched_ids = KeySet.of(bitmaps.unpack(union_bitmap, KEY))
    puzzles = union_subtables(lambda name: catalogue.near(name, matched_ids))
    matched_rows = bitmaps.join_members(puzzles, KEY, matches)

    # A selected value occurs in every matching puzzle, so it ties for the top count in its facet.
    top_values = get_top_values(
        matched_rows,
        ALL_FACETS,
        size,
        ["question_no"],
        leading=SHORTLIST_SIZE,
        dealt_by=[bitmaps.SHARD],
    )
    counts = matches.groupBy("question_no").agg(bitmaps.size().alias("n_matching"))
    is_selected = array_contains("items", term(col("facet"), col("facet_value")))
    entries = top_values.join(
        numbered_queries.join(counts, "question_no"), "question_no"
    ).withColumn("is_selected", is_selected)
    shortlist = materialize(get_shortlist(entries).drop("items"))
    return _join_query_results(queries, shortlist, "inner").select(
        *("request_id", "facet", "facet_value", "place", "n_rows", "is_selected"),
        *("n_kept", "is_truncated", "n_matching"),
    )


def describe_each(requests: DataFrame) -> DataFrame:
    """Return each request's ``is_valid`` flag and, if valid, its browse page ``description``."""
    list_facets = [facet.name for facet in ALL_FACETS if facet.column in LIST_COLUMNS]

    def format_clause(selection: Column) -> Column:
        operator = when(selection["facet"].isin(list_facets), "contains").otherwise("=")
        return format_string(
            '%s %s "%s"', selection["facet"], operator, selection["choice"]
        )

    n_clauses = F.size("clauses")
    last_clause = try_element_at("clauses", lit(-1))
    leading_clauses = when(
        n_clauses > 1, array_join(F.slice("clauses", 1, n_clauses - 1), ", ")
    )
    description = when(
        n_clauses > 0,
        concat(lit("where "), concat_ws(" and ", leading_clauses, last_clause)),
    )
    return (
        requests.withColumn("is_valid", _is_valid())
        .withColumn(
            "clauses", transform(array_distinct(_selections_or_empty()), format_clause)
        )
        .withColumn("description", when(col("is_valid"), description.otherwise("")))
        .select("request_id", "is_valid", "description")
        .distinct()
    )
