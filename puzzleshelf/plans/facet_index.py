"""Inverted index of a catalogue, mapping each facet value to a bitmap of puzzle ids.

Every listed puzzle is indexed once, under the smallest category table that contains it. The sudoku
table and the wide view are unions of those subtables.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, concat, explode, lit, when

from puzzleshelf.operators import bitmaps
from puzzleshelf.operators.facets import facet_values
from puzzleshelf.operators.filters import any_of
from puzzleshelf.operators.reshape import explode_entries
from puzzleshelf.plans.browse import BrowseRequest, get_available_facets
from puzzleshelf.plans.specs import (
    ALL_FACETS,
    CATEGORY_TABLES,
    KEY,
    LIST_COLUMNS,
    LIST_FACETS,
    SUBTABLES,
    TableSpec,
)
from puzzleshelf.sources.clustering import Clustering

# Sentinel term that matches every puzzle.
MATCH_ALL_TERM = "="
INDEX_LAYOUT = Clustering(("term", "subtable", "block"))


def term(facet: Column, value: Column) -> Column:
    """Build the index term for a facet value, such as ``Solver=Brannoc``."""
    return concat(facet, lit("="), value)


def build_postings(df: DataFrame, n_ranges: int = 1) -> DataFrame:
    """Build the posting lists: a bitmap of puzzle ids for each ``term`` and ``subtable``.

    With ``n_ranges`` above 1, the single shuffle also range-partitions by the storage sort order.
    """
    values = {
        "": lit([""]),
        **{facet.name: facet_values(df, facet) for facet in ALL_FACETS},
    }
    terms = (
        df.select("subtable", KEY, explode_entries(values).alias("facet", "values"))
        .select("subtable", KEY, "facet", explode("values").alias("value"))
        .withColumn("term", term(col("facet"), col("value")))
    )
    return bitmaps.pack(
        terms.dropna(subset="term"), KEY, ["term", "subtable"], n_ranges
    )


def get_request_terms(spec: TableSpec, request: BrowseRequest) -> set[str | None]:
    """Return the index term for each request predicate, or None if the index cannot evaluate it."""
    indexed_facets = spec.facets if spec.name in CATEGORY_TABLES else LIST_FACETS
    facet_by_column = {facet.column: facet.name for facet in indexed_facets}
    column_by_facet = {
        facet.name: facet.column for facet in get_available_facets(spec, request)
    }
    predicates = [
        (column_by_facet.get(facet), value) for facet, value in request.selections
    ]
    for column, op, operand in request.filters:
        is_selection = op == ("array_has" if column in LIST_COLUMNS else "eq")
        predicates.append((column, operand if is_selection else None))
    terms = {
        (
            f"{facet_by_column[column]}={value}"
            if column in facet_by_column and value is not None
            else None
        )
        for column, value in predicates
    }
    return terms | {None} if request.where else terms


def lookup_matching_bitmap(
    index: DataFrame, table: str, terms: Collection[str]
) -> DataFrame:
    """Return the bitmap of a table's puzzles matching all terms. Reads only those terms' pages."""
    term_predicates = [col("term") == text for text in terms or [MATCH_ALL_TERM]]
    term_bitmaps = (
        bit_xor(when(predicate, col("bits")).otherwise(0))
        for predicate in term_predicates
    )
    return (
        index.where(any_of(term_predicates) & col("subtable").isin(*SUBTABLES[table]))
        .groupBy("block")
        .agg(
            reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), term_bitmaps).alias(
                "bits"
            )
        )
        .where("bits <> 0")
    )
