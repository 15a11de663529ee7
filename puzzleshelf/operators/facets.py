"""Compute facet counts over scalar and array columns, and filter rows by selected values."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    contains,
    count,
    create_map,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType

from puzzleshelf.functions import ColumnLike
from puzzleshelf.functions.display import label_text, format_thousands, append_unit
from puzzleshelf.functions.text import ascii_lower
from puzzleshelf.operators.filters import all_of, any_of
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.reshape import explode_entries
from puzzleshelf.operators.sizing import get_shuffle_partitions

DEFAULT_FACET_SIZE = 25
SHORTLIST_SIZE = 5


class Facet(NamedTuple):
    """A column that users can filter by. Each element of an array column is a separate value."""

    name: str
    column: str
    unit: str | None = None


class Selection(NamedTuple):
    facet: str
    value: str


def toggle_selections(clicks: Iterable[Selection]) -> tuple[Selection, ...]:
    """Return the active selections after the clicks. Clicking a selected value deselects it."""
    selected: list[Selection] = []
    for click in clicks:
        if click in selected:
            selected.remove(click)
        else:
            selected.append(click)
    return tuple(selected)


def is_array_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def facet_values(df: DataFrame, facet: Facet) -> Column:
    """Return each row's distinct values for a facet as an array of strings."""
    column = facet.column
    values = array_distinct(column) if is_array_column(df, column) else array(column)
    return values.cast("array<string>")


def drill_down(
    df: DataFrame, facets: Sequence[Facet], selections: Iterable[Selection]
) -> DataFrame:
    """Keep the rows that match every selection. Selections within one facet are also ANDed."""
    facet_cols = {facet.name: facet.column for facet in facets}

    def to_predicate(selection: Selection) -> Column:
        if selection.facet not in facet_cols:
            raise ValueError(
                f"Unknown facet {selection.facet!r}; choose from {list(facet_cols)}."
            )
        column = facet_cols[selection.facet]
        if is_array_column(df, column):
            return array_contains(column, selection.value)
        return col(column) == lit(selection.value).try_cast(df.schema[column].dataType)

    return df.where(all_of(map(to_predicate, selections)))


def count_values(
    df: DataFrame, facets: Sequence[Facet], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per ``facet`` and ``facet_value`` in a single pass and a single shuffle.

    Nulls are excluded, empty strings are counted, and each row counts once per distinct value.
    """
    value_arrays = {facet.name: facet_values(df, facet) for facet in facets}
    if not value_arrays:
        df, value_arrays = df.limit(0), {"": lit([""])}
    return (
        df.select(*by, explode_entries(value_arrays).alias("facet", "facet_values"))
        .select(*by, "facet", explode("facet_values").alias("facet_value"))
        .where(isnotnull("facet_value"))
        .groupBy(*by, "facet", "facet_value")
        .agg(count("*").alias("n_rows"))
    )


def _get_top_values_with_ties(
    counts: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnLike],
    size: int,
    leading: int,
) -> DataFrame:
    """Return each group's top ``leading`` values plus any tied for first, capped at ``size``.

    ``_n_found`` is the sum of ``_stands_for`` over the whole group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": row_number().over(window),
        "_most": F.max("n_rows").over(unbounded_window),
        "_n_found": F.sum("_stands_for").over(unbounded_window),
    }
    is_top_value = f"place <= {size} AND (place <= {leading} OR n_rows = _most)"
    return (
        counts.withColumns(window_cols).where(is_top_value).drop("_most", "_stands_for")
    )


def get_top_values(
    df: DataFrame,
    facets: Sequence[Facet],
    size: int = DEFAULT_FACET_SIZE,
    by: Sequence[str] = (),
    *,
    leading: int | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``size`` most frequent values of each facet within each ``by`` group.

    ``place`` ranks them by descending ``n_rows``, then by value (numerically for numeric facets).
    ``n_kept`` is the facet's number of values capped at ``size``, and ``is_truncated`` indicates
    whether it has more.

    With very many groups, set ``leading`` to return only that many top values plus any tied for
    first. All values are still counted, but the counts are shuffled only once if the input is
    already partitioned by the ``dealt_by`` columns.
    """
    numeric_facets = [
        f.name for f in facets if isinstance(df.schema[f.column].dataType, NumericType)
    ]
    numeric_value = when(
        col("facet").isin(numeric_facets),
        col("facet_value").try_cast("decimal(38, 12)"),
    )
    group_cols = [*by, "facet"]
    order = [desc("n_rows"), numeric_value, "facet_value"]
    if leading is None:
        ranked = top_k(count_values(df, facets, by), group_cols, order, size + 1)
        n_found = F.max("place").over(Window.partitionBy(*group_cols))
    else:
        salted_keys = [*group_cols, "_piece"]
        n_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
        counts = (
            count_values(df, facets, [*dealt_by, *by])
            .withColumn("_piece", pmod(xxhash64("facet_value"), n_buckets))
            .repartition(*salted_keys)
            .groupBy(*salted_keys, "facet_value")
            .agg(F.sum("n_rows").alias("n_rows"), lit(1).alias("_stands_for"))
        )
        candidates = _get_top_values_with_ties(
            counts, salted_keys, order, size, leading
        ).withColumn("_stands_for", when(col("place") == 1, col("_n_found")))
        ranked = _get_top_values_with_ties(
            candidates.drop("_piece"), group_cols, order, size, leading
        )
        n_found = col("_n_found")
    n_kept = least(n_found, lit(size)).cast("int")
    return (
        ranked.withColumns({"n_kept": n_kept, "is_truncated": n_found > size})
        .where(col("place") <= size)
        .drop("_n_found")
    )


def mark_selected(values_df: DataFrame, selections: Iterable[Selection]) -> DataFrame:
    predicates = (
        (col("facet") == facet) & (col("facet_value") == value)
        for facet, value in selections
    )
    return values_df.withColumn("is_selected", any_of(predicates))


def _lookup_facet_text(text_by_facet: Mapping[str, str | None]) -> Column:
    """Look up the text for each row's facet, returning null if there is none."""
    text_map = create_map(
        *(lit(text) for entry in text_by_facet.items() for text in entry)
    )
    return try_element_at(text_map.cast("map<string, string>"), "facet")


def with_labels(values_df: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    """Add the display columns ``label``, ``count_text`` and ``total_text``."""
    unit = _lookup_facet_text({facet.name: facet.unit for facet in facets})
    total_prefix = when(col("is_truncated"), ">").otherwise("")
    return values_df.withColumns(
        {
            "label": append_unit(label_text("facet_value"), unit),
            "count_text": format_thousands("n_rows"),
            "total_text": concat(total_prefix, col("n_kept").cast("string")),
        }
    )


def get_shortlist(values_df: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Return the values displayed initially: each facet's top ``size`` plus any selected ones."""
    return values_df.where(col("is_selected") | (col("place") <= size))


def search_values(values_df: DataFrame, search_terms: Mapping[str, str]) -> DataFrame:
    """Return unselected values that contain their facet's search term, ignoring ASCII case."""
    term = _lookup_facet_text(search_terms)
    is_match = ~col("is_selected") & contains(
        ascii_lower("facet_value"), ascii_lower(term)
    )
    return values_df.where(is_match).withColumn("is_exact", col("facet_value") == term)
