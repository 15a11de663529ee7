"""Exact Jaccard similarity self-join over distinct sets.

Standard candidate filters are ineffective on a small vocabulary, because even a set's rarest item
is shared with a fixed fraction of all sets. Short sets are therefore joined on whole subsets, which
produces only qualifying pairs. Long sets have too many subsets for that, so they are joined on
signatures built from several of their rarest items instead.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    col,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from puzzleshelf.functions.times import floor_div
from puzzleshelf.operators.reshape import (
    collect_children,
    alias_columns,
    record,
    union_by_name,
)
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.operators.skew import find_hot_keys, lookup, salted_join
from puzzleshelf.sources.scratch import materialize

# A set is short if at most this many items can be dropped while still meeting the threshold.
_MAX_DROPPED = 3
_MAX_SHORT_SIZE = 20
# Signature budget per long set. Signatures use as many items as it allows, with a minimum of two.
_SIGNATURES_PER_SET = 500


def _multiply_floor(size: Column, factor: Fraction) -> Column:
    """Return ``floor(size * factor)`` without floating-point error."""
    return floor_div(size * factor.numerator, factor.denominator).cast("int")


def _max_missing_items(threshold: Fraction) -> Column:
    """Return how many of a set's items another set can lack while still meeting the threshold."""
    return _multiply_floor(F.size("items"), 1 - threshold)


def _find_short_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Join sets on a common subset and the number of items each may have outside it."""
    subsets_df = repartition_small_input(sets_df, "id").select(
        "id",
        "items",
        *alias_columns(
            spare=_max_missing_items(threshold), dropped=lit(0), start=lit(1)
        ),
    )
    subset_levels = [subsets_df]
    for n_dropped in range(1, _MAX_DROPPED + 1):
        subsets_df = (
            subsets_df.where(
                (col("spare") >= n_dropped) & (col("start") <= F.size("items"))
            )
            .withColumn("start", explode(sequence("start", F.size("items"))))
            .withColumn(
                "items", array_remove("items", element_at("items", col("start")))
            )
            .withColumn("dropped", lit(n_dropped))
        )
        subset_levels.append(subsets_df)
    max_added = _multiply_floor(F.size("items"), 1 / threshold - 1) - col("dropped")
    join_keys_df = union_by_name(subset_levels).select(
        "id",
        xxhash64("items").alias("common"),
        "dropped",
        explode(sequence(lit(0), max_added)).alias("added"),
    )
    differing_df = join_keys_df.where("dropped + added > 0")
    larger_df = differing_df.where("dropped >= added").toDF(
        "a", "common", "only_a", "only_b"
    )
    smaller_df = differing_df.where("dropped <= added").toDF(
        "b", "common", "only_b", "only_a"
    )
    # Force a sort-merge join: Spark's size estimate ignores the subset fan-out and would broadcast.
    return larger_df.join(
        smaller_df.hint("merge"), ["common", "only_a", "only_b"]
    ).select("a", "b")


def _are_similar(a: Column, b: Column, threshold: Fraction) -> Column:
    intersection_size = F.size(array_intersect(a, b))
    union_size = F.size(array_union(a, b))
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _sort_items_by_frequency(sets_df: DataFrame) -> DataFrame:
    items_df = sets_df.select("id", explode("items").alias("item"))
    frequencies_df = items_df.groupBy("item").agg(count("*").alias("frequency"))
    entries_df = lookup(items_df, frequencies_df, ["item"], spread_by=["id"]).select(
        "id", record(frequency="frequency", item="item").alias("entry")
    )
    sorted_df = collect_children(entries_df, ["id"], "entry", "items")
    return sorted_df.select("id", col("items.item").alias("items"))


def _build_signatures(
    sets_df: DataFrame, side: str, widths: Column, max_missing: Column
) -> DataFrame:
    """Hash every ``width``-item combination of each set's first ``width + max_missing`` items."""

    def extend_combinations(acc: Column, position: Column) -> Column:
        item = element_at("items", position)
        extended = transform(
            acc, lambda c: record(hash=xxhash64(c.hash, item), n=c.n + 1)
        )
        return F.filter(
            concat(acc, extended),
            lambda c: (c.n <= col("width")) & (position - c.n <= max_missing),
        )

    positions = sequence(lit(1), least(col("width") + max_missing, F.size("items")))
    initial = array(record(hash=lit(0), n=lit(0))).cast(
        "array<struct<hash: long, n: int>>"
    )
    return (
        sets_df.withColumn("width", explode(widths))
        .select("*", inline(aggregate(positions, initial, extend_combinations)))
        .where("n = width")
        .select(col("id").alias(side), col("items").alias(f"{side}_items"), "hash")
    )


def find_long_candidates(
    sets_df: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Find pairs of a long set ``a`` and a size-compatible set ``b`` that share a signature.

    This uses prefix filtering: with items sorted rarest first, the first few items that similar
    sets share can be preceded only by the bounded number of items they do not share. Hot
    signatures are salted.
    """
    min_overlap = math.ceil((max_short_size + 1) * threshold)
    widths = [min_overlap]
    while widths[-1] > 2:
        max_missing = len(widths)
        candidate_widths = range(widths[-1] + 1)
        feasible_widths = (
            n
            for n in candidate_widths
            if math.comb(n + max_missing, n) <= _SIGNATURES_PER_SET
        )
        widths.append(max(2, *feasible_widths))

    def get_width(size: Column) -> Column:
        return get(
            lit(widths),
            least(_multiply_floor(size, 1 - threshold), lit(len(widths) - 1)),
        )

    size = F.size("items")
    sorted_df = repartition_small_input(
        materialize(_sort_items_by_frequency(sets_df.where(size >= min_overlap))), "id"
    )
    larger_df = _build_signatures(
        sorted_df.where(size > max_short_size),
        "a",
        array(get_width(size)),
        _max_missing_items(threshold),
    )
    min_match_size = greatest(size, lit(max_short_size + 1))
    match_sizes = sequence(min_match_size, _multiply_floor(size, 1 / threshold))
    smaller_df = _build_signatures(
        sorted_df,
        "b",
        array_distinct(transform(match_sizes, get_width)),
        _multiply_floor(size, (1 - threshold) / (1 + threshold)),
    )
    hot_keys = find_hot_keys(larger_df, ["hash"])
    size_a = F.size("a_items")
    size_b = F.size("b_items")
    return salted_join(
        larger_df, smaller_df.hint("merge"), ["hash"], hot=hot_keys, spread_by=["a"]
    ).where(
        (record(size=size_b, id="b") < record(size=size_a, id="a"))
        & (size_b * threshold.denominator >= size_a * threshold.numerator)
    )


def find_similar_sets(
    sets_df: DataFrame, key: str, items_col: str, threshold: Fraction
) -> DataFrame:
    """Return all row pairs with a ``jaccard`` of at least ``threshold``, as structs ``a`` and ``b``.

    The arrays in ``items_col`` must be sorted, non-empty and unique across rows. In each pair,
    ``a`` has the lower ``key``. The input is read several times.
    """
    projected_df = sets_df.select(*alias_columns(id=key, items=items_col))
    max_short_size = max(
        size
        for size in range(_MAX_SHORT_SIZE + 1)
        if int(size * (1 - threshold)) <= _MAX_DROPPED
    )
    long_pairs_df = find_long_candidates(projected_df, threshold, max_short_size).where(
        _are_similar(col("a_items"), col("b_items"), threshold)
    )
    pairs_df = candidates_df = materialize(
        _find_short_pairs(
            projected_df.where(F.size("items") <= max_short_size), threshold
        )
        .union(long_pairs_df.select("a", "b"))
        .where("a <> b")
        .select(*alias_columns(a_key=least("a", "b"), b_key=greatest("a", "b")))
        .distinct()
    )
    for side, other in (("a", "b"), ("b", "a")):
        join_key = f"{side}_key"
        details_df = sets_df.select(
            col(key).alias(join_key), struct(*sets_df.columns).alias(side)
        )
        pairs_df = lookup(
            pairs_df,
            details_df,
            [join_key],
            spread_by=[f"{other}_key"],
            sample_from=candidates_df,
        )
    a = col("a")[items_col]
    b = col("b")[items_col]
    jaccard = F.size(array_intersect(a, b)) / F.size(array_union(a, b))
    return pairs_df.where(_are_similar(a, b, threshold)).select(
        "a", "b", jaccard.alias("jaccard")
    )
