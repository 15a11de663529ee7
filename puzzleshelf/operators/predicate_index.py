"""Evaluate any number of filter sets, supplied as a DataFrame, against a table at once.

Each filter is normalised to three kinds of test: equality, lower bound and pattern match. A row
must pass at least one of a filter's tests, or none if the filter is negated. Tests are indexed by
column and by a probe key that any matching value also produces, so a single equi-join finds the
candidates. Rows are packed into 64-bit bitmaps and match a filter set if they satisfy all of its
filters. As long as the filter sets are small enough to broadcast, the table is shuffled only once.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_substr,
    rlike,
    split,
    substr,
    transform,
    try_reflect,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from puzzleshelf.functions import quoted, text_literal
from puzzleshelf.functions.text import ascii_lower
from puzzleshelf.operators import bitmaps
from puzzleshelf.operators.filters import (
    ARRAY_PREDICATES,
    PRESENCE_PREDICATES,
    TEXT_PREDICATES,
)
from puzzleshelf.operators.reshape import (
    explode_entries,
    alias_columns,
    record,
    union_by_name,
)
from puzzleshelf.operators.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    sort_globally,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

_TEXT = "text"
_NUMBER = "number"
_DATE = "date"
_LIST = "list"
_KINDS = {StringType: _TEXT, IntegralType: _NUMBER, DateType: _DATE, ArrayType: _LIST}
_EQUALS = "equals"
_REACHES = "reaches"
_FITS = "fits"

# Values of every type are encoded as order-preserving strings. Null sorts lowest.
_NULL, _NOT_NULL = "", "="
# Synthetic column that is null for every row. Sets with only negated filters match against it.
_MATCH_ALL_PROBE = ""
_NGRAM_SIZE = 3
# Testing up to this many patterns against a string costs no more than extracting its trigrams.
_PATTERN_COUNT_THRESHOLD = 24

_SET_OPERATORS = ("eq", "ne", "in", "not_in")
_BOUND_OPERATORS = ("gt", "gte", "lt", "lte")
_PATTERN_OPERATORS = (*TEXT_PREDICATES, "matches")
_SCALAR_OPERATORS = (*PRESENCE_PREDICATES, *_SET_OPERATORS, *_BOUND_OPERATORS)
_OPERATORS = {
    _TEXT: (*_SCALAR_OPERATORS, *_PATTERN_OPERATORS),
    _NUMBER: _SCALAR_OPERATORS,
    _DATE: (*_SCALAR_OPERATORS, "on_date"),
    _LIST: tuple(ARRAY_PREDICATES),
}
_NEGATED_OPERATORS = (
    "ne not_in lt lte not_null not_blank not_contains not_like array_lacks".split()
)


def _kind(data_type: DataType) -> str | None:
    return next(
        (kind for base, kind in _KINDS.items() if isinstance(data_type, base)), None
    )


def _is_one_of(column: str, values: Collection[str]) -> Column:
    return expr(f"{column} IN ({', '.join(map(text_literal, values)) or 'NULL'})")


def _encode_sortable(value: Column, kind: str) -> Column:
    if kind in (_NUMBER, _DATE):
        number = (unix_date(value) if kind == _DATE else value).cast("long")
        value = lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")
    return concat(lit(_NOT_NULL), value)


def _parse_operand(text: Column) -> Column:
    """Parse and encode an operand as the filtered column's ``kind``, returning null if invalid."""
    kind = col("kind")
    number = when(text.rlike(r"\A[+-]?[0-9]{1,19}\z"), text.try_cast("long"))
    date = when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return (
        when(kind == _NUMBER, _encode_sortable(number, _NUMBER))
        .when(kind == _DATE, _encode_sortable(date, _DATE))
        .otherwise(_encode_sortable(text, _TEXT))
    )


def _normalise_filters(filter_sets_df: DataFrame, schema: StructType) -> DataFrame:
    """Derive each filter's ``values``, ``bound`` and ``pattern``. Invalid filters get no tests."""
    columns_by_kind = {
        kind: [f.name for f in schema if _kind(f.dataType) == kind]
        for kind in _OPERATORS
    }
    kind = coalesce(
        *(
            when(
                _is_one_of("column_name", columns_by_kind[kind])
                & _is_one_of("op", operators),
                kind,
            )
            for kind, operators in _OPERATORS.items()
        )
    )
    op = col("op")
    operand = col("operand")
    is_presence = _is_one_of("op", PRESENCE_PREDICATES)
    raw_operands = when(op.isin("in", "not_in"), split(operand, ",")).otherwise(
        array(operand)
    )
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), operand)
    is_parseable = forall("given", isnotnull) & (
        (op != "matches") | compiled.isNotNull()
    )
    is_valid = isnotnull("kind") & (is_presence | is_parseable)

    is_negated = coalesce(_is_one_of("op", _NEGATED_OPERATORS), lit(False))
    explicit_values = when(
        _is_one_of("op", (*_SET_OPERATORS, "on_date", *ARRAY_PREDICATES)), col("given")
    )
    implicit_values = array(
        when(is_presence | is_negated & (col("kind") != _LIST), _NULL),
        when(op.isin("is_blank", "not_blank"), _NOT_NULL),
    )
    # Appending NUL gives the next string in sort order, turning an exclusive bound inclusive.
    bound = concat(get("given", 0), when(op.isin("gt", "lte"), "\0").otherwise(""))
    filter_hash = xxhash64(
        "column_name", "op", "operand", *map(isnull, ("op", "operand"))
    )
    return (
        filter_sets_df.select(
            "set_id",
            "column_name",
            "op",
            "operand",
            *alias_columns(line=filter_hash, kind=kind),
        )
        .withColumn("given", transform(raw_operands, _parse_operand))
        .withColumn("op", when(is_valid, op))
        .select(
            *("set_id", "line", "column_name", "op"),
            *alias_columns(
                is_negated=is_negated,
                values=concat(
                    coalesce(explicit_values, array()), array_compact(implicit_values)
                ),
                bound=when(_is_one_of("op", _BOUND_OPERATORS), bound),
                pattern=when(_is_one_of("op", _PATTERN_OPERATORS), operand),
            ),
        )
    )


class _FilteredColumns(NamedTuple):
    """The columns referenced by valid filters, and the subsets with bound or pattern tests."""

    columns: list[str]
    with_bounds: list[str]
    with_patterns: list[str]
    with_many_patterns: list[str]


def _collect_filtered_columns(filters_df: DataFrame) -> _FilteredColumns:
    valid_by_column = filters_df.dropna(subset="op").groupBy("column_name")
    counts = sorted(valid_by_column.agg(count("bound"), count("pattern")).collect())
    return _FilteredColumns(
        [name for name, _, _ in counts],
        [name for name, n_bounds, _ in counts if n_bounds],
        [name for name, _, n_patterns in counts if n_patterns],
        [
            name
            for name, _, n_patterns in counts
            if n_patterns > _PATTERN_COUNT_THRESHOLD
        ],
    )


def _build_index(filters_df: DataFrame, filtered_cols: _FilteredColumns) -> DataFrame:
    """Index the ``tests`` of all distinct filters by ``column_name``, ``test`` kind and ``probe``.

    An equality test uses its value as the probe key, and a pattern uses a trigram that any matching
    string must contain. Bounds are grouped into sorted runs from ``lowest`` to ``highest``, each
    the size of a row block, so matching a block's values to runs takes at most one step per bound.
    """
    op, pattern = col("op"), col("pattern")
    search_pattern = when(op == "matches", pattern).otherwise(ascii_lower(pattern))
    literal_char_regex = when(op.endswith("like"), "[^%_]").otherwise("(?s).")
    ngram = regexp_substr(
        search_pattern, concat(literal_char_regex, lit(f"{{{_NGRAM_SIZE}}}"))
    )
    use_ngram = (op != "matches") & _is_one_of(
        "column_name", filtered_cols.with_many_patterns
    )
    pattern_probe = coalesce(when(use_ngram, ngram), lit(""))
    probes = {_EQUALS: "values", _FITS: when(pattern.isNotNull(), array(pattern_probe))}
    distinct_df = filters_df.drop("set_id").distinct()
    single_tests_df = distinct_df.select(
        "column_name",
        array(record(line="line", op="op", operand=search_pattern)).alias("tests"),
        explode_entries(probes).alias("test", "probe"),
    ).withColumn("probe", explode("probe"))

    bound_runs_df = (
        sort_globally(distinct_df.dropna(subset="bound"), "column_name", "bound")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("column_name", bitmaps.block_index("place"))
        .agg(
            collect_list(record(line="line", op="op", operand="bound")).alias("tests"),
            *alias_columns(lowest=F.min("bound"), highest=F.max("bound")),
            *alias_columns(test=lit(_REACHES), probe=lit("")),
        )
    )
    return union_by_name([single_tests_df, bound_runs_df.drop("block")])


def _build_value_bitmaps(
    df: DataFrame, key: str, columns: Collection[str]
) -> DataFrame:
    """Build row bitmaps for each block, column and ``value``.

    ``bits`` marks rows equal to the value, ``reaching`` marks rows greater than or equal to it, and
    ``below`` is the next lower value.
    """

    def encode_values(name: str) -> Column:
        column = col(quoted(name))
        kind = _kind(df.schema[name].dataType)
        if kind == _LIST:
            return transform(
                array_compact(column), lambda element: _encode_sortable(element, kind)
            )
        return array(coalesce(_encode_sortable(column, kind), lit(_NULL)))

    value_arrays = {
        _MATCH_ALL_PROBE: lit([_NULL]),
        **{name: encode_values(name) for name in columns},
    }
    descending_window = Window.partitionBy("block", "column_name").orderBy(
        desc("value")
    )
    cumulative_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumns(
            {"_block": bitmaps.block_index(key), "_bit": bitmaps.bit_mask(key)}
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_block")
        .select(
            *alias_columns(block="_block"),
            "_bit",
            explode_entries(value_arrays).alias("column_name", "value"),
        )
        .withColumn("value", explode("value"))
        .groupBy("block", "column_name", "value")
        .agg(bit_or("_bit").alias("bits"))
        .withColumn("reaching", bit_or("bits").over(cumulative_window))
        .withColumn("below", lead("value").over(descending_window))
    )


def _build_probes(
    df: DataFrame, key: str, filtered_cols: _FilteredColumns
) -> DataFrame:
    """Return the value bitmaps of the filtered columns, with probe keys for joining to the index."""
    has_patterns = _is_one_of("column_name", filtered_cols.with_patterns) & (
        col("value") != _NULL
    )
    needs_ngrams = has_patterns & _is_one_of(
        "column_name", filtered_cols.with_many_patterns
    )
    ngrams = regexp_extract_all("folded", lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))"), 1)
    catch_all_probe = lit([""])
    probes = {
        _EQUALS: array("value"),
        _REACHES: when(
            _is_one_of("column_name", filtered_cols.with_bounds), catch_all_probe
        ),
        _FITS: when(needs_ngrams, array_union(ngrams, catch_all_probe)).when(
            has_patterns, catch_all_probe
        ),
    }
    return (
        _build_value_bitmaps(df, key, filtered_cols.columns)
        .withColumn(
            "text", when(has_patterns, substr("value", lit(1 + len(_NOT_NULL))))
        )
        .withColumn("folded", ascii_lower("text"))
        .select("*", explode_entries(probes).alias("test", "probe"))
        .withColumn("probe", explode("probe"))
    )


def _match_probes(probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return, per filter and block, a bitmap of the rows that pass any of the filter's tests."""
    test, op, operand, next_lower = map(col, ("test", "op", "operand", "below"))

    def overlaps_bounds(min_bound: Column, max_bound: Column) -> Column:
        return (min_bound <= col("value")) & (
            next_lower.isNull() | (max_bound > next_lower)
        )

    is_match = when(test == _EQUALS, True).when(
        test == _REACHES, overlaps_bounds(operand, operand)
    )
    for name in (name for name in TEXT_PREDICATES if name not in _NEGATED_OPERATORS):
        matches_pattern = TEXT_PREDICATES[name](col("folded"), operand)
        is_match = is_match.when(op.isin(name, f"not_{name}"), matches_pattern)
    bits = when(test == _REACHES, col("reaching")).otherwise(col("bits"))
    return (
        lookup(
            probes_df, index_df, ["column_name", "test", "probe"], spread_by=["block"]
        )
        .where((test != _REACHES) | overlaps_bounds(col("lowest"), col("highest")))
        .select("*", inline("tests"))
        .where(is_match.otherwise(rlike("text", operand)))
        .groupBy("block", "line")
        .agg(bit_or(bits).alias("bits"))
    )


def count_matching_rows(
    df: DataFrame, key: str, filter_sets_df: DataFrame
) -> DataFrame:
    """Return, per filter set, the count (``n_rows``) and ``highest_key`` of rows matching it in full.

    ``filter_sets_df`` has one row per filter, with ``set_id``, ``column_name``, ``op`` and
    ``operand``, and follows the semantics of ``filters.build_predicate``. An invalid filter matches
    no rows and does not affect other sets. ``key`` must be a column of unique integers. ``df`` is
    evaluated once.
    """
    filters_df = materialize(_normalise_filters(filter_sets_df, df.schema).distinct())
    can_broadcast = fits_broadcast(filters_df)
    if can_broadcast:
        # With a single partition, the index is built without a shuffle.
        filters_df = filters_df.coalesce(1)

    def materialize_if_needed(input_df: DataFrame) -> DataFrame:
        """Materialize the input of a non-broadcast join so hot-key sampling does not recompute it."""
        return input_df if can_broadcast else materialize(input_df)

    set_sizes_df = filters_df.groupBy("set_id").agg(
        count_if(~col("is_negated")).alias("n_lines")
    )
    match_all_df = set_sizes_df.where("n_lines = 0").select(
        "set_id",
        *alias_columns(line=lit(0), column_name=lit(_MATCH_ALL_PROBE)),
        *alias_columns(values=lit([_NULL]), is_negated=lit(False)),
    )
    all_filters_df = union_by_name([filters_df, match_all_df])
    filtered_cols = _collect_filtered_columns(filters_df)
    matches_df = materialize_if_needed(
        _match_probes(
            materialize_if_needed(_build_probes(df, key, filtered_cols)),
            _build_index(all_filters_df, filtered_cols),
        )
    )

    membership_df = all_filters_df.select("line", "set_id", "is_negated")
    is_negated = col("is_negated")
    excluded_bits = bit_or(when(is_negated, col("bits")).otherwise(0))
    matching_bits = bit_and(when(~is_negated, col("bits"))).bitwiseAND(
        bitwise_not(excluded_bits)
    )
    counts_df = (
        lookup(matches_df, membership_df, ["line"], spread_by=["block"])
        .groupBy("block", "set_id")
        .agg(*alias_columns(n_lines=count_if(~is_negated), bits=matching_bits))
        .where("bits <> 0")
        .groupBy("set_id", "n_lines")
        .agg(*alias_columns(n_rows=bitmaps.size(), highest_key=bitmaps.highest()))
    )
    return (
        set_sizes_df.withColumn("n_lines", greatest("n_lines", lit(1)))
        .join(counts_df, ["set_id", "n_lines"], "left")
        .select("set_id", zeroifnull("n_rows").alias("n_rows"), "highest_key")
    )
