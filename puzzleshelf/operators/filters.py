"""Build predicates from the column, operator and value of a filter form."""

import operator
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    contains,
    endswith,
    expr,
    inline,
    isnotnull,
    isnull,
    like,
    lit,
    replace,
    startswith,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DateType, IntegralType, StringType

from puzzleshelf.functions import quoted
from puzzleshelf.functions.cells import is_non_empty
from puzzleshelf.functions.text import ascii_lower


class Filter(NamedTuple):
    """A single condition from a filter form. The operand is the raw user input."""

    column: str
    op: str
    operand: str | None = None


class FilterError(ValueError):
    """Raised when a filter's column, operator and operand are not a valid combination."""


def all_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, lit(True))


def any_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, lit(False))


def _negate(predicate_fn: Callable[..., Column]) -> Callable[..., Column]:
    return lambda *args: ~predicate_fn(*args)


def _is_filled(cell: Column) -> Column:
    return is_non_empty(cell.cast("string"))


def _array_contains(cell: Column, value: str) -> Column:
    return coalesce(array_contains(cell, value), lit(False))


def _like(cell: Column, pattern: Column) -> Column:
    """Apply SQL LIKE with ``%`` and ``_`` as wildcards, treating backslashes as literals."""
    return like(cell, replace(pattern, lit("\\"), lit("\\\\")))


PRESENCE_PREDICATES = {
    "is_null": isnull,
    "not_null": isnotnull,
    "is_blank": _negate(_is_filled),
    "not_blank": _is_filled,
}
COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
# These operators are case-insensitive for ASCII letters only.
TEXT_PREDICATES = {
    "contains": contains,
    "not_contains": _negate(contains),
    "starts_with": startswith,
    "ends_with": endswith,
    "like": _like,
    "not_like": _negate(_like),
}
ARRAY_PREDICATES = {
    "array_has": _array_contains,
    "array_lacks": _negate(_array_contains),
}

# Display label and SQL template for each operator.
_OPERATOR_TEMPLATES = {
    "is_null": ("is null", "{cell} IS NULL"),
    "not_null": ("is not null", "{cell} IS NOT NULL"),
    "is_blank": ("is blank", "coalesce(string({cell}), '') = ''"),
    "not_blank": ("is not blank", "string({cell}) <> ''"),
    "eq": ("=", "{cell} = {value}"),
    "ne": ("!=", "{cell} <> {value}"),
    "gt": (">", "{cell} > {value}"),
    "gte": (">=", "{cell} >= {value}"),
    "lt": ("<", "{cell} < {value}"),
    "lte": ("<=", "{cell} <= {value}"),
    "in": ("is one of", "{cell} IN ({value})"),
    "not_in": ("is none of", "{cell} NOT IN ({value})"),
    "on_date": ("is on", "{cell} = {value}"),
    "contains": ("contains", "contains({cell}, {value})"),
    "not_contains": ("does not contain", "NOT contains({cell}, {value})"),
    "starts_with": ("starts with", "startswith({cell}, {value})"),
    "ends_with": ("ends with", "endswith({cell}, {value})"),
    "like": ("is like", r"{cell} LIKE replace({value}, r'\', r'\\')"),
    "not_like": ("is not like", r"{cell} NOT LIKE replace({value}, r'\', r'\\')"),
    "matches": ("matches", "{cell} RLIKE {value}"),
    "array_has": ("contains", "array_contains({cell}, {value})"),
    "array_lacks": ("does not contain", "array_contains({cell}, {value}) IS NOT TRUE"),
}


def _parse_operand(text: str, dtype: DataType) -> str | int | date:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, IntegralType) and re.fullmatch(r"[+-]?[0-9]{1,19}", text):
        if -(2**63) <= int(text) < 2**63:
            return int(text)
    if isinstance(dtype, DateType) and re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text
    ):
        try:
            return date.fromisoformat(text)
        except ValueError as error:
            raise FilterError(f"{text!r} is not a real day.") from error
    raise FilterError(f"Cannot read {text!r} as {dtype.simpleString()}.")


def _operand_literal(text: str, dtype: DataType) -> Column:
    value = _parse_operand(text, dtype)
    # Cast from a string because dates before the year 1000 cannot be passed to the JVM directly.
    return lit(text).cast(dtype) if isinstance(value, date) else lit(value)


def _validate_regex(spark: SparkSession, pattern: str) -> str:
    """Compile the regex on the JVM up front so an invalid pattern fails before the scan."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except PySparkException as error:
        raise FilterError(f"{pattern!r} is not a regular expression.") from error
    return pattern


def build_predicate(df: DataFrame, condition: Filter) -> Column:
    """Convert a filter to a predicate on ``df``, parsing its operand as the column's data type.

    Null values match only ``is_null``, ``is_blank`` and ``array_lacks``.
    """
    column, op, operand = condition
    if column not in df.columns:
        raise FilterError(f"Unknown column {column!r}.")
    cell = col(column)
    dtype = df.schema[column].dataType
    if op in PRESENCE_PREDICATES and not isinstance(dtype, ArrayType):
        return PRESENCE_PREDICATES[op](cell)
    if operand is None:
        raise FilterError(f"{op!r} on {column!r} needs an operand.")
    if op in COMPARISONS:
        return COMPARISONS[op](cell, _operand_literal(operand, dtype))
    if op in ("in", "not_in"):
        in_list = cell.isin(
            [_operand_literal(part, dtype) for part in operand.split(",")]
        )
        return in_list if op == "in" else ~in_list
    if op == "on_date" and isinstance(dtype, DateType):
        return cell == _operand_literal(operand, dtype)
    if op in TEXT_PREDICATES and isinstance(dtype, StringType):
        return TEXT_PREDICATES[op](ascii_lower(cell), ascii_lower(lit(operand)))
    if op == "matches" and isinstance(dtype, StringType):
        return cell.rlike(_validate_regex(df.sparkSession, operand))
    if op in ARRAY_PREDICATES and isinstance(dtype, ArrayType):
        return ARRAY_PREDICATES[op](cell, operand)
    raise FilterError(
        f"{op!r} does not apply to the {dtype.simpleString()} column {column!r}."
    )


def describe_filter(condition: Filter, heading: str) -> str:
    """Return a human-readable description of a filter, such as ``Date >= "2020-01-01"``."""
    op_label, _ = _OPERATOR_TEMPLATES[condition.op]
    return f"{heading} {op_label}" + (
        "" if condition.op in PRESENCE_PREDICATES else f' "{condition.operand}"'
    )


def filter_to_sql(
    df: DataFrame, condition: Filter, bind_param: Callable[[str, str | int | date], str]
) -> str:
    """Render a filter accepted by ``build_predicate`` as parameterised SQL.

    ``bind_param`` takes a column name and a value, and returns the value's parameter placeholder.
    """
    column, op, operand = condition
    dtype = StringType() if op in ARRAY_PREDICATES else df.schema[column].dataType
    parts = [] if op in PRESENCE_PREDICATES else [operand]
    if op in ("in", "not_in"):
        parts = operand.split(",")
    cell = quoted(column)
    value = ", ".join(bind_param(column, _parse_operand(p, dtype)) for p in parts)
    if op in TEXT_PREDICATES:
        case_mapping = f"'{ascii_uppercase}', '{ascii_lowercase}'"
        cell = f"translate({cell}, {case_mapping})"
        value = f"translate({value}, {case_mapping})"
    _, template = _OPERATOR_TEMPLATES[op]
    return template.format(cell=cell, value=value)


def apply_filters(df: DataFrame, filters: Iterable[Filter]) -> DataFrame:
    return df.where(all_of(build_predicate(df, condition) for condition in filters))


def build_sql_predicate(clauses: Iterable[str]) -> Column:
    """Combine SQL clauses with AND, parsing each separately so none can alter another's meaning."""
    return all_of(map(expr, clauses))


def count_matches(
    df: DataFrame, predicates: Mapping[int, Column], key_col: str
) -> DataFrame:
    """Compute ``n_rows`` and ``highest_key`` of each numbered predicate's matches in one pass."""
    matched = df.select(
        *(
            when(predicate, col(key_col)).alias(f"_{i}")
            for i, predicate in enumerate(predicates.values())
        )
    )
    agg_sql = ", ".join(
        f"struct({number:d} AS number, count({column}) AS n_rows, max({column}) AS highest_key)"
        for number, column in zip(predicates, matched.columns)
    )
    return matched.selectExpr(f"array({agg_sql}) AS results").select(inline("results"))
