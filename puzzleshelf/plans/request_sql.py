"""Render a browse request as SQL with named parameters, for a user to edit and rerun."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from puzzleshelf.functions import quoted
from puzzleshelf.operators.filters import filter_to_sql
from puzzleshelf.plans.browse import (
    BrowseRequest,
    get_matching_rows,
    get_available_facets,
)
from puzzleshelf.plans.specs import TableSpec


class Statement(NamedTuple):
    """SQL text and its JSON-serialisable named parameters."""

    text: str
    parameters: dict[str, str | int]


def build_request_sql(
    table: DataFrame, spec: TableSpec, request: BrowseRequest
) -> Statement:
    """Build the sorted, unpaginated query for a request against the table named in ``spec``.

    Filter and selection values are never inlined. Each is bound to a parameter named after its
    column and numbered from 1, such as ``solvers_1``.
    """
    output_columns = get_matching_rows(table, spec, request).columns
    parameters = {}

    def bind(column: str, value: str | int | date) -> str:
        suffix = 1 + sum(name.rpartition("_")[0] == column for name in parameters)
        name = f"{column}_{suffix}"
        parameters[name] = value.isoformat() if isinstance(value, date) else value
        return f"CAST(:{name} AS date)" if isinstance(value, date) else f":{name}"

    conditions = [
        filter_to_sql(table, row_filter, bind) for row_filter in request.filters
    ]
    facet_columns = {
        facet.name: facet.column for facet in get_available_facets(spec, request)
    }
    for facet, value in request.selections:
        column = facet_columns[facet]
        data_type = table.schema[column].dataType
        placeholder = bind(column, value)
        if isinstance(data_type, ArrayType):
            conditions.append(f"array_contains({quoted(column)}, {placeholder})")
        elif isinstance(data_type, StringType):
            conditions.append(f"{quoted(column)} = {placeholder}")
        else:
            conditions.append(
                f"{quoted(column)} = try_cast({placeholder} AS {data_type.simpleString()})"
            )
    # The newline stops a trailing SQL comment from commenting out the closing parenthesis.
    conditions += [
        f"({clause}\n)" if "--" in clause else f"({clause})" for clause in request.where
    ]

    sort = request.sort or spec.sort
    direction = "DESC NULLS LAST" if sort.descending else "ASC NULLS FIRST"
    tiebreakers = [quoted(name) for name in spec.key if name != sort.column]
    lines = [
        f"SELECT {', '.join(map(quoted, output_columns))}",
        f"FROM {quoted(spec.name)}",
        *(
            f"{'  AND' if i else 'WHERE'} {condition}"
            for i, condition in enumerate(conditions)
        ),
        f"ORDER BY {', '.join([f'{quoted(sort.column)} {direction}', *tiebreakers])}",
    ]
    return Statement("\n".join(lines), parameters)
