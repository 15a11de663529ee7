"""Validate each sheet's header and use it to map row cells to columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from puzzleshelf.operators.reshape import with_computed
from puzzleshelf.sources import layout
from puzzleshelf.sources.grids import decode_json
from puzzleshelf.sources.large_csv import read_csv_grids

OK = "ok"
UNREADABLE = "unreadable"
NO_HEADER = "no_header"
COUNT_MOVED = "count_moved"
REPEATED_NAME = "repeated_name"

HEADER_CHECK_COLUMNS = ("verdict", "n_columns", "cell_33", "repeated_name")


def check_headers(sheets: DataFrame) -> DataFrame:
    """Split each ``grid`` into column ``names`` and ``records``, and add a validation ``verdict``.

    ``n_columns``, ``cell_33`` and ``repeated_name`` are diagnostics for invalid headers.
    """

    def rename_second_count(name: Column, position: Column) -> Column:
        is_second_count = position == layout.SECOND_COUNT_CELL
        return when(is_second_count, layout.SECOND_COUNT_NAME).otherwise(name)

    header = get("grid", layout.HEADER_ROW)
    count_in_place = col("cell_33").eqNullSafe(layout.SECOND_COUNT_HEADER)
    sorted_names = sort_array("names")
    next_names = F.slice(sorted_names, 2, array_size("names"))
    duplicates = zip_with(
        sorted_names, next_names, lambda name, other: when(name == other, name)
    )
    verdict = (
        when(isnull("grid"), UNREADABLE)
        .when(isnull("names"), NO_HEADER)
        .when(~count_in_place, COUNT_MOVED)
        .when(isnotnull("repeated_name"), REPEATED_NAME)
        .otherwise(OK)
    )
    return (
        sheets.withColumns(
            {
                "names": transform(header, rename_second_count),
                "n_columns": array_size(header),
                "cell_33": get(header, layout.SECOND_COUNT_CELL),
                "records": F.slice(
                    "grid", layout.FIRST_DATA_ROW + 1, array_size("grid")
                ),
            }
        )
        .withColumn("repeated_name", when(count_in_place, array_min(duplicates)))
        .withColumn("verdict", verdict)
        .drop("grid")
    )


def check_fetches(fetches: DataFrame) -> DataFrame:
    """Decode the ``payload`` of each fetch and validate its header."""
    return check_headers(decode_json(fetches, "payload").drop("payload"))


def is_usable() -> Column:
    return col("verdict") == OK


def parse_sheet_records(
    checked: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode each valid sheet into one row per record, with ``row_no`` and all sheet columns.

    Header positions are resolved once per sheet and carried through the explode to avoid a join.
    A cell is null if its column is missing from the header or the row is too short.
    """
    headers = lit(list(layout.HEADERS.values()))
    positions = transform(
        headers, lambda name: array_position("names", name).cast("int") - 1
    )
    return (
        with_computed(checked.where(is_usable()), "positions", positions)
        .select(
            *passthrough_columns,
            "positions",
            posexplode("records").alias("record_no", "cells"),
        )
        .selectExpr(
            *passthrough_columns,
            f"record_no + {layout.FIRST_DATA_ROW} AS row_no",
            *(
                f"get(cells, positions[{i}]) AS {name}"
                for i, name in enumerate(layout.HEADERS)
            ),
        )
    )


def read_large_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV sheet of any size, with the same columns as ``parse_sheet_records``."""
    df = read_csv_grids(spark, path).rows
    sorted_rows = sort_array(collect_list(struct("row_no", "cells")))
    header_rows_by_file = df.where(col("row_no") <= layout.HEADER_ROW).groupBy("file")
    checked = check_headers(
        header_rows_by_file.agg(sorted_rows["cells"].alias("grid"))
    ).take(2)
    if len(checked) > 1:
        raise ValueError(f"{path} holds more than one file.")
    if (verdict := checked[0].verdict if checked else UNREADABLE) != OK:
        raise ValueError(f"The sheet in {path} cannot be loaded: {verdict}.")
    positions = {name: position for position, name in enumerate(checked[0].names)}
    exprs = (
        f"get(cells, {positions.get(h, -1)}) AS {name}"
        for name, h in layout.HEADERS.items()
    )
    return df.where(col("row_no") >= layout.FIRST_DATA_ROW).selectExpr("row_no", *exprs)
