"""Parse entire RFC 4180 files into rows and cells, and encode rows as CSV.

Spark's CSV reader does not preserve the original grid: it skips empty lines, pads or truncates
ragged rows, converts empty cells to null and provides no row numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from puzzleshelf.functions import ColumnLike, as_column

BYTE_ORDER_MARK = "\ufeff"
LINE_END = "\r\n"

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_LINE_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def strip_byte_order_mark(text: ColumnLike) -> Column:
    text = as_column(text)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_valid_quoting(text: ColumnLike) -> Column:
    return as_column(text).rlike(rf"\A{_LINE_PATTERN}(?:\r?\n{_LINE_PATTERN})*+\z")


def split_csv_lines(text: ColumnLike) -> Column:
    """Split CSV text with valid quoting into unparsed rows. A trailing newline adds no row."""
    return regexp_extract_all(text, lit(rf"(?!\z)({_LINE_PATTERN})(?:\r?\n|\z)"), 1)


def csv_cells(line: Column) -> Column:
    """Parse one CSV row into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        inner = substr(cell, lit(2), length(cell) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    encoded = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return when(line.contains('"'), transform(encoded, unquote)).otherwise(
        split(line, ",")
    )


def encode_csv_line(cells: Sequence[Column]) -> Column:
    """Encode string cells as one CSV row, quoting where needed. Nulls become empty fields."""

    def quote(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return array_join(transform(array(*cells), quote), ",", null_replacement="")
