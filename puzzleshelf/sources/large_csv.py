"""Read CSV files of any size by byte range, with quoted line breaks and exact row numbers.

A task that starts in the middle of a file cannot know whether it is inside a quoted cell, so it
counts and validates its lines under both assumptions. A running sum over one row per range then
gives the number of quotes and rows before each range, which determines the correct assumption.
Only the lines of multiline rows are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    concat,
    count_if,
    get,
    is_valid_utf8,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from puzzleshelf.functions import csv_text
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

_RANGE_KEY = ["file", "range_start"]
_BYTE_ORDER_MARK_BYTES = len(csv_text.BYTE_ORDER_MARK.encode())


class CsvGrids(NamedTuple):
    """Parsed ``rows`` (``file``, zero-based ``row_no``, ``cells``) and ``broken`` file paths."""

    rows: DataFrame
    broken: DataFrame


def _running_line_state(toggles: Column) -> Column:
    """Track, per task, the quote ``parity`` before each line and the lines ``seen`` per parity."""

    @arrow_udf("struct<parity: int, seen: array<bigint>>")
    def accumulate_state(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_toggles, totals = 0, np.zeros(2, np.int64)
        for batch in batches:
            batch_toggles = batch.to_numpy()
            parity = (n_toggles + np.cumsum(batch_toggles) - batch_toggles) % 2
            running_counts = totals + np.cumsum(parity[:, None] == (0, 1), axis=0)
            n_toggles = n_toggles + batch_toggles.sum()
            totals = totals + np.bincount(parity, minlength=2)
            count_pairs = pa.ListArray.from_arrays(
                2 * np.arange(len(running_counts) + 1), running_counts.ravel()
            )
            yield pa.StructArray.from_arrays(
                [parity.astype(np.int32), count_pairs], ["parity", "seen"]
            )

    # Each result depends on the preceding lines, so Spark must not push filters below this UDF.
    return accumulate_state.asNondeterministic()(toggles)


def _has_valid_quoting(starts_in_quotes: int) -> Column:
    """Check a line's quoting after balancing the quotes of cells that span multiple lines."""
    suffix = when(col("toggles") == starts_in_quotes, "\n").otherwise('"')
    return csv_text.has_valid_quoting(
        concat(lit('"' * starts_in_quotes), "line", suffix)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize the lines, since another scan might split the files differently."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            file="_metadata.file_path", range_start="_metadata.file_block_start"
        ),
        *alias_columns(
            file_bytes="_metadata.file_size", line="value", toggles=n_quotes % 2
        ),
    )
    is_utf8 = is_valid_utf8("line")
    line_metadata = alias_columns(
        n_bytes=octet_length("line") + 1,
        ends_in_return=col("line").endswith("\r"),
        is_sound=array(
            is_utf8 & _has_valid_quoting(0), is_utf8 & _has_valid_quoting(1)
        ),
    )
    lines_with_state = lines.withColumn("so_far", _running_line_state(col("toggles")))
    return materialize(
        lines_with_state.select(*lines.columns, "so_far.*", *line_metadata)
    )


def _line_no() -> Column:
    return get("seen", 0) + get("seen", 1)


def _compute_range_offsets(lines: DataFrame) -> DataFrame:
    """Compute each range's unquoted parity (``outside``) and row number offset (``shift``)."""

    def aggregate_for_parity(unquoted_parity: int) -> Column:
        n_rows = count_if(col("parity") == unquoted_parity)
        return struct(
            *alias_columns(
                n_rows=n_rows, seen_before=F.max(get("seen", unquoted_parity)) - n_rows
            ),
            bool_and(get("is_sound", col("parity").bitwiseXOR(unquoted_parity))).alias(
                "is_sound"
            ),
        )

    range_stats = lines.groupBy(*_RANGE_KEY, "file_bytes").agg(
        *alias_columns(toggles=F.sum("toggles"), n_bytes=F.sum("n_bytes")),
        min_by("parity", _line_no()).alias("first_parity"),
        max_by("ends_in_return", _line_no()).alias("ends_in_return"),
        array(aggregate_for_parity(0), aggregate_for_parity(1)).alias("cases"),
    )
    file_window = Window.partitionBy("file")

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(file_window.orderBy("range_start")) - col(column)

    # The reader strips any byte order mark and does not report whether the last line ended in LF.
    byte_difference = F.sum("n_bytes").over(file_window) - col("file_bytes")
    ends_in_bare_cr = (pmod(byte_difference, _BYTE_ORDER_MARK_BYTES) == 1) & (
        max_by("ends_in_return", "range_start").over(file_window)
    )
    is_readable = (
        bool_and("found.is_sound").over(file_window)
        & (F.sum("toggles").over(file_window) % 2 == 0)
        & ~ends_in_bare_cr
    )
    row_offset = sum_preceding("found.n_rows") - col("found.seen_before") - 1
    return materialize(
        range_stats.withColumn(
            "outside",
            ((sum_preceding("toggles") + col("first_parity")) % 2).cast("int"),
        )
        .withColumn("found", get("cases", "outside"))
        .select(
            *_RANGE_KEY,
            "outside",
            *alias_columns(shift=row_offset, is_readable=is_readable),
        )
    )


def read_csv_grids(spark: SparkSession, path: str) -> CsvGrids:
    """Read an uncompressed RFC 4180 file in UTF-8, or a folder of them, as ``decode_csv`` would.

    Rows may differ in length, an empty line is a row with one empty cell, and a leading byte order
    mark is stripped. A file with invalid quoting anywhere is reported in ``broken`` and produces
    no rows. An empty file also produces no rows.
    """
    lines = _read_lines(spark, path)
    ranges = _compute_range_offsets(lines)
    numbered_lines = lookup(
        lines, ranges.where("is_readable"), _RANGE_KEY, spread_by=["seen"]
    ).withColumn("row_no", get("seen", "outside") + col("shift"))
    is_complete_row = (col("parity") == col("outside")) & (col("toggles") == 0)
    sorted_lines = sort_array(collect_list(struct("range_start", _line_no(), "line")))
    row_text = array_join(sorted_lines["line"], "\n").alias("line")
    multiline_rows = (
        numbered_lines.where(~is_complete_row).groupBy("file", "row_no").agg(row_text)
    )
    rows = (
        numbered_lines.where(is_complete_row)
        .select(*multiline_rows.columns)
        .union(multiline_rows)
        .withColumn("line", rtrim("line", lit("\r")))
        .select("file", "row_no", csv_text.csv_cells(col("line")).alias("cells"))
    )
    return CsvGrids(rows, ranges.where("NOT is_readable").select("file").distinct())
