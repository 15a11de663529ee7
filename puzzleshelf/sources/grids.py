"""Decode saved sheets into grids of text cells.

Each input row holds an entire sheet as text, so decoding is parallelized across sheets. A decoded
sheet has its rows in the ``grid`` column, which is null if the text cannot be parsed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    posexplode,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from puzzleshelf.functions import csv_text, json_text
from puzzleshelf.functions.cells import is_non_empty
from puzzleshelf.operators.reshape import alias_columns, with_computed
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.sources.tables import write_table


def _repartition_sheets(sheets: DataFrame) -> DataFrame:
    return repartition_small_input(sheets, xxhash64(*sheets.columns))


def decode_json(sheets: DataFrame, text: str) -> DataFrame:
    """Parse ``text``, a JSON object whose ``values`` are lists of strings, into ``grid``."""
    return with_computed(
        _repartition_sheets(sheets), "grid", json_text.parse_string_grid(text, "values")
    )


def decode_csv(sheets: DataFrame, text: str) -> DataFrame:
    """Parse ``text``, an entire CSV file, into ``grid``. An empty file is treated as malformed."""
    files = _repartition_sheets(sheets).withColumn(
        "_body", csv_text.strip_byte_order_mark(text)
    )
    is_valid = is_non_empty("_body") & csv_text.has_valid_quoting("_body")
    grid = when(
        is_valid, transform(csv_text.split_csv_lines("_body"), csv_text.csv_cells)
    )
    return with_computed(files, "grid", grid).drop("_body")


DECODERS = {"json": decode_json, "csv": decode_csv}


def read_sheet_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Decode a folder of sheets, saved one per UTF-8 file, into ``file`` and ``grid`` columns."""
    text = try_validate_utf8(col("content").cast("string"))
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(*alias_columns(file="path", text=text))
    )
    return DECODERS[file_format](files, "text").drop("text")


def explode_grid_rows(sheets: DataFrame) -> DataFrame:
    """Explode each grid into rows with a zero-based ``row_no`` and a ``cells`` array."""
    return sheets.select("*", posexplode("grid").alias("row_no", "cells")).drop("grid")


def store_grids(sheets: DataFrame, text: str, folder: str) -> DataFrame:
    """Write the decoded sheets, quarantine the malformed ones, and return the exploded rows."""
    malformed_text = when(isnull("grid"), col(text))
    stored = write_table(sheets.withColumn(text, malformed_text), folder, "grids")
    write_table(stored.where(isnull("grid")).drop("grid"), folder, "quarantine")
    return explode_grid_rows(stored.drop(text))
