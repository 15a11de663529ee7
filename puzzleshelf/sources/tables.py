"""Input table schemas and helpers for reading and writing plain Parquet tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from puzzleshelf.session import run_concurrently
from puzzleshelf.sources.layout import SHEET_SCHEMA

SCHEMAS = {
    "sheet_rows": f"row_no bigint, {SHEET_SCHEMA}",
    "sheet_fetches": "fetch_id bigint, sheet_id bigint, fetched_at timestamp, payload string",
    "sheet_downloads": "file_id bigint, csv_text string",
    "video": (
        "video_id string, video_title string, video_type string, super_category string, "
        "video_date date, length_seconds bigint, video_link string"
    ),
    "video_host": "video_id string, host string",
    "puzzle": (
        "puzzle_id bigint, puzzle_title string, puzzle_type string, super_category string, "
        "video_id string, video_offset string, source_name string, collection_name string, "
        "gas_date date, gas_num string"
    ),
    "puzzle_subtype": "puzzle_id bigint, subtype string",
    "puzzle_setter": "puzzle_id bigint, setter string, aka string",
    "cell_edits": (
        "edit_id bigint, puzzle_id bigint, edit_kind string, column_name string, "
        "new_text string, editor_id bigint, edited_at timestamp, synced_at timestamp"
    ),
    "display_cells": "cell_id bigint, table_name string, column_name string, cell_text string",
    "browse_requests": (
        "request_id bigint, requested_at timestamp, table_name string, "
        "selections array<struct<facet: string, choice: string>>"
    ),
    "saved_filters": "set_id bigint, column_name string, op string, operand string",
    "setter_reviews": (
        "review_id bigint, reviewed_at timestamp, name_a string, name_b string, verdict string"
    ),
}


@dataclass(frozen=True)
class BaseTables:
    """The normalised catalogue. Keys are unique, but child rows may be orphaned."""

    video: DataFrame
    video_host: DataFrame
    puzzle: DataFrame
    puzzle_subtype: DataFrame
    puzzle_setter: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BASE_TABLES}


BASE_TABLES = tuple(field.name for field in fields(BaseTables))


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Outputs use the same layout, so they can be read as inputs."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with exactly its declared columns, regardless of partition discovery."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df if df.columns == schema.names else df.select(*schema.names)


def read_base_tables(spark: SparkSession, folder: str) -> BaseTables:
    return BaseTables(*(read_table(spark, folder, name) for name in BASE_TABLES))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    path = table_path(folder, name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several new tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))
