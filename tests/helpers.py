"""Helpers for building small test tables and comparing results. All generated rows are synthetic."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from puzzleshelf.queries import with_shared_definitions
from puzzleshelf.sources import layout
from puzzleshelf.sources.tables import BASE_TABLES, SCHEMAS, BaseTables

WATCH_URL = "https://video.example/watch?"
EXTRA_TITLE = f"More {layout.EXTRA_MARKER}"

HEADER = list(layout.HEADERS.values())
HEADER[layout.SECOND_COUNT_CELL] = layout.SECOND_COUNT_HEADER


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL; missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def base_tables(spark: SparkSession, **rows: Iterable[Sequence | dict]) -> BaseTables:
    return BaseTables(
        *(create_df(spark, name, rows.get(name, [])) for name in BASE_TABLES)
    )


def at(minutes: float) -> datetime:
    return datetime(2026, 1, 5, tzinfo=UTC) + timedelta(minutes=minutes)


def sheet_row(
    serial: int | str | None, link: str | None, title: str | None = "A video", **cells
):
    return {
        **dict.fromkeys(layout.SHEET_COLUMNS, ""),
        "serial_no": None if serial is None else str(serial),
        "video_link": link,
        "video_title": title,
        "video_date": "3-Jul-2023",
        "length_seconds": "60",
        "video_type": "Sudoku",
        "super_category": "Sudoku",
        **cells,
    }


def with_row_numbers(rows: Iterable[dict]) -> list[dict]:
    return [
        {"row_no": row_no, **row}
        for row_no, row in enumerate(rows, layout.FIRST_DATA_ROW)
    ]


def payload(*rows: dict | list, header: list[str] = HEADER) -> str:
    data_rows = [list(row.values()) if isinstance(row, dict) else row for row in rows]
    return json.dumps({"range": "A1", "values": [["A banner"], header, *data_rows]})


def video(video_id: str, **columns) -> dict:
    return {
        "video_id": video_id,
        "video_title": f"Video {video_id}",
        "video_type": "Sudoku",
        "super_category": "Sudoku",
        "video_date": date(2023, 7, 3),
        "length_seconds": 60,
        "video_link": f"{WATCH_URL}v={video_id}",
        **columns,
    }


def puzzle(puzzle_id: int, video_id: str = "A", **columns) -> dict:
    return {
        "puzzle_id": puzzle_id,
        "puzzle_title": f"Puzzle {puzzle_id}",
        "puzzle_type": "Sudoku",
        "super_category": "Sudoku",
        "video_id": video_id,
        **columns,
    }


def make_edit(
    edit_id: int, puzzle_id: int, minutes: float, column=None, text=None, **columns
) -> dict:
    """Build an edit that sets ``column``, or deletes the puzzle if no column is given."""
    return {
        "edit_id": edit_id,
        "puzzle_id": puzzle_id,
        "edit_kind": "set" if column else "delete",
        "column_name": column,
        "new_text": text,
        "editor_id": 1,
        "edited_at": at(minutes),
        "synced_at": at(minutes),
        **columns,
    }


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return True, float(f"{value:.6g}")
        return value is not None, (
            repr(value) if isinstance(value, list | dict) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def values_of(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str | Path, statement: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(data_dir, with_shared_definitions(statement)))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, with a tolerance for doubles."""

    def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            a == b
            or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
            for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows read by file scans in the block, available as ``total`` on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace(total=0)
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    metrics.total = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
    assert metrics.total > 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Record the block's ``shuffled_rows``, ``shuffled_bytes`` and ``largest_result`` on exit.

    ``largest_result`` is the most bytes any one stage returned to the driver, e.g. for a broadcast.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    tracked_stage_ids = filter(
        sc.statusTracker().getStageInfo, {s for job in jobs for s in job.stageIds}
    )
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.largest_result = max(stage.resultSize() for stage in stages)
