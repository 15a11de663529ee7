"""Parse, validate, build and refresh many small fetched or downloaded sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.plans import build, headers, refresh
from puzzleshelf.sources.grids import decode_csv, decode_json, store_grids
from puzzleshelf.sources.scratch import materialize, new_folder
from puzzleshelf.sources.tables import read_table, write_table

SHOWN_FIELDS = (
    "puzzle_count",
    "video_title",
    "video_link",
    "video_date",
    "host_1",
    "subtype_2",
    "subtype_count",
    "setter_1",
    "source_name",
    "serial_no",
)


def _unpivot_fields(rows: DataFrame, key: str) -> DataFrame:
    summary_columns = alias_columns(
        n_cells=size("cells"), cells=array_join("cells", "|")
    )
    return rows.select(key, "row_no", *summary_columns)


def _read_checked_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.check_fetches(read_table(spark, data_dir, "sheet_fetches"))


def grid_scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched JSON payloads into numbered rows, quarantining unreadable payloads."""
    sheets_df = decode_json(read_table(spark, data_dir, "sheet_fetches"), "payload")
    return _unpivot_fields(
        store_grids(sheets_df, "payload", new_folder(spark, "json-grids")), "fetch_id"
    )


def grid_scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded CSV files into numbered rows, quarantining files with malformed quoting."""
    sheets_df = decode_csv(read_table(spark, data_dir, "sheet_downloads"), "csv_text")
    return _unpivot_fields(
        store_grids(sheets_df, "csv_text", new_folder(spark, "csv-grids")), "file_id"
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetch against the expected header and report any mismatch."""
    return _read_checked_fetches(spark, data_dir).select(
        "fetch_id", *headers.HEADER_CHECK_COLUMNS
    )


def bind_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid fetch into records using its own header, quarantining invalid fetches."""
    validated_df = materialize(_read_checked_fetches(spark, data_dir))
    rejected_df = validated_df.where(~headers.is_usable()).select(
        "fetch_id", *headers.HEADER_CHECK_COLUMNS
    )
    write_table(rejected_df, new_folder(spark, "binding"), "set_aside")
    return headers.parse_sheet_records(validated_df, ["fetch_id"]).select(
        "fetch_id", "row_no", *SHOWN_FIELDS
    )


def build_fetched_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fetched sheet's catalogue atomically."""
    root = new_folder(spark, "fetched-catalogues")
    return build.build_sheets(
        _read_checked_fetches(spark, data_dir), "fetch_id", root
    ).drop("reason")


def build_downloaded_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each downloaded CSV sheet's catalogue atomically and report failure reasons."""
    sheets_df = decode_csv(
        read_table(spark, data_dir, "sheet_downloads"), "csv_text"
    ).drop("csv_text")
    root = new_folder(spark, "downloaded-catalogues")
    return build.build_sheets(headers.check_headers(sheets_df), "file_id", root)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each sheet's latest valid fetch to live and return the status of every sheet."""
    live_sheets = refresh.LiveSheets(spark, new_folder(spark, "live-sheets"))
    live_sheets.refresh(read_table(spark, data_dir, "sheet_fetches"))
    return live_sheets.status()


def fetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each valid fetch against the previous one and flag whether a rebuild is required."""
    return refresh.compare_with_previous(read_table(spark, data_dir, "sheet_fetches"))
