"""Read-only data quality reports for the source sheet and the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from puzzleshelf.functions.cells import (
    non_empty_values,
    is_non_empty,
    sheet_date,
    whole_number,
)
from puzzleshelf.operators.checks import find_duplicate_keys, find_null_violations
from puzzleshelf.operators.reshape import (
    explode_entries,
    first_per_key,
    alias_columns,
    record,
    union_with_label,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.sheet import is_video_row, is_accepted, extract_puzzles
from puzzleshelf.plans.specs import FOREIGN_KEYS, ForeignKey
from puzzleshelf.sources.layout import HOST_SLOTS, SETTER_SLOTS, SUBTYPE_SLOTS
from puzzleshelf.sources.tables import BaseTables

# Columns that are loaded from primary rows only.
VIDEO_LEVEL_COLUMNS = ("video_date", "length_seconds", *HOST_SLOTS)

COLUMN_PARSERS = {
    "serial_no": whole_number,
    "gas_date": sheet_date,
    "video_date": sheet_date,
    "length_seconds": whole_number,
}


def find_duplicate_primary_keys(routed_df: DataFrame) -> DataFrame:
    """Find primary keys that the load would duplicate, within a row or across rows.

    The keys of all five tables are extracted in one scan and counted in one shuffle.
    """
    video_key = when(~col("is_extra"), col("video_id"))
    puzzle_key = col("puzzle_id").cast("string")
    placeholder_slot = lit([""])
    keys_by_table = {
        "video": record(parent_key=video_key, slots=placeholder_slot),
        "video_host": record(parent_key=video_key, slots=non_empty_values(HOST_SLOTS)),
        "puzzle": record(parent_key=puzzle_key, slots=placeholder_slot),
        "puzzle_subtype": record(
            parent_key=puzzle_key, slots=non_empty_values(SUBTYPE_SLOTS)
        ),
        "puzzle_setter": record(
            parent_key=puzzle_key, slots=non_empty_values(SETTER_SLOTS)
        ),
    }
    keys_df = (
        routed_df.where(is_accepted())
        .select("row_no", explode_entries(keys_by_table).alias("table_name", "key"))
        .where(isnotnull("key.parent_key"))
        .select("row_no", "table_name", "key.*")
        .withColumn("slot_value", explode("slots"))
    )
    return find_duplicate_keys(
        keys_df, ["table_name", "parent_key", "slot_value"], "row_no"
    )


def find_missing_values(routed_df: DataFrame) -> DataFrame:
    """Find the rows that would load a null into each required column of ``video`` and ``puzzle``.

    A length must be present but need not be parseable: the video is loaded with an unknown length.
    """
    required_video_cols = {
        n: n for n in ("video_title", "video_type", "super_category", "length_seconds")
    }
    required_video_cols["video_date"] = sheet_date("video_date")
    required_puzzle_cols = {
        n: n for n in ("puzzle_title", "puzzle_type", "super_category", "puzzle_id")
    }
    violations_by_table = {
        "video": find_null_violations(
            routed_df.where(is_video_row()), required_video_cols, "row_no"
        ),
        "puzzle": find_null_violations(
            extract_puzzles(routed_df, ["row_no"]), required_puzzle_cols, "row_no"
        ),
    }
    return union_with_label(violations_by_table, "table_name")


def find_unparseable_cells(routed_df: DataFrame) -> DataFrame:
    """Find non-empty date and number cells that fail to parse and would be loaded as null."""
    unparseable = {}
    for name, parser in COLUMN_PARSERS.items():
        is_loaded = is_video_row() if name in VIDEO_LEVEL_COLUMNS else is_accepted()
        unparseable[name] = when(
            is_loaded & is_non_empty(name) & isnull(parser(name)), col(name)
        )
    return routed_df.select(
        "row_no", explode_entries(unparseable).alias("column_name", "cell_text")
    ).dropna()


def find_discarded_cells(routed_df: DataFrame) -> DataFrame:
    """Find dates, lengths and hosts on extra rows that differ from their video's primary row."""
    cells = array(*VIDEO_LEVEL_COLUMNS)
    primary_df = routed_df.where(is_video_row()).select(
        "video_id", *alias_columns(primary_row_no="row_no", primary_cells=cells)
    )
    extra_df = routed_df.where(is_accepted() & col("is_extra")).select(
        "row_no", "video_id", cells.alias("extra_cells")
    )
    first_primary_df = first_per_key(primary_df, ["video_id"], ["primary_row_no"])
    return (
        lookup(extra_df, first_primary_df, ["video_id"], spread_by=["row_no"])
        .select("*", posexplode("extra_cells").alias("cell_no", "extra_text"))
        .select(
            "row_no",
            get(lit(list(VIDEO_LEVEL_COLUMNS)), "cell_no").alias("column_name"),
            "video_id",
            "primary_row_no",
            "extra_text",
            get("primary_cells", "cell_no").alias("primary_text"),
        )
        .where(is_non_empty("extra_text") & ~equal_null("extra_text", "primary_text"))
    )


def _report_per_foreign_key(tables: BaseTables, how: str, key_alias: str) -> DataFrame:
    def build_report(fk: ForeignKey) -> DataFrame:
        joined_df = join_parent(getattr(tables, fk.child), tables, fk, how)
        return joined_df.select(
            col(fk.column).cast("string").alias(key_alias),
            col(fk.child_value).cast("string").alias("child_value"),
            *(name for name in joined_df.columns if name == "parent_label"),
        )

    return union_with_label(
        {fk.child: build_report(fk) for fk in FOREIGN_KEYS}, "child_table"
    )


def join_parent(
    child_df: DataFrame, tables: BaseTables, fk: ForeignKey, how: str = "left"
) -> DataFrame:
    """Join child rows to their parent table on the foreign key, adding ``parent_label``."""
    parent_df = getattr(tables, fk.parent).select(
        fk.column, *alias_columns(parent_label=fk.label)
    )
    return lookup(child_df, parent_df, [fk.column], how, spread_by=[fk.child_value])


def find_orphans(tables: BaseTables) -> DataFrame:
    """Find child rows whose direct parent is missing, across all four foreign keys."""
    return _report_per_foreign_key(tables, "anti", "missing_key")


def get_children_with_parent_labels(tables: BaseTables) -> DataFrame:
    """Return every child row with its parent's title, which is null only if the parent is missing."""
    return _report_per_foreign_key(tables, "left", "parent_key")
