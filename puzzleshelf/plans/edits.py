"""Apply the manual edit log to the stored puzzles and build the change history of each cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.functions.cells import blank_to_null, null_to_blank
from puzzleshelf.operators.merge import compare_by_key
from puzzleshelf.operators.ordering import with_sequence_columns
from puzzleshelf.operators.reshape import alias_columns, union_by_name
from puzzleshelf.operators.skew import find_hot_keys, lookup
from puzzleshelf.sources.tables import write_tables
from puzzleshelf.sources.versions import VersionedFolder

SET, DELETE = "set", "delete"
EDIT_ORDER = ("edited_at", "edit_id")

# Maps each editable column to the function that normalises a cleared value (to blank or null).
EDITABLE_COLUMNS = {
    "puzzle_title": null_to_blank,
    "puzzle_type": null_to_blank,
    "super_category": null_to_blank,
    "source_name": null_to_blank,
    "collection_name": null_to_blank,
    "gas_num": blank_to_null,
}


def _with_edit_order(value: ColumnLike) -> Column:
    """Wrap the value in a struct led by the edit's sort keys, so ``max`` picks the latest edit."""
    return struct(*EDIT_ORDER, as_column(value).alias("value"))


def timestamped_deletion() -> Column:
    """Return an edit's timestamped deletion flag. A later set undoes a delete."""
    kind = col("edit_kind")
    return when(kind.isin(SET, DELETE), _with_edit_order(kind == DELETE))


def timestamped_value(column: str) -> Column:
    """Return the timestamped value an edit assigns to ``column``, or null if it does not set it."""
    sets_column = (col("edit_kind") == SET) & (col("column_name") == column)
    return when(sets_column, _with_edit_order(EDITABLE_COLUMNS[column]("new_text")))


def latest_edits(edits: DataFrame, *previous_results: DataFrame) -> DataFrame:
    """Return each puzzle's latest ``deletion`` and values, merged with ``previous_results``."""
    timestamped = {
        "deletion": timestamped_deletion(),
        **{f"new_{n}": timestamped_value(n) for n in EDITABLE_COLUMNS},
    }
    return (
        union_by_name(
            [
                edits.select("puzzle_id", *alias_columns(**timestamped)),
                *previous_results,
            ]
        )
        .groupBy("puzzle_id")
        .agg(*(F.max(name).alias(name) for name in timestamped))
    )


def with_edits_applied(puzzles: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the output of ``latest_edits`` to all puzzles and add an ``is_deleted`` flag."""
    values = {
        name: when(isnull(f"new_{name}"), col(name)).otherwise(col(f"new_{name}.value"))
        for name in EDITABLE_COLUMNS
    }
    return (
        puzzles.join(latest, "puzzle_id", "left")
        .withColumns(values)
        .select(*puzzles.columns, expr("deletion.value IS TRUE AS is_deleted"))
    )


def patch_puzzles(puzzles: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit to each cell and filter out deleted puzzles."""
    edited = with_edits_applied(puzzles, latest_edits(edits))
    return edited.where("NOT is_deleted").drop("is_deleted")


def publish_patched(puzzles: DataFrame, edits: DataFrame, root: str) -> DataFrame:
    """Publish the patched puzzles and read them back with a changed column count, ``n_changed``.

    Edits never insert a puzzle; edits to unknown puzzles are written to the ``quarantine`` table.
    """
    puzzle_ids = puzzles.select("puzzle_id")
    unmatched_edits = lookup(
        edits.distinct(), puzzle_ids, ["puzzle_id"], "anti", spread_by=["edit_id"]
    )
    tables = {"puzzle": patch_puzzles(puzzles, edits), "quarantine": unmatched_edits}
    with VersionedFolder(puzzles.sparkSession, root).new_version() as folder:
        written = write_tables(tables, folder)["puzzle"]
    return (
        compare_by_key(puzzles, written, ["puzzle_id"])
        .where(isnotnull("new"))
        .select("puzzle_id", "new.*", size("changed").alias("n_changed"))
    )


def build_cell_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell. Repeating the current value adds no version."""
    cell_key = ["puzzle_id", "column_name"]
    set_edits = edits.where(
        (col("edit_kind") == SET) & isnotnull("column_name")
    ).select(*cell_key, *EDIT_ORDER, "new_text")
    hot_keys = find_hot_keys(set_edits, cell_key)
    value_changes = (
        with_sequence_columns(
            set_edits.distinct(), cell_key, EDIT_ORDER, carry=["new_text"], hot=hot_keys
        )
        .where(isnull("previous") | ~equal_null("new_text", "previous.new_text"))
        .select(*set_edits.columns)
    )
    return with_sequence_columns(
        value_changes, cell_key, EDIT_ORDER, hot=hot_keys
    ).select(
        *cell_key,
        col("place").cast("int").alias("version_no"),
        "edit_id",
        "new_text",
        *alias_columns(valid_from="edited_at", valid_to="following.edited_at"),
    )
